"""How two tokenizers cut the same texts: which of their tokens overlap, and how often.

Each tokenizer gives an incidence matrix of tokens and bytes. The product of one
with the other's transpose links the tokens that share a byte. Wherever tokens of
both end together, the text falls into groups; products of the incidence
matrices of tokens and groups link the tokens that share a group. The matrices
are sparse and held by rows; a row of a product is the union of those rows of
the right matrix that the left row names.

Neither tokenizer lets a token run from a word into the space after it, so texts
are cut there, and each task aligns a repeated piece only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import if_small, materialize, tokenizer_file
from ledgerspark.llm.packing import TextIds

SPACE = "▁"  # stands for a space in the second vocabulary
PIECES = re.compile(r"(?<=\S)(?= \s*\S)")
REMEMBERED = 300_000  # pieces
SLICE_PIECES = 300_000  # aligned together
SMALL_PAIRS = 3_000_000  # broadcast up to here; some 60 bytes each


@dataclass
class Rows:
    """A sparse matrix of zeros and ones: row i has ones in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray

    @staticmethod
    def of(sizes: np.ndarray, columns: np.ndarray) -> "Rows":
        return Rows(np.concatenate([[0], np.cumsum(sizes)]), columns)

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns of these rows, one after another, and how many each has."""
        sizes = self.sizes()[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return self.columns[at], sizes

    def times(self, right: "Rows", width: int) -> "Rows":
        """The product, of ``width`` columns, row by row."""
        columns, sizes = right.take(self.columns)
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), self.sizes()), sizes)
        cells = np.unique(row * width + columns)
        return Rows.of(np.bincount(cells // width, minlength=len(self.starts) - 1), cells % width)


class Tokenizers:
    """Both tokenizers' ids and bytes of pieces of text; special tokens' strings are plain text."""

    def __init__(self, bytes_vocabulary: str, pieces_model: str):
        import sentencepiece

        self.first = TextIds(bytes_vocabulary)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_model)
        self.spelled = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.sizes = [np.array([len(self._bytes(i)) for i in range(self.first.fast.n_vocab)]),
                      np.array([len(b) for b in self.spelled])]
        # A pair of ids is written as one number: the first times this, plus the second.
        self.width = self.second.get_piece_size()
        self.all_pairs = self.first.fast.n_vocab * self.width

    def _bytes(self, i: int) -> bytes:
        try:
            return self.first.fast.decode_single_token_bytes(i)
        except KeyError:
            return b""

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(SPACE, " ").encode()

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of pieces that each begin with a space, and whether they spell the piece again."""
        first = [self._plain(p) for p in pieces]
        second = self.second.encode([p[1:] for p in pieces], num_threads=1)
        spelled = self.spelled.__getitem__
        whole = [b"".join(map(spelled, ids)) == p.encode() for p, ids in zip(pieces, second)]
        return first, second, whole

    def _plain(self, piece: str) -> list[int]:
        try:
            return self.first.fast.encode_ordinary(piece)
        except ValueError:
            from tokenizers import Tokenizer

            patient = Tokenizer.from_file(self.first.file)
            patient.encode_special_tokens = True
            return patient.encode(piece, add_special_tokens=False).ids


class Aligner:
    """Aligns pieces when first met and remembers them, up to a bound."""

    MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "spoiled")

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.measures = np.zeros((0, len(self.MEASURES)), np.int64)
        self.links = Rows(np.zeros(1, np.int64), np.zeros(0, np.int64))  # pieces and pairs of ids

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text's pieces as numbers, after aligning the new ones."""
        new = list(dict.fromkeys(p for pieces in texts for p in pieces if p not in self.number))
        if new:
            self._align(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        return [np.fromiter(map(self.number.__getitem__, p), np.int64, len(p)) for p in texts]

    def _align(self, pieces: list[str]) -> None:
        *sides, whole = self.tokenizers.encode(pieces)
        # Pieces that their tokens do not spell take no part, so the rest is one row of bytes.
        lengths = np.array([len(p.encode()) if good else 0 for p, good in zip(pieces, whole)])
        closes, total, count = np.cumsum(lengths), int(lengths.sum()), len(pieces)
        sides = [[found if good else [] for found, good in zip(side, whole)] for side in sides]
        ids = [np.array([i for found in side for i in found], np.int64) for side in sides]
        owner = [np.repeat(np.arange(count), [len(found) for found in side]) for side in sides]
        sizes = [table[i] for table, i in zip(self.tokenizers.sizes, ids)]
        # Tokens by bytes, times bytes by tokens.
        overlap = Rows.of(sizes[0], np.arange(total)).times(
            Rows.of(np.ones(total, np.int64), np.repeat(np.arange(len(ids[1])), sizes[1])),
            max(len(ids[1]), 1))
        # A group closes where tokens of both sides end.
        ends = [np.cumsum(size) for size in sizes]
        cuts = np.intersect1d(*ends)
        group = [np.searchsorted(cuts, end) for end in ends]
        members = [Rows.of(np.bincount(g, minlength=len(cuts)), np.arange(len(g))) for g in group]
        groups = np.bincount(np.searchsorted(closes, cuts), minlength=count)
        # Tokens by groups, times groups by tokens: links can be many, so the rows are only measured.
        sharing = np.bincount(owner[0], members[1].sizes()[group[0]], count)
        left = np.repeat(np.arange(len(ids[0])), overlap.sizes())
        links = np.bincount(owner[0][left], minlength=count)
        self.measures = np.concatenate([self.measures, np.stack([
            np.bincount(owner[0], minlength=count), np.bincount(owner[1], minlength=count),
            groups, links, sharing, ~np.array(whole)], axis=1).astype(np.int64)])
        self.links = Rows.of(np.concatenate([self.links.sizes(), links]), np.concatenate(
            [self.links.columns, ids[0][left] * self.tokenizers.width + ids[1][overlap.columns]]))
        self.groups += self._write(ids, members, groups)

    @staticmethod
    def _write(ids: list[np.ndarray], members: list[Rows], groups: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2`` for each piece."""
        names = [list(map(str, side.tolist())) for side in ids]
        starts = [side.starts.tolist() for side in members]
        written = [",".join(names[0][a:b]) + "|" + ",".join(names[1][c:d]) for a, b, c, d in
                   zip(starts[0], starts[0][1:], starts[1], starts[1][1:])]
        ends = np.cumsum(groups).tolist()
        return [";".join(written[end - n:end]) for end, n in zip(ends, groups.tolist())]


class Slice:
    """Some rows of a batch with their texts as numbers of pieces."""

    def __init__(self, aligner: Aligner, rows: pa.RecordBatch, texts: list[list[str]]):
        self.aligner, self.rows = aligner, rows
        numbers = aligner.numbers(texts)
        row = np.repeat(np.arange(len(texts)), [len(n) for n in numbers])
        self.numbers, piece = numbers, np.concatenate(numbers)
        self.measures = np.zeros((len(texts), len(Aligner.MEASURES)), np.int64)
        np.add.at(self.measures, row, aligner.measures[piece])
        good = self.measures[:, -1] == 0
        self.measures[~good] = 0
        self.good, (self.row, self.piece) = good, (row[good[row]], piece[good[row]])

    def groups(self) -> list[str]:
        """The digest of each text's groups, or '' without tokens."""
        text = self.aligner.groups
        return [sha256(";".join([text[i] for i in n.tolist()]).encode()).hexdigest()
                if good and len(n) else "" for n, good in zip(self.numbers, self.good)]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, pair of ids and number of links, for each pair linked in a row."""
        pieces = len(self.aligner.number)
        cells, times = np.unique(self.row * pieces + self.piece, return_counts=True)
        pair, sizes = self.aligner.links.take(cells % pieces)
        keys = np.repeat(cells // pieces, sizes) * self.aligner.tokenizers.all_pairs + pair
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], np.repeat(times, sizes)[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        row, pair = np.divmod(keys[first], self.aligner.tokenizers.all_pairs)
        return row, pair, np.add.reduceat(times, first) if len(first) else times


def _slices(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[Slice]:
    aligner = Aligner(Tokenizers(*files))
    for batch in batches:
        texts, pieces, start = [], 0, 0
        for text in batch.column("text"):
            text = text.as_py()
            texts.append(PIECES.split(" " + text) if text else [])
            pieces += len(texts[-1])
            if pieces >= SLICE_PIECES:
                yield Slice(aligner, batch.slice(start, len(texts)), texts)
                texts, pieces, start = [], 0, start + len(texts)
        if texts:
            yield Slice(aligner, batch.slice(start, len(texts)), texts)
        if len(aligner.number) > REMEMBERED:
            aligner.forget()


def _measure(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Rows of two kinds: a document's measures with its linked pairs of ids and how ``times`` often
    it links each, and in how many documents a ``pair`` was met."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = [*Aligner.MEASURES[:-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = met = np.zeros(0, np.int64)
        empty = None
        for part in _slices(batches, files):
            rows = part.rows
            empty = rows.slice(0, 0)
            row, new, times = part.pairs()
            offsets = pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("version"),
                 *[pa.array(part.measures[:, i]) for i in range(len(counts))],
                 pa.array(part.groups(), pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(new)),
                 pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
                 *[pa.nulls(rows.num_rows, pa.int64())] * 2],
                names=names)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            met = np.bincount(at, np.concatenate([met, np.ones(len(new))])).astype(np.int64)
            if len(pairs) > SMALL_PAIRS:
                yield tally(empty, pairs, met)
                pairs = met = np.zeros(0, np.int64)
        if len(pairs):
            yield tally(empty, pairs, met)

    def tally(rows: pa.RecordBatch, pairs: np.ndarray, met: np.ndarray) -> pa.RecordBatch:
        blank = [pa.nulls(len(pairs), t) for t in
                 [rows.schema.field("doc_id").type] + [pa.int64()] * (1 + len(counts))
                 + [pa.string()] + [pa.list_(pa.int64())] * 2]
        return pa.RecordBatch.from_arrays([*blank, pa.array(pairs), pa.array(met)], names=names)

    names = ["doc_id", "version", *counts, "groups_sha256", "pairs", "times", "pair", "docs"]
    return docs.mapInArrow(run, f"doc_id {kind}, version long, " + "".join(f"{c} long, " for c in counts)
                           + "groups_sha256 string, pairs array<long>, times array<long>, pair long, docs long")


def _linked(measured: DataFrame) -> DataFrame:
    """``doc_id, version, pair, times``: how often each document links each pair of ids."""
    return (measured.select("doc_id", "version", F.explode(F.arrays_zip("pairs", "times")).alias("one"))
            .select("doc_id", "version", F.col("one.pairs").alias("pair"), "one.times"))


def align_documents(docs: DataFrame, vocabulary: str | None = None,
                    model_file: str | None = None) -> DataFrame:
    """One row per document: its tokens of both kinds, their groups, and their links.

    ``n_links`` counts the overlapping tokens and ``n_group_links`` those that share
    a group. A pair of ids counts in how many documents it is linked; ``count_sum``
    adds that up over a document's links and ``n_best`` counts links to the partner
    that its first id has most often. ``groups_sha256`` is the digest of the groups.

    A null or empty text has no tokens, nor has one that the tokens do not spell.
    Repeated rows count as documents of their own.
    """
    files = (vocabulary or tokenizer_file("byte_bpe_50k"),
             model_file or tokenizer_file("piece_bpe_32k.model"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    measured = materialize(_measure(texts, files), "token-measures")
    width = Tokenizers(*files).width
    counts = measured.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("docs").alias("docs"))
    partners = Window.partitionBy(F.expr(f"pair div {width}"))  # as many as the second vocabulary has
    pairs = materialize(counts.withColumn("best", F.col("docs") == F.max("docs").over(partners)),
                        "token-pairs")
    # Repeated rows are added together here, so each gets its part.
    sums = (_linked(measured).join(if_small(pairs, SMALL_PAIRS), "pair")
            .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
            .agg(F.sum("times").alias("times"), F.sum(F.expr("times * docs")).alias("count_sum"),
                 F.sum(F.expr("IF(best, times, 0L)")).alias("n_best")))
    whole = measured.where("pair IS NULL").drop("pairs", "times")
    return (whole.join(sums, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")),
                       "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                    *[F.when(F.col("n_links") > 0, F.expr(f"{c} div (times div n_links)"))
                      .otherwise(0).alias(c) for c in ("n_best", "count_sum")],
                    "groups_sha256", "n_group_links"))
