"""Token counts of a byte-pair vocabulary by rank-synchronous array merging.

A text is cut into pieces that no token can span. The pieces that are new to a
task are held together in ragged arrays, one symbol per character, and merged
in rounds: in every round each piece applies its lowest-ranked pair wherever
it occurs. What survives is counted. A text's count is the sum over its
pieces, and each task remembers the pieces it has counted, up to a bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import tokenizer_file

SPACE = "▁"  # stands for a space inside the vocabulary
PIECES = re.compile(f"\n|[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+")
REMEMBERED = 400_000  # pieces
CHUNK_CHARS = 2_000_000  # texts counted together
BLOCK = 128  # characters; pieces of more than two blocks are merged in blocks
BLOCKS_AT_ONCE = 500
NO_RANK = np.inf
INSIDE = -9  # no token starts at this character


class PairRanks:
    """A vocabulary's pairs of symbols as sorted arrays: which merge, in what order, into what."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)
                       or model.is_unused(i))]
        self.symbol = {model.id_to_piece(i): i for i in ids}
        spanning = [p for p in self.symbol
                    if "\n" in p and len(p) > 1 or re.search(f"[^{SPACE}]{SPACE}", p)]
        if spanning:
            raise ValueError(f"tokens that span words or lines: {spanning[:3]}")
        rows = [((self.symbol[p[:k]] << 32) | self.symbol[p[k:]], -model.get_score(i), i)
                for p, i in self.symbol.items() for k in range(1, len(p))
                if p[:k] in self.symbol and p[k:] in self.symbol]
        rows.sort()
        self.pair = np.array([r[0] for r in rows] or [-1], dtype=np.int64)
        self.rank = np.array([r[1] for r in rows] or [NO_RANK])
        self.merged = np.array([r[2] for r in rows] or [-1], dtype=np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (infinite if they do not merge) and merged symbol of each pair."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        known = (self.pair[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[at], NO_RANK), self.merged[at]

    def count(self, pieces: list[str]) -> np.ndarray:
        """Tokens of each piece. Characters outside the vocabulary count one per UTF-8 byte."""
        long = [n for n, piece in enumerate(pieces) if len(piece) > 2 * BLOCK]
        if not long:
            return self._sums(*self._encode(pieces))
        short = [piece if len(piece) <= 2 * BLOCK else "" for piece in pieces]
        tokens = self._sums(*self._encode(short))
        tokens[long] = self._count_long([pieces[n] for n in long])
        return tokens

    @staticmethod
    def _sums(token: np.ndarray, ends: np.ndarray) -> np.ndarray:
        weight = np.where(token >= 0, 1, np.where(token == INSIDE, 0, -token))
        return np.diff(np.append(0, np.cumsum(weight))[np.append(0, ends)])

    @classmethod
    def _weight(cls, token: np.ndarray) -> int:
        return int(cls._sums(token, np.array([len(token)]))[0])

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbol that starts at each character, or INSIDE; and where each piece ends."""
        joined = "".join(pieces).replace(" ", SPACE)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        owner = np.repeat(np.arange(len(pieces)), sizes)
        known = {c: self.symbol.get(c, -len(c.encode())) for c in set(joined)}
        symbols = np.fromiter(map(known.__getitem__, joined), dtype=np.int64, count=len(joined))
        token = np.full(len(joined), INSIDE, dtype=np.int64)
        place = np.arange(len(joined))
        while len(symbols):
            symbols, stays, finished = self._merge(symbols, owner)
            token[place[finished]] = symbols[finished]
            symbols, owner, place = symbols[stays], owner[stays], place[stays]
        return token, np.cumsum(sizes)

    def _count_long(self, pieces: list[str], block: int = BLOCK) -> list[int]:
        """Tokens of long pieces, merged in blocks that overlap by half a block.

        Tokens are right for a whole text if every two neighbours are right for
        theirs. So two blocks can be joined before any token that both contain at
        the same place. A pattern that repeats can leave them out of step; then the
        later block starts anew where a token of the earlier one does. If they still
        share no token, the piece is merged in larger blocks, at last in one.
        """
        overlap = block // 2
        texts = sorted({piece[at:at + block + overlap] for piece in pieces
                        for at in range(0, max(len(piece) - overlap, 1), block)})
        known: dict[str, np.ndarray] = {}
        for k in range(0, len(texts), BLOCKS_AT_ONCE):
            group = texts[k:k + BLOCKS_AT_ONCE]
            token, ends = self._encode(group)
            known.update(zip(group, np.split(token, ends[:-1])))

        def encoded(text: str) -> np.ndarray:
            if text not in known:
                known[text] = self._encode([text])[0]
            return known[text]

        def count(piece: str) -> int:
            first, cut, tokens = 0, 0, encoded(piece[:block + overlap])
            total = 0
            for start in range(block, len(piece) - overlap, block):
                end = start + block + overlap
                for at in (start, start + int(np.argmax(tokens[start - first:] != INSIDE))):
                    later = encoded(piece[at:end])
                    earlier = tokens[at - first:]
                    same = (earlier == later[:len(earlier)]) & (earlier != INSIDE)
                    if same.any():
                        break
                else:
                    return self._count_long([piece], 4 * block)[0]
                meet = at + int(np.argmax(same))
                total += self._weight(tokens[cut - first:meet - first])
                first, cut, tokens = at, meet, later
            return total + self._weight(tokens[cut - first:])

        return [count(piece) for piece in pieces]

    def _merge(self, symbols: np.ndarray, owner: np.ndarray):
        """One round: the new symbols, which of them stay, and which are final.

        Pieces in which no pair merges are final as a whole.
        """
        inside = owner[:-1] == owner[1:]
        rank, merged = self.look_up(symbols[:-1], symbols[1:])
        rank = np.append(np.where(inside, rank, NO_RANK), NO_RANK)
        merged = np.append(merged, -1)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.minimum.reduceat(rank, starts)
        group = np.cumsum(np.append(True, owner[1:] != owner[:-1])) - 1
        active = lowest[group] < NO_RANK
        finished = ~active
        at = np.flatnonzero(active & (rank == lowest[group]))
        if len(at):
            at = self._apart(at)
            at = self._in_order(at, symbols, owner, rank, merged, group)
            symbols = symbols.copy()
            symbols[at] = merged[at]
            active[at + 1] = False
        return symbols, active, finished

    @staticmethod
    def _apart(at: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a run, every other one, from the left."""
        first = np.append(True, np.diff(at) > 1)
        run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        return at[(np.arange(len(at)) - run) % 2 == 0]

    def _in_order(self, at, symbols, owner, rank, merged, group) -> np.ndarray:
        """Leave out pairs that would come after a new, lower pair if merged one by one.

        Merging one pair at a time from the left can create a neighbouring pair
        that ranks no higher than the next occurrence and so goes first. In each
        piece, pairs after the first such place wait for the next round.
        """
        before, after = at - 1, at + 2
        new = merged[at]
        left = np.where(before >= 0, symbols[before], -1)
        chained = np.append(False, at[:-1] + 2 == at[1:])
        left = np.where(chained, np.append(-1, new[:-1]), left)
        left = np.where((before >= 0) & (owner[before] == owner[at]), left, -1)
        inside = after < len(symbols)
        after = np.minimum(after, len(symbols) - 1)
        right = np.where(inside & (owner[after] == owner[at]), symbols[after], -1)
        lower = np.minimum(self.look_up(left, new)[0], self.look_up(new, right)[0]) <= rank[at]
        earlier = np.cumsum(lower) - lower
        of = group[at]
        start = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        base = np.repeat(earlier[start], np.diff(np.append(start, len(at))))
        return at[earlier == base]


class Counter:
    """Counts texts with a bounded memory of pieces."""

    def __init__(self, model_file: str, remembered: int = REMEMBERED):
        self.ranks, self.remembered, self.known = PairRanks(model_file), remembered, {}

    def count(self, texts: Iterable[str]) -> list[int]:
        out: list[int] = []
        chunk: list[list[str]] = []
        chars = 0
        for text in texts:
            chunk.append(PIECES.findall(SPACE + text if text else ""))
            chars += len(text)
            if chars >= CHUNK_CHARS:
                out += self._sums(chunk)
                chunk, chars = [], 0
        return out + self._sums(chunk)

    def _sums(self, chunk: list[list[str]]) -> list[int]:
        if len(self.known) > self.remembered:
            self.known = {}
        new = [piece for piece in set().union(*chunk) if piece not in self.known]
        self.known.update(zip(new, self.ranks.count(new).tolist()))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in chunk]


def count_tokens(docs: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``model_file`` is a sentencepiece byte-pair model that keeps texts as they
    are but for a space before them; each executor reads it. A null text counts
    as an empty one: no bytes, no tokens.
    """
    path = model_file or tokenizer_file("piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(path)
        for batch in batches:
            tokens = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
