"""Phrases whose words keep company more often than chance, by Toivonen's method.

A sample of the documents proposes the frequent words and phrases. A full pass
then counts, exactly, every phrase whose two parts (all but its last word, all
but its first) were proposed. This covers what the sample found and its
negative border: phrases that it missed although their parts were proposed. If
some of the border proves frequent, phrases that contain it may be frequent
too, so another full pass counts those that its parts newly allow, until a
pass finds nothing new. The result does not depend on the sample.

Proposed phrases travel to the tasks as a bitmap of fixed size. Phrases that
share a bit with a proposed one are counted without need, never left out. The
passes count 64-bit hashes; a last pass counts the frequent phrases by their
text, so that no collision can change a figure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerspark.llm.common import materialize
from ledgerspark.llm.words import byte_table, chain

SPACE, BREAK = ord(" "), ord(".")
WORDS = byte_table({b"\x20\x09": " ", b".,;:!?\x0a\x0b\x0c\x0d": "."})
MIN_COUNT = 10
LONGEST = 3
SAMPLE = 16  # one document in so many is sampled
SAMPLE_COUNT = 2  # occurrences that propose a phrase; low, as a miss costs another pass
BITS = 2 ** 26  # of the bitmap: 8 MB
CHUNK_BYTES = 1_500_000  # of text that a task hashes at once
HELD = 2_000_000  # phrases that a task adds up before it hands them on
BUCKET_BYTES = 24_000_000  # of text per two groups of phrases that one task adds up
NAMES = 200_000  # phrases that a task holds by their text
FINAL = np.uint64(1 << 63)  # set in the hashes of phrases of full length, which no phrase contains
BASE = np.uint64(0x9E3779B97F4A7C15)

class Bitmap:
    """A set of hashes that may hold more than was added, in a fixed number of bits."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(64 * len(self.words) - 1)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    @staticmethod
    def of(keys: DataFrame, bits: int) -> "Bitmap":
        """The bitmap of a table's ``key``; at most ``bits`` / 64 rows reach the driver."""
        at = F.col("key").bitwiseAND(bits - 1)
        rows = (keys.groupBy(F.shiftright(at, 6).alias("word"))
                .agg(F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits"))
                .toArrow())
        words = np.zeros(bits // 64, np.uint64)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return Bitmap(words)

    def __or__(self, other: "Bitmap") -> "Bitmap":
        return Bitmap(self.words | other.words)

    def covers(self, other: "Bitmap") -> bool:
        return not (other.words & ~self.words).any()


@dataclass
class Chunk:
    """Many texts' words: where they lie in ``text``, their hashes, and whether each goes on to the next."""

    text: bytes
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    goes_on: np.ndarray
    langs: list[str]
    lang: np.ndarray  # of each word, as a place in ``langs``

    @staticmethod
    def of(texts: list[bytes], langs: list[str], powers: np.ndarray) -> "Chunk":
        """Hashes all words at once: sums of bytes times powers, from which the place is divided out."""
        text = b".".join(texts) + b"."
        data = np.frombuffer(text, np.uint8)
        inside = np.concatenate([[False], (data != SPACE) & (data != BREAK)])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begins, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(data * powers[0][:len(data)])])
        hashes = (sums[ends] - sums[begins]) * powers[1][begins]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * BASE
        breaks = np.cumsum(data == BREAK, dtype=np.int32)
        goes_on = np.append(breaks[ends[:-1]] == breaks[begins[1:]], False) & (data[ends] != BREAK) \
            if len(ends) else np.zeros(0, bool)
        names, of = np.unique(langs, return_inverse=True)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        lang = of[np.searchsorted(starts, begins, side="right") - 1]
        salt = np.array([xxh3_64_intdigest(n.encode()) for n in names.tolist()], np.uint64)
        return Chunk(text, begins, ends, hashes ^ (hashes >> np.uint64(29)) ^ salt[lang], goes_on,
                     names.tolist(), lang)

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size: the hashes of all sequences of so many words, and which lie in one piece."""
        keys, whole = self.hashes, np.ones(len(self.hashes), bool)
        for size in range(1, longest + 1):
            if size > 1:
                keys = chain(keys[:-1], self.hashes[size - 1:])
                whole = whole[:-1] & self.goes_on[size - 2:-1]
            yield size, keys, whole


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    powers = _powers(CHUNK_BYTES)
    texts, langs, held = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            for piece in _pieces((text.as_py() or b"").translate(WORDS)):
                if texts and held + len(piece) >= CHUNK_BYTES:
                    yield Chunk.of(texts, langs, powers)
                    texts, langs, held = [], [], 0
                if len(piece) >= len(powers[0]):
                    powers = _powers(2 * len(piece))
                texts.append(piece)
                langs.append(lang)
                held += len(piece) + 1
    if texts:
        yield Chunk.of(texts, langs, powers)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(BASE), -1, 2 ** 64))
    ones = [np.full(size + 1, base, np.uint64) for base in (BASE, inverse)]
    for one in ones:
        one[0] = 1
    return tuple(np.multiply.accumulate(one) for one in ones)


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in parts of limited size, cut only where no phrase can cross."""
    start = 0
    while len(text) - start > CHUNK_BYTES // 2:
        end = text.find(b".", start + CHUNK_BYTES // 2)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:] if start else text


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("binary").alias("text"),
                       F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with its total."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def count_phrases(docs: DataFrame, longest: int, min_count: int, buckets: int,
                  counted: Broadcast | None = None, proposed: Broadcast | None = None) -> DataFrame:
    """``key, n``: frequent phrases whose parts are ``proposed`` but were not ``counted`` before.

    Without ``counted``, single words count too. Without ``proposed``, every phrase does.
    Tasks add their phrases up and hand them on as arrays, by ranges of hashes.
    """
    width = np.uint64(2 ** 64 // buckets + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for chunk in _chunks(batches):
            found, earlier = [], None
            for size, key, whole in chunk.phrases(longest):
                take = whole if size > 1 or counted is None else np.zeros(len(whole), bool)
                if size > 1 and proposed is not None:
                    allowed = proposed.value.holds(earlier)
                    take = take & allowed[:-1] & allowed[1:]
                if size > 1 and counted is not None:
                    before = counted.value.holds(earlier)
                    take = take & ~(before[:-1] & before[1:])
                taken, earlier = key[take], key
                found.append(taken | FINAL if size == longest else taken & ~FINAL)
            for part, one in zip((keys, counts),
                                 np.unique(np.concatenate(found), return_counts=True)):
                part.append(one)
            if sum(map(len, keys)) > HELD:
                yield packed(keys, counts)
                keys, counts = [], []
        if keys:
            yield packed(keys, counts)

    def packed(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = _add_up(keys, counts)
        bucket = keys // width
        first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(keys) else []
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[first].astype(np.int64)),
             *[pa.array([a.tobytes() for a in np.split(part, first[1:])][:len(first)], pa.binary())
               for part in (keys, counts)]], names=["bucket", "keys", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = _add_up(*[[np.frombuffer(b.as_py(), kind) for b in table.column(name)]
                                 for name, kind in (("keys", np.uint64), ("counts", np.int64))])
        often = counts >= min_count
        return pa.table({"key": keys[often].view(np.int64), "n": counts[often]})

    return (_texts(docs).mapInArrow(run, "bucket long, keys binary, counts binary")
            .groupBy("bucket").applyInArrow(merge, "key long, n long"))


def name_phrases(docs: DataFrame, longest: int, frequent: Broadcast) -> DataFrame:
    """``lang, size, phrase, n``: exact counts of words and phrases that ``frequent`` holds.

    The row of size 0 counts all words of a language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[int, tuple[str, int, str]] = {}
        counts: dict[int, int] = {}
        for chunk in _chunks(batches):
            for number, n in enumerate(np.bincount(chunk.lang, minlength=len(chunk.langs)).tolist()):
                names[-1 - number] = chunk.langs[number], 0, ""
                counts[-1 - number] = n
            for size, keys, whole in chunk.phrases(longest):
                at = np.flatnonzero(whole & frequent.value.holds(keys))
                found, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                for key, i, times in zip(found.tolist(), at[first].tolist(), n.tolist()):
                    if key in counts:
                        counts[key] += times
                    else:
                        counts[key] = times
                        text = b" ".join(chunk.text[b:e] for b, e in
                                         zip(chunk.begins[i:i + size].tolist(),
                                             chunk.ends[i:i + size].tolist()))
                        names[key] = chunk.langs[chunk.lang[i]], size, text.decode(errors="replace")
            totals = [key for key in counts if key < 0]
            yield table([names.pop(key) for key in totals], [counts.pop(key) for key in totals])
            if len(counts) > NAMES:
                yield table([names[key] for key in counts], list(counts.values()))
                names, counts = {}, {}
        if counts:
            yield table([names[key] for key in counts], list(counts.values()))

    def table(names: list[tuple[str, int, str]], counts: list[int]) -> pa.RecordBatch:
        kinds = pa.string(), pa.int32(), pa.string()
        columns = zip(*names) if names else [[]] * 3
        return pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds), pa.array(counts, pa.int64())],
                                          names=["lang", "size", "phrase", "n"])

    return (_texts(docs).mapInArrow(run, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                     bits: int = BITS) -> DataFrame:
    """``lang, size, phrase, n``: all words and phrases that occur ``min_count`` times, counted exactly.

    The row of size 0 gives a language's number of words.
    """
    share = docs.sparkSession.sparkContext.broadcast
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 2 * math.ceil((size + 1) / BUCKET_BYTES)
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0)
    proposed = Bitmap.of(count_phrases(sample, longest - 1, SAMPLE_COUNT, buckets), bits)
    counted, frequent = None, Bitmap(np.zeros(bits // 64, np.uint64))
    while True:
        allowed = share(proposed)
        found = materialize(count_phrases(docs, longest, min_count, buckets, counted, allowed),
                            "frequent-hashes")
        frequent |= Bitmap.of(found, bits)
        missed = Bitmap.of(found.where("key >= 0"), bits)
        if counted is not None:
            counted.destroy()
        if proposed.covers(missed):
            allowed.destroy()
            break
        counted, proposed = allowed, proposed | missed
    known = share(frequent)
    named = materialize(name_phrases(docs, longest, known)
                        .where((F.col("n") >= min_count) | (F.col("size") == 0)), "phrases")
    known.destroy()
    return named


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                 top: int = 2000, absorbed: int = 50, bits: int = BITS) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs a times, cut into two parts
    that occur l and r times, scores a * a / (l * r) in millionths; the
    lowest-scoring cut counts. A phrase gives way to a longer one that contains it
    and occurs at least ``absorbed`` per cent as often. ``n`` counts the
    language's words.

    A null text has no words, a null language is ``und``, and repeated rows count
    each time. Ties go to the more frequent phrase, then in byte order. An empty
    table gives an empty result.
    """
    named = frequent_phrases(docs, min_count, longest, bits)
    counts = named.where("size > 0").select("lang", "phrase", "n")
    exact = "decimal(15,0)"
    words = F.split("phrase", " ")

    def cut(k):
        return F.struct(k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
                        F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right"))

    cuts = (named.where("size > 1")
            .select("lang", "phrase", F.col("n").alias("a"),
                    F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut)).alias("c"))
            .select("lang", "phrase", "a", "c.*"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr(f"1000000BD * (CAST(a AS {exact}) * CAST(a AS {exact}))"
                   f" div (CAST(l AS {exact}) * CAST(r AS {exact}))")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
              .withColumn("score", score)
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    def inner(size):
        return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                           lambda i: F.array_join(F.slice(words, i, size), " "))

    inside = (named.where("size > 2")
              .select("lang", F.col("n").alias("longer"),
                      F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), inner)))
                      .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = named.where("size = 0").select("lang", F.col("n").alias("words"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    F.col("words").alias("n"), "cut.score"))
