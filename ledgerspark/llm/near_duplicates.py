"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if the sets of their word shingles have a Jaccard
similarity of at least ``SIMILAR``. Documents whose sets agree in a band of
MinHash values meet in a bucket. The bands come from two small collections of
values: each table's key combines one entry of the first collection with one
of the second, so 2 x 10 entries make 100 tables.

All links are confirmed on the full sets. In a bucket, every document is first
compared with the bucket's smallest one, which settles most groups of copies.
What that leaves open - documents near the same one, or far from it, that may
still be linked with each other - is compared in blocks of bounded size, and
only between documents that are not yet known to belong together. So no group
of copies, however large, is turned into all its pairs.

A link at the threshold shares no bucket with a probability of 7 in 100,000,
one at 0.85 with 1 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import delete_tables, if_small, materialize, written_tables
from ledgerspark.operators.graph import connected_components
from ledgerspark.operators.numbering import number_in_order

SIMILAR = 80  # per cent
# If x is linked with both r and y, then r and y are at least this similar (triangle inequality).
NEAR = 2 * SIMILAR - 100
SHINGLE_WORDS = 5
ENTRIES, VALUES = 10, 2  # of each collection: entries, and MinHash values in an entry
BLOCK_SHINGLES = 2_000_000  # compared by one task at once
BROADCAST_IDS = 500_000  # 8 bytes each
REMEMBERED = 400_000  # words whose hashes a task keeps
CHUNK = 1_000_000  # shingles hashed together

_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(0, 2 ** 32, 2 * ENTRIES * VALUES, dtype=np.uint32)
_FACTOR = _RANDOM.integers(0, 2 ** 32, 2 * ENTRIES * VALUES, dtype=np.uint32) | np.uint32(1)


class WordHashes(dict):
    """Hashes of words, each computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Sorted 64-bit hashes of a text's distinct shingles."""

    def __init__(self, words: int):
        self.words, self.known = words, WordHashes()

    def shingles(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # both for ASCII only
        if len(self.known) > REMEMBERED:
            self.known = WordHashes()
        hashes = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        if not len(hashes):
            return hashes
        size = min(self.words, len(hashes))
        windows = np.zeros(len(hashes) - size + 1, np.uint64)
        for i in range(size):
            windows = ((windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
                       + hashes[i:len(hashes) - size + 1 + i])
        windows = (windows ^ (windows >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return np.unique(windows ^ (windows >> np.uint64(32)))


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, sum1, sum2, first, second`` for every document.

    The sums identify a set; the last two columns are its collections.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets, held, at = [], 0, 0
            for text in batch.column("text"):
                sets.append(shingler.shingles(text.as_py()))
                held += len(sets[-1])
                if held >= CHUNK:
                    yield summary(batch.slice(at, len(sets)), sets)
                    at, sets, held = at + len(sets), [], 0
            if sets:
                yield summary(batch.slice(at, len(sets)), sets)

    def summary(rows: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        full = sizes > 0
        values = np.zeros((len(sets), len(_FLIP)), np.uint32)
        sums = np.zeros((2, len(sets)), np.uint64)
        if full.any():
            every = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            short = (every >> np.uint64(32)).astype(np.uint32)
            for i, (flip, factor) in enumerate(zip(_FLIP, _FACTOR)):
                values[full, i] = np.minimum.reduceat((short ^ flip) * factor, starts)
            sums[0, full] = np.add.reduceat(every, starts)
            sums[1, full] = np.add.reduceat(every * (every >> np.uint64(7)), starts)
        entries = values.astype(np.int64).reshape(len(sets), 2, ENTRIES, VALUES)
        entries = (entries[..., 0] << 32) ^ entries[..., 1]
        offsets = np.arange(0, len(sets) * ENTRIES + 1, ENTRIES, dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
             *[pa.array(s.view(np.int64)) for s in sums],
             *[pa.ListArray.from_arrays(offsets, entries[:, side].ravel()) for side in (0, 1)]],
            names=["doc_id", "n_shingles", "sum1", "sum2", "first", "second"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum1 long, sum2 long, first array<long>, "
             "second array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The rows of ``ids`` with ``shingles``, the documents' sets as packed 64-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                packed = [shingler.shingles(t.as_py()).tobytes() for t in rows.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), rows.column("leads"),
                     rows.column("follows"), pa.array(packed, pa.binary())],
                    names=["id", "leads", "follows", "shingles"])

    wanted = if_small(ids.withColumnRenamed("id", "doc_id"), BROADCAST_IDS)
    return materialize(docs.select("doc_id", "text").join(wanted, "doc_id")
                       .mapInArrow(run, "id long, leads boolean, follows boolean, shingles binary"),
                       "shingle-sets")


def buckets(sets: DataFrame) -> DataFrame:
    """``key, id, head``: members of buckets with company; ``head`` is the smallest member."""
    # Both uses of this exchange read the same columns, so Spark shuffles the keys once.
    tables = F.explode(F.expr(f"sequence(0, {ENTRIES * ENTRIES - 1})")).alias("t")
    keyed = (sets.select("id", "first", "second", tables)
             .select("id", F.expr(f"xxhash64(t, first[t div {ENTRIES}], second[t % {ENTRIES}])")
                     .alias("key")).repartition("key"))
    heads = (keyed.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last"))
             .where("head < last").drop("last"))
    return keyed.join(heads, "key")


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``head, id, near, linked`` for pairs of documents, decided on their full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, either = [], []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                if len(a) > len(b):
                    a, b = b, a
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                common.append(int((b[at] == a).sum()))
                either.append(len(a) + len(b) - common[-1])
            common, either = np.array(common, np.int64), np.array(either, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("head"), batch.column("id"), pa.array(100 * common >= NEAR * either),
                 pa.array(100 * common >= SIMILAR * either)],
                names=["head", "id", "near", "linked"])

    # Each side moves only the sets that it needs.
    heads = sets.where("leads").select(F.col("id").alias("head"), F.col("shingles").alias("a"))
    members = sets.where("follows").select("id", F.col("shingles").alias("b"))
    return (pairs.select("head", "id").join(members, "id").join(heads, "head")
            .select("head", "id", "a", "b")
            .mapInArrow(run, "head long, id long, near boolean, linked boolean"))


def open_families(met: DataFrame, compared: DataFrame, component: DataFrame) -> DataFrame:
    """``family, id, component``: documents among which links may still be missing.

    A missing link joins two members of a bucket of which at most one is linked
    with the bucket's head. Either both are near the head, or one is far and
    neither is linked with it. Documents tied in one of these ways, directly or
    through others, are a family, so every document is in one at most. Families
    whose members already belong together, or were all compared, are left out.
    """
    near = compared.where("near").select(F.col("head").alias("a"), F.col("id").alias("b"))
    apart = (met.select("key", "head", "id").join(compared.where("NOT linked"), ["head", "id"])
             .select("key", "id", "near"))
    firsts = (apart.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n"),
                                       F.count_if(~F.col("near")).alias("far"))
              .where("n > 1 AND far > 0").select("key", "a"))
    strays = materialize(apart.join(firsts, "key").where("id != a")
                         .select("a", F.col("id").alias("b")).distinct(), "strays")
    uncompared = strays.select(F.col("b").alias("id"), F.lit(True).alias("stray")).distinct()
    # A document can be tied to up to a hundred others. One tie to the smallest of these, and ties
    # among them, connect the same documents; the latter repeat and so are few.
    root = F.min("a").over(Window.partitionBy("b"))
    ties = (near.unionByName(strays).withColumn("root", root)
            .select(F.explode(F.array(F.struct("root", "b"), F.struct("root", F.col("a").alias("b"))))
                    .alias("tie")).select("tie.root", "tie.b").where("root < b").distinct())
    members = (connected_components(ties, "root", "b")
               .select(F.col("node").alias("id"), F.col("component").alias("family"))
               .join(component.select(F.col("node").alias("id"), "component"), "id", "left")
               .join(uncompared, "id", "left")
               .select("family", "id", F.coalesce("component", "id").alias("component"), "stray"))
    several = (members.groupBy("family").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.max("stray").alias("stray")).where("low < high AND (n > 2 OR stray)").select("family"))
    return members.drop("stray").join(several, "family")


class Postings:
    """Some documents' shingles, ordered so that similar documents are found by their rarest ones.

    Two sets of the needed similarity share one of the rarest shingles of each: all
    but ``SIMILAR`` per cent of a set, and one more. What a template or a source
    repeats everywhere is never among those, so it brings no documents together.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        _, code, times = np.unique(every, return_inverse=True, return_counts=True)
        rank = np.empty(len(times), np.int64)
        rank[np.argsort(times, kind="stable")] = np.arange(len(times))
        self.codes = np.split(rank[code], np.cumsum(self.sizes)[:-1]) if sets else []
        self.marks = np.zeros(len(times), bool)

    def rarest(self, i: int) -> np.ndarray:
        keep = self.sizes[i] - -(-self.sizes[i] * SIMILAR // 100) + 1
        return np.partition(self.codes[i], keep - 1)[:keep] if keep < self.sizes[i] else self.codes[i]

    def links(self, asking: np.ndarray, others: np.ndarray, component: np.ndarray) -> set:
        """Pairs of components that a link between ``asking`` and ``others`` joins."""
        rare = [self.rarest(i) for i in others]
        owner = np.repeat(others, [len(r) for r in rare])
        rare = np.concatenate(rare) if rare else np.zeros(0, np.int64)
        order = np.argsort(rare, kind="stable")
        rare, owner = rare[order], owner[order]
        found: set[tuple[int, int]] = set()
        for i in asking:
            mine = self.rarest(i)
            low, high = np.searchsorted(rare, mine), np.searchsorted(rare, mine, side="right")
            met = [owner[a:b] for a, b in zip(low.tolist(), high.tolist()) if a < b]
            if not met:
                continue
            met = np.unique(np.concatenate(met))
            small, large = np.minimum(self.sizes[met], self.sizes[i]), np.maximum(self.sizes[met], self.sizes[i])
            met = met[(component[met] != component[i]) & (100 * small >= SIMILAR * large)]
            self.marks[self.codes[i]] = True
            for j in met.tolist():
                pair = int(component[i]), int(component[j])
                if pair not in found:
                    common = int(self.marks[self.codes[j]].sum())
                    if 100 * common >= SIMILAR * (self.sizes[i] + self.sizes[j] - common):
                        found.add(pair)
            self.marks[self.codes[i]] = False
        return found


def compare_families(families: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b``: components that a confirmed link joins.

    In each family the largest component waits; the others' documents are
    compared with all members, block by block.
    """
    # Sizes are taken before the join, which then moves no sets.
    sized = families.join(sets.select("id", (F.octet_length("shingles") / 8).alias("n")), "id")
    parts = families.groupBy("family", "component").agg(F.count("*").alias("members"))
    largest = parts.groupBy("family").agg(
        F.max_by("component", F.struct("members", "component")).alias("waits"))
    blocks = materialize(
        sized.join(largest, "family").groupBy("family", "waits").agg(
            F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("data"),
            F.greatest(F.ceil(F.sum(F.when(F.col("component") != F.col("waits"), F.col("n")))
                              / BLOCK_SHINGLES), F.lit(1)).alias("asking")), "family-blocks")
    placed = (families.join(sets.select("id", "shingles"), "id").join(blocks, "family")
              .withColumn("place", F.xxhash64("id")))
    data = placed.select("family", "id", "component", "shingles", F.lit(False).alias("asks"),
                         F.pmod("place", "data").alias("d"),
                         F.explode(F.expr("sequence(0L, asking - 1)")).alias("q"))
    asking = placed.where("component != waits").select(
        "family", "id", "component", "shingles", F.lit(True).alias("asks"),
        F.explode(F.expr("sequence(0L, data - 1)")).alias("d"), F.pmod("place", "asking").alias("q"))

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        postings = Postings([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")])
        links = postings.links(np.flatnonzero(asks), np.flatnonzero(~asks),
                               table.column("component").to_numpy())
        pairs = np.array(sorted(links), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (data.unionByName(asking).groupBy("family", "d", "q")
            .applyInArrow(run, "a long, b long").distinct())


def group_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest doc_id that links lead to, itself
    included, and ``kept`` marks it. Words are lower-cased in ASCII; a text of
    fewer than ``words`` words is one shingle. A text without words, or a null
    text, has no shingles and no links. A row without a doc_id is kept. Rows
    that repeat a doc_id share its component.
    """
    sketched = materialize(sketch(docs, words), "sketches")
    # Equal sets are one class, which its smallest document stands for.
    same = ["n_shingles", "sum1", "sum2"]
    classes = materialize(sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                          .agg(F.min("doc_id").alias("id")), "classes")
    firsts = (sketched.join(classes, same).where("doc_id = id")
              .select("id", "first", "second"))
    met = materialize(buckets(firsts), "buckets")
    pairs = materialize(met.where("id != head").select("head", "id").distinct(), "pairs")
    ids = (pairs.select(F.explode(F.array(
        F.struct("id", F.lit(False).alias("leads")),
        F.struct(F.col("head").alias("id"), F.lit(True).alias("leads")))).alias("one"))
        .groupBy("one.id").agg(F.bool_or("one.leads").alias("leads"),
                               F.bool_or(~F.col("one.leads")).alias("follows")))
    sets = full_sets(docs, materialize(ids, "compared-ids"), words)
    compared = materialize(compare(pairs, sets), "compared")
    links = compared.where("linked").select(F.col("head").alias("a"), F.col("id").alias("b"))
    component = connected_components(links)
    families = materialize(open_families(met, compared, component), "families")
    late = connected_components(compare_families(families, sets)).select(
        F.col("node").alias("component"), F.col("component").alias("joined"))
    # A component that only a late link touches may be a single document.
    final = (component.join(late, "component", "left")
             .select(F.col("node").alias("id"), F.coalesce("joined", "component").alias("final"))
             .unionByName(late.select(F.col("component").alias("id"), F.col("joined").alias("final")))
             .groupBy("id").agg(F.min("final").alias("final")))
    grouped = classes.join(final, "id", "left").select(*same, F.coalesce("final", "id").alias("of"))
    return (sketched.drop("first", "second").join(if_small(grouped), same, "left")
            .withColumn("component_id", F.coalesce("of", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
            .select("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without those that a smaller doc_id's component stands for.

    Where doc_ids repeat, every row is a document of its own: one of several
    equal rows stays, and a row is not dropped for another text with its
    doc_id. Rows without a doc_id stay.
    """
    repeats = (docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
               .where("n > 1"))
    if repeats.isEmpty():
        return _without_copies(docs, words)
    named = docs.where("doc_id IS NOT NULL").select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("given"), "text")
    # Rows that tie in this order have equal texts, so either may stand for the other.
    numbered = materialize(number_in_order(named, ["given", F.xxhash64("text"), "text"], 0,
                                           "doc_id"), "numbered-documents")
    return (_without_copies(numbered, words).select("doc.*")
            .unionByName(docs.where("doc_id IS NULL")))


def _without_copies(docs: DataFrame, words: int) -> DataFrame:
    with written_tables() as behind:
        copies = group_near_copies(docs, words).where("NOT kept").select("doc_id").distinct()
    dropped = materialize(copies, "dropped-copies")
    delete_tables(docs.sparkSession, behind)
    return docs.join(if_small(dropped, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)
