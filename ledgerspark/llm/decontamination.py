"""Benchmark passages inside training documents, found by winnowing.

A passage counts as copied if ``WINDOW`` consecutive words of a benchmark item
occur in a document; an item with fewer words counts as a whole. From every
stretch of that many words winnowing keeps the smallest hash of ``GRAM``
consecutive words, in documents and items alike, so each copied stretch leaves
at least one fingerprint that both sides share. Documents that share one are
read again; there each shared fingerprint is extended, word by word, to the
whole stretch that document and item have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import if_small, materialize
from ledgerspark.llm.words import byte_table, chain, word_hashes

WINDOW = 10
GRAM = 5
# Every ASCII character but letters and digits separates words.
LETTERS = byte_table({bytes(b for b in range(128) if not chr(b).isalnum()): " "})
SMALL_ITEMS = 500_000  # fingerprints; up to 200 bytes each
SMALL_IDS = 500_000  # 8 bytes each
# Stand for the words beyond a text's ends, which match nothing.
DOCUMENT_END, ITEM_END = 1, 2


def winnow(words: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs of ``gram`` words kept from every ``window`` words."""
    if len(words) < window:
        return words[:0], np.zeros(0, np.int64)
    runs = words[:len(words) - gram + 1]
    for i in range(1, gram):
        runs = chain(runs, words[i:len(words) - gram + 1 + i])
    width = window - gram + 1
    least = np.lib.stride_tricks.sliding_window_view(runs, width).min(axis=1)
    # A run is kept if it is the least of any window that holds it.
    edge = np.zeros(width - 1, np.uint64)
    highest = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, least, edge]),
                                                       width).max(axis=1)
    at = np.flatnonzero(highest == runs)
    return runs[at], at


def fingerprints(words: np.ndarray, short: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """What winnowing keeps, plus every run as long as one of the ``short`` items."""
    parts = [winnow(words, GRAM, window)] + [winnow(words, size, size) for size in short]
    return tuple(np.concatenate(side) for side in zip(*parts))


def around(words: np.ndarray, at: np.ndarray, end: int, window: int) -> np.ndarray:
    """The words from ``window - GRAM`` before each place to ``window - 1`` after it."""
    before = window - GRAM
    padded = np.concatenate([np.full(before, end, np.uint64), words, np.full(window, end, np.uint64)])
    return padded[at[:, None] + np.arange(before + window)]


def _item_words(items: DataFrame, window: int) -> DataFrame:
    """``item, gram, needed, item_words``: the fingerprints of all items, with the words around them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text")):
                words = word_hashes(text.as_py(), LETTERS)
                if len(words):
                    needed = min(window, len(words))
                    gram, at = winnow(words, min(GRAM, needed) if needed == window else needed, needed)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(at), pa.string()), pa.array(gram.view(np.int64)),
                         pa.array([needed] * len(at), pa.int32()),
                         _lists(around(words, at, ITEM_END, window))],
                        names=["item", "gram", "needed", "item_words"])

    return (items.select(F.col("item_id").cast("string").alias("item"),
                         F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "item string, gram long, needed int, item_words array<long>"))


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, rows.ravel().view(np.int64))


def _scan(docs: DataFrame, short: list[int], window: int) -> DataFrame:
    """``doc_id, version, n_words, grams`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                words = [word_hashes(t.as_py(), LETTERS) for t in rows.column("text")]
                grams = [np.unique(fingerprints(w, short, window)[0]) for w in words]
                offsets = np.cumsum([0] + [len(g) for g in grams], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("version"),
                     pa.array([len(w) for w in words], pa.int64()),
                     pa.ListArray.from_arrays(offsets, np.concatenate(grams).view(np.int64))],
                    names=["doc_id", "version", "n_words", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, version long, n_words long, grams array<long>")


def _locate(docs: DataFrame, short: list[int], window: int) -> DataFrame:
    """``doc_id, version, at, gram, words``: a document's fingerprints with the words around them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = word_hashes(batch.column("text")[row].as_py(), LETTERS)
                grams, places = fingerprints(words, short, window)
                for start in range(0, len(places), 20_000):
                    at = places[start:start + 20_000]
                    same = pa.array(np.full(len(at), row))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(same), batch.column("version").take(same),
                         pa.array(at), pa.array(grams[start:start + 20_000].view(np.int64)),
                         _lists(around(words, at, DOCUMENT_END, window))],
                        names=["doc_id", "version", "at", "gram", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, version long, at long, gram long, words array<long>")


def _extend(shared: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, item, begin, end``: shared fingerprints grown to the stretches around them."""
    before = window - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(c).flatten().to_numpy().reshape(batch.num_rows, before + window)
                     for c in ("words", "item_words")]
            same = (sides[0] == sides[1]).astype(np.int64)
            left = np.cumprod(same[:, :before][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, before:], axis=1).sum(axis=1)
            at = batch.column("at").to_numpy()
            found = pa.array((right > 0) & (left + right >= batch.column("needed").to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), batch.column("item"),
                 pa.array(at - left), pa.array(at + right)],
                names=["doc_id", "version", "item", "begin", "end"]).filter(found)

    kind = shared.schema["doc_id"].dataType.simpleString()
    return shared.mapInArrow(run, f"doc_id {kind}, version long, item string, begin long, end long")


def find_stretches(docs: DataFrame, items: DataFrame, window: int = WINDOW
                   ) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``doc_id, version, n_words`` of every document, and the stretches it shares.

    A stretch is ``doc_id, version, item, begin, end``, in words of the document.
    ``version`` tells texts apart that share a doc_id.
    """
    grams = materialize(_item_words(items, window), "benchmark-fingerprints")
    short = [r["needed"] for r in grams.where(F.col("needed") < window).select("needed")
             .distinct().collect()]  # fewer than ``window`` numbers
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        F.xxhash64("text").alias("version"))
    known = grams.select("gram", F.lit(True).alias("met")).distinct()
    scanned = materialize(
        _scan(texts, short, window)
        .select("doc_id", "version", "n_words", F.explode_outer("grams").alias("gram"))
        .join(if_small(known, SMALL_ITEMS), "gram", "left")
        .groupBy("doc_id", "version")
        .agg(F.max("n_words").alias("n_words"), F.max("met").alias("met")), "scanned-documents")
    met = scanned.where("met").select("version").distinct()
    again = texts.join(if_small(met, SMALL_IDS), "version", "left_semi").select(*texts.columns)
    shared = _locate(again, short, window).join(if_small(grams, SMALL_ITEMS), "gram")
    return scanned.drop("met"), _extend(shared, window)


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document.

    ``n_hit`` counts the words inside copied stretches and ``n_items`` the items
    they come from; the digest is of those items' ids in string order.
    A null or blank text has no words; a null or blank item matches nothing. Items
    without an id count through their hits alone. Rows equal in doc_id and text are
    one document; rows that share only the doc_id are documents of their own.
    """
    scanned, stretches = find_stretches(docs, items, window)
    document = ["doc_id", "version"]
    earlier = (Window.partitionBy(*document).orderBy("begin", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = (stretches.distinct().withColumn("gain", F.greatest(F.col("end") - reached, F.lit(0)))
            .groupBy(F.col("doc_id").alias("hit_id"), F.col("version").alias("hit_version"))
            .agg(F.sum("gain").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (scanned.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id"))
                         & (F.col("version") == F.col("hit_version")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.size(items_found).cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated")))
