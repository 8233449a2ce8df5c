"""Packing documents into training sequences: concatenate, then cut.

The first pass turns each document into token ids, closes it with an end
token, and notes where it starts within its partition. Prefix sums over the
partitions' totals then give every partition its place in one long row of
tokens. The second pass cuts that row into windows of fixed length. A document
that crosses a window's edge, or starts in a window that an earlier partition
began, is cut into pieces; each piece says which document and position it
came from and where it lies in its sequence. Only the last sequence is padded.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import if_small, materialize, tokenizer_file

WINDOW = 1024
END_TOKEN = 0
# How the vocabulary splits a text into words before it merges bytes, and its one special token.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class TextIds:
    """Token ids of texts as little-endian bytes.

    ``vocabulary`` names two files of the same tokens: ``.tiktoken`` for the
    faster library, and ``.json`` for the one that also takes white space
    without end, which the faster one refuses.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks,
                                      special_tokens=SPECIAL)
        self.file, self.patient = f"{vocabulary}.json", None

    def encode(self, text: str) -> bytes:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            if self.patient is None:
                from tokenizers import Tokenizer

                self.patient = Tokenizer.from_file(self.file)
            ids = self.patient.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()


def tokenize(docs: DataFrame, vocabulary: str, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id, part, start, tokens, ids``: each document's ids and its place in its partition.

    ``ids`` holds unsigned 32-bit little-endian numbers, the end token last. A
    null text has the end token only.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    end = np.array([end_token], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, start = TextIds(vocabulary), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [texts.encode(t or "") + end for t in rows.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("part"), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "start", "tokens", "ids"])

    return (docs.select("doc_id", "text", F.spark_partition_id().alias("part"))
            .mapInArrow(encode, f"doc_id {kind}, part int, start long, tokens long, ids binary"))


def cut(tokenized: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut tokenized documents, laid end to end by partition, into windows."""
    totals = tokenized.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per partition of the first pass.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialize(totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0))
                                      .alias("base")), "partition-offsets")
    kind = tokenized.schema["doc_id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = batch.column("begin").to_numpy()
            tokens = batch.column("tokens").to_numpy()
            first = begin // window
            count = (begin + tokens - 1) // window - first + 1
            row = np.repeat(np.arange(len(begin)), count)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
            low = np.maximum(sequence * window, begin[row])
            high = np.minimum((sequence + 1) * window, begin[row] + tokens[row])
            ids = batch.column("ids").to_pylist()
            start = low - begin[row]
            took = [ids[r][4 * a:4 * (a + n)] for r, a, n in
                    zip(row.tolist(), start.tolist(), (high - low).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(high - low),
                 pa.array(map(zlib.crc32, took), pa.int64()), pa.array(tokens[row]), pa.array(sequence),
                 pa.array(low - sequence * window), pa.array(took, pa.binary())],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                       "offset", "ids"])

    placed = (tokenized.join(if_small(bases, 100_000), "part")
              .select("doc_id", "tokens", "ids", (F.col("base") + F.col("start")).alias("begin")))
    return placed.mapInArrow(pieces, f"doc_id {kind}, start long, length long, ids_crc32 long, "
                             "doc_tokens long, sequence_id long, offset long, ids binary")


def pack(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW,
         end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document, with its ``ids`` and its place in a sequence.

    Every token lies in exactly one piece. All sequences are full but the last.
    A null text packs as its end token alone; an empty table packs into nothing.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k")
    return cut(materialize(tokenize(docs, path, end_token), "tokenized"), window)
