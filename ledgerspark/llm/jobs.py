"""Jobs over a folder of tables: each applies one operator to a whole table.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``, and returns the full
result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (alignment, decontamination, knn, line_quality, mixing,
                             near_duplicates, packing, phrases, quality_rules, secrets, sharding,
                             token_counts)
from ledgerspark.llm.common import read_table

SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources gain weight, in random order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its slot and shard."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document's text, as counts, a digest and spans."""
    return secrets.report_secrets(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return knn.top_k_quantized(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score per document; a quarter of the labels is never learned from."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    field = line_quality.learn(docs, labels.where(~held_out))
    return line_quality.score_documents(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by the similarity of their word pairs."""
    return near_duplicates.group_near_copies(read_table(spark, tables_dir, "documents"), words=2)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents")).drop("ids")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and the verdict of the quality rules."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "labels"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document was copied from benchmark items, and from which."""
    return decontamination.contaminated_documents(*(read_table(spark, tables_dir, t)
                                                    for t in ("documents", "benchmark")))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every document."""
    return alignment.align_documents(read_table(spark, tables_dir, "documents"))
