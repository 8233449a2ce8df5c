"""From raw documents to packed training sequences, in five stages.

Quality rules drop bad documents, near copies are reduced to one of each
group, secrets are masked, sources are mixed, and what remains is packed.
Every stage takes ``(spark, docs, tables_dir)``, with all documents that the
stage before kept, and returns a DataFrame. All but the last return the columns
of ``documents``. Each stage's result has to be written before the next stage
gets it, as ``run`` does in the cluster's shared folder; so a lost executor repeats
one stage at most, and each stage can delete the tables that the one before
needed on its way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import mixing, near_duplicates, packing, quality_rules, secrets
from ledgerspark.llm.common import delete_tables, materialize, read_table, written_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_behind: list[str] = []  # tables that the last stage wrote on the way to its result


def tidy(stage: Stage) -> Stage:
    """Deletes what the stage before left behind, except for what ``docs`` still reads."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        read = docs.inputFiles() if _behind else []
        done = [path for path in _behind
                if not any(path.rpartition("/")[2] in file for file in read)]
        delete_tables(spark, done)
        with written_tables() as written:
            result = stage(spark, docs, tables_dir)
        _behind[:] = [path for path in _behind if path not in done] + written
        return result
    return run_stage


@tidy
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_copies(docs)


@tidy
def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secrets.mask_secrets(docs)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).select(*docs.columns)


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
