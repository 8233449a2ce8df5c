"""Steps that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import new_run_dir
from ledgerspark.sources import fs

# A table of at most this many short rows is joined by broadcast; a larger one by shuffle.
SMALL_ROWS = 10_000

# The bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


_RECORDS: list[list[str]] = []


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """Collects the paths of the tables that ``materialize`` writes inside the block."""
    paths: list[str] = []
    _RECORDS.append(paths)
    try:
        yield paths
    finally:
        _RECORDS.pop()  # blocks end in reverse order


def delete_tables(spark: SparkSession, paths: list[str]) -> None:
    """Delete tables that ``written_tables`` collected and nothing reads any more."""
    for path in paths:
        fs.delete_own(spark, path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the plan, survives lost executors and gives the planner the
    table's real size.
    """
    path = new_run_dir(df.sparkSession, purpose)
    for record in _RECORDS:
        record.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a table for broadcast if it has at most ``rows`` rows, else leave it to the planner."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
