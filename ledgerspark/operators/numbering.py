"""Consecutive numbers in a global order without a single-task window.

A ``row_number()`` over the whole table puts every row in one task. Instead
the rows are range-partitioned and sorted on the order columns, each row gets
its position inside its partition, and the partition offsets come from the
per-partition row counts, a table with one row per partition whatever the
data size. The positioned rows are written first, so a lost executor or
a second action sees exactly the same assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import new_run_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_in_order(df: DataFrame, order: list[Column | str], start: int, name: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order over the rows for the numbering to be
    repeatable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .withColumn("_row", F.monotonically_increasing_id()))
    path = new_run_dir(spark, "numbered")
    positioned.write.parquet(path)
    positioned = spark.read.schema(positioned.schema).parquet(path).withColumn("_part", F.shiftright("_row", _POSITION_BITS))
    counts = sorted((r["_part"], r["n"]) for r in
                    positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], start
    for part, rows in counts:
        offsets.append((part, total))
        total += rows
    offset_df = spark.createDataFrame(offsets, "_part bigint, _offset bigint")
    position = F.col("_row").bitwiseAND((1 << _POSITION_BITS) - 1)
    return (positioned.join(F.broadcast(offset_df), "_part")
            .withColumn(name, F.col("_offset") + position + 1)
            .drop("_row", "_part", "_offset"))
