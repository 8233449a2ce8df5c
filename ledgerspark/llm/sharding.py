"""Placing documents on shards through a permutation-filled lookup table.

Every shard walks its own permutation of the slots of a table whose size is a
prime number. The shards take turns, each claiming the first slot of its
permutation that is still free, until the table is full. Each shard then owns
an equal share of slots to within one, and adding or removing a shard moves
few slots besides those it gains or loses. A document's key is hashed to a
slot, and the broadcast table names the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime, about a thousand times the usual number of shards; it bounds what is broadcast.
TABLE_SIZE = 65_537


def slot_owners(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For every slot of the table, the position in ``shards`` of the shard that owns it."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table's size must be a prime number")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owners = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owners[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        owners[at[shard]] = shard
    return owners


def lookup_table(spark: SparkSession, shards: Sequence[str],
                 size: int = TABLE_SIZE) -> DataFrame:
    """``slot, shard``: one row per slot, bounded by ``size``."""
    packed = ",".join(map(str, slot_owners(shards, size)))
    names = F.array(*map(F.lit, shards))
    return (spark.range(1)
            .select(F.posexplode(F.split(F.lit(packed), ",")).alias("slot", "owner"))
            .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id",
                  size: int = TABLE_SIZE) -> DataFrame:
    """The documents plus ``slot`` and ``shard``.

    Rows with equal keys go to the same shard, and rows without a key are
    placed by all their columns, so that they spread too. Columns of the input
    named slot or shard are replaced.
    """
    table = lookup_table(docs.sparkSession, shards, size)
    kept = docs.drop("slot", "shard")
    place = F.when(F.col(key).isNull(), F.xxhash64(*kept.columns)).otherwise(F.xxhash64(key))
    return (kept.withColumn("slot", F.pmod(place, F.lit(size)).cast("int"))
            .join(F.broadcast(table), "slot").select(*kept.columns, "slot", "shard"))
