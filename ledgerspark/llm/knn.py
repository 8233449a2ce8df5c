"""Exact top-k search by inner product: a Voronoi join of queries and data.

A bounded set of pivots splits the query vectors into groups, each query with
its nearest pivot. One pass over the data summarizes, for each group, how good
the k best scores of any of its queries must at least be. A second pass sends
a data vector only to the groups whose best possible score with it reaches
that bound. Each group is then solved locally, in blocks of bounded size, and
the blocks' best are merged. The bounds follow from the Cauchy-Schwarz
inequality: for a query q of the group around pivot p with radius r,
q.x lies within r|x| of p.x.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import if_small, materialize

QUERIES_PER_GROUP = 1024
MAX_GROUPS = 4096  # pivots held by every task
BLOCK_ROWS = 16_384  # data vectors that one task compares with a group's queries at once
CELLS = 4_000_000  # scores of vectors with pivots that one task holds in a matrix
SLACK = 1e-9  # relative, for rounding in the bounds


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of doubles, short rows filled with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def usable(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, v``: vectors as doubles, without null vectors and null or non-finite components."""
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(F.col(key).isNotNull() & v.isNotNull() & sound).select(
        F.col(key).cast("long").alias("id"), v.alias("v"))


def slices(batches: Iterator[pa.RecordBatch], pivots: int) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the scores of their rows with all pivots stay within ``CELLS``."""
    rows = max(1, CELLS // pivots)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def one_per_id(table: DataFrame) -> DataFrame:
    """``id, v`` with one row per id: the smallest of its vectors, compared component by component."""
    repeated = materialize(table.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
                           .select("id"), "repeated-ids")
    if repeated.isEmpty():
        return table
    repeated = if_small(repeated)
    single = (table.join(repeated, "id", "left_semi").groupBy("id").agg(F.min("v").alias("v")))
    return materialize(table.join(repeated, "id", "left_anti").select("id", "v")
                       .unionByName(single), "single-vectors")


def choose_pivots(queries: DataFrame, groups: int, width: int) -> np.ndarray:
    """At most ``groups`` queries, chosen by a hash of their ids, as rows of a matrix."""
    found = queries.orderBy(F.xxhash64("id"), "id").limit(groups).select("v").toArrow()
    return matrix(found.column("v").combine_chunks(), width)


def nearest(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest pivot and its distance."""
    best = (-2 * x @ pivots.T + (pivots ** 2).sum(1)).argmin(1)
    return best, np.linalg.norm(x - pivots[best], axis=1)


def top_k(data: DataFrame, queries: DataFrame, k: int = 5,
          queries_per_group: int = QUERIES_PER_GROUP) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best data vectors by inner product.

    Both tables hold ``id, v``, as ``usable`` gives them. An id names one
    vector: rows that repeat it count once, see ``one_per_id``. A data vector
    with the query's own id is left out. Ties go to the smaller id; a query with
    fewer than k candidates gets them all. Vectors of unequal length compare
    as if the shorter ended in zeros. Scores are exact for whole numbers as
    long as no product exceeds 2^53.
    """
    data, queries = one_per_id(data), one_per_id(queries)
    size = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(size[1] or 0, data.agg(F.max(F.size("v"))).first()[0] or 0)
    groups = min(MAX_GROUPS, max(1, -(-size[0] // queries_per_group)))
    pivots = choose_pivots(queries, groups, width)
    if not len(pivots) or not width:
        return data.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")

    def group_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(pivots)):
            group, distance = nearest(matrix(batch.column("v"), width), pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(group), pa.array(distance)],
                names=["id", "v", "grp", "distance"])

    grouped = materialize(queries.mapInArrow(
        group_queries, "id long, v array<double>, grp long, distance double"), "query-groups")
    # One row per group, at most MAX_GROUPS.
    radius, members = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    for g, r, n in grouped.groupBy("grp").agg(F.max("distance"), F.count("*")).collect():
        radius[g], members[g] = r, n

    def scores(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = matrix(batch.column("v"), width)
        return x @ pivots.T, np.linalg.norm(x, axis=1)[:, None] * radius

    def lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k + 1 best scores that every query of a group is sure to reach in this task."""
        best = np.full((k + 1, len(pivots)), -np.inf)
        for batch in slices(batches, len(pivots)):
            centre, spread = scores(batch)
            best = -np.sort(-np.vstack([best, centre - spread]), axis=0)[:k + 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.tile(np.arange(len(pivots)), k + 1)), pa.array(best.ravel())],
            names=["grp", "bound"])

    # One query is missing from its own candidates, hence the best k + 1.
    by_group = Window.partitionBy("grp").orderBy(F.desc("bound"))
    bound = np.full(len(pivots), -np.inf)
    for g, b in (data.mapInArrow(lower_bounds, "grp long, bound double")
                 .withColumn("n", F.row_number().over(by_group)).where(F.col("n") == k + 1)
                 .select("grp", "bound").collect()):
        bound[g] = b

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(pivots)):
            centre, spread = scores(batch)
            reach = centre + spread + SLACK * (np.abs(centre) + spread + 1)
            row, group = np.nonzero((reach >= bound) & (members > 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("v").take(pa.array(row)),
                 pa.array(group)], names=["id", "v", "grp"])

    sent = materialize(data.mapInArrow(replicate, "id long, v array<double>, grp long"),
                       "knn-candidates")
    # Blocks keep what one task holds bounded, however many queries or data a group has.
    counts = {r["grp"]: r["n"] for r in sent.groupBy("grp").agg(F.count("*").alias("n")).collect()}
    blocks = sent.sparkSession.createDataFrame(
        [(g, -(-n // BLOCK_ROWS), -(-int(members[g]) // (4 * queries_per_group)))
         for g, n in counts.items()], "grp long, data_blocks long, query_blocks long")
    blocks = F.broadcast(blocks)  # one row per group
    left = (grouped.join(blocks, "grp")
            .withColumn("qb", F.pmod(F.xxhash64("id"), "query_blocks"))
            .withColumn("db", F.explode(F.expr("sequence(0, data_blocks - 1)"))))
    right = (sent.join(blocks, "grp")
             .withColumn("db", F.pmod(F.xxhash64("id"), "data_blocks"))
             .withColumn("qb", F.explode(F.expr("sequence(0, query_blocks - 1)"))))

    def solve(q: pa.Table, d: pa.Table) -> pa.Table:
        qid, did = q.column("id").to_numpy(), d.column("id").to_numpy()
        order = np.argsort(did, kind="stable")
        did = did[order]
        x = matrix(d.column("v").combine_chunks(), width)[order] if len(did) else None
        queries_here = matrix(q.column("v").combine_chunks(), width) if len(qid) else None
        rows: list[np.ndarray] = []
        for at in range(0, len(qid) if len(did) else 0, 256):
            score = queries_here[at:at + 256] @ x.T
            score[qid[at:at + 256, None] == did] = -np.inf
            best = min(k, len(did))
            # The k-th best score; everything that reaches it is kept, so ties stay whole.
            least = np.partition(score, len(did) - best, axis=1)[:, len(did) - best]
            r, c = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            ranked = np.lexsort((c, -score[r, c], r))
            r, c = r[ranked], c[ranked]
            place = np.arange(len(r)) - np.searchsorted(r, r)
            r, c = r[place < k], c[place < k]
            rows.append(np.rec.fromarrays([qid[at + r], did[c], score[r, c]],
                                          names="query_id,vec_id,score"))
        found = np.concatenate(rows) if rows else np.rec.fromarrays(
            [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)],
            names="query_id,vec_id,score")
        return pa.table({n: pa.array(found[n]) for n in ("query_id", "vec_id", "score")})

    local = (left.select("grp", "qb", "db", "id", "v").groupBy("grp", "qb", "db")
             .cogroup(right.select("grp", "qb", "db", "id", "v").groupBy("grp", "qb", "db"))
             .applyInArrow(solve, "query_id long, vec_id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (local.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_k_quantized(embeddings: DataFrame, levels: int = 256, every: int = 50,
                    k: int = 5) -> DataFrame:
    """Search with every ``every``-th vector among all, on components in steps of 1 / ``levels``."""
    whole = usable(embeddings, "vec_id", "embedding").withColumn(
        "v", F.transform("v", lambda x: F.floor(x * levels).cast("double")))
    found = top_k(whole, whole.where(F.col("id") % every == 0), k)
    return found.withColumn("score", F.col("score").cast("long"))
