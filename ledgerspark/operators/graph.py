"""Connected components on Spark, and clusters of projects that share staff.

Every node starts labelled with itself. A round does three things with the
labels of the round before: each node takes the smallest label among its
neighbours; the node that its old label names is offered that smaller label
too, so whole trees of nodes move at once; and every label is replaced by its
own label's label. Together these make the number of rounds grow with the
logarithm of a component's diameter, also on long chains numbered in an
unfavourable order. A round's labels are checkpointed to the shared
checkpoint folder, which keeps plans short and lets a lost executor repeat one
round instead of all of them. The loop ends when a round changes no label; the
label is then the smallest node of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import work_root


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of an undirected edge table.

    ``component`` is the smallest node reachable, itself included. Edges with
    a null end are ignored; an edge from a node to itself makes a component of
    one. An empty edge table gives an empty result.
    """
    work_root(edges.sparkSession)
    known = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna()
    both = known.unionByName(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("u").agg(F.min("v").alias("v")).select(
        F.col("u").alias("node"), F.least("u", "v").alias("label")).checkpoint()
    while True:
        offers = (both.join(labels.select(F.col("node").alias("v"), "label"), "v")
                  .groupBy("u").agg(F.min("label").alias("offer")))
        offered = (labels.join(offers.withColumnRenamed("u", "node"), "node")
                   .select("node", "label", "offer"))
        own = offered.select("node", F.least("label", "offer").alias("label"))
        to_label = (offered.where(F.col("offer") < F.col("label"))
                    .select(F.col("label").alias("node"), F.col("offer").alias("label")))
        moved = (own.unionByName(to_label).groupBy("node")
                 .agg(F.min("label").alias("label")).checkpoint())
        named = moved.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = (moved.join(named, "label").select("node", F.col("next").alias("label"))
               .checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if not changed:
            return labels.withColumnRenamed("label", "component")


def connected_projects(labor: DataFrame) -> DataFrame:
    """``project_id, cluster_id, cluster_size`` for every non-null labor project_id.

    An employee's projects are all linked to the smallest of them. Staff who share
    it give the same links, so there are far fewer of these than pairs of project
    and employee. A project without any known employee is linked to itself.
    """
    staff = Window.partitionBy("employee_id", F.when(F.col("employee_id").isNull(), F.col("project_id")))
    links = (labor.where(F.col("project_id").isNotNull()).select("project_id", "employee_id")
             .repartition("employee_id").distinct()
             .select(F.min("project_id").over(staff).alias("a"), F.col("project_id").alias("b")))
    labels = connected_components(links).select(F.col("node").alias("project_id"),
                                                F.col("component").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("project_id", "cluster_id", "cluster_size")
