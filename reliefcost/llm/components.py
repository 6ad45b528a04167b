"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefcost.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each node: node, component.

    ``links`` has two columns of node numbers; direction, repeats and links to
    oneself don't matter.  Each round hooks every node to its least neighbour's
    least neighbour and contracts the links, so the rounds grow with the logarithm
    of the longest chain.  Nodes without links are not in the result.
    """
    a, b = links.columns
    pair = F.struct(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).alias("p")
    left = materialize(links.where(F.col(a) != F.col(b)).select(pair).select("p.*").distinct(), "links")
    labels = materialize(
        left.select("node").union(left.select("near")).distinct().withColumn("component", F.col("node")), "components"
    )
    while not left.isEmpty():
        both = left.union(left.select("near", "node"))
        hook = materialize(both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("up")), "hooks")
        higher = hook.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jump = materialize(hook.join(higher, "up").select("node", "top"), "hooks")
        labels = materialize(
            labels.join(jump.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("top", "component").alias("component")),
            "components",
        )
        near_top = jump.select(F.col("node").alias("near"), F.col("top").alias("near_top"))
        ends = left.join(jump, "node").join(near_top, "near").where("top != near_top")
        left = materialize(
            ends.select(F.greatest("top", "near_top").alias("node"), F.least("top", "near_top").alias("near")).distinct(), "links"
        )
    return labels
