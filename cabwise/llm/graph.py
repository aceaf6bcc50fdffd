"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so that the rounds grow with the logarithm of the
    longest path. A node with very many links is only ever a key of a
    pre-aggregated minimum or of a join whose large partitions Spark splits.
    """
    both = saved(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lowered = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("reached")
        )
        onward = labels.select(F.col("node").alias("reached"), F.col("component").alias("onward"))
        moved = saved(
            lowered.join(onward, "reached").select("node", F.least("reached", "onward").alias("component"), "before"),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return labels
