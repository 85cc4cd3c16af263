"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.operators.ordering import scratch_table


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``);
    a component is named by its smallest node.

    Every round gives each node the smallest label around it and then that
    label's own label, so long chains shrink fast; rounds are written tables,
    and only the count of changed labels reaches the driver."""
    both = scratch_table(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = scratch_table(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels"
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        after = scratch_table(
            lower.join(jump, "next", "left").select(
                "node", F.coalesce(F.least("next", "further"), "next").alias("component"), F.col("component").alias("was")
            ),
            "labels",
        )
        if after.where(F.col("component") != F.col("was")).isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
