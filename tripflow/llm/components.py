"""Connected components of a graph that is stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the
    edges ``a`` and ``b``.

    Each round gives a node the smallest label around it and then that label's
    own label, so the depth of a component halves at least. Labels are staged,
    and a hot node only ever sends partial minima.
    """
    both = staged(
        edges.where("a <> b").select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        .select("e.*").distinct(),
        "edges",
    )
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = lower.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        lower = staged(
            lower.join(jump, lower["component"] == jump["via"])
            .select("node", "old", F.least("component", "beyond").alias("component")),
            "labels",
        )
        labels = lower.select("node", "component")
        if lower.where("old <> component").isEmpty():
            return labels
