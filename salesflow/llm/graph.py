"""Connected components of an undirected graph that Spark holds as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, both long).

    A component is named by its smallest node.  Each round gives a node the
    smallest label among its neighbours and then the label of that label,
    so long chains shrink by more than half.  Only ids move, sums of a
    node's edges are combined before each shuffle, and the labels are
    written to the shared work folder after each round.
    """
    both = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
    )).alias("e")).select("e.node", "e.other").distinct()
    both = stored(both, "graph-edges")
    labels = stored(
        both.groupBy("node").agg(F.min("other").alias("least"))
        .select("node", F.least("node", "least").alias("component")),
        "graph-labels",
    )
    while True:
        of_other = labels.select(F.col("node").alias("other"), F.col("component").alias("offered"))
        offers = both.join(of_other, "other").groupBy("node").agg(F.min("offered").alias("offered"))
        nearer = labels.join(offers, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offered").alias("component")
        )
        of_label = nearer.select(F.col("node").alias("component"), F.col("component").alias("next"))
        after = stored(
            nearer.join(of_label, "component").select("node", "before", F.least("component", "next").alias("component")),
            "graph-labels",
        )
        labels = after.select("node", "component")
        if after.filter("component != before").isEmpty():
            return labels
