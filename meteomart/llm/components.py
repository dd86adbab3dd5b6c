"""Connected components of an undirected graph as an iterative Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each pass lets a node take the smallest label around it and then the label
    of that label, so the passes grow with the logarithm of a path's length in
    practice. Nothing but the count of changes reaches the driver. An edge
    from a node to itself states a node without neighbours.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a is not null and b is not null").distinct()
    both = checkpointed(both)
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        around = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                  .agg(F.min("component").alias("near")))
        closer = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("next"))
        heads = labels.select(F.col("node").alias("next"), F.col("component").alias("head"))
        moved = checkpointed(closer.join(heads, "next")
                             .select("node", F.least("next", "head").alias("component"),
                                     (F.least("next", "head") != F.col("component")).alias("changed")))
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
