"""Connected components of an undirected graph held as DataFrames.

Every node starts labelled with itself. Each round gives a node the least
label among its own, its neighbours' and the label that its label's node has;
the last step lets labels jump ahead, so long chains need few rounds. When a
round changes nothing, each label is the least node of its component. Each
round's labels are checkpointed so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.operators.lineage import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the least node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (either direction is enough). Returns ``node`` and ``component``.
    """
    both_ways = materialize(
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    labels = materialize(nodes.select("node", F.col("node").alias("component")))
    while True:
        offered = both_ways.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "component", F.lit(None).alias("before")
        )
        least = (
            labels.withColumn("before", F.col("component"))
            .unionByName(offered)
            .groupBy("node")
            .agg(F.min("component").alias("component"), F.max("before").alias("before"))
        )
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        updated = materialize(
            least.join(ahead, "component").select(
                "node", F.least("component", "next").alias("component"), "before"
            )
        )
        labels = updated.select("node", "component")
        if updated.where(F.col("component") != F.col("before")).isEmpty():
            return labels
