"""Which item guests tend to add to what they already ordered.

Spark ML's FP-growth finds every set of items that enough visits have in common. It deals
the visits out by item, so no task sees all of them, and counts sets of any size without
trying all combinations.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.operators.lineage import materialize
from punchcard.plans.visits import visit_baskets


def item_combo_rules(
    timed_purchases: DataFrame, menu: DataFrame, share: float = 0.002, at_least: int = 5
) -> DataFrame:
    """For every set of items often ordered together, how likely each one completes the others.

    A set counts if at least ``share`` of all baskets and ``at_least`` of them hold it.
    ``confidence`` is the share of the baskets with the ``given_names`` that also hold
    ``added_name``, ``lift`` how many times more that is than among all baskets.
    """
    baskets = materialize(
        visit_baskets(timed_purchases, menu).where(F.size("product_names") > 0).select("product_names")
    )
    total = baskets.count()
    needed = max(at_least, share * total)
    # FP-growth takes the least share; half a basket less keeps rounding from losing a set.
    growth = FPGrowth(itemsCol="product_names", minSupport=min(1.0, max(0.0, needed - 0.5) / max(1, total)))
    sets = materialize(
        growth.fit(baskets)
        .freqItemsets.where(F.col("freq") >= needed)
        .select(F.array_sort("items").alias("names"), F.col("freq").alias("baskets"))
    )
    given = sets.select(F.col("names").alias("given_names"), F.col("baskets").alias("with_given"))
    added = sets.where(F.size("names") == 1).select(
        F.col("names")[0].alias("added_name"), F.col("baskets").alias("with_added")
    )
    confidence = F.col("baskets") / F.col("with_given")
    return (
        sets.where(F.size("names") > 1)
        .select("names", "baskets", F.explode("names").alias("added_name"))
        .withColumn("given_names", F.array_remove("names", F.col("added_name")))
        .join(given, "given_names")
        .join(added, "added_name")
        .select(
            "given_names",
            "added_name",
            "baskets",
            confidence.alias("confidence"),
            (confidence / (F.col("with_added") / total)).alias("lift"),
        )
    )
