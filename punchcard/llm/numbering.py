"""Numbering the rows of groups of any size.

A window over each group would sort a very large group in one task. Here the rows
are range-partitioned by group and order, so a large group spreads over several
partitions. Each partition numbers its own rows, and a small table says how many
rows of a group stand in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.operators.lineage import materialize
from punchcard.operators.relations import broadcast_if_bounded

# monotonically_increasing_id() holds the partition above this many bits.
ROW_BITS = 33
# Strings longer than this can't tell partitions apart, only rows within one.
RANGE_CHARS = 100


def range_keys(df: DataFrame, order: Sequence[str]) -> list[Column]:
    """Short keys that split rows into ranges which follow the columns ``order``.

    A string longer than its key hides where rows that share the key belong, so the
    columns after it don't count for them and they stay in one partition.
    """
    texts = {name for name, kind in df.dtypes if kind == "string"}
    keys, told_apart = [], F.lit(True)
    for c in order:
        key = F.substring(c, 1, RANGE_CHARS) if c in texts else F.col(c)
        keys.append(F.when(told_apart, key))
        if c in texts:
            told_apart = told_apart & (F.coalesce(F.length(c), F.lit(0)) < RANGE_CHARS)
    return keys


def number_rows(
    df: DataFrame, group: str, order: Sequence[str], keep: Sequence[str | Column]
) -> DataFrame:
    """``group``, the columns ``keep`` and ``_position``, a row's place in its group from 0.

    Rows are ordered by the columns ``order``, nulls first and strings bytewise;
    rows equal in all of them may change places. ``group`` must not hold nulls.
    """
    rows = materialize(
        df.repartitionByRange(F.col(group), *range_keys(df, order))
        .sortWithinPartitions(group, *order)
        .select(group, *keep, F.monotonically_increasing_id().alias("_row"))
    ).withColumn("_part", F.shiftright("_row", ROW_BITS))

    # Only a group that a partition begins with can have rows in earlier ones.
    first = rows.groupBy("_part").agg(F.min_by(group, "_row").alias(group))
    split = broadcast_if_bounded(first.select(group).distinct())
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.join(split, group)
        .groupBy(group, "_part")
        .count()
        .select(group, "_part", F.sum("count").over(earlier).alias("_carried"))
        .where("_carried > 0")
    )
    here = F.row_number().over(Window.partitionBy("_part", group).orderBy("_row")) - 1
    return (
        rows.withColumn("_here", here)
        .join(broadcast_if_bounded(carried), [group, "_part"], "left")
        .withColumn("_position", F.col("_here") + F.coalesce("_carried", F.lit(0)))
        .drop("_row", "_part", "_here", "_carried")
    )
