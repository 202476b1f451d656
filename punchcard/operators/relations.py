"""Relational building blocks shared by the analyses.

Two ideas run through this module.

* The menu is a small dimension. Joining it is left to Spark's size-based join
  selection: the planner broadcasts it while its estimated size is below
  ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
  beyond that, so nothing is broadcast without a size check.
* Purchases are heavily skewed by customer: a single house account can hold a
  large share of all rows. Anything that must shuffle purchases *by customer*
  (a join with ``members``, a window per customer, a sort by customer) first
  compacts them into *purchase lines*, one row per customer, day and item with
  a ``units`` count. Map-side partial aggregation does most of that work before
  any exchange, and the hot customer shrinks to at most one line per day and
  item. Per-purchase output is restored at the very end with
  :func:`expand_units`, which deals the lines out evenly and repeats each
  ``units`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.operators.lineage import materialize

MENU_COLUMNS = ("product_id", "product_name", "price")


# Rows that one task groups or orders by key.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks to deal ``rows`` to by key: at least one per million rows and per core.

    Spark cuts files and joins shuffle partitions by their compressed size. Purchases
    compress so well that a task would then group or sort many millions of them, and
    need more memory the larger the table. Counting a Parquet table reads no column.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-rows.count() // ROWS_PER_TASK))


def priced(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with the item's name and price.

    An inner equi-join on ``product_id``: NULL and unknown product ids drop out
    and identical purchase rows each stay.
    """
    return purchases.join(menu.select(*MENU_COLUMNS), "product_id", "inner")


def with_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """All purchases, with name and price where the product is on the menu."""
    return purchases.join(menu.select(*MENU_COLUMNS), "product_id", "left")


PRICED_COLUMNS = ("customer_id", "order_date", "product_name", "price")


def purchase_lines(
    rows: DataFrame, keys: Sequence[str], units: str = "units"
) -> DataFrame:
    """Collapse identical ``keys`` into one line carrying how many purchases it stands for.

    Rows that already carry ``units`` (lines themselves) are summed; plain rows
    count one each.
    """
    weight = F.sum(units) if units in rows.columns else F.count(F.lit(1))
    return rows.groupBy(*keys).agg(weight.cast("long").alias(units))


def priced_rows(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Priced purchases as weighted rows: one row per purchase with ``units`` 1."""
    return priced(purchases, menu).select(*PRICED_COLUMNS, F.lit(1).cast("long").alias("units"))


def priced_lines(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Priced purchases compacted to one line per customer, day, item name and price.

    Every analysis that accepts ``lines`` gives the same result from this
    table as from ``purchases`` and ``menu``, so a job running many of them can
    compute it once and share it.
    """
    return purchase_lines(priced_rows(purchases, menu), PRICED_COLUMNS)


def weighted_rows(purchases: DataFrame, menu: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Shared ``lines`` when given, otherwise one weighted row per priced purchase."""
    return lines if lines is not None else priced_rows(purchases, menu)


def compacted_lines(purchases: DataFrame, menu: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Shared ``lines`` when given, otherwise the priced lines of ``purchases``."""
    return lines if lines is not None else priced_lines(purchases, menu)


def times_units(col: str) -> Column:
    """A per-purchase value multiplied by the number of purchases the row stands for."""
    return F.col(col) * F.col("units")


# Most purchases that one piece of a line stands for when lines are expanded.
UNITS_PER_PIECE = 10_000


def cut_lines(lines: DataFrame, most: int, units: str = "units") -> DataFrame:
    """Cut each line into pieces that stand for at most ``most`` purchases each."""
    last = F.floor((F.col(units) - 1) / most)
    left = F.col(units) - F.col("_piece") * most
    pieces = lines.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_piece"))
    return pieces.withColumn(units, F.least(left, F.lit(most))).drop("_piece")


def repeat_lines(lines: DataFrame, units: str = "units") -> DataFrame:
    """Repeat each line ``units`` times where it stands, keeping the order of each partition."""
    repeat = F.array_repeat(F.lit(True), F.col(units).cast("int"))
    return lines.select("*", F.explode(repeat).alias("_copy")).drop("_copy", units)


def expand_units(lines: DataFrame, units: str = "units", outer: bool = False) -> DataFrame:
    """Repeat each line ``units`` times, restoring one row per purchase.

    Joins and windows leave all lines of a customer in one task. So that this
    task doesn't write all of a very large customer's purchases, lines are cut
    into pieces and dealt out evenly before they are expanded. With
    ``outer=True`` a line whose ``units`` is NULL yields one row, so rows added
    by an outer join survive.
    """
    if outer:
        lines = lines.withColumn(units, F.coalesce(units, F.lit(1)))
    dealt = cut_lines(lines, UNITS_PER_PIECE, units).repartition(
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return repeat_lines(dealt, units)


def members_by_customer(members: DataFrame) -> DataFrame:
    """Members with a known join date, the only ones that take part in dated rules."""
    return members.select("customer_id", "join_date").where(F.col("join_date").isNotNull())


def attach_membership(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join of customer-keyed lines with members on the exact code."""
    return lines.join(members_by_customer(members), "customer_id", "inner")


def keep_top_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str | None = None,
    max_rank: int = 1,
) -> DataFrame:
    """Rows whose dense rank within ``partition_by`` is at most ``max_rank``.

    Ties all survive. A ``dense_rank`` filter lets Spark insert a partial
    window group limit before the exchange, so only candidate rows shuffle.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.dense_rank().over(window)).where(F.col(name) <= max_rank)
    return ranked if rank_col else ranked.drop(name)


# Most bytes of a derived table, written out as JSON, that are broadcast to every task.
BROADCAST_BYTES = 64_000_000


def broadcast_if_bounded(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a derived table and mark it for broadcast only if its size is proven small.

    The table is written to the shared checkpoint folder, then measured. Within
    the bound it is broadcast, so the
    large side of the join stays where it is; beyond it the join falls back to
    a shuffle join chosen by the planner.
    """
    written = materialize(df)
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    if (written.agg(size).first()[0] or 0) <= max_bytes:
        return F.broadcast(written)
    return written
