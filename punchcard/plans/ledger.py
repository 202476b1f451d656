"""The purchase ledger: every priced purchase flagged as a member purchase or not.

Both ledgers are built on compacted purchase lines (one per customer, day,
item and price, with a ``units`` count). The full outer join with members, the
per-customer rank window and the sort by customer all run on those lines, so
a customer holding a large share of all purchases contributes at most one line
per day and item to any single task. The lines are expanded back to one row
per purchase as the last step, inside the partitions they were sorted or dealt into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.expressions import membership_flag
from punchcard.operators.lineage import write_once
from punchcard.operators.relations import (
    compacted_lines,
    cut_lines,
    expand_units,
    repeat_lines,
)

LEDGER_COLUMNS = ["customer_id", "order_date", "product_name", "price", "is_member"]


def _ledger_lines(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None
) -> DataFrame:
    lines = compacted_lines(purchases, menu, lines)
    member_keys = members.select(
        F.col("customer_id").alias("member_id"), F.col("join_date")
    )
    joined = lines.join(member_keys, F.col("customer_id") == F.col("member_id"), "full")
    # The ledger shows the purchase side's columns, so a member without priced
    # purchases becomes one all-NULL row flagged 'N'.
    return joined.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        membership_flag(F.col("order_date"), F.col("join_date")).alias("is_member"),
        "units",
        "member_id",
    )


def _flagged_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Priced lines with their Y/N member flag."""
    flagged = lines.join(members.select("customer_id", "join_date"), "customer_id", "left")
    return flagged.select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        membership_flag(F.col("order_date"), F.col("join_date")).alias("is_member"),
        "units",
    )


def purchase_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Every priced purchase with a Y/N member flag, plus a blank row per non-buying member.

    Sorted by customer, NULL first. ``lines``, when given, is
    ``priced_lines(purchases, menu)`` shared between analyses.
    """
    # Read three times: for the average, for the ranges, and to be sorted.
    lines = write_once(
        _ledger_lines(purchases, menu, members, lines).withColumn(
            "units", F.coalesce("units", F.lit(1))
        )
    )
    # Ranges hold equal numbers of pieces. Pieces of the average size at most keep the
    # rows they expand to within twice the average, and are no more than twice the lines.
    average = lines.agg(F.avg("units")).first()[0] or 1
    # Order within a customer is open; the further keys let the range partitioner
    # split a customer with very many purchases, and the blank rows.
    keys = ("customer_id", "order_date", "product_name", "price", "member_id")
    pieces = cut_lines(lines, int(average)).orderBy(*(F.col(k).asc_nulls_first() for k in keys))
    return repeat_lines(pieces).drop("member_id")


PURCHASE_LEDGER_SQL = """
SELECT s.customer_id, s.order_date, s.product_name, s.price,
       CASE WHEN s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS is_member
FROM (SELECT p.customer_id, p.order_date, m.product_name, m.price
      FROM purchases p JOIN menu m ON p.product_id = m.product_id) s
FULL JOIN members b ON s.customer_id = b.customer_id
ORDER BY s.customer_id NULLS FIRST
"""


def ranked_purchase_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """The purchase ledger with each member purchase's date rank among the customer's rows.

    The rank counts all of the customer's ledger rows with an earlier date
    (NULL dates first), so 'N' rows before joining push member ranks up. Ties
    share a rank and leave a gap; 'N' rows show NULL. On lines the rank is
    one plus the units on strictly earlier days. Blank rows have no rank and are
    added last, so lines stay with their customer from the join to the ranking.
    """
    lines = compacted_lines(purchases, menu, lines)
    by_day = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_first())
    up_to_day = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = Window.partitionBy("customer_id", "order_date")
    earlier_units = F.sum("units").over(up_to_day) - F.sum("units").over(same_day)
    rank = F.when(F.col("is_member") == "Y", (earlier_units + 1).cast("int"))
    ranked = _flagged_lines(lines, members).select("*", rank.alias("purchase_rank"))
    blank = (
        members.join(lines.select("customer_id").distinct(), "customer_id", "left_anti")
        .select(F.lit("N").alias("is_member"), F.lit(1).cast("long").alias("units"))
    )
    every = ranked.unionByName(blank, allowMissingColumns=True)
    return expand_units(every).select(*LEDGER_COLUMNS, "purchase_rank")


RANKED_PURCHASE_LEDGER_SQL = """
WITH ledger AS (
  SELECT s.customer_id, s.order_date, s.product_name, s.price,
         CASE WHEN s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS is_member
  FROM (SELECT p.customer_id, p.order_date, m.product_name, m.price
        FROM purchases p JOIN menu m ON p.product_id = m.product_id) s
  FULL JOIN members b ON s.customer_id = b.customer_id
), per_day AS (
  SELECT customer_id, order_date, COUNT(*) AS n FROM ledger
  WHERE customer_id IS NOT NULL GROUP BY ALL
), earlier AS (
  SELECT a.customer_id, a.order_date, COALESCE(SUM(e.n), 0) AS rows_before
  FROM per_day a LEFT JOIN per_day e
    ON e.customer_id = a.customer_id
   AND a.order_date IS NOT NULL
   AND (e.order_date IS NULL OR e.order_date < a.order_date)
  GROUP BY ALL
)
SELECT l.*, CASE WHEN l.is_member = 'Y' THEN CAST(r.rows_before + 1 AS INTEGER) END
         AS purchase_rank
FROM ledger l LEFT JOIN earlier r
  ON l.customer_id = r.customer_id AND l.order_date IS NOT DISTINCT FROM r.order_date
"""


def flagged_purchases(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Every priced purchase with its Y/N member flag: the ledger without blank member rows."""
    return expand_units(_flagged_lines(compacted_lines(purchases, menu, lines), members))
