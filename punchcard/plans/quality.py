"""Data-quality reports over the raw purchases feed and the menu.

These only report; nothing is removed from the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.expressions import arrived_late, is_standard_customer_code
from punchcard.operators.relations import tasks_for

PURCHASE_COLUMNS = ["customer_id", "order_date", "product_id", "loaded_at"]

# Days after the order date from which a row counts as a late arrival.
LATE_ARRIVAL_DAYS = 3


def unknown_product_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose product id is not on the menu, summarised per id."""
    unknown = purchases.where(F.col("product_id").isNotNull()).join(
        menu.select("product_id"), "product_id", "left_anti"
    )
    per_customer = unknown.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per_customer.groupBy("product_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count("customer_id").alias("customers"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


UNKNOWN_PRODUCT_SALES_SQL = """
SELECT p.product_id, COUNT(*) AS rows, COUNT(DISTINCT p.customer_id) AS customers,
       MIN(p.order_date) AS first_order_date, MAX(p.order_date) AS last_order_date
FROM purchases p
WHERE p.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM menu m WHERE m.product_id = p.product_id)
GROUP BY p.product_id
"""


def distinct_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Every different purchase row, NULL equal to NULL, with its number of ``copies``.

    Few rows have copies, so they are dealt out first and grouped once they are together.
    """
    dealt = purchases.repartition(tasks_for(purchases), *PURCHASE_COLUMNS)
    return dealt.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def repeated_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Purchase rows that occur more than once, NULL equal to NULL, with their copies."""
    return distinct_purchase_rows(purchases).where(F.col("copies") > 1)


REPEATED_PURCHASE_ROWS_SQL = """
SELECT customer_id, order_date, product_id, loaded_at, COUNT(*) AS copies
FROM purchases GROUP BY ALL HAVING COUNT(*) > 1
"""


def product_name_collisions(menu: DataFrame) -> DataFrame:
    """Item names shared by two or more product ids, with their price range."""
    return (
        menu.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            F.count_distinct("product_id").alias("product_ids"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("product_ids") >= 2)
    )


PRODUCT_NAME_COLLISIONS_SQL = """
SELECT product_name, COUNT(DISTINCT product_id) AS product_ids,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM menu WHERE product_name IS NOT NULL
GROUP BY product_name HAVING COUNT(DISTINCT product_id) >= 2
"""


def purchase_quality_report(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per data check with the number of purchases rows failing it.

    Six checks are per-row flags summed in a single pass; the seventh,
    ``extra_copies``, is the row count minus the number of distinct rows.
    """
    on_menu = menu.select("product_id", F.lit(True).alias("_known"))
    flagged = purchases.join(on_menu, "product_id", "left")

    def failing(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    checks = flagged.agg(
        failing(F.col("customer_id").isNull()).alias("null_customer_id"),
        failing(F.col("order_date").isNull()).alias("null_order_date"),
        failing(F.col("product_id").isNull()).alias("null_product_id"),
        failing(F.col("product_id").isNotNull() & F.col("_known").isNull()).alias(
            "unknown_product_id"
        ),
        failing(
            F.col("customer_id").isNotNull() & ~is_standard_customer_code(F.col("customer_id"))
        ).alias("nonstandard_customer_code"),
        failing(
            arrived_late(F.col("order_date"), F.col("loaded_at"), LATE_ARRIVAL_DAYS)
        ).alias("late_arrival"),
    )
    names = [
        "null_customer_id",
        "null_order_date",
        "null_product_id",
        "unknown_product_id",
        "nonstandard_customer_code",
        "late_arrival",
    ]
    per_check = checks.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).alias("rows"))
                    for n in names
                ]
            )
        ).alias("c")
    ).select("c.check", "c.rows")
    copies = (
        distinct_purchase_rows(purchases)
        .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("extra_copies").alias("check"), "rows")
    )
    return per_check.unionByName(copies)


PURCHASE_QUALITY_REPORT_SQL = """
WITH flags AS (
  SELECT p.*, m.product_id IS NOT NULL AS known
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
)
SELECT 'null_customer_id' AS "check", COUNT(*) FILTER (WHERE customer_id IS NULL) AS rows FROM flags
UNION ALL SELECT 'null_order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM flags
UNION ALL SELECT 'null_product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM flags
UNION ALL SELECT 'unknown_product_id',
  COUNT(*) FILTER (WHERE product_id IS NOT NULL AND NOT known) FROM flags
UNION ALL SELECT 'nonstandard_customer_code',
  COUNT(*) FILTER (WHERE customer_id IS NOT NULL
                   AND NOT regexp_full_match(customer_id, 'CU[0-9]{10}')) FROM flags
UNION ALL SELECT 'late_arrival',
  COUNT(*) FILTER (WHERE order_date IS NOT NULL
                   AND loaded_at >= CAST(order_date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC') FROM flags
UNION ALL SELECT 'extra_copies',
  (SELECT COUNT(*) FROM purchases) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM purchases))
"""
