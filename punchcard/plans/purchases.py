"""Spend, visits and item popularity, over purchases and the menu.

Each function is a lazy transformation from input DataFrames to a result
DataFrame. Aggregations keyed by customer rely on Spark's partial (map-side)
aggregation, so a customer with a large share of all rows never sends its raw
rows through a shuffle. The ``*_SQL`` constants state the same results in plain
SQL over tables named ``purchases``, ``menu`` and ``members``; the tests run
them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.expressions import AMOUNT_TYPE, month_start
from punchcard.operators.lineage import materialize
from punchcard.operators.relations import (
    broadcast_if_bounded,
    keep_top_rank,
    priced,
    purchase_lines,
    times_units,
    weighted_rows,
    with_menu,
)


def customer_spend(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Total price paid by each customer over all priced purchases.

    ``lines``, when given, is ``priced_lines(purchases, menu)`` computed once
    and shared between analyses; the result is the same.
    """
    return (
        weighted_rows(purchases, menu, lines)
        .groupBy("customer_id")
        .agg(F.sum(times_units("price")).cast(AMOUNT_TYPE).alias("total_amount"))
    )


CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, SUM(m.price) AS total_amount
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def visit_days(purchases: DataFrame) -> DataFrame:
    """Number of distinct non-NULL purchase dates per customer, every row counting."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_days")
    )


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days
FROM purchases GROUP BY customer_id
"""


def opening_day_items(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Distinct customer and item pairs bought on the table's earliest order date.

    The earliest date is taken over all purchases, priced or not, as one
    uncorrelated scalar subquery; customers who did not buy that day have no
    row. Sorted by customer, NULL first.
    """
    opening_day = purchases.agg(F.min("order_date")).scalar()
    on_day = (
        priced(purchases.where(F.col("order_date") == opening_day), menu)
        if lines is None
        else lines.where(F.col("order_date") == opening_day)
    )
    return (
        on_day.select("customer_id", "product_name")
        .distinct()
        .orderBy(F.col("customer_id").asc_nulls_first())
    )


OPENING_DAY_ITEMS_SQL = """
SELECT DISTINCT p.customer_id, m.product_name
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date = (SELECT MIN(order_date) FROM purchases)
ORDER BY p.customer_id NULLS FIRST
"""


def item_purchase_counts(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Purchase count of every sold item name; the NULL name counts 0."""
    named = F.when(F.col("product_name").isNotNull(), F.col("units")).otherwise(F.lit(0))
    return (
        weighted_rows(purchases, menu, lines)
        .groupBy("product_name")
        .agg(F.sum(named).cast("long").alias("times_purchased"))
    )


ITEM_PURCHASE_COUNTS_SQL = """
SELECT m.product_name, COUNT(m.product_name) AS times_purchased
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY m.product_name
"""


def customer_item_counts(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """How many times each customer bought each item name."""
    return (
        weighted_rows(purchases, menu, lines)
        .groupBy("customer_id", "product_name")
        .agg(F.sum("units").cast("long").alias("times_purchased"))
    )


CUSTOMER_ITEM_COUNTS_SQL = """
SELECT p.customer_id, m.product_name, COUNT(*) AS times_purchased
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id, m.product_name
"""


def favorite_items(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Each customer's most bought item names, ties kept; ``item_rank`` is always 1.

    The window runs over per-customer item counts, at most one row per item
    name per customer, so a heavy customer is a small partition here.
    """
    counts = customer_item_counts(purchases, menu, lines)
    top = keep_top_rank(
        counts, ["customer_id"], [F.col("times_purchased").desc()], rank_col="item_rank"
    )
    return top.select(
        "product_name", "customer_id", "times_purchased", F.col("item_rank").cast("int")
    )


FAVORITE_ITEMS_SQL = """
WITH counts AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS times_purchased
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY p.customer_id, m.product_name
), most AS (
  SELECT customer_id, MAX(times_purchased) AS top_count FROM counts GROUP BY customer_id
)
SELECT c.product_name, c.customer_id, c.times_purchased, CAST(1 AS INTEGER) AS item_rank
FROM counts c JOIN most t
  ON c.customer_id IS NOT DISTINCT FROM t.customer_id AND c.times_purchased = t.top_count
"""


def first_items(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Distinct item names each customer bought on their own first dated buying day."""
    days = purchase_lines(
        weighted_rows(purchases, menu, lines).where(F.col("order_date").isNotNull()),
        ["customer_id", "order_date", "product_name"],
    )
    first = keep_top_rank(days, ["customer_id"], [F.col("order_date").asc()])
    return first.select("customer_id", "product_name")


FIRST_ITEMS_SQL = """
WITH dated AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
), firsts AS (
  SELECT customer_id, MIN(order_date) AS first_date FROM dated GROUP BY customer_id
)
SELECT DISTINCT d.customer_id, d.product_name
FROM dated d JOIN firsts f
  ON d.customer_id IS NOT DISTINCT FROM f.customer_id AND d.order_date = f.first_date
"""


def best_selling_items(
    purchases: DataFrame, menu: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """The item name or names bought most often, with their count; ties kept.

    The maximum is a window over the per-name counts, one row per item name,
    so purchases are scanned once.
    """
    counts = item_purchase_counts(purchases, menu, lines)
    most = F.max("times_purchased").over(Window.partitionBy())
    return counts.withColumn("_most", most).where(F.col("times_purchased") == F.col("_most")).drop(
        "_most"
    )


BEST_SELLING_ITEMS_SQL = """
WITH counts AS (
  SELECT m.product_name, COUNT(m.product_name) AS times_purchased
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  GROUP BY m.product_name
)
SELECT * FROM counts WHERE times_purchased = (SELECT MAX(times_purchased) FROM counts)
"""


def top_spenders(purchases: DataFrame, menu: DataFrame, k: int = 100) -> DataFrame:
    """Customers whose spend rank is at most ``k``, keeping ties at the cut.

    A global rank window would put every customer in one task. Instead the
    ``k`` largest totals are found with a distributed top-k (each partition
    keeps its own ``k`` best), their minimum becomes the cut, and only the
    customers at or above the cut are ranked. Spend per customer is
    checkpointed once and read by both steps.
    """
    spend = materialize(
        customer_spend(purchases, menu).where(
            F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()
        )
    )
    cut = (
        spend.orderBy(F.col("total_amount").desc())
        .limit(k)
        .agg(F.min("total_amount"))
        .scalar()
    )
    leaders = spend.where(F.col("total_amount") >= cut)
    rank = F.rank().over(Window.orderBy(F.col("total_amount").desc()))
    return leaders.select(
        "customer_id", "total_amount", rank.cast("int").alias("spend_rank")
    )


TOP_SPENDERS_SQL = """
WITH spend AS (
  SELECT p.customer_id, SUM(m.price) AS total_amount
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL
  GROUP BY p.customer_id
), ranked AS (
  SELECT customer_id, total_amount,
         CAST(RANK() OVER (ORDER BY total_amount DESC) AS INTEGER) AS spend_rank
  FROM spend WHERE total_amount IS NOT NULL
)
SELECT * FROM ranked WHERE spend_rank <= 100
"""


def daily_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Priced purchases, distinct buyers and revenue for each dated order day.

    Aggregating per day and customer first, then per day, counts the buyers
    as day-customer rows, without a separate distinct aggregation.
    """
    buyers = (
        priced(purchases.where(F.col("order_date").isNotNull()), menu)
        .groupBy("order_date", "customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("amount"))
    )
    return buyers.groupBy("order_date").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.count("customer_id").alias("customers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
    )


DAILY_REVENUE_SQL = """
SELECT p.order_date, COUNT(*) AS purchases, COUNT(DISTINCT p.customer_id) AS customers,
       COALESCE(SUM(m.price), 0) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY p.order_date
"""


def monthly_item_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase count and revenue of each item name in each calendar month."""
    return (
        priced(purchases.where(F.col("order_date").isNotNull()), menu)
        .groupBy(month_start(F.col("order_date")).alias("month"), "product_name")
        .agg(
            F.count(F.lit(1)).alias("times_purchased"),
            F.coalesce(F.sum("price"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
        )
    )


MONTHLY_ITEM_COUNTS_SQL = """
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, m.product_name,
       COUNT(*) AS times_purchased, COALESCE(SUM(m.price), 0) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, 2
"""


def top_items_per_month(purchases: DataFrame, menu: DataFrame, k: int = 3) -> DataFrame:
    """Item names whose dense count rank within their month is at most ``k``."""
    counts = monthly_item_counts(purchases, menu)
    top = keep_top_rank(
        counts, ["month"], [F.col("times_purchased").desc()], rank_col="item_rank", max_rank=k
    )
    return top.select(
        "month", "product_name", "times_purchased", F.col("item_rank").cast("int")
    )


TOP_ITEMS_PER_MONTH_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, m.product_name,
         COUNT(*) AS times_purchased
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT c.*,
         CAST(1 + (SELECT COUNT(DISTINCT o.times_purchased) FROM counts o
                   WHERE o.month = c.month AND o.times_purchased > c.times_purchased)
              AS INTEGER) AS item_rank
  FROM counts c
)
SELECT * FROM ranked WHERE item_rank <= 3
"""


def daily_price_rank(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each priced purchase with the dense rank of its price within its day.

    Ranking every purchase in a window per day would put a whole day in one
    task. The rank only depends on the day's distinct prices, so those are
    ranked (a table of days times menu prices) and joined back on the
    null-safe pair (order_date, price). The ranked table is materialized and
    broadcast when its row count is within a proven bound, so the purchases
    are never shuffled for the join.
    """
    sales = priced(purchases, menu).select("customer_id", "order_date", "product_name", "price")
    day_prices = sales.select("order_date", "price").distinct()
    rank = F.dense_rank().over(
        Window.partitionBy("order_date").orderBy(F.col("price").desc_nulls_last())
    )
    ranks = broadcast_if_bounded(
        day_prices.select(
            F.col("order_date").alias("rank_date"),
            F.col("price").alias("rank_price"),
            rank.cast("int").alias("price_rank"),
        )
    )
    joined = sales.join(
        ranks,
        F.col("order_date").eqNullSafe(F.col("rank_date"))
        & F.col("price").eqNullSafe(F.col("rank_price")),
        "inner",
    )
    return joined.select("customer_id", "order_date", "product_name", "price", "price_rank")


DAILY_PRICE_RANK_SQL = """
WITH sales AS (
  SELECT p.customer_id, p.order_date, m.product_name, m.price
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
), day_prices AS (
  SELECT DISTINCT order_date, price FROM sales
), ranks AS (
  SELECT d.order_date, d.price,
         CAST(1 + (SELECT COUNT(DISTINCT h.price) FROM day_prices h
                   WHERE h.order_date IS NOT DISTINCT FROM d.order_date
                     AND h.price IS NOT NULL
                     AND (d.price IS NULL OR h.price > d.price)) AS INTEGER) AS price_rank
  FROM day_prices d
)
SELECT s.customer_id, s.order_date, s.product_name, s.price, r.price_rank
FROM sales s JOIN ranks r
  ON s.order_date IS NOT DISTINCT FROM r.order_date AND s.price IS NOT DISTINCT FROM r.price
"""


def customer_summary(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """One profile row per customer code found in purchases or members.

    Purchases are aggregated per customer and day, then per customer (both
    with map-side partial aggregation; counting the day rows gives the visit
    days without a separate distinct aggregation), and the one-row-per-customer
    result is outer-joined with members, so the join never sees raw purchase
    rows.
    """
    days = (
        with_menu(purchases.where(F.col("customer_id").isNotNull()), menu)
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("amount"))
    )
    stats = days.groupBy("customer_id").agg(
        F.sum("purchases").alias("purchases"),
        F.count("order_date").alias("visit_days"),
        F.sum("amount").alias("total_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    profile = stats.join(
        members.select("customer_id", "join_date", F.lit(True).alias("_member")),
        "customer_id",
        "full",
    )
    return profile.select(
        "customer_id",
        F.coalesce(F.col("_member"), F.lit(False)).alias("is_member"),
        "join_date",
        F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.col("visit_days"), F.lit(0)).cast("long").alias("visit_days"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("total_amount"),
        "first_order_date",
        "last_order_date",
    )


CUSTOMER_SUMMARY_SQL = """
WITH stats AS (
  SELECT p.customer_id, COUNT(*) AS purchases, COUNT(DISTINCT p.order_date) AS visit_days,
         SUM(m.price) AS total_amount, MIN(p.order_date) AS first_order_date,
         MAX(p.order_date) AS last_order_date
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL
  GROUP BY p.customer_id
)
SELECT COALESCE(s.customer_id, b.customer_id) AS customer_id,
       b.customer_id IS NOT NULL AS is_member, b.join_date,
       COALESCE(s.purchases, 0) AS purchases, COALESCE(s.visit_days, 0) AS visit_days,
       COALESCE(s.total_amount, 0) AS total_amount, s.first_order_date, s.last_order_date
FROM stats s FULL JOIN members b ON s.customer_id = b.customer_id
"""
