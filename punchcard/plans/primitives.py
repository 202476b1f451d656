"""The relational building blocks of the loyalty analyses, each shown on the loyalty tables.

The analyses in this package are compositions of a small set of operations:
scans, projections, filters, inner, range and full outer joins, grouped and
conditional aggregates, rank windows, sorts and two date functions. Each
function here applies one of them on its own, so each can be run, timed and
checked against SQL separately. They follow the same scale rules as the
analyses: anything that joins or ranks purchases per customer works on
compacted lines and expands them to one row per purchase at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.functions.expressions import POINTS_TYPE
from punchcard.operators.relations import (
    PRICED_COLUMNS,
    expand_units,
    keep_top_rank,
    priced,
    priced_lines,
)
from punchcard.plans.ledger import flagged_purchases
from punchcard.plans.purchases import daily_price_rank
from punchcard.sources.tables import Tables, read_table

# The customer code the single-code filter looks up by default: the house account.
HOUSE_ACCOUNT = "CU0000000000"


def _member_lines(t: Tables) -> DataFrame:
    lines = priced_lines(t.purchases, t.menu)
    return lines.join(t.members.select("customer_id", "join_date"), "customer_id", "inner")


# --- scans and projections ------------------------------------------------------


def scan_table(spark: SparkSession, tables_dir: str, name: str = "purchases") -> DataFrame:
    """All rows and columns of one table, read with its declared schema."""
    return read_table(spark, tables_dir, name)


SCAN_TABLE_SQL = "SELECT * FROM purchases"


def project_columns(t: Tables) -> DataFrame:
    """Picked, renamed columns of priced purchases; duplicates kept."""
    return priced(t.purchases, t.menu).select("customer_id", F.col("product_name").alias("item"))


PROJECT_COLUMNS_SQL = """
SELECT p.customer_id, m.product_name AS item
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


def project_star(t: Tables) -> DataFrame:
    """Every column of the menu in its stored order."""
    return t.menu.select("*")


PROJECT_STAR_SQL = "SELECT * FROM menu"


# --- filters and predicates ----------------------------------------------------


def filter_equals(t: Tables, customer_id: str = HOUSE_ACCOUNT) -> DataFrame:
    """Purchases of one customer code, compared exactly."""
    return t.purchases.where(F.col("customer_id") == F.lit(customer_id))


FILTER_EQUALS_SQL = "SELECT * FROM purchases WHERE customer_id = 'CU0000000000'"


def filter_date_compare(t: Tables) -> DataFrame:
    """Priced member purchases strictly before the join date; NULL on either side drops."""
    lines = _member_lines(t).where(F.col("order_date") < F.col("join_date"))
    return expand_units(lines.select(*PRICED_COLUMNS, "join_date", "units"))


FILTER_DATE_COMPARE_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < b.join_date
"""


def filter_and(t: Tables, first: str = "2024-01-01", last: str = "2024-01-31") -> DataFrame:
    """Purchases dated within [first, last]: two comparisons joined by AND."""
    day = F.col("order_date")
    return t.purchases.where((day >= F.lit(first).cast("date")) & (day <= F.lit(last).cast("date")))


FILTER_AND_SQL = """
SELECT * FROM purchases
WHERE order_date >= DATE '2024-01-01' AND order_date <= DATE '2024-01-31'
"""


def predicate_between(t: Tables, promo_days: int = 7) -> DataFrame:
    """Priced member purchases in each member's promotion week, ends included."""
    week = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1)
    )
    lines = _member_lines(t).where(week)
    return expand_units(lines.select(*PRICED_COLUMNS, "join_date", "units"))


PREDICATE_BETWEEN_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date BETWEEN b.join_date AND b.join_date + 6
"""


def case_null_mask(t: Tables) -> DataFrame:
    """Priced member purchases with the price hidden (NULL) before the join date."""
    masked = F.when(F.col("order_date") < F.col("join_date"), F.lit(None)).otherwise(F.col("price"))
    lines = _member_lines(t).select(
        "customer_id", "order_date", "product_name", masked.alias("member_price"), "units"
    )
    return expand_units(lines)


CASE_NULL_MASK_SQL = """
SELECT p.customer_id, p.order_date, m.product_name,
       CASE WHEN p.order_date < b.join_date THEN NULL ELSE m.price END AS member_price
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
"""


def filter_scalar_subquery(t: Tables) -> DataFrame:
    """Purchases on the earliest order date, found by an uncorrelated scalar subquery."""
    first = t.purchases.agg(F.min("order_date")).scalar()
    return t.purchases.where(F.col("order_date") == first)


FILTER_SCALAR_SUBQUERY_SQL = """
SELECT * FROM purchases WHERE order_date = (SELECT MIN(order_date) FROM purchases)
"""


def cte_chain(spark: SparkSession, t: Tables) -> DataFrame:
    """Each member's purchases and spend before joining, written as chained common table expressions.

    The chain prices purchases and sums them per customer and day, attaches
    the join date, keeps the days before joining and totals them. Summing per
    day first keeps the members join to one row per customer and day.
    """
    return spark.sql(
        """
        WITH priced_days AS (
          SELECT p.customer_id, p.order_date, COUNT(*) AS purchases, SUM(m.price) AS spend
          FROM {purchases} p JOIN {menu} m ON p.product_id = m.product_id
          GROUP BY p.customer_id, p.order_date
        ), member_days AS (
          SELECT d.*, b.join_date
          FROM priced_days d JOIN {members} b ON d.customer_id = b.customer_id
        ), before_joining AS (
          SELECT * FROM member_days WHERE order_date < join_date
        )
        SELECT customer_id, SUM(purchases) AS purchases_before,
               CAST(SUM(spend) AS DECIMAL(22,2)) AS spend_before
        FROM before_joining GROUP BY customer_id
        """,
        purchases=t.purchases,
        menu=t.menu,
        members=t.members,
    )


CTE_CHAIN_SQL = """
SELECT p.customer_id, COUNT(*) AS purchases_before, SUM(m.price) AS spend_before
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < b.join_date
GROUP BY p.customer_id
"""


# --- joins ---------------------------------------------------------------------


def join_inner(t: Tables) -> DataFrame:
    """Purchases with their menu item; unknown and NULL product ids drop out."""
    return priced(t.purchases, t.menu)


JOIN_INNER_SQL = """
SELECT p.product_id, p.customer_id, p.order_date, p.loaded_at, m.product_name, m.price
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


def join_three_way(t: Tables) -> DataFrame:
    """Priced purchases of members with the join date attached."""
    return expand_units(_member_lines(t).select(*PRICED_COLUMNS, "join_date", "units"))


JOIN_THREE_WAY_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
"""


def join_date_inequality(t: Tables) -> DataFrame:
    """Priced member purchases on or after the join date."""
    lines = _member_lines(t).where(F.col("order_date") >= F.col("join_date"))
    return expand_units(lines.select(*PRICED_COLUMNS, "join_date", "units"))


JOIN_DATE_INEQUALITY_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date >= b.join_date
"""


def join_date_interval(t: Tables) -> DataFrame:
    """Priced member purchases from the join date to the end of the join month."""
    window = F.col("order_date").between(F.col("join_date"), F.last_day(F.col("join_date")))
    lines = _member_lines(t).where(window)
    return expand_units(lines.select(*PRICED_COLUMNS, "join_date", "units"))


JOIN_DATE_INTERVAL_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price, b.join_date
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date BETWEEN b.join_date AND last_day(b.join_date)
"""


def join_full_outer(t: Tables) -> DataFrame:
    """Priced purchases and members, keeping unmatched rows of both; keys not merged."""
    lines = priced_lines(t.purchases, t.menu)
    members = t.members.select(F.col("customer_id").alias("member_id"), "join_date")
    joined = lines.join(members, F.col("customer_id") == F.col("member_id"), "full")
    return expand_units(
        joined.select(*PRICED_COLUMNS, "member_id", "join_date", "units"), outer=True
    )


JOIN_FULL_OUTER_SQL = """
SELECT s.customer_id, s.order_date, s.product_name, s.price,
       b.customer_id AS member_id, b.join_date
FROM (SELECT p.customer_id, p.order_date, m.product_name, m.price
      FROM purchases p JOIN menu m ON p.product_id = m.product_id) s
FULL JOIN members b ON s.customer_id = b.customer_id
"""


# --- aggregates ------------------------------------------------------------------


def agg_sum(t: Tables) -> DataFrame:
    """Revenue per item name; NULL prices skipped."""
    return (
        priced(t.purchases, t.menu)
        .groupBy("product_name")
        .agg(F.sum("price").cast("decimal(22,2)").alias("revenue"))
    )


AGG_SUM_SQL = """
SELECT m.product_name, SUM(m.price) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY m.product_name
"""


def agg_count_rows(t: Tables) -> DataFrame:
    """Rows per (customer, item name)."""
    return (
        priced(t.purchases, t.menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


AGG_COUNT_ROWS_SQL = """
SELECT p.customer_id, m.product_name, COUNT(*) AS rows
FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY 1, 2
"""


def agg_count_column(t: Tables) -> DataFrame:
    """Named items (non-NULL names) and spend per customer."""
    return (
        priced(t.purchases, t.menu)
        .groupBy("customer_id")
        .agg(
            F.count("product_name").alias("named_items"),
            F.sum("price").cast("decimal(22,2)").alias("amount"),
        )
    )


AGG_COUNT_COLUMN_SQL = """
SELECT p.customer_id, COUNT(m.product_name) AS named_items, SUM(m.price) AS amount
FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY p.customer_id
"""


def agg_count_distinct(t: Tables) -> DataFrame:
    """Distinct non-NULL order dates per product id."""
    return t.purchases.groupBy("product_id").agg(F.count_distinct("order_date").alias("days_sold"))


AGG_COUNT_DISTINCT_SQL = """
SELECT product_id, COUNT(DISTINCT order_date) AS days_sold FROM purchases GROUP BY product_id
"""


def agg_global_min(t: Tables) -> DataFrame:
    """The earliest order date of the whole table, one row (NULL when empty)."""
    return t.purchases.agg(F.min("order_date").alias("first_order_date"))


AGG_GLOBAL_MIN_SQL = "SELECT MIN(order_date) AS first_order_date FROM purchases"


def agg_distinct_rows(t: Tables) -> DataFrame:
    """Distinct (customer, item name) pairs; NULLs equal for distinctness."""
    return priced(t.purchases, t.menu).select("customer_id", "product_name").distinct()


AGG_DISTINCT_ROWS_SQL = """
SELECT DISTINCT p.customer_id, m.product_name
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


def agg_conditional_sum(t: Tables, item: str = "sushi") -> DataFrame:
    """Per customer, price times 20 for ``item`` and times 10 otherwise, summed."""
    weighted = F.when(F.col("product_name") == F.lit(item), F.col("price") * 20).otherwise(
        F.col("price") * 10
    )
    return (
        priced(t.purchases, t.menu)
        .groupBy("customer_id")
        .agg(F.sum(weighted).cast("decimal(25,2)").alias("weighted_total"))
    )


AGG_CONDITIONAL_SUM_SQL = """
SELECT p.customer_id,
       SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS weighted_total
FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY p.customer_id
"""


# --- windows ---------------------------------------------------------------------


def window_popularity_rank(t: Tables) -> DataFrame:
    """Every (customer, item name) count with its dense rank within the customer, most first."""
    counts = (
        priced(t.purchases, t.menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("times_purchased"))
    )
    rank = F.dense_rank().over(
        Window.partitionBy("customer_id").orderBy(F.col("times_purchased").desc())
    )
    return counts.select("*", rank.cast("int").alias("popularity_rank"))


WINDOW_POPULARITY_RANK_SQL = """
WITH counts AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS times_purchased
  FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY 1, 2
)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY times_purchased DESC)
               AS INTEGER) AS popularity_rank
FROM counts
"""


def window_visit_number(t: Tables) -> DataFrame:
    """Each customer's visit days numbered in date order (dense rank)."""
    days = (
        t.purchases.where(F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    number = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date"))
    return days.select("*", number.cast("int").alias("visit_number"))


WINDOW_VISIT_NUMBER_SQL = """
SELECT DISTINCT customer_id, order_date,
       CAST(DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER)
         AS visit_number
FROM purchases WHERE order_date IS NOT NULL
"""


def window_purchase_rank(t: Tables) -> DataFrame:
    """Each priced purchase with its date rank (gaps after ties) among the customer's purchases."""
    lines = priced_lines(t.purchases, t.menu)
    up_to_day = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("order_date").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = Window.partitionBy("customer_id", "order_date")
    rank = F.sum("units").over(up_to_day) - F.sum("units").over(same_day) + 1
    return expand_units(lines.select(*PRICED_COLUMNS, rank.cast("int").alias("purchase_rank"), "units"))


WINDOW_PURCHASE_RANK_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CAST(RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date NULLS FIRST) AS INTEGER)
         AS purchase_rank
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


# --- sorts and top rows ---------------------------------------------------------------


def sort_ascending(t: Tables) -> DataFrame:
    """Purchases ordered by customer, NULL first.

    The order inside a customer is open; the day, product and arrival time
    are added as tie-breakers so the range partitioner can split a customer
    with very many rows across partitions.
    """
    return t.purchases.orderBy(
        F.col("customer_id").asc_nulls_first(),
        F.col("order_date").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("loaded_at").asc_nulls_first(),
    )


SORT_ASCENDING_SQL = "SELECT * FROM purchases ORDER BY customer_id NULLS FIRST"


def top_per_group(t: Tables) -> DataFrame:
    """Per customer, the item names with the largest purchase count; ties kept."""
    counts = (
        priced(t.purchases, t.menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("times_purchased"))
    )
    return keep_top_rank(counts, ["customer_id"], [F.col("times_purchased").desc()])


TOP_PER_GROUP_SQL = """
WITH counts AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS times_purchased
  FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY 1, 2
)
SELECT customer_id, product_name, times_purchased FROM counts
QUALIFY DENSE_RANK() OVER (PARTITION BY customer_id ORDER BY times_purchased DESC) = 1
"""


# --- scalar functions -------------------------------------------------------------------


def date_add_days(t: Tables, days: int = 6) -> DataFrame:
    """Each member's join date and the date ``days`` later (last day of the promotion week)."""
    return t.members.select(
        "customer_id", "join_date", F.date_add(F.col("join_date"), days).alias("promo_end")
    )


DATE_ADD_DAYS_SQL = """
SELECT customer_id, join_date, join_date + 6 AS promo_end FROM members
"""


def date_month_end(t: Tables) -> DataFrame:
    """Each member's join date and the last day of that month."""
    return t.members.select(
        "customer_id", "join_date", F.last_day(F.col("join_date")).alias("month_end")
    )


DATE_MONTH_END_SQL = """
SELECT customer_id, join_date, last_day(join_date) AS month_end FROM members
"""


def math_multiply(t: Tables, rate: int = 10) -> DataFrame:
    """Each menu item's price times ``rate``: the points one purchase earns."""
    return t.menu.select(
        "product_id",
        "product_name",
        "price",
        (F.col("price") * F.lit(rate)).cast(POINTS_TYPE).alias("points"),
    )


MATH_MULTIPLY_SQL = """
SELECT product_id, product_name, price, price * 10 AS points FROM menu
"""


def string_equals(t: Tables, name: str = "sushi") -> DataFrame:
    """Menu rows whose name equals ``name`` exactly (case and white space matter)."""
    return t.menu.where(F.col("product_name") == F.lit(name))


STRING_EQUALS_SQL = "SELECT * FROM menu WHERE product_name = 'sushi'"


def case_when(t: Tables) -> DataFrame:
    """Each priced purchase flagged 'Y' from the member's join date on, otherwise 'N'."""
    return flagged_purchases(t.purchases, t.menu, t.members)


CASE_WHEN_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN p.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS is_member
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members b ON p.customer_id = b.customer_id
"""


def window_daily_price_rank(t: Tables) -> DataFrame:
    """Each priced purchase with the dense rank of its price within its day."""
    return daily_price_rank(t.purchases, t.menu)


WINDOW_DAILY_PRICE_RANK_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CAST(DENSE_RANK() OVER (PARTITION BY p.order_date ORDER BY m.price DESC NULLS LAST)
            AS INTEGER) AS price_rank
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""
