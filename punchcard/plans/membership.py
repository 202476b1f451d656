"""Analyses that relate purchases to loyalty membership.

``members`` grows with the customer base, so it is never forced into a
broadcast; joining it means shuffling purchases by customer. Purchases are
therefore first compacted to one line per customer, day and item (see
:mod:`punchcard.operators.relations`), which bounds what the heaviest customer
contributes to that shuffle by the number of days times items. Analyses that
return one row per purchase expand the lines again only after every join and
window has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchcard.functions.expressions import AMOUNT_TYPE, month_index, month_start
from punchcard.operators.relations import (
    PRICED_COLUMNS,
    attach_membership,
    expand_units,
    keep_top_rank,
    priced,
    priced_lines,
    priced_rows,
    purchase_lines,
    times_units,
)


def _known(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def member_lines(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Priced purchase lines of members, with each member's join date.

    ``lines``, when given, is ``priced_lines(purchases, menu)`` computed once
    and shared between analyses; every analysis here accepts it and gives the
    same result.
    """
    if lines is None:
        lines = purchase_lines(priced_rows(_known(purchases), menu), PRICED_COLUMNS)
    return attach_membership(_known(lines), members)


def _items_on_ranked_day(lines: DataFrame, latest: bool) -> DataFrame:
    order = F.col("order_date").desc() if latest else F.col("order_date").asc()
    day = keep_top_rank(lines, ["customer_id"], [order])
    return expand_units(day.select("customer_id", "product_name", "units"))


def first_items_as_member(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Every purchase on each member's first buying day on or after joining."""
    kept = member_lines(purchases, menu, members, lines).where(
        F.col("order_date") >= F.col("join_date")
    )
    return _items_on_ranked_day(kept, latest=False)


FIRST_ITEMS_AS_MEMBER_SQL = """
WITH kept AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date >= b.join_date
), chosen AS (
  SELECT customer_id, MIN(order_date) AS chosen_day FROM kept GROUP BY customer_id
)
SELECT k.customer_id, k.product_name
FROM kept k JOIN chosen c ON k.customer_id = c.customer_id AND k.order_date = c.chosen_day
"""


def earliest_items_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Every purchase on each member's oldest buying day strictly before joining."""
    kept = member_lines(purchases, menu, members, lines).where(
        F.col("order_date") < F.col("join_date")
    )
    return _items_on_ranked_day(kept, latest=False)


EARLIEST_ITEMS_BEFORE_JOINING_SQL = """
WITH kept AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date < b.join_date
), chosen AS (
  SELECT customer_id, MIN(order_date) AS chosen_day FROM kept GROUP BY customer_id
)
SELECT k.customer_id, k.product_name
FROM kept k JOIN chosen c ON k.customer_id = c.customer_id AND k.order_date = c.chosen_day
"""


def last_items_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Every purchase on each member's last buying day strictly before joining."""
    kept = member_lines(purchases, menu, members, lines).where(
        F.col("order_date") < F.col("join_date")
    )
    return _items_on_ranked_day(kept, latest=True)


LAST_ITEMS_BEFORE_JOINING_SQL = """
WITH kept AS (
  SELECT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date < b.join_date
), chosen AS (
  SELECT customer_id, MAX(order_date) AS chosen_day FROM kept GROUP BY customer_id
)
SELECT k.customer_id, k.product_name
FROM kept k JOIN chosen c ON k.customer_id = c.customer_id AND k.order_date = c.chosen_day
"""


def member_days(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Per member and buying day: priced items with a name, purchases and spend."""
    rows = _known(lines) if lines is not None else priced_rows(_known(purchases), menu)
    named = F.when(F.col("product_name").isNotNull(), F.col("units")).otherwise(F.lit(0))
    days = rows.groupBy("customer_id", "order_date").agg(
        F.sum("units").alias("purchases"),
        F.sum(named).alias("named_items"),
        F.sum(times_units("price")).alias("amount"),
    )
    return attach_membership(days, members)


def spend_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Item count and spend of each member strictly before the join date."""
    before = member_days(purchases, menu, members, lines).where(
        F.col("order_date") < F.col("join_date")
    )
    return before.groupBy("customer_id").agg(
        F.sum("named_items").cast("long").alias("total_items"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount_spent"),
    )


SPEND_BEFORE_JOINING_SQL = """
SELECT p.customer_id, COUNT(m.product_name) AS total_items, SUM(m.price) AS amount_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < b.join_date
GROUP BY p.customer_id
"""


def spend_before_after_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Purchases and spend of each buying member before and from the join date."""
    days = member_days(purchases, menu, members)
    before = F.col("order_date") < F.col("join_date")

    def side(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0))

    return days.groupBy("customer_id").agg(
        side(before, "purchases").cast("long").alias("items_before"),
        side(before, "amount").cast(AMOUNT_TYPE).alias("amount_before"),
        side(~before, "purchases").cast("long").alias("items_after"),
        side(~before, "amount").cast(AMOUNT_TYPE).alias("amount_after"),
    )


SPEND_BEFORE_AFTER_JOINING_SQL = """
SELECT p.customer_id,
       COUNT(*) FILTER (WHERE p.order_date < b.join_date) AS items_before,
       COALESCE(SUM(m.price) FILTER (WHERE p.order_date < b.join_date), 0) AS amount_before,
       COUNT(*) FILTER (WHERE p.order_date >= b.join_date) AS items_after,
       COALESCE(SUM(m.price) FILTER (WHERE p.order_date >= b.join_date), 0) AS amount_after
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date IS NOT NULL AND b.join_date IS NOT NULL
GROUP BY p.customer_id
"""


def join_day_purchases(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Priced purchases members made on the very day they joined.

    Purchases are compacted to lines before they meet the members, so a heavy
    customer's busy day crosses the shuffle as a few lines, and expanded after.
    """
    joins = members.select(
        "customer_id", F.col("join_date").alias("order_date")
    ).where(F.col("order_date").isNotNull())
    lines = priced_lines(_known(purchases), menu)
    return expand_units(lines.join(joins, ["customer_id", "order_date"]))


JOIN_DAY_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id AND p.order_date = b.join_date
"""


def members_without_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Members whose exact code never appears in purchases."""
    buyers = purchases.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return members.select("customer_id", "join_date").join(buyers, "customer_id", "left_anti")


MEMBERS_WITHOUT_PURCHASES_SQL = """
SELECT b.customer_id, b.join_date FROM members b
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = b.customer_id)
"""


def buyers_without_membership(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Customer codes that buy but are not members, with their purchase row counts."""
    counts = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return counts.join(members.select("customer_id"), "customer_id", "left_anti")


BUYERS_WITHOUT_MEMBERSHIP_SQL = """
SELECT p.customer_id, COUNT(*) AS purchases FROM purchases p
WHERE p.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members b WHERE b.customer_id = p.customer_id)
GROUP BY p.customer_id
"""


def days_from_first_visit_to_join(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Days from each member's first dated purchase to their join date."""
    firsts = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    return attach_membership(firsts, members).select(
        "customer_id",
        "first_order_date",
        "join_date",
        F.datediff("join_date", "first_order_date").cast("int").alias("days_to_join"),
    )


DAYS_FROM_FIRST_VISIT_TO_JOIN_SQL = """
SELECT b.customer_id, MIN(p.order_date) AS first_order_date, b.join_date,
       CAST(b.join_date - MIN(p.order_date) AS INTEGER) AS days_to_join
FROM members b JOIN purchases p ON p.customer_id = b.customer_id
WHERE b.join_date IS NOT NULL AND p.order_date IS NOT NULL
GROUP BY b.customer_id, b.join_date
"""


def member_cohort_activity(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Active members per join-month cohort and months since joining."""
    active_months = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_start(F.col("order_date")).alias("active_month"))
        .distinct()
    )
    cohorts = members.where(F.col("join_date").isNotNull()).select(
        "customer_id", month_start(F.col("join_date")).alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (month_index(F.col("active_month")) - month_index(F.col("cohort_month"))).cast("int")
    activity = (
        active_months.join(cohorts, "customer_id", "inner")
        .select("customer_id", "cohort_month", offset.alias("months_since_join"))
        .where(F.col("months_since_join") >= 0)
        .groupBy("cohort_month", "months_since_join")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return activity.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since_join", "active_members", "cohort_size"
    )


MEMBER_COHORT_ACTIVITY_SQL = """
WITH cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', join_date) AS DATE) AS cohort_month, join_date
  FROM members WHERE join_date IS NOT NULL
), sizes AS (
  SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
), activity AS (
  SELECT c.cohort_month,
         CAST((year(p.order_date) * 12 + month(p.order_date))
              - (year(c.join_date) * 12 + month(c.join_date)) AS INTEGER) AS months_since_join,
         COUNT(DISTINCT c.customer_id) AS active_members
  FROM cohorts c JOIN purchases p ON p.customer_id = c.customer_id
  WHERE p.order_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since_join, a.active_members, s.cohort_size
FROM activity a JOIN sizes s ON a.cohort_month = s.cohort_month
WHERE a.months_since_join >= 0
"""


def monthly_member_revenue(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly purchases and revenue split into member ('Y') and other ('N') purchases."""
    rows = priced(purchases.where(F.col("order_date").isNotNull()), menu)
    days = rows.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("amount")
    )
    flagged = days.join(
        members.select("customer_id", "join_date"), "customer_id", "left"
    ).select(
        month_start(F.col("order_date")).alias("month"),
        F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("is_member"),
        "purchases",
        "amount",
    )
    return flagged.groupBy("month", "is_member").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("revenue"),
    )


MONTHLY_MEMBER_REVENUE_SQL = """
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month,
       CASE WHEN p.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS is_member,
       COUNT(*) AS purchases, COALESCE(SUM(m.price), 0) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, 2
"""


def joining_effect(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    first_month: str = "2023-04-01",
    last_month: str = "2024-09-01",
    months: int = 3,
) -> DataFrame:
    """What joining does to spend: new members against customers who never joined.

    For each join month, the ``months`` calendar months before it are compared with those
    after it, for everyone who bought in the months before. ``effect`` is the mean change of
    the month's new members less that of the others over the same time. Purchases are summed
    per customer and month first; each sum then counts for the few join months around it.
    """
    month = F.trunc("order_date", "month")
    spent = (
        priced(purchases.where("customer_id IS NOT NULL AND order_date IS NOT NULL"), menu)
        .groupBy("customer_id", month.alias("month"))
        .agg(F.coalesce(F.sum("price"), F.lit(0)).cast(AMOUNT_TYPE).alias("amount"))
    )
    joins = members.select(
        "customer_id", F.lit(True).alias("joined"), F.trunc("join_date", "month").alias("own_month")
    )
    offsets = [o for o in range(-months, months + 1) if o]
    around = F.explode(
        F.array(
            *(
                F.struct(F.add_months("month", -o).alias("join_month"), F.lit(o > 0).alias("after"))
                for o in offsets
            )
        )
    )
    changes = (
        spent.join(joins, "customer_id", "left")
        .select("*", around.alias("around"))
        .select("customer_id", "joined", "own_month", "amount", "around.*")
        .where(F.col("join_month").between(F.lit(first_month), F.lit(last_month)))
        .where(F.col("joined").isNull() | (F.col("own_month") == F.col("join_month")))
        .groupBy("customer_id", "joined", "join_month")
        .agg(
            F.sum(F.when(F.col("after"), F.col("amount")).otherwise(-F.col("amount"))).alias("change"),
            F.min("after").alias("only_after"),
        )
        .where("NOT only_after")
    )
    mean = lambda who: (
        F.sum(F.when(who, F.col("change"))).cast("double") / F.nullif(F.count_if(who), F.lit(0))
    )
    member, other = F.col("joined").isNotNull(), F.col("joined").isNull()
    return (
        changes.groupBy("join_month")
        .agg(
            F.count_if(member).alias("members"),
            F.count_if(other).alias("others"),
            mean(member).alias("member_change"),
            mean(other).alias("other_change"),
        )
        .where("members > 0")
        .withColumn("effect", F.col("member_change") - F.col("other_change"))
    )


JOINING_EFFECT_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2023-04-01', DATE '2024-09-01', INTERVAL 1 MONTH)) AS DATE)
         AS join_month
), sales AS (
  SELECT p.customer_id, p.order_date, m.price
  FROM purchases p JOIN menu m ON p.product_id = m.product_id WHERE p.customer_id IS NOT NULL
), changes AS (
  SELECT t.join_month, s.customer_id,
         COALESCE(SUM(s.price) FILTER (WHERE s.order_date >= t.join_month), 0)
         - COALESCE(SUM(s.price) FILTER (WHERE s.order_date < t.join_month), 0) AS change
  FROM months t JOIN sales s
    ON s.order_date >= t.join_month - INTERVAL 3 MONTH AND s.order_date < t.join_month + INTERVAL 4 MONTH
   AND date_trunc('month', s.order_date) <> t.join_month
  GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE s.order_date < t.join_month) > 0
), means AS (
  SELECT c.join_month,
         COUNT(*) FILTER (WHERE date_trunc('month', b.join_date) = c.join_month) AS members,
         COUNT(*) FILTER (WHERE b.customer_id IS NULL) AS others,
         AVG(c.change) FILTER (WHERE date_trunc('month', b.join_date) = c.join_month) AS member_change,
         AVG(c.change) FILTER (WHERE b.customer_id IS NULL) AS other_change
  FROM changes c LEFT JOIN members b ON b.customer_id = c.customer_id GROUP BY 1
)
SELECT *, member_change - other_change AS effect FROM means WHERE members > 0
"""
