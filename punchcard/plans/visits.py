"""Visit patterns: gaps between visit days and runs of consecutive visit days.

Both analyses first reduce purchases to distinct (customer, day) pairs, dealt out
by both; the per-customer windows then hold at most one row per calendar day,
however many purchases a customer made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.expressions import AMOUNT_TYPE
from punchcard.operators.relations import attach_membership, tasks_for


def visit_dates(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL (customer_id, visit_date) pairs, priced or not.

    All days of a customer are in one partition.
    """
    tasks = tasks_for(purchases)
    return (
        purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.col("order_date").alias("visit_date"))
        .repartition(tasks, "customer_id", "visit_date")
        .distinct()
        .repartition(tasks, "customer_id")
    )


def visit_gaps(purchases: DataFrame) -> DataFrame:
    """Each visit day with the customer's previous visit day and the days between."""
    previous = F.lag("visit_date").over(Window.partitionBy("customer_id").orderBy("visit_date"))
    return visit_dates(purchases).select(
        "customer_id",
        "visit_date",
        previous.alias("previous_visit_date"),
    ).withColumn(
        "gap_days", F.datediff("visit_date", "previous_visit_date").cast("int")
    )


VISIT_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, order_date AS visit_date FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT customer_id, visit_date,
       LAG(visit_date) OVER (PARTITION BY customer_id ORDER BY visit_date) AS previous_visit_date,
       CAST(visit_date - LAG(visit_date) OVER (PARTITION BY customer_id ORDER BY visit_date)
            AS INTEGER) AS gap_days
FROM days
"""


def visit_streaks(purchases: DataFrame) -> DataFrame:
    """Maximal runs of consecutive visit days per customer.

    Consecutive days minus their position in the customer's ordered visit
    days give the same anchor date, which identifies the run.
    """
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("visit_date"))
    anchored = visit_dates(purchases).select(
        "customer_id",
        "visit_date",
        F.date_sub(F.col("visit_date"), position).alias("anchor"),
    )
    return (
        anchored.groupBy("customer_id", "anchor")
        .agg(F.min("visit_date").alias("streak_start"), F.max("visit_date").alias("streak_end"))
        .select(
            "customer_id",
            "streak_start",
            "streak_end",
            (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"),
        )
    )


VISIT_STREAKS_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, order_date AS visit_date FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), anchored AS (
  SELECT customer_id, visit_date,
         visit_date - CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY visit_date)
                           AS INTEGER) AS anchor
  FROM days
)
SELECT customer_id, MIN(visit_date) AS streak_start, MAX(visit_date) AS streak_end,
       CAST(MAX(visit_date) - MIN(visit_date) + 1 AS INTEGER) AS days
FROM anchored GROUP BY customer_id, anchor
"""


def repeat_purchase_rate(purchases: DataFrame, within_days: int = 30) -> DataFrame:
    """Share of new customers who came back within ``within_days`` of their first visit.

    Customers are grouped by the month of their first visit day (any purchase
    row counts). ``returned`` counts those with another visit day at most
    ``within_days`` days after the first. Works on distinct visit days, so a
    customer contributes at most one row per calendar day to each shuffle.
    """
    days = visit_dates(purchases)
    firsts = days.groupBy("customer_id").agg(F.min("visit_date").alias("first_visit"))
    gap = F.datediff(F.col("visit_date"), F.col("first_visit"))
    came_back = (
        days.join(firsts, "customer_id", "inner")
        .groupBy("customer_id", "first_visit")
        .agg(F.max(F.when((gap > 0) & (gap <= within_days), 1).otherwise(0)).alias("returned"))
    )
    return (
        came_back.groupBy(F.trunc("first_visit", "month").alias("first_month"))
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.sum("returned").cast("long").alias("returned"),
        )
        .select(
            "first_month",
            "new_customers",
            "returned",
            (F.col("returned") / F.col("new_customers")).cast("double").alias("repeat_rate"),
        )
    )


REPEAT_PURCHASE_RATE_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, order_date AS visit_date FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
  SELECT customer_id, MIN(visit_date) AS first_visit FROM days GROUP BY customer_id
), flags AS (
  SELECT f.customer_id, f.first_visit,
         MAX(CASE WHEN d.visit_date > f.first_visit AND d.visit_date <= f.first_visit + 30
                  THEN 1 ELSE 0 END) AS returned
  FROM firsts f JOIN days d ON d.customer_id = f.customer_id
  GROUP BY f.customer_id, f.first_visit
)
SELECT CAST(date_trunc('month', first_visit) AS DATE) AS first_month,
       COUNT(*) AS new_customers, SUM(returned) AS returned,
       SUM(returned) / COUNT(*) AS repeat_rate
FROM flags GROUP BY 1
"""


def customer_visit_calendar(timed_purchases: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Visits of each customer by weekday (1 is Monday) and three-hour band, in UTC.

    A visit goes on as long as each order comes at most ``gap_hours`` after the
    one before, and counts where its first order falls. Orders are reduced to
    distinct times first, so a customer has at most one row per minute.
    """
    times = (
        timed_purchases.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.unix_micros("ordered_at").alias("at"))
        .distinct()
    )
    before = F.lag("at").over(Window.partitionBy("customer_id").orderBy("at"))
    starts = times.withColumn("before", before).where(
        F.col("before").isNull() | (F.col("at") - F.col("before") > gap_hours * 3_600_000_000)
    )
    hour = F.floor(F.col("at") / 3_600_000_000)
    # The first day of the epoch was a Thursday.
    weekday = F.pmod(F.floor(hour / 24) + 3, F.lit(7)) + 1
    band = F.floor(F.pmod(hour, F.lit(24)) / 3) * 3
    return starts.groupBy(
        "customer_id", weekday.cast("int").alias("weekday"), band.cast("int").alias("hour_band")
    ).agg(F.count("*").alias("visits"))


CUSTOMER_VISIT_CALENDAR_SQL = """
WITH gaps AS (
  SELECT customer_id, ordered_at,
         lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS before
  FROM timed_purchases WHERE customer_id IS NOT NULL
)
SELECT customer_id, CAST(isodow(ordered_at) AS INTEGER) AS weekday,
       CAST(hour(ordered_at) // 3 * 3 AS INTEGER) AS hour_band, COUNT(*) AS visits
FROM gaps WHERE before IS NULL OR ordered_at > before + INTERVAL 2 HOUR
GROUP BY ALL
"""


def visit_of_each_order(timed_purchases: DataFrame, gap_hours: int = 2) -> DataFrame:
    """Each customer's distinct order times with the start of the visit they belong to."""
    in_order = Window.partitionBy("customer_id").orderBy("ordered_at")
    before = F.lag("ordered_at").over(in_order)
    gap = F.unix_micros("ordered_at") - F.unix_micros("before")
    starts = F.when(F.col("before").isNull() | (gap > gap_hours * 3_600_000_000), F.col("ordered_at"))
    return (
        timed_purchases.where(F.col("customer_id").isNotNull())
        .select("customer_id", "ordered_at")
        .distinct()
        .withColumn("before", before)
        .withColumn("starts", starts)
        .select("customer_id", "ordered_at", F.max("starts").over(in_order).alias("visit_start"))
    )


def visit_baskets(
    timed_purchases: DataFrame, menu: DataFrame, gap_hours: int = 2
) -> DataFrame:
    """What each visit's basket held and cost, one row per visit.

    A visit goes on as long as each order comes at most ``gap_hours`` after the
    one before. Every order counts for that; items, amount and names are those
    of products on the menu. Visits are told apart on distinct order times only,
    so the window holds at most one narrow row per minute of a customer.
    """
    orders = timed_purchases.where(F.col("customer_id").isNotNull())
    lines = orders.groupBy("customer_id", "ordered_at", "product_id").agg(
        F.count(F.lit(1)).alias("units")
    )
    times = visit_of_each_order(timed_purchases, gap_hours)
    known = menu.select("product_id", "product_name", "price", F.lit(True).alias("on_menu"))
    return (
        lines.join(known, "product_id", "left")
        .join(times, ["customer_id", "ordered_at"])
        .groupBy("customer_id", "visit_start")
        .agg(
            F.max("ordered_at").alias("visit_end"),
            F.coalesce(F.sum(F.when(F.col("on_menu"), F.col("units"))), F.lit(0)).alias("items"),
            F.coalesce(F.sum(F.col("price") * F.col("units")), F.lit(0))
            .cast(AMOUNT_TYPE)
            .alias("amount"),
            F.array_sort(F.collect_set("product_name")).alias("product_names"),
        )
    )


VISIT_BASKETS_SQL = """
WITH gaps AS (
  SELECT *, lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS before
  FROM timed_purchases WHERE customer_id IS NOT NULL
), numbered AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR ordered_at > before + INTERVAL 2 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY ordered_at) AS visit
  FROM gaps
)
SELECT customer_id, MIN(ordered_at) AS visit_start, MAX(ordered_at) AS visit_end,
       COUNT(m.product_id) AS items, COALESCE(SUM(m.price), 0) AS amount,
       list_sort(list_distinct(list(m.product_name))) AS product_names
FROM numbered n LEFT JOIN menu m ON n.product_id = m.product_id
GROUP BY customer_id, visit
"""


HOUR = 3_600_000_000


def seating_peaks(
    timed_purchases: DataFrame, stay_minutes: int = 60, gap_hours: int = 2
) -> DataFrame:
    """How many visits were going on in each UTC hour, in all and at most at one moment.

    A visit lasts until ``stay_minutes`` after its last order. It is cut at full hours, and
    in each hour arrivals and departures are added up per moment before they are put in
    order, so an hour holds one row per moment however many customers there are.
    """
    visits = (
        visit_of_each_order(timed_purchases, gap_hours)
        .groupBy("customer_id", "visit_start")
        .agg(F.max("ordered_at").alias("visit_end"))
        .select(
            F.unix_micros("visit_start").alias("since"),
            (F.unix_micros("visit_end") + stay_minutes * 60_000_000).alias("until"),
        )
    )
    hours = F.sequence(F.floor(F.col("since") / HOUR), F.floor((F.col("until") - 1) / HOUR))
    comes = F.struct(
        F.greatest("since", F.col("hour") * HOUR).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("visits")
    )
    leaves = F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("visits"))
    moments = (
        visits.select("*", F.explode(hours).alias("hour"))
        .select("hour", F.inline(F.array(comes, leaves)))
        .where(F.col("at") < (F.col("hour") + 1) * HOUR)
        .groupBy("hour", "at")
        .agg(F.sum("change").alias("change"), F.sum("visits").alias("visits"))
    )
    present = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    return (
        moments.withColumn("present", present)
        .groupBy("hour")
        .agg(F.sum("visits").alias("visits"), F.max("present").alias("peak_visits"))
        .select(
            F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("visit_date"),
            F.pmod("hour", F.lit(24)).cast("int").alias("hour"),
            "visits",
            "peak_visits",
        )
    )


SEATING_PEAKS_SQL = f"""
WITH visits AS (
  SELECT visit_start AS since, visit_end + INTERVAL 1 HOUR AS until FROM ({VISIT_BASKETS_SQL})
), hours AS (
  SELECT since, until, unnest(generate_series(
    date_trunc('hour', since), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour
  FROM visits
), totals AS (
  SELECT hour, COUNT(*) AS visits FROM hours GROUP BY hour
), moments AS (
  SELECT DISTINCT hour, greatest(since, hour) AS at FROM hours
), present AS (
  SELECT m.hour, m.at, COUNT(*) AS visits
  FROM moments m JOIN hours v ON v.hour = m.hour AND v.since <= m.at AND v.until > m.at
  GROUP BY ALL
)
SELECT CAST(t.hour AS DATE) AS visit_date, CAST(hour(t.hour) AS INTEGER) AS hour, t.visits,
       MAX(p.visits) AS peak_visits
FROM totals t JOIN present p ON p.hour = t.hour GROUP BY t.hour, t.visits
"""


def member_visits(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Members' distinct visit days from their join date on."""
    return attach_membership(visit_dates(purchases), members).where(
        F.col("visit_date") >= F.col("join_date")
    )


def member_churn_flags(
    purchases: DataFrame, members: DataFrame, days: int = 90, as_of: str = "2024-12-31"
) -> DataFrame:
    """Members who stayed away for ``days`` days after a visit, in the month that happened.

    Only visits from the join date on count. ``returned_on`` is the next visit, if
    any; a member who returns and stays away again is listed again.
    """
    visits = member_visits(purchases, members)
    following = F.lead("visit_date").over(Window.partitionBy("customer_id").orderBy("visit_date"))
    reached = F.date_add("visit_date", days)
    return (
        visits.withColumn("returned_on", following)
        .where(F.col("returned_on").isNull() | (F.col("returned_on") > reached))
        .where(reached <= F.lit(as_of).cast("date"))
        .select(
            "customer_id",
            F.trunc(reached, "month").alias("month"),
            F.col("visit_date").alias("last_visit_date"),
            "returned_on",
        )
    )


MEMBER_CHURN_FLAGS_SQL = """
WITH visits AS (
  SELECT DISTINCT p.customer_id, p.order_date
  FROM purchases p JOIN members m ON p.customer_id = m.customer_id
  WHERE p.order_date >= m.join_date
), next_visits AS (
  SELECT customer_id, order_date,
         (SELECT MIN(b.order_date) FROM visits b
          WHERE b.customer_id = a.customer_id AND b.order_date > a.order_date) AS returned_on
  FROM visits a
)
SELECT customer_id, CAST(date_trunc('month', order_date + 90) AS DATE) AS month,
       order_date AS last_visit_date, returned_on
FROM next_visits
WHERE order_date + 90 <= DATE '2024-12-31'
  AND (returned_on IS NULL OR returned_on > order_date + 90)
"""
