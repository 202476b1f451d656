"""Which purchases earned the points that a redemption spent.

A member's points stand in a line, those of the oldest purchases first, and each
redemption takes the next ones. Running totals turn that into intervals: every day
covers the stretch of the line that its purchases earned, every redemption the stretch
between the totals spent before and after it. What two stretches share was earned on
that day and spent by that redemption.

The running total of what was spent is built in two steps, over the days of a member and
over the redemptions of a day, so a member with very many redemptions is spread by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punchcard.functions.expressions import TOTAL_POINTS_TYPE, utc_date
from punchcard.plans.accounts import EXPIRED_POINTS_CTES, expired_by_day
from punchcard.plans.points import points_per_purchase_lines

def no_points() -> Column:
    return F.lit(0).cast(TOTAL_POINTS_TYPE)


def points_lines(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, as_of: str
) -> DataFrame:
    """Each member's earning days in order, as ``line``: (order_date, begin, end) in points."""
    in_order = Window.partitionBy("customer_id").orderBy("order_date")
    days = (
        points_per_purchase_lines(purchases, menu, members)
        .where((F.col("points") > 0) & (F.col("order_date") <= F.lit(as_of).cast("date")))
        .groupBy("customer_id", "order_date")
        .agg(F.sum(F.col("points") * F.col("units")).cast(TOTAL_POINTS_TYPE).alias("points"))
        .withColumn("end", F.sum("points").over(in_order).cast(TOTAL_POINTS_TYPE))
    )
    begin = (F.col("end") - F.col("points")).cast(TOTAL_POINTS_TYPE).alias("begin")
    # One entry per calendar day at most.
    return days.groupBy("customer_id").agg(
        F.collect_list(F.struct("order_date", begin, "end")).alias("line")
    )


def redemption_stretches(redemptions: DataFrame, expired: DataFrame, as_of: str) -> DataFrame:
    """Each redemption with the totals spent before (``since``) and after it (``until``)."""
    moves = (
        redemptions.dropDuplicates(["redemption_id"])
        .where(F.col("customer_id").isNotNull() & (F.col("points") != 0))
        .withColumn("day", utc_date(F.col("redeemed_at")))
        .where(F.col("day") <= F.lit(as_of).cast("date"))
    )
    spent = moves.groupBy("customer_id", "day").agg(F.sum("points").cast(TOTAL_POINTS_TYPE).alias("spent"))
    lapsed = expired.select("customer_id", "day", F.col("expired").alias("spent"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = (
        spent.unionByName(lapsed)
        .groupBy("customer_id", "day")
        .agg(F.sum("spent").alias("spent"))
        .select("customer_id", "day", F.coalesce(F.sum("spent").over(earlier), no_points()).alias("opening"))
    )
    upto = Window.partitionBy("customer_id", "day").orderBy("redeemed_at", "redemption_id")
    until = F.col("opening") + F.col("so_far")
    return (
        moves.withColumn("so_far", F.sum("points").over(upto))
        .join(days, ["customer_id", "day"])
        .select(
            "redemption_id",
            "customer_id",
            (until - F.col("points")).cast(TOTAL_POINTS_TYPE).alias("since"),
            until.cast(TOTAL_POINTS_TYPE).alias("until"),
        )
    )


def redemption_funding(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    redemptions: DataFrame,
    as_of: str = "2024-12-31",
) -> DataFrame:
    """For every member's redemption the points it took from each earning day.

    A reversed redemption gives back the points last spent, as negative numbers. Lapsed
    points leave the line at the end of their day. Points that no purchase covers have no
    ``order_date``. The points of a redemption always add up to what it spent.
    """
    expired = expired_by_day(purchases, menu, members, redemptions, as_of=as_of)
    codes = members.select("customer_id")
    none = F.array().cast(f"array<struct<order_date:date,begin:{TOTAL_POINTS_TYPE},end:{TOTAL_POINTS_TYPE}>>")
    stretches = (
        redemption_stretches(redemptions, expired, as_of)
        .join(codes, "customer_id", "left_semi")
        .join(points_lines(purchases, menu, members, as_of), "customer_id", "left")
        .withColumns(
            {
                "line": F.coalesce("line", none),
                "low": F.least("since", "until"),
                "high": F.greatest("since", "until"),
                "sign": F.when(F.col("until") > F.col("since"), 1).otherwise(-1),
            }
        )
    )
    touched = F.filter("line", lambda d: (d["end"] > F.col("low")) & (d["begin"] < F.col("high")))
    shared = lambda d: F.least(d["end"], F.col("high")) - F.greatest(d["begin"], F.col("low"))
    used = F.transform(
        touched,
        lambda d: F.struct(d["order_date"].alias("order_date"), shared(d).cast(TOTAL_POINTS_TYPE).alias("used")),
    )
    covered = F.aggregate("used", no_points(), lambda total, d: (total + d["used"]).cast(TOTAL_POINTS_TYPE))
    outside = F.struct(
        F.lit(None).cast("date").alias("order_date"),
        (F.col("high") - F.col("low") - covered).cast(TOTAL_POINTS_TYPE).alias("used"),
    )
    return (
        stretches.withColumn("used", used)
        .select("redemption_id", "customer_id", "sign", F.inline(F.concat("used", F.array(outside))))
        .where("used > 0")
        .select(
            "redemption_id",
            "customer_id",
            "order_date",
            (F.col("used") * F.col("sign")).cast(TOTAL_POINTS_TYPE).alias("points_used"),
        )
    )


REDEMPTION_FUNDING_SQL = f"""
{EXPIRED_POINTS_CTES}, earned AS (
  SELECT customer_id, day, SUM(points) AS points
  FROM (SELECT p.customer_id, p.order_date AS day,
               m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END AS points
        FROM purchases p JOIN menu m ON p.product_id = m.product_id
        JOIN members b ON p.customer_id = b.customer_id
        WHERE p.order_date >= b.join_date AND p.order_date <= DATE '2024-12-31')
  WHERE points > 0 GROUP BY ALL
), line AS (
  SELECT *, SUM(points) OVER (PARTITION BY customer_id ORDER BY day) AS upto FROM earned
), steps AS (
  SELECT customer_id, redeemed_at AS moment, redemption_id,
         CAST(points AS DECIMAL(25,2)) AS points
  FROM (SELECT DISTINCT * FROM redemptions)
  WHERE points <> 0 AND redeemed_at < TIMESTAMP '2025-01-01'
    AND customer_id IN (SELECT customer_id FROM members)
  UNION ALL
  SELECT customer_id, day + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND, NULL, points
  FROM expired WHERE points > 0
), marks AS (
  SELECT *, SUM(points) OVER (PARTITION BY customer_id ORDER BY moment, redemption_id NULLS LAST
                              ROWS UNBOUNDED PRECEDING) AS mark FROM steps
), stretches AS (
  SELECT redemption_id, customer_id, points, least(mark, mark - points) AS low,
         greatest(mark, mark - points) AS high
  FROM marks WHERE redemption_id IS NOT NULL
), funded AS (
  SELECT s.redemption_id, s.customer_id, l.day AS order_date,
         sign(s.points) * (least(l.upto, s.high) - greatest(l.upto - l.points, s.low)) AS points_used
  FROM stretches s JOIN line l
    ON l.customer_id = s.customer_id AND l.upto > s.low AND l.upto - l.points < s.high
)
SELECT redemption_id, customer_id, order_date, CAST(points_used AS DECIMAL(25,2)) AS points_used
FROM funded
UNION ALL
SELECT s.redemption_id, s.customer_id, NULL,
       CAST(s.points - COALESCE(SUM(f.points_used), 0) AS DECIMAL(25,2)) AS points_used
FROM stretches s LEFT JOIN funded f ON f.redemption_id = s.redemption_id
GROUP BY s.redemption_id, s.customer_id, s.points
HAVING s.points <> COALESCE(SUM(f.points_used), 0)
"""
