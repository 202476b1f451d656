"""Members' points accounts: what lapses, what is outstanding, and what corrections change.

Purchases and redemptions are summed per customer and day before anything is
ordered by customer, so an account holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punchcard.functions.expressions import TOTAL_POINTS_TYPE, month_start, utc_date
from punchcard.operators.relations import attach_membership, tasks_for
from punchcard.plans.maintenance import (
    MEMBERS_UPSERT_SQL,
    initial_member_state,
    merge_member_events,
    visible_members,
)
from punchcard.plans.points import customer_day_points
from punchcard.plans.visits import member_visits
from punchcard.sources.versioned import VersionedTable


def _points(total: F.Column) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(TOTAL_POINTS_TYPE)


def _earned_by_day(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    days = attach_membership(customer_day_points(purchases, menu), members)
    return days.where(F.col("order_date") >= F.col("join_date")).select(
        "customer_id", F.col("order_date").alias("day"), "points"
    )


def _redeemed_by_day(redemptions: DataFrame) -> DataFrame:
    """Points redeemed per customer and UTC day, each redemption counted once."""
    once = redemptions.dropDuplicates(["redemption_id"]).where(F.col("customer_id").isNotNull())
    return once.groupBy("customer_id", utc_date(F.col("redeemed_at")).alias("day")).agg(
        _points(F.sum("points")).alias("points")
    )


def expired_by_day(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    redemptions: DataFrame,
    months: int = 6,
    as_of: str = "2024-12-31",
) -> DataFrame:
    """Points that lapse on each ``day`` when a member's last visit is ``months`` months ago.

    On the lapse day all that is left goes: points earned less points redeemed
    up to that day, less what lapsed before. What has lapsed in total is thus
    the highest such balance of all lapse days so far, and each lapse adds its
    rise.
    """
    account = Window.partitionBy("customer_id").orderBy("day")
    lapse = F.add_months("visit_date", months)
    following = F.lead("visit_date").over(Window.partitionBy("customer_id").orderBy("visit_date"))
    lapses = (
        member_visits(purchases, members)
        .withColumn("following", following)
        .where(F.col("following").isNull() | (F.col("following") > lapse))
        .where(lapse <= F.lit(as_of).cast("date"))
        .select("customer_id", lapse.alias("day"), F.lit(0).alias("points"), F.lit(True).alias("lapse"))
    )
    earned = _earned_by_day(purchases, menu, members).withColumn("lapse", F.lit(False))
    redeemed = _redeemed_by_day(redemptions).select(
        "customer_id", "day", (-F.col("points")).alias("points"), F.lit(False).alias("lapse")
    )
    balances = (
        earned.unionByName(redeemed)
        .unionByName(lapses)
        .repartition(tasks_for(purchases), "customer_id")
        .groupBy("customer_id", "day")
        .agg(F.sum("points").alias("points"), F.max("lapse").alias("lapse"))
        .withColumn("balance", F.sum("points").over(account))
        .where("lapse")
    )
    earlier = account.rowsBetween(Window.unboundedPreceding, -1)
    lapsed_before = F.greatest(F.max("balance").over(earlier), F.lit(0))
    return (
        balances.withColumn("expired", F.col("balance") - lapsed_before)
        .where("expired > 0")
        .select("customer_id", "day", _points(F.col("expired")).alias("expired"))
    )


def points_expiry(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    redemptions: DataFrame,
    months: int = 6,
    as_of: str = "2024-12-31",
) -> DataFrame:
    """Points that lapse when a member stays away for ``months`` months, by the month they lapse in."""
    expired = expired_by_day(purchases, menu, members, redemptions, months, as_of)
    return expired.select(
        "customer_id",
        month_start(F.col("day")).alias("month"),
        F.col("expired").alias("points_expired"),
    )


EXPIRED_POINTS_CTES = """
WITH RECURSIVE visits AS (
  SELECT DISTINCT p.customer_id, p.order_date AS day
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date >= b.join_date
), lapses AS (
  SELECT customer_id, CAST(day + INTERVAL 6 MONTH AS DATE) AS day,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY day) AS number
  FROM (SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS following FROM visits)
  WHERE day + INTERVAL 6 MONTH <= DATE '2024-12-31'
    AND (following IS NULL OR following > day + INTERVAL 6 MONTH)
), moves AS (
  SELECT p.customer_id, p.order_date AS day,
         m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END AS points
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date >= b.join_date
  UNION ALL
  SELECT customer_id, CAST(redeemed_at AS DATE), -points FROM (SELECT DISTINCT * FROM redemptions)
), balances AS (
  SELECT l.customer_id, l.day, l.number, COALESCE(SUM(v.points), 0) AS balance
  FROM lapses l LEFT JOIN moves v ON v.customer_id = l.customer_id AND v.day <= l.day
  GROUP BY ALL
), expired AS (
  SELECT customer_id, day, number, greatest(balance, 0) AS points, greatest(balance, 0) AS so_far
  FROM balances WHERE number = 1
  UNION ALL
  SELECT b.customer_id, b.day, b.number, greatest(b.balance - e.so_far, 0),
         e.so_far + greatest(b.balance - e.so_far, 0)
  FROM expired e JOIN balances b ON b.customer_id = e.customer_id AND b.number = e.number + 1
)
"""

POINTS_EXPIRY_SQL = f"""{EXPIRED_POINTS_CTES}
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month, points AS points_expired
FROM expired WHERE points > 0
"""


def points_accounts(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    redemptions: DataFrame,
    as_of: str = "2024-12-31",
) -> DataFrame:
    """Every member's points earned, redeemed, expired and outstanding at the end of ``as_of``."""
    upto = F.col("day") <= F.lit(as_of).cast("date")
    none = F.lit(0).cast(TOTAL_POINTS_TYPE)
    moves = (
        _earned_by_day(purchases, menu, members)
        .where(upto)
        .select("customer_id", F.col("points").alias("earned"), none.alias("redeemed"))
        .unionByName(
            _redeemed_by_day(redemptions)
            .where(upto)
            .select("customer_id", none.alias("earned"), F.col("points").alias("redeemed"))
        )
        .groupBy("customer_id")
        .agg(F.sum("earned").alias("earned"), F.sum("redeemed").alias("redeemed"))
    )
    expired = (
        points_expiry(purchases, menu, members, redemptions, as_of=as_of)
        .groupBy("customer_id")
        .agg(F.sum("points_expired").alias("expired"))
    )
    parts = ("earned", "redeemed", "expired")
    accounts = (
        members.select("customer_id")
        .join(moves, "customer_id", "left")
        .join(expired, "customer_id", "left")
        .select("customer_id", *(_points(F.col(c)).alias(c) for c in parts))
    )
    left = F.col("earned") - F.col("redeemed") - F.col("expired")
    return accounts.withColumn("outstanding", left.cast(TOTAL_POINTS_TYPE))


POINTS_ACCOUNTS_SQL = f"""
WITH expiry AS ({POINTS_EXPIRY_SQL}), earned AS (
  SELECT p.customer_id,
         SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END) AS points
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date >= b.join_date AND p.order_date <= DATE '2024-12-31'
  GROUP BY 1
), redeemed AS (
  SELECT customer_id, SUM(points) AS points FROM (SELECT DISTINCT * FROM redemptions)
  WHERE CAST(redeemed_at AS DATE) <= DATE '2024-12-31' GROUP BY 1
), expired AS (
  SELECT customer_id, SUM(points_expired) AS points FROM expiry GROUP BY 1
)
SELECT b.customer_id, COALESCE(e.points, 0) AS earned, COALESCE(r.points, 0) AS redeemed,
       COALESCE(x.points, 0) AS expired,
       COALESCE(e.points, 0) - COALESCE(r.points, 0) - COALESCE(x.points, 0) AS outstanding
FROM members b LEFT JOIN earned e ON e.customer_id = b.customer_id
LEFT JOIN redeemed r ON r.customer_id = b.customer_id
LEFT JOIN expired x ON x.customer_id = b.customer_id
"""


def unmatched_redemptions(redemptions: DataFrame, members: DataFrame) -> DataFrame:
    """Redemptions that fit no account, once each, with the reason."""
    codes = members.select("customer_id", F.lit(True).alias("is_member"))
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null customer_id"))
        .when(F.col("is_member").isNull(), F.lit("not a member"))
        .when(F.col("points").isNull(), F.lit("null points"))
    )
    return (
        redemptions.dropDuplicates(["redemption_id"])
        .join(codes, "customer_id", "left")
        .select(*redemptions.columns, reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def publish_points_accounts(
    spark: SparkSession,
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    redemptions: DataFrame,
    root: str,
) -> DataFrame:
    """Replace the tables ``accounts`` and ``quarantine`` under ``root``; returns the accounts."""
    VersionedTable(spark, f"{root}/quarantine").replace(unmatched_redemptions(redemptions, members))
    table = VersionedTable(spark, f"{root}/accounts")
    table.replace(points_accounts(purchases, menu, members, redemptions))
    return table.read()


def restated_points(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, corrected: DataFrame
) -> DataFrame:
    """Customers whose points differ between two states of the members table.

    Only customers with another join date can differ, so purchases are joined
    with those alone and read once for both totals.
    """
    changed = (
        members.select("customer_id", F.col("join_date").alias("joined_before"))
        .join(
            corrected.select("customer_id", F.col("join_date").alias("joined_after")),
            "customer_id",
            "full",
        )
        .where(~F.col("joined_before").eqNullSafe(F.col("joined_after")))
    )

    def since(joined: str) -> F.Column:
        return _points(F.sum(F.when(F.col("order_date") >= F.col(joined), F.col("points"))))

    return (
        customer_day_points(purchases, menu)
        .join(changed, "customer_id")
        .groupBy("customer_id", "joined_before", "joined_after")
        .agg(
            since("joined_before").alias("points_before"),
            since("joined_after").alias("points_after"),
        )
        .where("points_before != points_after")
        .withColumn(
            "adjustment",
            (F.col("points_after") - F.col("points_before")).cast(TOTAL_POINTS_TYPE),
        )
    )


def post_points_restatement(
    spark: SparkSession,
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    updates: DataFrame,
    root: str,
) -> DataFrame:
    """Post the points that a change feed's corrections add to or take from accounts.

    Each posting in the table at ``root`` says which join date it moved the
    account to. A later run starts from there, so the same feed posts nothing
    twice and a longer one posts only what is new. Returns the whole difference
    that the feed makes to ``members``.
    """
    corrected = visible_members(merge_member_events(initial_member_state(members), updates))
    table = VersionedTable(spark, root)
    head, posted = table.current(), table.read()
    standing, run = members, 0
    if posted is not None:
        run = head.version + 1
        last = posted.groupBy("customer_id").agg(
            F.max_by(F.struct("joined_after"), "run").alias("last")
        )
        standing = (
            members.select("customer_id", "join_date")
            .join(last, "customer_id", "left_anti")
            .unionByName(last.select("customer_id", F.col("last.joined_after").alias("join_date")))
        )
    postings = restated_points(purchases, menu, standing, corrected)
    table.append(postings.withColumn("run", F.lit(run).cast("long")))
    return restated_points(purchases, menu, members, corrected).drop("joined_before", "joined_after")


POINTS_RESTATEMENT_SQL = f"""
WITH corrected AS ({MEMBERS_UPSERT_SQL}), day_points AS (
  SELECT p.customer_id, p.order_date,
         m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END AS points
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
), before AS (
  SELECT d.customer_id, SUM(points) AS total FROM day_points d
  JOIN members b ON d.customer_id = b.customer_id WHERE d.order_date >= b.join_date GROUP BY 1
), after AS (
  SELECT d.customer_id, SUM(points) AS total FROM day_points d
  JOIN corrected b ON d.customer_id = b.customer_id WHERE d.order_date >= b.join_date GROUP BY 1
)
SELECT customer_id, COALESCE(b.total, 0) AS points_before, COALESCE(a.total, 0) AS points_after,
       COALESCE(a.total, 0) - COALESCE(b.total, 0) AS adjustment
FROM before b FULL JOIN after a USING (customer_id)
WHERE COALESCE(a.total, 0) <> COALESCE(b.total, 0)
"""
