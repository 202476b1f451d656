"""Corrections of sales already recorded: missing order dates and customers who left."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.functions.expressions import utc_date
from punchcard.operators.lineage import materialize
from punchcard.operators.relations import broadcast_if_bounded
from punchcard.plans.maintenance import latest_member_events
from punchcard.sources.tables import PURCHASES_SCHEMA
from punchcard.sources.versioned import VersionedTable

# First day whose sales the tills kept with their time.
TIMED_SINCE = "2024-01-01"

SALE = ("customer_id", "product_id", "day")


def same_sale(one: DataFrame, other: DataFrame) -> Column:
    """Equal customer, product and day, null being equal to null."""
    return one["customer_id"].eqNullSafe(other["customer_id"]) & (
        one["product_id"].eqNullSafe(other["product_id"]) & (one["day"] == other["day"])
    )


def sales_by_day(purchases: DataFrame, timed_purchases: DataFrame) -> DataFrame:
    """Rows of both tables as sales on a ``day``: ``excess`` 1 if timed, -1 if in ``purchases``."""
    timed = timed_purchases.select(
        "customer_id", "product_id", utc_date(F.col("ordered_at")).alias("day"), F.lit(1).alias("excess")
    )
    dated = purchases.where("order_date IS NOT NULL").select(
        "customer_id", "product_id", F.col("order_date").alias("day"), F.lit(-1).alias("excess")
    )
    return timed.unionByName(dated)


def recover_order_dates(purchases: DataFrame, timed_purchases: DataFrame) -> DataFrame:
    """Purchases with missing order dates filled in where the tills' times confirm them.

    A row most likely arrived the night after its order. Undated rows of one customer,
    product and likely day get that day if the tills kept at least as many sales of it
    that no dated row accounts for; otherwise all of them stay undated.
    """
    arrived = F.date_sub(utc_date(F.col("loaded_at")), 1)
    undated = purchases.where("order_date IS NULL").withColumn("day", arrived)
    missing = broadcast_if_bounded(undated.groupBy(*SALE).agg(F.count("*").alias("rows")))
    sales = sales_by_day(purchases, timed_purchases)
    confirmed = (
        sales.join(missing, same_sale(sales, missing))
        .groupBy(*(missing[c] for c in (*SALE, "rows")))
        .agg(F.sum("excess").alias("excess"))
        .where("excess >= rows")
        .select(*SALE, F.col("day").alias("found"))
    )
    confirmed = broadcast_if_bounded(confirmed)
    filled = undated.join(confirmed, same_sale(undated, confirmed), "left").select(
        undated["customer_id"], F.col("found").alias("order_date"), undated["product_id"], "loaded_at"
    )
    fields = PURCHASES_SCHEMA.fieldNames()
    return purchases.where("order_date IS NOT NULL").select(*fields).unionByName(filled)


def repair_order_dates(
    spark: SparkSession, purchases: DataFrame, timed_purchases: DataFrame, root: str
) -> DataFrame:
    """Publish purchases with recovered order dates, and where the two tables still differ.

    Replaces two tables under ``root``: ``purchases``, which is returned, and
    ``differences``, the number of sales per day that only one of the tables has.
    """
    table = VersionedTable(spark, f"{root}/purchases")
    table.replace(recover_order_dates(purchases, timed_purchases))
    repaired = table.read()
    differences = (
        sales_by_day(repaired, timed_purchases)
        .where(F.col("day") >= F.lit(TIMED_SINCE).cast("date"))
        .groupBy(*SALE)
        .agg(F.abs(F.sum("excess")).alias("sales"))
        .groupBy(F.col("day").alias("order_date"))
        .agg(F.sum("sales").alias("sales"))
        .where("sales > 0")
    )
    VersionedTable(spark, f"{root}/differences").replace(differences)
    return repaired


ORDER_DATE_REPAIR_SQL = """
WITH undated AS (
  SELECT *, CAST(loaded_at AS DATE) - 1 AS day,
         COUNT(*) OVER (PARTITION BY customer_id, product_id, CAST(loaded_at AS DATE)) AS n
  FROM purchases WHERE order_date IS NULL
)
SELECT customer_id, order_date, product_id, loaded_at FROM purchases WHERE order_date IS NOT NULL
UNION ALL
SELECT customer_id,
       CASE WHEN (SELECT COUNT(*) FROM timed_purchases t
                  WHERE t.customer_id IS NOT DISTINCT FROM u.customer_id
                    AND t.product_id IS NOT DISTINCT FROM u.product_id
                    AND CAST(t.ordered_at AS DATE) = u.day)
               - (SELECT COUNT(*) FROM purchases p
                  WHERE p.customer_id IS NOT DISTINCT FROM u.customer_id
                    AND p.product_id IS NOT DISTINCT FROM u.product_id AND p.order_date = u.day) >= n
            THEN day END AS order_date,
       product_id, loaded_at
FROM undated u
"""


def comparable_code(code: Column) -> Column:
    """A customer code without white space at its ends, A to Z in upper case."""
    return F.translate(F.btrim(code, F.lit(" \t\n\r")), ascii_lowercase, ascii_uppercase)


def codes_naming(table: DataFrame, leavers: DataFrame) -> DataFrame:
    """The ``customer_id`` values of a table that name a leaver, with their number of rows.

    A value can hold several codes between semicolons.
    """
    whole = F.col("customer_id")
    parts = F.array_distinct(
        F.transform(F.concat(F.array(whole), F.split(whole, ";")), comparable_code)
    )
    return (
        table.where(whole.isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("rows"))
        .select("*", F.explode(parts).alias("code"))
        .join(leavers, "code", "left_semi")
        .select("customer_id", "rows")
        .distinct()
    )


def anonymise_leavers(
    spark: SparkSession, tables: dict[str, DataFrame], member_updates: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Publish tables in which no ``customer_id`` names a customer who left the programme.

    Such values become null; all rows and other values stay. A customer left if the last
    valid event about them is a delete. Each table is replaced under ``root`` by its name,
    and ``changes`` says how many rows of each were changed, without any code.
    """
    left = latest_member_events(member_updates).where("change_type = 'delete'")
    leavers = materialize(left.select(comparable_code(F.col("customer_id")).alias("code")).distinct())
    published, changes = {}, []
    for name, table in tables.items():
        named = broadcast_if_bounded(codes_naming(table, leavers))
        changes.append((name, named.agg(F.sum("rows")).first()[0] or 0))
        kept = F.when(F.col("rows").isNull(), F.col("customer_id")).alias("customer_id")
        target = VersionedTable(spark, f"{root}/{name}")
        target.replace(
            table.join(named, "customer_id", "left").select(
                *(kept if c == "customer_id" else c for c in table.columns)
            )
        )
        published[name] = target.read()
    VersionedTable(spark, f"{root}/changes").replace(
        spark.createDataFrame(changes, "table_name string, rows long")
    )
    return published


LEAVERS_ANONYMISE_SQL = f"""
WITH events AS (
  SELECT DISTINCT update_id, customer_id, changed_at,
         lower(regexp_replace(change_type, '^\\s+|\\s+$', '', 'g')) AS kind
  FROM member_updates
  WHERE customer_id IS NOT NULL
    AND lower(regexp_replace(change_type, '^\\s+|\\s+$', '', 'g')) IN ('upsert', 'delete')
), leavers AS (
  SELECT translate(trim(customer_id, E' \\t\\n\\r'), '{ascii_lowercase}', '{ascii_uppercase}') AS code
  FROM events e
  WHERE kind = 'delete' AND NOT EXISTS (
    SELECT 1 FROM events n WHERE n.customer_id = e.customer_id
      AND (n.changed_at > e.changed_at OR n.changed_at = e.changed_at AND n.update_id > e.update_id))
), codes AS (
  SELECT customer_id, unnest(string_split(customer_id, ';') || [customer_id]) AS part
  FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL)
), named AS (
  SELECT DISTINCT customer_id FROM codes
  WHERE translate(trim(part, E' \\t\\n\\r'), '{ascii_lowercase}', '{ascii_uppercase}')
        IN (SELECT code FROM leavers)
)
SELECT CASE WHEN n.customer_id IS NULL THEN p.customer_id END AS customer_id,
       p.order_date, p.product_id, p.loaded_at
FROM purchases p LEFT JOIN named n ON n.customer_id = p.customer_id
"""
