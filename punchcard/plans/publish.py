"""Publishing analysis results as tables that readers can rely on.

Each published table is a :class:`~punchcard.sources.versioned.VersionedTable`:
a run writes the new rows to a fresh folder and then switches readers to it
in one step, so a reader sees the previous result or the new one, never a
mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.expressions import (
    DEFAULT_BONUS_ITEMS,
    DEFAULT_MULTIPLIER,
    DEFAULT_PROMO_DAYS,
    DEFAULT_RATE,
)
from punchcard.operators.relations import priced_lines, tasks_for
from punchcard.plans import ledger, membership, points, purchases
from punchcard.sources.tables import Tables
from punchcard.sources.versioned import VersionedTable


def write_ledger_table(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Publish the ranked purchase ledger to ``target``, replacing the previous version."""
    table = VersionedTable(spark, target)
    table.replace(ledger.ranked_purchase_ledger(tables.purchases, tables.menu, tables.members))
    return table.read()


MART_NAMES = (
    "customer_spend",
    "visit_days",
    "opening_day_items",
    "item_purchase_counts",
    "favorite_items",
    "first_items_as_member",
    "earliest_items_before_joining",
    "spend_before_joining",
    "member_points",
    "join_month_points",
    "purchase_ledger",
    "ranked_purchase_ledger",
    "first_items",
    "best_selling_items",
    "last_items_before_joining",
    "customer_points",
    "points_as_of",
)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("analysis", T.StringType()), T.StructField("row_count", T.LongType())]
)


def loyalty_marts(
    tables: Tables,
    bonus_items: Sequence[str] = DEFAULT_BONUS_ITEMS,
    rate: int = DEFAULT_RATE,
    multiplier: int = DEFAULT_MULTIPLIER,
    promo_days: int = DEFAULT_PROMO_DAYS,
    as_of: str = "2024-01-31",
    lines: DataFrame | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """The seventeen loyalty analyses, each as a deferred DataFrame builder.

    ``lines`` is ``priced_lines(purchases, menu)`` to share among the
    analyses; fifteen of them read only it, and visit days and the opening
    day also read purchases.
    """
    p, m, b = tables.purchases, tables.menu, tables.members
    return {
        "customer_spend": lambda: purchases.customer_spend(p, m, lines),
        "visit_days": lambda: purchases.visit_days(p),
        "opening_day_items": lambda: purchases.opening_day_items(p, m, lines),
        "item_purchase_counts": lambda: purchases.item_purchase_counts(p, m, lines),
        "favorite_items": lambda: purchases.favorite_items(p, m, lines),
        "first_items_as_member": lambda: membership.first_items_as_member(p, m, b, lines),
        "earliest_items_before_joining": lambda: membership.earliest_items_before_joining(
            p, m, b, lines
        ),
        "spend_before_joining": lambda: membership.spend_before_joining(p, m, b, lines),
        "member_points": lambda: points.member_points(
            p, m, b, bonus_items, rate, multiplier, lines
        ),
        "join_month_points": lambda: points.join_month_points(
            p, m, b, promo_days, rate, multiplier, lines
        ),
        "purchase_ledger": lambda: ledger.purchase_ledger(p, m, b, lines),
        "ranked_purchase_ledger": lambda: ledger.ranked_purchase_ledger(p, m, b, lines),
        "first_items": lambda: purchases.first_items(p, m, lines),
        "best_selling_items": lambda: purchases.best_selling_items(p, m, lines),
        "last_items_before_joining": lambda: membership.last_items_before_joining(
            p, m, b, lines
        ),
        "customer_points": lambda: points.customer_points(
            p, m, bonus_items, rate, multiplier, lines
        ),
        "points_as_of": lambda: points.points_as_of(
            p, m, b, as_of, bonus_items, promo_days, rate, multiplier, lines
        ),
    }


def lines_by_customer(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The priced lines of ``purchases``, all lines of a customer in one partition."""
    tasks = tasks_for(purchases)
    dealt = purchases.select("customer_id", "order_date", "product_id").repartition(
        tasks, "customer_id", "order_date"
    )
    return priced_lines(dealt, menu).repartition(tasks, "customer_id")


def publish_loyalty_marts(
    spark: SparkSession,
    tables: Tables,
    target: str,
    bonus_items: Sequence[str] = DEFAULT_BONUS_ITEMS,
    rate: int = DEFAULT_RATE,
    multiplier: int = DEFAULT_MULTIPLIER,
    promo_days: int = DEFAULT_PROMO_DAYS,
    as_of: str = "2024-01-31",
    parallelism: int = 4,
) -> DataFrame:
    """Run every loyalty analysis, publish each under ``target``, and write a manifest.

    Purchases are priced and compacted to lines once, and the lines are kept on
    the executors' disks, all of a customer's in one partition. Analyses per
    customer read them there without shuffling them again. Each analysis table is
    replaced atomically on its own, up to ``parallelism`` at a time; the
    manifest, written last, lists every analysis with the row count of the
    version just published. Returns the manifest.
    """
    lines = lines_by_customer(tables.purchases, tables.menu).persist(StorageLevel.DISK_ONLY)
    # Only lines that are already there tell later queries how they are dealt out.
    lines.count()
    builders = loyalty_marts(tables, bonus_items, rate, multiplier, promo_days, as_of, lines)

    def publish(name: str) -> tuple[str, int]:
        table = VersionedTable(spark, f"{target.rstrip('/')}/{name}")
        table.replace(builders[name]())
        return name, table.read().count()

    # The analyses are independent Spark jobs; submitting a few at once keeps
    # the cluster busy while small ones finish.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(publish, MART_NAMES))
    lines.unpersist()
    manifest = VersionedTable(spark, f"{target.rstrip('/')}/_manifest")
    manifest.replace(spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1))
    return manifest.read().select("analysis", F.col("row_count").cast("long"))


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS analysis, COUNT(*) AS row_count FROM ({sql.strip()}) AS t"


def _mart_sql() -> dict[str, str]:
    return {
        "customer_spend": purchases.CUSTOMER_SPEND_SQL,
        "visit_days": purchases.VISIT_DAYS_SQL,
        "opening_day_items": purchases.OPENING_DAY_ITEMS_SQL,
        "item_purchase_counts": purchases.ITEM_PURCHASE_COUNTS_SQL,
        "favorite_items": purchases.FAVORITE_ITEMS_SQL,
        "first_items_as_member": membership.FIRST_ITEMS_AS_MEMBER_SQL,
        "earliest_items_before_joining": membership.EARLIEST_ITEMS_BEFORE_JOINING_SQL,
        "spend_before_joining": membership.SPEND_BEFORE_JOINING_SQL,
        "member_points": points.MEMBER_POINTS_SQL,
        "join_month_points": points.JOIN_MONTH_POINTS_SQL,
        "purchase_ledger": ledger.PURCHASE_LEDGER_SQL,
        "ranked_purchase_ledger": ledger.RANKED_PURCHASE_LEDGER_SQL,
        "first_items": purchases.FIRST_ITEMS_SQL,
        "best_selling_items": purchases.BEST_SELLING_ITEMS_SQL,
        "last_items_before_joining": membership.LAST_ITEMS_BEFORE_JOINING_SQL,
        "customer_points": points.CUSTOMER_POINTS_SQL,
        "points_as_of": points.POINTS_AS_OF_SQL,
    }


# Row count of every published analysis, with the default parameters.
LOYALTY_MARTS_PUBLISH_SQL = "\nUNION ALL\n".join(
    _count_sql(name, sql) for name, sql in _mart_sql().items()
)

LEDGER_TABLE_WRITE_SQL = ledger.RANKED_PURCHASE_LEDGER_SQL
