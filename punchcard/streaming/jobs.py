"""Streaming versions of the loyalty jobs.

Every job reads a stream of arriving files, writes through an exactly-once
sink (see :mod:`punchcard.streaming.sinks`) and keeps its progress in a
checkpoint folder under its output root, so a stopped job restarts where it
left off. Each function runs its query until the files present have been
processed (``availableNow``) and returns the result table; calling it again
later picks up files that arrived in between.

Output layout under ``root``: ``result`` (the job's table), side outputs such
as ``quarantine`` or ``late``, and ``_checkpoints/<name>`` for the streams.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.expressions import (
    AMOUNT_TYPE,
    DEFAULT_BONUS_ITEMS,
    DEFAULT_MULTIPLIER,
    DEFAULT_RATE,
    arrived_late,
    delay_days,
)
from punchcard.operators.relations import priced
from punchcard.plans.balances import BALANCE_SCHEMA
from punchcard.plans.ledger import flagged_purchases
from punchcard.plans.maintenance import (
    MEMBERS_UPSERT_SQL,
    apply_member_events,
    initial_member_state,
    member_state,
    quarantine_member_events,
    visible_members,
)
from punchcard.plans.points import member_points
from punchcard.sources.tables import PURCHASES_SCHEMA
from punchcard.sources.versioned import VersionedTable
from punchcard.streaming.sinks import (
    append_files,
    applied_batch,
    latest_per_key,
    merge_batches,
    merge_on_read,
    read_resolved,
    run,
    summed_per_key,
)


def _paths(root: str, name: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/{name}", f"{root}/_checkpoints/{name}"


def _read_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a file sink, or none before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


# --- ingestion -------------------------------------------------------------


def ingest_purchase_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep a curated purchases table current from a stream, quarantining incomplete rows.

    Valid rows (customer_id, order_date and product_id present) are appended
    unchanged; the others go to ``quarantine`` with a reason. One query reads
    each arriving file once and writes both tables from its micro-batch; each
    table records the batch ids it holds, so a replayed batch is written to
    neither twice. Returns the curated rows.
    """
    valid = (
        F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("product_id").isNotNull()
    )
    reason = F.concat_ws(
        "; ",
        *[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in PURCHASES_SCHEMA.fieldNames()[:3]],
    )
    curated_root, ckpt = _paths(root, "curated")
    quarantine_root, _ = _paths(root, "quarantine")

    def merge(batch: DataFrame, curated: VersionedTable, batch_id: int) -> None:
        quarantine = VersionedTable(spark, quarantine_root)
        if batch_id > applied_batch(quarantine.current()):
            held = batch.where(~valid).select("*", reason.alias("reason"))
            quarantine.append(held, {"batch_id": batch_id})
        curated.append(batch.where(valid), {"batch_id": batch_id})

    run(merge_batches(stream, spark, curated_root, ckpt, "purchases_ingest", merge))
    return VersionedTable(spark, curated_root).read_or_empty(PURCHASES_SCHEMA)


# --- running aggregates ------------------------------------------------------


SPEND_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_amount", T.DecimalType(22, 2)),
    ]
)

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
    ]
)


def _appending(resolve):
    def merge(batch: DataFrame, table: VersionedTable, batch_id: int) -> None:
        merge_on_read(table, batch, batch_id, resolve)

    return merge


def stream_customer_spend(
    spark: SparkSession, stream: DataFrame, menu: DataFrame, root: str
) -> DataFrame:
    """Running total spend per customer over a purchase stream.

    A stateful streaming aggregation keeps the totals in Spark's state store
    (checkpointed with the query); each micro-batch's changed totals are
    upserted into the result table.
    """
    totals = (
        priced(stream, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast(AMOUNT_TYPE).alias("total_amount"))
    )
    result, ckpt = _paths(root, "result")
    resolve = latest_per_key(["customer_id"])
    run(merge_batches(totals, spark, result, ckpt, "customer_spend", _appending(resolve), "update"))
    return read_resolved(VersionedTable(spark, result), resolve, SPEND_SCHEMA)


def stream_visit_days(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Distinct visit days per customer over a purchase stream.

    The table ``visits`` holds the (customer, day) pairs seen so far. A
    micro-batch is reduced to its distinct pairs, first within each map task, and
    these are added; pairs that the table holds already are merged when it is
    read. Repeated and late rows for a counted day therefore change nothing.
    """

    def pairs(rows: DataFrame) -> DataFrame:
        return rows.select(*VISITS_SCHEMA.fieldNames()).distinct()

    def merge(batch: DataFrame, table: VersionedTable, batch_id: int) -> None:
        merge_on_read(table, pairs(batch), batch_id, pairs)

    visits, ckpt = _paths(root, "visits")
    run(merge_batches(stream, spark, visits, ckpt, "visit_days", merge))
    seen = read_resolved(VersionedTable(spark, visits), pairs, VISITS_SCHEMA)
    return seen.groupBy("customer_id").agg(F.count("order_date").alias("visit_days"))


def stream_member_points(
    spark: SparkSession,
    stream: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    root: str,
    bonus_items: Sequence[str] = DEFAULT_BONUS_ITEMS,
    rate: int = DEFAULT_RATE,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Running member points over a purchase stream, against fixed menu and members.

    Each micro-batch is reduced to points per member with the batch member
    points plan (purchases aggregated per customer and day before the members
    join) and added to the stored balances.
    """

    resolve = summed_per_key(["customer_id"], {"total_points": "decimal(25,2)"})

    def merge(batch: DataFrame, table: VersionedTable, batch_id: int) -> None:
        earned = member_points(batch, menu, members, bonus_items, rate, multiplier)
        merge_on_read(table, earned, batch_id, resolve)

    result, ckpt = _paths(root, "result")
    run(merge_batches(stream, spark, result, ckpt, "member_points", merge))
    return read_resolved(VersionedTable(spark, result), resolve, BALANCE_SCHEMA)


# --- per-row outputs -----------------------------------------------------------


def stream_purchase_flags(
    spark: SparkSession, stream: DataFrame, menu: DataFrame, members: DataFrame, root: str
) -> DataFrame:
    """Append each streamed priced purchase with its Y/N member flag."""

    def merge(batch: DataFrame, table: VersionedTable, batch_id: int) -> None:
        table.append(flagged_purchases(batch, menu, members), {"batch_id": batch_id})

    result, ckpt = _paths(root, "result")
    run(merge_batches(stream, spark, result, ckpt, "purchase_flags", merge))
    flags = flagged_purchases(spark.createDataFrame([], PURCHASES_SCHEMA), menu, members)
    return VersionedTable(spark, result).read_or_empty(flags.schema)


LATE_SCHEMA = T.StructType(
    PURCHASES_SCHEMA.fields + [T.StructField("delay_days", T.IntegerType())]
)


def stream_late_arrivals(
    spark: SparkSession, stream: DataFrame, root: str, lateness_days: int = 3
) -> DataFrame:
    """Append purchase rows that reached the feed ``lateness_days`` or more after their day."""
    late = stream.where(arrived_late(F.col("order_date"), F.col("loaded_at"), lateness_days)).select(
        "*", delay_days(F.col("order_date"), F.col("loaded_at")).alias("delay_days")
    )
    result, ckpt = _paths(root, "result")
    run(append_files(late, result, ckpt, "late_arrivals"))
    return _read_files(spark, result, LATE_SCHEMA)


# --- event-time counts with a lateness allowance -----------------------------

DAILY_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("times_purchased", T.LongType()),
    ]
)


def stream_daily_item_counts(
    spark: SparkSession,
    stream: DataFrame,
    menu: DataFrame,
    root: str,
    lateness_days: int = 3,
) -> DataFrame:
    """Per-day item counts that close each day ``lateness_days`` after it starts.

    A priced, dated row is on time when it arrives (``loaded_at``) before
    00:00 UTC of ``order_date + lateness_days``; later rows go to the ``late``
    side output and are counted nowhere. The stream's arrival clock is the
    latest ``loaded_at`` seen: once it passes a day's deadline no on-time row
    can still come, so the day's counts are final and are appended to
    ``closed``. Spark's event-time watermark follows the largest order date
    seen rather than arrival time, so the clock is kept in the result table's
    commit state instead. Returns the counts of all days, closed or not.
    """
    result, ckpt = _paths(root, "result")
    late_root, _ = _paths(root, "late")
    closed_root, _ = _paths(root, "closed")

    resolve = summed_per_key(["order_date", "product_name"], {"times_purchased": "bigint"})

    # The closed days are committed last, so a batch counts as applied once they are;
    # after a stop in between, each table skips what it already holds.
    def merge(batch: DataFrame, closed: VersionedTable, batch_id: int) -> None:
        table = VersionedTable(spark, result)
        rows = priced(batch.where(F.col("order_date").isNotNull()), menu)
        is_late = arrived_late(F.col("order_date"), F.col("loaded_at"), lateness_days)
        late = VersionedTable(spark, late_root)
        if batch_id > applied_batch(late.current()):
            late.append(rows.where(is_late), {"batch_id": batch_id})

        head = table.current()
        clock = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        previous_clock = head.state.get("clock_micros") if head else None
        if previous_clock is not None and (clock is None or clock < previous_clock):
            clock = previous_clock
        fresh = (
            rows.where(~is_late)
            .groupBy("order_date", "product_name")
            .agg(F.count(F.lit(1)).alias("times_purchased"))
        )
        if batch_id > applied_batch(head):
            merge_on_read(table, fresh, batch_id, resolve, {"clock_micros": clock})

        closed_head = closed.current()
        if clock is None:
            return
        closed_through = closed_head.state.get("closed_through") if closed_head else None
        # A day D closes at 00:00 UTC of D + lateness_days.
        arrival_day = dt.datetime.fromtimestamp(clock / 1_000_000, dt.timezone.utc).date()
        through = (arrival_day - dt.timedelta(days=lateness_days)).isoformat()
        counts = read_resolved(table, resolve, DAILY_COUNT_SCHEMA)
        newly = counts.where(F.col("order_date") <= F.lit(through).cast("date"))
        if closed_through is not None:
            newly = newly.where(F.col("order_date") > F.lit(closed_through).cast("date"))
        closed.append(newly, {"batch_id": batch_id, "closed_through": through})

    run(merge_batches(stream, spark, closed_root, ckpt, "daily_item_counts", merge))
    return read_resolved(VersionedTable(spark, result), resolve, DAILY_COUNT_SCHEMA)


# --- members -------------------------------------------------------------------


def members_stream_upsert(
    spark: SparkSession, updates: DataFrame, members: DataFrame, root: str
) -> DataFrame:
    """Apply a stream of member change events to the maintained members table.

    Events may arrive in any order: the stored rows remember the event that
    wrote them, so an older event arriving late never overwrites a newer one.
    The table starts from ``members``. Each micro-batch looks up the current
    rows of only the customers it touches, merges its events into them and
    appends the changed rows; readers take each customer's newest row. Invalid
    events go to ``quarantine``.
    """
    quarantine_root, _ = _paths(root, "quarantine")

    def merge(batch: DataFrame, table: VersionedTable, batch_id: int) -> None:
        if batch_id > applied_batch(VersionedTable(spark, quarantine_root).current()):
            quarantine_member_events(spark, batch, quarantine_root, {"batch_id": batch_id})
        apply_member_events(table, members, batch, batch_id)

    result, ckpt = _paths(root, "result")
    run(merge_batches(updates, spark, result, ckpt, "members_upsert", merge))
    table = VersionedTable(spark, result)
    if table.current() is None:
        return visible_members(initial_member_state(members))
    return visible_members(member_state(table))


# Once every row has been read, each stream's result equals a batch question
# over the whole purchases table; these state it in SQL.

PURCHASES_STREAM_INGEST_SQL = """
SELECT customer_id, order_date, product_id, loaded_at FROM purchases
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
"""

STREAM_CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, SUM(m.price) AS total_amount
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

STREAM_VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days
FROM purchases GROUP BY customer_id
"""

STREAM_MEMBER_POINTS_SQL = """
SELECT p.customer_id,
       SUM(m.price * 10 * CASE WHEN m.product_name = 'sushi' THEN 2 ELSE 1 END)
         AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date >= b.join_date
GROUP BY p.customer_id
"""

STREAM_PURCHASE_FLAGS_SQL = """
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN p.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS is_member
FROM purchases p JOIN menu m ON p.product_id = m.product_id
LEFT JOIN members b ON p.customer_id = b.customer_id
"""

STREAM_LATE_ARRIVALS_SQL = """
SELECT customer_id, order_date, product_id, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 86400000000)
            AS INTEGER) AS delay_days
FROM purchases
WHERE order_date IS NOT NULL
  AND loaded_at >= CAST(order_date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

STREAM_DAILY_ITEM_COUNTS_SQL = """
SELECT p.order_date, m.product_name, COUNT(*) AS times_purchased
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
  AND p.loaded_at < CAST(p.order_date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY 1, 2
"""

MEMBERS_STREAM_UPSERT_SQL = MEMBERS_UPSERT_SQL
