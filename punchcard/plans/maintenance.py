"""Loading and maintaining the input tables: menu, curated purchases and members.

Every job writes through :class:`punchcard.sources.versioned.VersionedTable`,
so each run publishes its result in one step. The bookkeeping that makes a
rerun safe (files already loaded, the last change applied) is committed
together with the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punchcard.functions.expressions import normalized_change_type, standard_customer_code
from punchcard.sources.tables import MENU_SCHEMA, PURCHASES_SCHEMA
from punchcard.sources.versioned import (
    VersionedTable,
    latest_per_key,
    merge_on_read,
    read_resolved,
)


class MenuValidationError(ValueError):
    """The menu has NULL or repeated product ids."""


def menu_problems(menu: DataFrame) -> DataFrame:
    """Product ids that are NULL or occur more than once, with their row counts."""
    return (
        menu.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("product_id").isNull() | (F.col("rows") > 1))
    )


def load_menu(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the menu with its declared schema, check its ids, and publish it to ``target``.

    Fails, naming the offending ids, when an id is NULL or repeated; nothing is
    written then. Names and prices are kept exactly as stored.
    """
    menu = spark.read.schema(MENU_SCHEMA).parquet(source)
    bad = menu_problems(menu).orderBy(F.col("product_id").asc_nulls_first()).collect()
    if bad:
        shown = ", ".join("NULL" if r.product_id is None else str(r.product_id) for r in bad)
        raise MenuValidationError(
            f"menu has {len(bad)} NULL or repeated product ids: {shown}; nothing was written"
        )
    table = VersionedTable(spark, target)
    table.replace(menu)
    return table.read()


PURCHASE_KEYS = ("customer_id", "order_date", "product_id")


def _missing_reason() -> F.Column:
    reasons = [
        F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in PURCHASE_KEYS
    ]
    return F.concat_ws("; ", *reasons)


def ingest_purchase_files(
    spark: SparkSession,
    source: str,
    curated_root: str,
    quarantine_root: str,
    file_glob: str | None = None,
) -> DataFrame:
    """Append new purchase files to the curated table, quarantining incomplete rows.

    Files are read with the declared schema. A row is valid when customer_id,
    order_date and product_id are all present; valid rows are appended
    unchanged (identical rows all kept), the others go to the quarantine with
    a reason. Returns the curated table after the run.

    New files are entered first in a table of files, each with the number of
    its run. Both tables remember, in the same commit as their data, the last
    run they hold, so a rerun or a restart after a stop loads every file exactly
    once, and a run handles the names of new files only.
    """
    valid = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col(
        "product_id"
    ).isNotNull()
    files = VersionedTable(spark, f"{quarantine_root}/files")
    _enter_new_files(files, source, file_glob)

    def load(table: VersionedTable, keep: F.Column, *more: F.Column) -> None:
        paths, run = _files_to_load(files, table)
        if paths:
            rows = spark.read.schema(PURCHASES_SCHEMA).parquet(*paths)
            table.append(
                rows.where(keep).select(*PURCHASES_SCHEMA.fieldNames(), *more), {"run": run}
            )

    curated = VersionedTable(spark, curated_root)
    source_file = F.col("_metadata.file_path").alias("source_file")
    load(VersionedTable(spark, quarantine_root), ~valid, _missing_reason().alias("reason"), source_file)
    load(curated, valid)
    return curated.read_or_empty(PURCHASES_SCHEMA)


def _enter_new_files(files: VersionedTable, source: str, file_glob: str | None) -> None:
    """Add the files under ``source`` that aren't in the table of files yet, under a new run."""
    # Only names are selected, so the files themselves aren't opened.
    listing = files.spark.read.format("binaryFile")
    if file_glob:
        listing = listing.option("pathGlobFilter", file_glob)
    found, known, head = listing.load(source).select("path"), files.read(), files.current()
    if known is not None:
        found = found.join(known, "path", "left_anti")
    if not found.isEmpty():
        run = int(head.state["run"]) + 1 if head else 0
        files.append(found.withColumn("run", F.lit(run).cast("long")), {"run": run})


def _files_to_load(files: VersionedTable, table: VersionedTable) -> tuple[list[str], int]:
    """The files of all runs that ``table`` doesn't hold yet, and the last run."""
    entered, held = files.current(), table.current()
    last = int(held.state["run"]) if held else -1
    if entered is None or entered.state["run"] == last:
        return [], last
    missing = files.read().where(F.col("run") > last).select("path").orderBy("path")
    return [row.path for row in missing.collect()], int(entered.state["run"])


def repair_customer_codes(spark: SparkSession, purchases: DataFrame, root: str) -> DataFrame:
    """Give purchases with a mistyped customer code their standard code, and publish them.

    White space at a code's ends and lower case are repaired; nothing else is
    guessed. Three tables under ``root`` are replaced: ``purchases``, the rows
    with a standard code; ``quarantine``, all other rows as they came; and
    ``repairs``, each code changed with its standard form and number of rows.
    Returns the repaired purchases.

    Purchases are read and written once, into a folder per outcome. The first two
    tables consist of those folders, and ``repairs`` is counted from the changed rows.
    """
    code = standard_customer_code(F.col("customer_id"))
    changed = code != F.col("customer_id")
    outcome = F.when(code.isNull(), "unknown").when(changed, "repaired").otherwise("standard")
    rows = purchases.select(
        F.coalesce(code, "customer_id").alias("customer_id"),
        *PURCHASES_SCHEMA.fieldNames()[1:],
        F.when(changed, F.col("customer_id")).alias("typed_code"),
        outcome.alias("outcome"),
    )
    folder = f"{root}/outcomes-{uuid.uuid4().hex}"
    rows.write.partitionBy("outcome").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    present = {row.outcome for row in written.select("outcome").distinct().collect()}

    def publish(name: str, *outcomes: str) -> VersionedTable:
        table = VersionedTable(spark, f"{root}/{name}")
        folders = [f"{folder}/outcome={o}" for o in outcomes if o in present]
        table.replace_with_folders(folders, PURCHASES_SCHEMA)
        return table

    repairs = written.where("outcome = 'repaired'").groupBy(
        F.col("typed_code").alias("customer_id"), F.col("customer_id").alias("standard_code")
    )
    VersionedTable(spark, f"{root}/repairs").replace(repairs.agg(F.count(F.lit(1)).alias("rows")))
    publish("quarantine", "unknown")
    return publish("purchases", "standard", "repaired").read()


CUSTOMER_CODE_REPAIR_SQL = """
SELECT upper(trim(customer_id, E' \\t\\n\\r')) AS customer_id, order_date, product_id, loaded_at
FROM purchases
WHERE regexp_full_match(upper(trim(customer_id, E' \\t\\n\\r')), 'CU[0-9]{10}')
"""


MEMBER_STATE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("update_id", T.LongType()),
    ]
)


def valid_member_events(updates: DataFrame) -> DataFrame:
    """Change events with a customer and a known change type, one per update_id."""
    kind = normalized_change_type(F.col("change_type"))
    return (
        updates.where(F.col("customer_id").isNotNull() & kind.isNotNull())
        .select("update_id", "customer_id", "join_date", kind.alias("change_type"), "changed_at")
        .dropDuplicates(["update_id"])
    )


def invalid_member_events(updates: DataFrame) -> DataFrame:
    """Change events that cannot be applied, with the reason."""
    kind = normalized_change_type(F.col("change_type"))
    reason = F.when(F.col("customer_id").isNull(), F.lit("null customer_id")).otherwise(
        F.lit("unknown change_type")
    )
    return updates.where(F.col("customer_id").isNull() | kind.isNull()).select(
        "*", reason.alias("reason")
    )


def latest_member_events(updates: DataFrame) -> DataFrame:
    """Each customer's deciding event: the last valid one by changed_at, then update_id.

    A ``max`` over a struct ordered (changed_at, update_id, ...) picks it as an
    aggregate, so Spark combines it map-side and a customer with a huge number
    of events never has them sorted in one task.
    """
    events = valid_member_events(updates)
    last = F.max(F.struct("changed_at", "update_id", "join_date", "change_type")).alias("e")
    return events.groupBy("customer_id").agg(last).select(
        "e.update_id", "customer_id", "e.join_date", "e.change_type", "e.changed_at"
    )


def merge_member_events(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply change events to a member state table (with tombstones and event versions).

    For each customer the deciding event replaces the stored row only when it
    is newer, by (changed_at, update_id), than the event that wrote that row;
    initial rows carry no event and any event supersedes them. Deletes leave a
    tombstone so that an older upsert arriving later cannot bring a member
    back. Applying the same events again changes nothing.
    """
    latest = latest_member_events(updates).select(
        "customer_id",
        F.col("join_date").alias("e_join_date"),
        (F.col("change_type") == "delete").alias("e_deleted"),
        F.col("changed_at").alias("e_changed_at"),
        F.col("update_id").alias("e_update_id"),
    )
    merged = state.join(latest, "customer_id", "full")
    newer = F.col("e_update_id").isNotNull() & (
        F.col("update_id").isNull()
        | (F.col("e_changed_at") > F.col("changed_at"))
        | (
            (F.col("e_changed_at") == F.col("changed_at"))
            & (F.col("e_update_id") > F.col("update_id"))
        )
    )
    return merged.select(
        "customer_id",
        *[
            F.when(newer, F.col(f"e_{c}")).otherwise(F.col(c)).alias(c)
            for c in ("join_date", "deleted", "changed_at", "update_id")
        ],
    )


def initial_member_state(members: DataFrame) -> DataFrame:
    return members.select(
        "customer_id",
        "join_date",
        F.lit(False).alias("deleted"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("update_id"),
    )


def visible_members(state: DataFrame) -> DataFrame:
    """The members table as analyses see it: live rows, customer_id and join_date."""
    return state.where(~F.col("deleted")).select("customer_id", "join_date")


def member_state(table: VersionedTable) -> DataFrame:
    """The current member state rows (tombstones included) of a maintained members table."""
    return read_resolved(table, latest_per_key(["customer_id"]), MEMBER_STATE_SCHEMA)


def apply_member_events(
    table: VersionedTable, members: DataFrame, updates: DataFrame, write_id: int
) -> None:
    """Merge change events into a maintained members table, writing only what changes.

    The table starts from ``members``. The current rows of the customers the
    events touch are looked up, the events merged into them, and the changed
    rows appended under ``write_id``; readers take each customer's newest
    row. The table is merge-on-read by customer_id.
    """
    resolve = latest_per_key(["customer_id"])
    if table.current() is None:
        merge_on_read(table, initial_member_state(members), -1, resolve)
    touched = latest_member_events(updates).select("customer_id")
    current = resolve(table.read().join(touched, "customer_id", "left_semi"))
    merge_on_read(table, merge_member_events(current, updates), write_id, resolve)


def quarantine_member_events(
    spark: SparkSession, updates: DataFrame, quarantine_root: str, state: dict | None = None
) -> None:
    """Add the invalid events of a feed to the quarantine, each ``update_id`` once."""
    table = VersionedTable(spark, quarantine_root)
    invalid = invalid_member_events(updates)
    rejected, held = invalid.dropDuplicates(["update_id"]), table.read()
    if held is not None:
        rejected = rejected.join(held.select("update_id"), "update_id", "left_anti")
    table.append(rejected.select(*invalid.columns), state)


def upsert_members(
    spark: SparkSession,
    members: DataFrame,
    updates: DataFrame,
    state_root: str,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Merge a batch of member change events into the maintained members table.

    The first run starts from ``members``; later runs start from the stored
    state. Invalid events go to the quarantine. Returns the members table
    after the merge.
    """
    table = VersionedTable(spark, state_root)
    head = table.current()
    if quarantine_root:
        quarantine_member_events(spark, updates, quarantine_root)
    run_id = int(head.state.get("batch_id", -1)) + 1 if head else 0
    apply_member_events(table, members, updates, run_id)
    return visible_members(member_state(table))


MEMBERS_UPSERT_SQL = """
WITH events AS (
  SELECT DISTINCT update_id, customer_id, join_date,
         lower(trim(change_type, E' \\t\\n\\r')) AS kind, changed_at
  FROM member_updates
  WHERE customer_id IS NOT NULL
    AND lower(trim(change_type, E' \\t\\n\\r')) IN ('upsert', 'delete')
), latest AS (
  SELECT * FROM events
  QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT customer_id, join_date FROM members
WHERE customer_id NOT IN (SELECT customer_id FROM latest)
UNION ALL
SELECT customer_id, join_date FROM latest WHERE kind = 'upsert'
"""


def _event_versions(events: DataFrame) -> DataFrame:
    return events.select(
        "customer_id",
        "update_id",
        F.when(F.col("change_type") == "upsert", F.col("join_date")).alias("join_date"),
        (F.col("change_type") == "delete").alias("deleted"),
        F.col("changed_at").alias("valid_from"),
    )


def member_history(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each member record with the span it was current.

    Initial rows come first (no event, ``valid_from`` NULL), then one version
    per valid event ordered by changed_at and update_id; each version is
    current until the next one starts.
    """
    initial = members.select(
        "customer_id",
        F.lit(None).cast("long").alias("update_id"),
        "join_date",
        F.lit(False).alias("deleted"),
        F.lit(None).cast("timestamp").alias("valid_from"),
    )
    events = _event_versions(valid_member_events(updates))
    return close_versions(initial.unionByName(events))


def close_versions(versions: DataFrame) -> DataFrame:
    """Set each version's ``valid_to`` to the next version's ``valid_from``.

    Versions are ordered per customer: initial rows (no event) first, then by
    valid_from and update_id. To keep a customer with very many versions from
    landing in one task, the ordering runs within (customer, UTC day of
    valid_from) slices; the last version of a slice is then closed by the first
    ``valid_from`` of the customer's next slice, found with a window over one
    summary row per slice.
    """
    day = F.floor(F.unix_micros("valid_from") / F.lit(86_400_000_000))
    sliced = versions.withColumn("_slice", day)
    order = [F.col("update_id").isNotNull(), F.col("valid_from").asc_nulls_first(), "update_id"]
    inside = Window.partitionBy("customer_id", "_slice").orderBy(*order)
    within = sliced.withColumn("_next", F.lead("valid_from").over(inside))
    starts = sliced.groupBy("customer_id", "_slice").agg(F.min("valid_from").alias("_first"))
    following = Window.partitionBy("customer_id").orderBy(F.col("_slice").asc_nulls_first())
    handover = starts.select(
        "customer_id",
        "_slice",
        F.lead("_first").over(following).alias("_next_slice_first"),
    )
    joined = within.join(
        handover,
        (within.customer_id == handover.customer_id) & within._slice.eqNullSafe(handover._slice),
        "inner",
    )
    return joined.select(
        within.customer_id,
        "update_id",
        "join_date",
        "deleted",
        "valid_from",
        F.coalesce(F.col("_next"), F.col("_next_slice_first")).alias("valid_to"),
    )


def record_member_history(
    spark: SparkSession,
    members: DataFrame,
    updates: DataFrame,
    history_root: str,
    quarantine_root: str | None = None,
) -> DataFrame:
    """Add the versions of new change events to the stored member history.

    The first run records the initial members rows and every valid event.
    Later runs skip events whose update_id is already recorded, and append
    only what changes. That is the new versions plus the customers' earlier
    versions with their ``valid_to`` closed again. The table is merge-on-read
    by (customer_id, update_id), so a run writes in proportion to the
    customers it touches. Rerunning on the same feed changes nothing.
    """
    table = VersionedTable(spark, history_root)
    resolve = latest_per_key(["customer_id", "update_id"])
    head = table.current()
    if quarantine_root:
        quarantine_member_events(spark, updates, quarantine_root)
    if head is None:
        merge_on_read(table, member_history(members, updates), 0, resolve)
        return resolve(table.read())
    stored = resolve(table.read())
    known = stored.select("update_id").where(F.col("update_id").isNotNull())
    fresh = _event_versions(valid_member_events(updates).join(known, "update_id", "left_anti"))
    if fresh.limit(1).count() == 0:
        return stored
    touched = fresh.select("customer_id").distinct()
    earlier = stored.join(touched, "customer_id", "left_semi").drop("valid_to")
    reclosed = close_versions(earlier.unionByName(fresh))
    merge_on_read(table, reclosed, int(head.state.get("batch_id", 0)) + 1, resolve)
    return resolve(table.read())


MEMBERS_HISTORY_SQL = """
WITH events AS (
  SELECT DISTINCT update_id, customer_id, join_date,
         lower(trim(change_type, E' \\t\\n\\r')) AS kind, changed_at
  FROM member_updates
  WHERE customer_id IS NOT NULL
    AND lower(trim(change_type, E' \\t\\n\\r')) IN ('upsert', 'delete')
), versions AS (
  SELECT customer_id, CAST(NULL AS BIGINT) AS update_id, join_date, FALSE AS deleted,
         CAST(NULL AS TIMESTAMPTZ) AS valid_from, 0 AS initial_first
  FROM members
  UNION ALL
  SELECT customer_id, update_id, CASE WHEN kind = 'upsert' THEN join_date END,
         kind = 'delete', changed_at, 1
  FROM events
)
SELECT customer_id, update_id, join_date, deleted, valid_from,
       LEAD(valid_from) OVER (PARTITION BY customer_id
                              ORDER BY initial_first, valid_from NULLS FIRST, update_id) AS valid_to
FROM versions
"""


MENU_LOAD_SQL = """
SELECT product_id, product_name, price FROM menu
"""

PURCHASES_INGEST_SQL = """
SELECT customer_id, order_date, product_id, loaded_at FROM purchases
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
"""
