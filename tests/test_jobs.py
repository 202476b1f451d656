"""Jobs that write tables: loading, merging, publishing and incremental balances.

Each test writes into its own scratch folder and checks the final table
against the same question asked of DuckDB, plus the job's restart and rerun
guarantees.
"""

from __future__ import annotations

import os
import shutil
from collections import Counter

import duckdb
import pytest

from punchcard.plans import balances, ledger, maintenance, publish
from punchcard.sources.tables import load_tables, read_table, table_path
from punchcard.sources.versioned import VersionedTable

from .conftest import tables_dir
from .oracle import assert_same_multiset, canonical_rows, duckdb_connection, spark_rows

ODD = "odd"


@pytest.fixture(scope="module")
def odd():
    path = tables_dir(ODD)
    return path, duckdb_connection(path)


def split_purchases(source: str, folder: str, parts: int, only=None) -> list[str]:
    """Write the purchases table as ``parts`` files cut by arrival time, oldest first.

    ``only`` limits the files written to those numbers (1-based), so a test
    can let later files land after a first run.
    """
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(
        f"""CREATE TABLE p AS SELECT *, ntile({parts}) OVER (ORDER BY loaded_at) AS part
            FROM read_parquet('{table_path(source, "purchases")}')"""
    )
    paths = []
    for i in only or range(1, parts + 1):
        path = f"{folder}/purchases-{i:03d}.parquet"
        con.execute(
            f"COPY (SELECT * EXCLUDE (part) FROM p WHERE part = {i}) TO '{path}' (FORMAT PARQUET)"
        )
        paths.append(path)
    return paths


def test_menu_load_publishes_menu_unchanged(spark, odd, scratch):
    path, con = odd
    loaded = maintenance.load_menu(spark, table_path(path, "menu"), f"{scratch}/menu")
    assert_same_multiset(loaded, con, maintenance.MENU_LOAD_SQL)


def test_menu_load_rejects_null_and_repeated_ids(spark, scratch):
    # Made-up menu rows with a repeated and a missing product id.
    rows = [(1, "sushi", 10), (1, "sushi ", 11), (None, "tea", 2), (2, "ramen", 9)]
    bad = spark.createDataFrame(rows, "product_id long, product_name string, price int").selectExpr(
        "product_id", "product_name", "cast(price as decimal(12,2)) as price"
    )
    source = f"{scratch}/bad_menu"
    bad.write.parquet(source)
    target = f"{scratch}/menu"
    with pytest.raises(maintenance.MenuValidationError, match=r"2 NULL or repeated.*NULL, 1"):
        maintenance.load_menu(spark, source, target)
    assert VersionedTable(spark, target).current() is None


def test_ingest_loads_each_file_once(spark, odd, scratch):
    path, con = odd
    landing = f"{scratch}/landing"
    split_purchases(path, landing, 4, only=[1, 2, 3])
    curated, quarantine = f"{scratch}/curated", f"{scratch}/quarantine"
    maintenance.ingest_purchase_files(spark, landing, curated, quarantine, "*.parquet")
    split_purchases(path, landing, 4, only=[4])
    maintenance.ingest_purchase_files(spark, landing, curated, quarantine, "*.parquet")
    result = maintenance.ingest_purchase_files(spark, landing, curated, quarantine, "*.parquet")
    assert_same_multiset(result, con, maintenance.PURCHASES_INGEST_SQL)
    held = VersionedTable(spark, quarantine).read().drop("reason", "source_file")
    both = Counter(canonical_rows(spark_rows(result) + spark_rows(held)))
    assert both == Counter(canonical_rows(con.sql("SELECT * FROM purchases").fetchall()))
    # Commits say how far a table has come, not which files it holds.
    assert VersionedTable(spark, curated).current().state == {"run": 1}


def test_members_upsert_matches_sql_and_is_idempotent(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    state = f"{scratch}/members"
    first = maintenance.upsert_members(spark, t.members, t.member_updates, state)
    assert_same_multiset(first, con, maintenance.MEMBERS_UPSERT_SQL)
    again = maintenance.upsert_members(spark, t.members, t.member_updates, state)
    assert_same_multiset(again, con, maintenance.MEMBERS_UPSERT_SQL)


def test_members_upsert_ignores_older_events_applied_later(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    state = f"{scratch}/members"
    updates = t.member_updates
    newer = updates.where("changed_at >= timestamp'2025-02-15 00:00:00'")
    older = updates.where("changed_at < timestamp'2025-02-15 00:00:00'")
    maintenance.upsert_members(spark, t.members, newer, state)
    result = maintenance.upsert_members(spark, t.members, older, state)
    assert_same_multiset(result, con, maintenance.MEMBERS_UPSERT_SQL)


def test_members_history_matches_sql_and_law(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    root = f"{scratch}/history"
    half = t.member_updates.where("update_id % 2 = 0")
    maintenance.record_member_history(spark, t.members, half, root)
    history = maintenance.record_member_history(spark, t.members, t.member_updates, root)
    history = maintenance.record_member_history(spark, t.members, t.member_updates, root)
    assert_same_multiset(history, con, maintenance.MEMBERS_HISTORY_SQL)
    last = history.where("valid_to IS NULL AND NOT deleted").select("customer_id", "join_date")
    assert_same_multiset(last, con, maintenance.MEMBERS_UPSERT_SQL)


def test_ledger_table_replaced_whole(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    target = f"{scratch}/ledger"
    publish.write_ledger_table(spark, t, target)
    result = publish.write_ledger_table(spark, t, target)
    assert VersionedTable(spark, target).current().version == 1
    assert_same_multiset(result, con, ledger.RANKED_PURCHASE_LEDGER_SQL)


def test_points_balance_over_several_arrivals(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    root = f"{scratch}/balance"
    (lo, hi) = con.sql(
        "SELECT epoch_us(MIN(loaded_at)), epoch_us(MAX(loaded_at)) FROM purchases"
    ).fetchall()[0]
    cuts = [lo + (hi - lo) * k // 5 for k in range(1, 5)]
    for cut in cuts:
        balances.update_points_balance(spark, t.purchases, t.menu, t.members, root, cut)
    balances.update_points_balance(spark, t.purchases, t.menu, t.members, root, cuts[1])
    result = balances.update_points_balance(spark, t.purchases, t.menu, t.members, root)
    assert_same_multiset(result, con, balances.POINTS_BALANCE_INCREMENTAL_SQL)
    again = balances.update_points_balance(spark, t.purchases, t.menu, t.members, root)
    assert_same_multiset(again, con, balances.POINTS_BALANCE_INCREMENTAL_SQL)


def test_read_table_uses_declared_schema(spark, odd):
    path, _ = odd
    assert read_table(spark, path, "menu").schema.simpleString() == (
        "struct<product_id:bigint,product_name:string,price:decimal(12,2)>"
    )


def test_ingest_resumes_after_a_stop_between_commits(spark, odd, scratch):
    path, con = odd
    landing = f"{scratch}/landing"
    split_purchases(path, landing, 3)
    curated, quarantine = f"{scratch}/curated", f"{scratch}/quarantine"
    maintenance.ingest_purchase_files(spark, landing, curated, quarantine, "*.parquet")
    held_before = VersionedTable(spark, quarantine).read().count()
    # Drop the curated table's only commit marker, as a run that stopped after the
    # quarantine commit but before the curated one would have left things.
    commits = f"{curated}/_commits"
    for name in os.listdir(commits):
        shutil.rmtree(f"{commits}/{name}")
    assert VersionedTable(spark, curated).current() is None
    result = maintenance.ingest_purchase_files(spark, landing, curated, quarantine, "*.parquet")
    assert_same_multiset(result, con, maintenance.PURCHASES_INGEST_SQL)
    assert VersionedTable(spark, quarantine).read().count() == held_before
