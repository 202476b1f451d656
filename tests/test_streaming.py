"""Streaming jobs: the final tables equal the batch answers, whatever the batching.

Purchases are cut into files by arrival time and land in two waves; the
stream runs once per wave with a small number of files per micro-batch, so
each test covers several micro-batches and a restart from the checkpoint.
"""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from punchcard.sources.tables import load_tables, table_path
from punchcard.sources.versioned import VersionedTable
from punchcard.streaming import jobs
from punchcard.streaming.sources import member_update_stream, purchase_stream

from .conftest import tables_dir
from .oracle import assert_same_multiset, canonical_rows, duckdb_connection
from .test_jobs import split_purchases

SIZE = "odd"
PARTS = 6


@pytest.fixture(scope="module")
def odd():
    path = tables_dir(SIZE)
    return path, duckdb_connection(path)


def run_in_two_waves(spark, path, scratch, job):
    landing = f"{scratch}/landing"
    split_purchases(path, landing, PARTS, only=range(1, PARTS // 2 + 1))
    job(purchase_stream(spark, landing, "*.parquet", max_files_per_trigger=2))
    split_purchases(path, landing, PARTS, only=range(PARTS // 2 + 1, PARTS + 1))
    job(purchase_stream(spark, landing, "*.parquet", max_files_per_trigger=2))
    return job(purchase_stream(spark, landing, "*.parquet", max_files_per_trigger=2))


def test_stream_ingest(spark, odd, scratch):
    path, con = odd
    result = run_in_two_waves(
        spark, path, scratch, lambda s: jobs.ingest_purchase_stream(spark, s, f"{scratch}/out")
    )
    assert_same_multiset(result, con, jobs.PURCHASES_STREAM_INGEST_SQL)
    held = VersionedTable(spark, f"{scratch}/out/quarantine").read().drop("reason")
    both = Counter(canonical_rows([tuple(r) for r in result.collect() + held.collect()]))
    assert both == Counter(canonical_rows(con.sql("SELECT * FROM purchases").fetchall()))


def test_stream_customer_spend(spark, odd, scratch):
    path, con = odd
    menu = load_tables(spark, path).menu
    result = run_in_two_waves(
        spark, path, scratch,
        lambda s: jobs.stream_customer_spend(spark, s, menu, f"{scratch}/out"),
    )
    assert_same_multiset(result, con, jobs.STREAM_CUSTOMER_SPEND_SQL)


def test_stream_visit_days(spark, odd, scratch):
    path, con = odd
    result = run_in_two_waves(
        spark, path, scratch, lambda s: jobs.stream_visit_days(spark, s, f"{scratch}/out")
    )
    assert_same_multiset(result, con, jobs.STREAM_VISIT_DAYS_SQL)


def test_stream_member_points(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    result = run_in_two_waves(
        spark, path, scratch,
        lambda s: jobs.stream_member_points(spark, s, t.menu, t.members, f"{scratch}/out"),
    )
    assert_same_multiset(result, con, jobs.STREAM_MEMBER_POINTS_SQL)


def test_stream_purchase_flags(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    result = run_in_two_waves(
        spark, path, scratch,
        lambda s: jobs.stream_purchase_flags(spark, s, t.menu, t.members, f"{scratch}/out"),
    )
    assert_same_multiset(result, con, jobs.STREAM_PURCHASE_FLAGS_SQL)


def test_stream_late_arrivals(spark, odd, scratch):
    path, con = odd
    result = run_in_two_waves(
        spark, path, scratch, lambda s: jobs.stream_late_arrivals(spark, s, f"{scratch}/out")
    )
    assert_same_multiset(result, con, jobs.STREAM_LATE_ARRIVALS_SQL)


def test_stream_daily_item_counts_and_closed_days(spark, odd, scratch):
    path, con = odd
    menu = load_tables(spark, path).menu
    out = f"{scratch}/out"
    result = run_in_two_waves(
        spark, path, scratch, lambda s: jobs.stream_daily_item_counts(spark, s, menu, out)
    )
    assert_same_multiset(result, con, jobs.STREAM_DAILY_ITEM_COUNTS_SQL)
    closed = VersionedTable(spark, f"{out}/closed").read()
    (last,) = con.sql(
        "SELECT CAST(MAX(loaded_at) AT TIME ZONE 'UTC' AS DATE) - 3 FROM purchases"
    ).fetchall()[0]
    assert_same_multiset(
        closed, con,
        f"SELECT * FROM ({jobs.STREAM_DAILY_ITEM_COUNTS_SQL}) WHERE order_date <= DATE '{last}'",
    )
    late = VersionedTable(spark, f"{out}/late").read()
    (n_late,) = con.sql(
        """SELECT COUNT(*) FROM purchases p JOIN menu m ON p.product_id = m.product_id
           WHERE p.order_date IS NOT NULL
             AND p.loaded_at >= CAST(p.order_date + 3 AS TIMESTAMP) AT TIME ZONE 'UTC'"""
    ).fetchall()[0]
    assert late.count() == n_late


def test_members_stream_upsert_with_events_out_of_order(spark, odd, scratch):
    path, con = odd
    t = load_tables(spark, path)
    landing = f"{scratch}/updates"
    os.makedirs(landing)
    feed = duckdb.connect()
    feed.execute(
        f"""CREATE TABLE u AS SELECT *, ntile(5) OVER (ORDER BY changed_at DESC) AS part
            FROM read_parquet('{table_path(path, "member_updates")}')"""
    )
    for i in range(1, 6):
        feed.execute(
            f"""COPY (SELECT * EXCLUDE (part) FROM u WHERE part = {i})
                TO '{landing}/updates-{i}.parquet' (FORMAT PARQUET)"""
        )
    out = f"{scratch}/out"
    stream = member_update_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
    jobs.members_stream_upsert(spark, stream, t.members, out)
    stream = member_update_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
    result = jobs.members_stream_upsert(spark, stream, t.members, out)
    assert_same_multiset(result, con, jobs.MEMBERS_STREAM_UPSERT_SQL)


def test_replayed_batch_is_not_counted_twice(spark, odd, scratch):
    """A batch whose sink commit landed but whose checkpoint commit did not is replayed once."""
    path, con = odd
    t = load_tables(spark, path)
    landing = f"{scratch}/landing"
    split_purchases(path, landing, PARTS)
    out = f"{scratch}/out"

    def run_once():
        stream = purchase_stream(spark, landing, "*.parquet", max_files_per_trigger=2)
        return jobs.stream_member_points(spark, stream, t.menu, t.members, out)

    run_once()
    commits = f"{out}/_checkpoints/result/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Forget the checkpoint's record of the last batch, as a crash right after the
    # sink's commit would, so the restarted query runs that batch again.
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    result = run_once()
    assert_same_multiset(result, con, jobs.STREAM_MEMBER_POINTS_SQL)
