"""Versioned tables: whole-version replace, append, state, and unfinished writes."""

from __future__ import annotations

import os

from punchcard.sources import versioned
from punchcard.sources.versioned import VersionedTable


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_append_and_state(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.current() is None and table.read() is None
    table.replace(spark.createDataFrame([(1, "a")], "k int, v string"), {"mark": 1})
    table.replace(spark.createDataFrame([(2, "b")], "k int, v string"), {"mark": 2})
    assert rows(table.read()) == [(2, "b")]
    table.append(spark.createDataFrame([(3, "c")], "k int, v string"), {"extra": True})
    head = table.current()
    assert head.version == 2 and head.state == {"mark": 2, "extra": True}
    assert rows(table.read()) == [(2, "b"), (3, "c")]


def test_many_appends_leave_few_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(versioned, "BATCHES_PER_PART", 5)
    table = VersionedTable(spark, f"{scratch}/t")
    for k in range(20):
        table.append(spark.createDataFrame([(k % 7, "same")], "k int, v string"), {"batch_id": k})
        assert len(table.current().parts) <= 4 + (k + 1) // 5
    assert table.current().state == {"batch_id": 19}
    assert rows(table.read()) == sorted((k % 7, "same") for k in range(20))


def test_unfinished_marker_is_ignored(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(spark.createDataFrame([(1, "a")], "k int, v string"))
    # A marker folder left by a writer that stopped before its commit completed.
    os.makedirs(f"{scratch}/t/_commits/00000007-unfinished/_temporary/0")
    assert table.current().version == 0
    assert rows(table.read()) == [(1, "a")]
    table.replace(spark.createDataFrame([(5, "e")], "k int, v string"))
    assert rows(table.read()) == [(5, "e")]


def test_merge_on_read_resolves_through_compaction(spark, scratch):
    from punchcard.streaming.sinks import latest_per_key, merge_on_read, read_resolved, summed_per_key

    schema = "k string, v long"
    latest = VersionedTable(spark, f"{scratch}/latest")
    total = VersionedTable(spark, f"{scratch}/total")
    pick = latest_per_key(["k"])
    add = summed_per_key(["k"], {"v": "bigint"})
    batches = [
        [("a", 1), (None, 5)],
        [("a", 2), ("b", 7)],
        [("b", None)],
        [("c", 3), (None, 6)],
        [("a", 4)],
    ]
    for batch_id, batch in enumerate(batches):
        df = spark.createDataFrame(batch, schema)
        merge_on_read(latest, df, batch_id, pick, compact_every=2)
        merge_on_read(total, df, batch_id, add, compact_every=2)
    assert latest.current().state["batch_id"] == 4
    assert len(latest.current().parts) <= 3
    resolved = {tuple(r) for r in read_resolved(latest, pick, schema).collect()}
    assert resolved == {("a", 4), ("b", None), ("c", 3), (None, 6)}
    summed = {tuple(r) for r in read_resolved(total, add, schema).collect()}
    assert summed == {("a", 7), ("b", 7), ("c", 3), (None, 11)}


def test_command_line_publishes_a_version(spark, scratch):
    from punchcard.__main__ import available, main

    from .conftest import tables_dir

    assert "customer_spend" in available() and "stream_late_arrivals" in available()
    assert main(["customer_spend", "--tables", tables_dir("sf0.001"), "--output", f"{scratch}/o"]) == 0
    assert VersionedTable(spark, f"{scratch}/o").read().count() > 0


def test_catalog_tables_read_like_files(spark):
    from punchcard.plans.purchases import customer_spend
    from punchcard.sources.tables import catalog_tables, load_tables

    from .conftest import tables_dir

    files = load_tables(spark, tables_dir("sf0.001"))
    for name in ("purchases", "menu", "members", "member_updates"):
        getattr(files, name).createOrReplaceTempView(name)
    catalog = catalog_tables(spark)
    assert catalog.menu.schema == files.menu.schema
    got = sorted(map(tuple, customer_spend(catalog.purchases, catalog.menu).collect()), key=str)
    want = sorted(map(tuple, customer_spend(files.purchases, files.menu).collect()), key=str)
    assert got == want
    for name in ("purchases", "menu", "members", "member_updates"):
        spark.catalog.dropTempView(name)
