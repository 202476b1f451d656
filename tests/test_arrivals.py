"""Late, repeated and oddly packaged input: nothing is lost and nothing counted twice."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from punchcard import reports
from punchcard.plans import maintenance
from punchcard.sources.tables import load_tables
from punchcard.sources.versioned import VersionedTable
from punchcard.streaming import jobs
from punchcard.streaming.sources import either_shape, purchase_stream
from tests.conftest import tables_dir


@pytest.fixture()
def parted_tables(spark, tmp_path):
    """The smallest tables with purchases and member updates as folders of parts."""
    for name in ("menu", "members"):
        shutil.copy(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"), tmp_path)
    for name in ("purchases", "member_updates"):
        table = spark.read.parquet(os.path.join(tables_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "name", ["purchases_ingest", "purchases_stream_ingest", "stream_customer_spend", "members_stream_upsert"]
)
def test_a_folder_of_parts_gives_the_rows_of_one_file(spark, parted_tables, name):
    rows = [
        sorted(map(str, getattr(reports, name)(spark, tables).collect()))
        for tables in (tables_dir("sf0.001"), parted_tables)
    ]
    assert rows[0] and rows[0] == rows[1]


def test_rejected_member_events_of_all_feeds_are_kept_once(spark, scratch):
    t = load_tables(spark, tables_dir("sf0.1"))
    invalid = maintenance.invalid_member_events(t.member_updates).select("update_id").distinct()
    for feed in ("update_id % 2 = 0", "update_id % 2 = 1", "true"):
        maintenance.quarantine_member_events(spark, t.member_updates.where(feed), scratch)
    held = [r[0] for r in VersionedTable(spark, scratch).read().select("update_id").collect()]
    assert sorted(held) == sorted(r[0] for r in invalid.collect())
    assert len(held) > 10


def test_a_menu_error_names_every_bad_id(spark, tmp_path):
    rows = [(i, "x", None) for i in range(25)] * 2
    source = str(tmp_path / "menu.parquet")
    spark.createDataFrame(rows, "product_id long, product_name string, price decimal(12,2)").write.parquet(source)
    with pytest.raises(maintenance.MenuValidationError) as error:
        maintenance.load_menu(spark, source, str(tmp_path / "target"))
    assert all(str(i) in str(error.value).replace(",", "").split() + ["24;"] for i in range(24))
    assert "24;" in str(error.value)


def test_days_close_after_a_stop_between_the_commits(spark, scratch, monkeypatch):
    t = load_tables(spark, tables_dir("sf0.001"))
    source = either_shape(os.path.join(tables_dir("sf0.001"), "purchases.parquet"))
    run = lambda root: jobs.stream_daily_item_counts(spark, purchase_stream(spark, source), t.menu, root)
    append = VersionedTable.append

    def stop(table, df, state=None):
        if "closed" in table.root:
            raise RuntimeError("stopped before the closed days were written")
        return append(table, df, state)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "append", stop)
        with pytest.raises(StreamingQueryException):
            run(f"{scratch}/stopped")
    rows = [sorted(map(str, run(f"{scratch}/{name}").collect())) for name in ("stopped", "whole")]
    closed = [VersionedTable(spark, f"{scratch}/{n}/closed").read().count() for n in ("stopped", "whole")]
    assert rows[0] == rows[1]
    assert closed[0] == closed[1] > 0
