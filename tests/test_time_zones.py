"""Arrival-time rules are defined in UTC, whatever the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punchcard import reports
from punchcard.functions.expressions import arrived_late, delay_days
from punchcard.operators.relations import priced
from punchcard.plans import quality
from punchcard.sources.tables import load_tables
from punchcard.streaming.jobs import STREAM_DAILY_ITEM_COUNTS_SQL, STREAM_LATE_ARRIVALS_SQL

from .conftest import tables_dir
from .oracle import assert_same_multiset, duckdb_connection


@pytest.fixture()
def far_from_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


def test_quality_report_in_another_time_zone(far_from_utc):
    path = tables_dir("odd")
    result = reports.purchase_quality_report(far_from_utc, path)
    assert_same_multiset(result, duckdb_connection(path), quality.PURCHASE_QUALITY_REPORT_SQL)


def test_late_rows_in_another_time_zone(far_from_utc):
    path = tables_dir("odd")
    purchases = load_tables(far_from_utc, path).purchases
    late = purchases.where(arrived_late(F.col("order_date"), F.col("loaded_at"), 3)).select(
        "*", delay_days(F.col("order_date"), F.col("loaded_at")).alias("delay_days")
    )
    assert_same_multiset(late, duckdb_connection(path), STREAM_LATE_ARRIVALS_SQL)


def test_on_time_counts_in_another_time_zone(far_from_utc):
    path = tables_dir("odd")
    t = load_tables(far_from_utc, path)
    rows = priced(t.purchases.where(F.col("order_date").isNotNull()), t.menu)
    counts = (
        rows.where(~arrived_late(F.col("order_date"), F.col("loaded_at"), 3))
        .groupBy("order_date", "product_name")
        .agg(F.count(F.lit(1)).alias("times_purchased"))
    )
    assert_same_multiset(counts, duckdb_connection(path), STREAM_DAILY_ITEM_COUNTS_SQL)
