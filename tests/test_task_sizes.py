"""Rows are dealt to tasks by their number, so larger tables mean more tasks, not larger ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from punchcard.operators import relations
from punchcard.plans import accounts, outlook, publish, quality, visits

from .test_skew_plans import children, physical


@pytest.fixture(scope="module")
def purchases(spark):
    """20,000 customers with two equal purchases each."""
    return spark.range(40_000).select(
        F.format_string("CU%010d", F.col("id") % 20_000).alias("customer_id"),
        F.date_add(F.lit("2024-01-01"), (F.col("id") % 2).cast("int")).alias("order_date"),
        (F.col("id") % 2).alias("product_id"),
        F.timestamp_seconds(1_704_200_000 + F.col("id") % 20_000).alias("loaded_at"),
    )


@pytest.fixture(scope="module")
def menu(spark):
    rows = spark.createDataFrame([(0, "tea", 2), (1, "cake", 3)], "product_id long, product_name string, price int")
    return rows.withColumn("price", F.col("price").cast("decimal(12,2)"))


@pytest.fixture(scope="module")
def members(purchases):
    return purchases.select("customer_id", F.col("order_date").alias("join_date")).distinct()


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(relations, "ROWS_PER_TASK", 1_000, raising=False)


def rows_by_task(rows):
    return [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]


def assert_dealt_out(rows):
    sizes = rows_by_task(rows)
    assert sum(sizes) == 20_000
    assert max(sizes) <= 1_000


def shuffles(node) -> int:
    return (node.nodeName() == "Exchange") + sum(shuffles(child) for child in children(node))


def test_shared_lines_are_not_shuffled_again_by_customer(purchases, menu):
    lines = publish.lines_by_customer(purchases, menu).persist()
    assert lines.count() == 20_000
    spend = publish.purchases.customer_spend(purchases, menu, lines)
    assert shuffles(physical(spend)) == 0
    lines.unpersist()


def test_visit_streaks(small_tasks, purchases):
    assert_dealt_out(visits.visit_streaks(purchases))


def test_return_forecast(small_tasks, purchases):
    assert_dealt_out(outlook.customer_return_forecast(purchases))


def test_points_expiry(spark, small_tasks, purchases, menu, members):
    none = spark.createDataFrame(
        [], "redemption_id long, customer_id string, redeemed_at timestamp, points long"
    )
    assert_dealt_out(accounts.points_expiry(purchases, menu, members, none))


def test_different_purchase_rows(small_tasks, purchases):
    assert_dealt_out(quality.distinct_purchase_rows(purchases))


def test_repeated_purchase_rows(small_tasks, purchases):
    assert_dealt_out(quality.repeated_purchase_rows(purchases))
