"""Results with one row per purchase are written evenly, whatever one customer's share."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punchcard.operators.relations import cut_lines, expand_units, repeat_lines
from punchcard.plans import ledger, membership

from .test_skew_plans import children, physical

JOINED = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """30,000 purchases, a third of them by one member on ten days, mostly of one item."""
    house = F.expr("id % 3 = 0")
    day = F.date_add(F.lit(JOINED), F.when(house, F.col("id") % 10).otherwise(0).cast("int"))
    purchases = spark.range(30_000).select(
        F.when(house, F.lit("CU0")).otherwise(F.concat(F.lit("CU"), "id")).alias("customer_id"),
        day.alias("order_date"),
        F.when(F.col("id") % 100 == 0, 2).otherwise(1).cast("long").alias("product_id"),
    )
    menu = spark.createDataFrame([(1, "tea", 2), (2, "cake", 3)], "product_id long, product_name string, price int")
    menu = menu.withColumn("price", F.col("price").cast("decimal(12,2)"))
    members = purchases.select("customer_id", F.lit(JOINED).alias("join_date")).distinct()
    return purchases, menu, members


@pytest.fixture()
def no_coalescing(spark):
    """As on a cluster with more data, where small partitions are not joined."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "report",
    [
        ledger.purchase_ledger, ledger.ranked_purchase_ledger, ledger.flagged_purchases,
        membership.join_day_purchases, membership.first_items_as_member,
    ],
)
def test_no_partition_holds_twice_the_average(tables, no_coalescing, report):
    rows = report(*tables)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) > 10_000
    assert max(sizes) <= 2.1 * sum(sizes) / 8


def generates_below_exchange(node, below=False) -> bool:
    """Whether rows are repeated before they move between tasks."""
    if below and node.nodeName() == "Generate" and "array_repeat" in node.toString().split("\n")[0]:
        return True
    moved = below or node.nodeName() == "Exchange"
    return any(generates_below_exchange(child, moved) for child in children(node))


def test_the_ledger_is_sorted_before_it_is_expanded(spark, tables):
    rows = ledger.purchase_ledger(*tables)
    assert not generates_below_exchange(physical(rows))
    assert generates_below_exchange(physical(repeat_lines(rows.withColumn("units", F.lit(2))).orderBy("price")))
    codes = [r["customer_id"] for r in rows.collect()]
    assert codes == sorted(codes)


def test_the_ledger_keeps_its_lines_in_columns(tables):
    """They are read several times, mostly for a few columns."""
    plan = physical(ledger.purchase_ledger(*tables)).toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan


def test_pieces_add_up_to_their_lines(spark):
    lines = spark.createDataFrame([("a", 7), ("b", 1), ("c", 6)], "name string, units long")
    pieces = cut_lines(lines, 3).collect()
    assert sorted((r["name"], r["units"]) for r in pieces) == [
        ("a", 1), ("a", 3), ("a", 3), ("b", 1), ("c", 3), ("c", 3),
    ]
    assert expand_units(lines).groupBy("name").count().count() == 3
    assert expand_units(lines).count() == 14
