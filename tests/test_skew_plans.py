"""Plan checks for the heavy-customer rule.

A single customer can hold a large share of all purchases. No query may send
raw purchase rows into a shuffle keyed by the customer alone (hash or range),
because that customer's rows would all land in one task. Every path from such
an exchange down to the purchases scan must pass through an aggregate, which
compacts the rows (map-side) before they move.
"""

from __future__ import annotations

import inspect
import re

import pytest

from punchcard import reports

from .conftest import tables_dir

WRITES_OR_STREAMS = {
    "menu_load",
    "purchases_ingest",
    "members_upsert",
    "members_history",
    "ledger_table_write",
    "loyalty_marts_publish",
    "points_balance_incremental",
    "purchases_stream_ingest",
    "members_stream_upsert",
    "stream_customer_spend",
    "stream_member_points",
    "stream_visit_days",
    "stream_daily_item_counts",
    "stream_purchase_flags",
    "stream_late_arrivals",
    "order_date_repair",
    "leavers_anonymise",
    # Fit models while the plan is built; their feature tables are aggregates.
    "rfm_segments",
    "member_join_propensity",
    "daily_revenue_forecast",
    "item_affinity_components",
    "customer_return_forecast",
    "item_combo_rules",
    "item_recommendations",
}

QUERIES = sorted(
    name
    for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_") and name not in WRITES_OR_STREAMS
)

AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def raw_purchases_below(node) -> bool:
    name = node.nodeName()
    if name in AGGREGATES:
        return False
    if name.startswith("Scan") and "purchases.parquet" in node.toString():
        return True
    return any(raw_purchases_below(c) for c in children(node))


def customer_only_exchanges(node, found):
    if node.nodeName() == "Exchange":
        text = node.outputPartitioning().toString()
        keys = set(re.findall(r"([A-Za-z_]+)#\d+", text))
        if keys == {"customer_id"} and raw_purchases_below(children(node)[0]):
            found.append(text)
    for child in children(node):
        customer_only_exchanges(child, found)
    return found


@pytest.fixture()
def no_broadcast(spark):
    """Plan as for tables far above the broadcast threshold: every join shuffles."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("name", QUERIES)
def test_no_raw_purchases_shuffled_by_customer(no_broadcast, name):
    df = getattr(reports, name)(no_broadcast, tables_dir("odd"))
    assert customer_only_exchanges(physical(df), []) == []


def test_the_check_catches_a_raw_join(no_broadcast):
    from punchcard.sources.tables import load_tables

    t = load_tables(no_broadcast, tables_dir("odd"))
    naive = t.purchases.join(t.members, "customer_id")
    assert customer_only_exchanges(physical(naive), [])
