"""Hand-worked results on a tiny restaurant, plus order and plan checks.

The fixture is made up for these tests: four menu items (one never sold),
five members (one never buys, one buys only before joining, one joins in a
leap-year February) and a non-member, with purchases on every date boundary
the loyalty rules care about: the join day, days 6 and 7 of the promotion,
month ends, a duplicate row and a product missing from the menu.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from punchcard.plans import ledger, membership, purchases

from .oracle import canonical_rows


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


MENU = [(1, "sushi", 8), (2, "noodles", 11), (3, "soup", 5), (4, "tea", 2)]
MEMBERS = [
    ("A", "2024-01-10"),
    ("B", "2024-01-28"),
    ("D", "2024-02-20"),
    ("E", "2024-01-15"),
    ("F", "2024-03-01"),
]
SALES = [
    ("A", "2024-01-02", 1),
    ("A", "2024-01-02", 2),
    ("A", "2024-01-09", 3),
    ("A", "2024-01-10", 2),
    ("A", "2024-01-10", 2),
    ("A", "2024-01-16", 3),
    ("A", "2024-01-17", 1),
    ("A", "2024-01-31", 3),
    ("A", "2024-02-01", 2),
    ("B", "2024-01-05", 3),
    ("B", "2024-01-27", 1),
    ("B", "2024-01-31", 1),
    ("B", "2024-02-02", 3),
    ("C", "2024-01-02", 2),
    ("C", "2024-01-02", 2),
    ("C", "2024-01-20", 99),
    ("D", "2024-02-29", 2),
    ("F", "2024-01-12", 3),
]


@pytest.fixture(scope="module")
def diner(spark):
    menu = spark.createDataFrame(
        [(i, n, Decimal(p)) for i, n, p in MENU],
        "product_id bigint, product_name string, price decimal(12,2)",
    )
    members = spark.createDataFrame(
        [(c, d(j)) for c, j in MEMBERS], "customer_id string, join_date date"
    )
    sales = spark.createDataFrame(
        [(c, d(o), p, dt.datetime(2024, 3, 1)) for c, o, p in SALES],
        "customer_id string, order_date date, product_id bigint, loaded_at timestamp",
    )
    return sales, menu, members


def same(df, rows):
    got = Counter(canonical_rows([tuple(r) for r in df.collect()]))
    assert got == Counter(canonical_rows(rows))


def test_spend_visits_and_counts(diner):
    s, m, _ = diner
    same(purchases.customer_spend(s, m), [("A", 75), ("B", 26), ("C", 22), ("D", 11), ("F", 5)])
    same(purchases.visit_days(s), [("A", 7), ("B", 4), ("C", 2), ("D", 1), ("F", 1)])
    same(
        purchases.item_purchase_counts(s, m), [("noodles", 7), ("soup", 6), ("sushi", 4)]
    )
    same(purchases.best_selling_items(s, m), [("noodles", 7)])


def test_first_and_favorite_items(diner):
    s, m, _ = diner
    same(
        purchases.opening_day_items(s, m),
        [("A", "noodles"), ("A", "sushi"), ("C", "noodles")],
    )
    same(
        purchases.first_items(s, m),
        [
            ("A", "noodles"),
            ("A", "sushi"),
            ("B", "soup"),
            ("C", "noodles"),
            ("D", "noodles"),
            ("F", "soup"),
        ],
    )
    same(
        purchases.favorite_items(s, m),
        [
            ("noodles", "A", 4, 1),
            ("soup", "B", 2, 1),
            ("sushi", "B", 2, 1),
            ("noodles", "C", 2, 1),
            ("noodles", "D", 1, 1),
            ("soup", "F", 1, 1),
        ],
    )


def test_membership_boundaries(diner):
    s, m, b = diner
    same(
        membership.first_items_as_member(s, m, b),
        [("A", "noodles"), ("A", "noodles"), ("B", "sushi"), ("D", "noodles")],
    )
    same(
        membership.earliest_items_before_joining(s, m, b),
        [("A", "noodles"), ("A", "sushi"), ("B", "soup"), ("F", "soup")],
    )
    same(
        membership.last_items_before_joining(s, m, b),
        [("A", "soup"), ("B", "sushi"), ("F", "soup")],
    )
    same(membership.spend_before_joining(s, m, b), [("A", 3, 24), ("B", 2, 13), ("F", 1, 5)])


RANKED = [
    (None, None, None, None, "N", None),
    ("A", "2024-01-02", "sushi", 8, "N", None),
    ("A", "2024-01-02", "noodles", 11, "N", None),
    ("A", "2024-01-09", "soup", 5, "N", None),
    ("A", "2024-01-10", "noodles", 11, "Y", 4),
    ("A", "2024-01-10", "noodles", 11, "Y", 4),
    ("A", "2024-01-16", "soup", 5, "Y", 6),
    ("A", "2024-01-17", "sushi", 8, "Y", 7),
    ("A", "2024-01-31", "soup", 5, "Y", 8),
    ("A", "2024-02-01", "noodles", 11, "Y", 9),
    ("B", "2024-01-05", "soup", 5, "N", None),
    ("B", "2024-01-27", "sushi", 8, "N", None),
    ("B", "2024-01-31", "sushi", 8, "Y", 3),
    ("B", "2024-02-02", "soup", 5, "Y", 4),
    ("C", "2024-01-02", "noodles", 11, "N", None),
    ("C", "2024-01-02", "noodles", 11, "N", None),
    ("D", "2024-02-29", "noodles", 11, "Y", 1),
    ("F", "2024-01-12", "soup", 5, "N", None),
]


def _dated(rows):
    return [
        tuple(d(v) if i == 1 and v is not None else v for i, v in enumerate(r)) for r in rows
    ]


def test_ledgers(diner):
    s, m, b = diner
    same(ledger.ranked_purchase_ledger(s, m, b), _dated(RANKED))
    same(ledger.purchase_ledger(s, m, b), _dated([r[:5] for r in RANKED]))
    same(ledger.flagged_purchases(s, m, b), _dated([r[:5] for r in RANKED if r[0]]))


def test_null_price_and_name(spark, diner):
    s, _, b = diner
    odd_menu = spark.createDataFrame(
        [(1, "sushi", Decimal(8)), (2, "noodles", Decimal(11)), (3, None, None)],
        "product_id bigint, product_name string, price decimal(12,2)",
    )
    spend = {r[0]: r[1] for r in purchases.customer_spend(s, odd_menu).collect()}
    assert spend["F"] is None and spend["A"] == 60
    counts = {r[0]: r[1] for r in purchases.item_purchase_counts(s, odd_menu).collect()}
    assert counts[None] == 0
    same(membership.spend_before_joining(s, odd_menu, b), [("A", 2, 19), ("B", 1, 8), ("F", 0, None)])


PLAN_CASES = {
    "favorite_items": lambda s, m, b: purchases.favorite_items(s, m),
    "first_items": lambda s, m, b: purchases.first_items(s, m),
    "first_items_as_member": membership.first_items_as_member,
    "earliest_items_before_joining": membership.earliest_items_before_joining,
    "last_items_before_joining": membership.last_items_before_joining,
}


@pytest.mark.parametrize("name", sorted(PLAN_CASES))
def test_top_rank_plans_use_group_limit(diner, name):
    plan = PLAN_CASES[name](*diner)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _with_sales(spark, diner, extra):
    s, m, b = diner
    more = spark.createDataFrame(
        [(c, d(o) if o else None, p, dt.datetime(2024, 3, 1)) for c, o, p in extra], s.schema
    )
    return s.unionByName(more), m, b


def test_unknown_product_on_an_earlier_day(spark, diner):
    s, m, b = _with_sales(spark, diner, [("C", "2024-01-01", 99)])
    assert purchases.opening_day_items(s, m).count() == 0
    assert multiset_of(purchases.first_items(s, m)) == multiset_of(purchases.first_items(*diner[:2]))


def multiset_of(df):
    return Counter(canonical_rows([tuple(r) for r in df.collect()]))


def test_soup_without_price_or_name(spark, diner):
    s, _, b = diner
    no_price = spark.createDataFrame(
        [(i, n, None if n == "soup" else Decimal(p)) for i, n, p in MENU],
        "product_id bigint, product_name string, price decimal(12,2)",
    )
    spend = {r[0]: r[1] for r in purchases.customer_spend(s, no_price).collect()}
    assert spend["F"] is None
    assert ("F", 1, None) in {tuple(r) for r in membership.spend_before_joining(s, no_price, b).collect()}
    no_name = spark.createDataFrame(
        [(i, None if n == "soup" else n, Decimal(p)) for i, n, p in MENU],
        "product_id bigint, product_name string, price decimal(12,2)",
    )
    assert (None, 0) in {tuple(r) for r in purchases.item_purchase_counts(s, no_name).collect()}
    assert (None, "F", 1, 1) in {tuple(r) for r in purchases.favorite_items(s, no_name).collect()}


def test_renamed_item_merges_by_name(spark, diner):
    s, _, _ = diner
    renamed = spark.createDataFrame(
        [(i, "noodles" if n == "soup" else n, Decimal(p)) for i, n, p in MENU],
        "product_id bigint, product_name string, price decimal(12,2)",
    )
    same(purchases.item_purchase_counts(s, renamed), [("noodles", 13), ("sushi", 4)])
