"""Forecasts, recommendations and combo rules, checked by the properties they must have."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from punchcard import reports
from punchcard.plans import combos, outlook, repairs
from punchcard.sources.tables import read_table
from punchcard.sources.versioned import VersionedTable

from .conftest import tables_dir
from .oracle import duckdb_connection

CUTOFF = dt.date(2024, 10, 2)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_return_chances_fit_who_came_back(spark, size):
    con = duckdb_connection(tables_dir(size))
    known, returned = (
        {r[0] for r in con.sql(
            f"SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL AND order_date {span}"
        ).fetchall()}
        for span in ("<= DATE '2024-10-02'", "BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'")
    )
    chances = {r[0]: r[1] for r in reports.customer_return_forecast(spark, tables_dir(size)).collect()}
    assert chances.keys() == known
    share = len(known & returned) / len(known)
    error = sum((p - (c in returned)) ** 2 for c, p in chances.items()) / len(known)
    assert error <= 0.4 * share * (1 - share)
    assert abs(sum(chances.values()) / len(known) - share) <= 0.05


def test_return_chances_without_anything_to_learn(spark):
    rows = [("a", CUTOFF, 1, None), ("b", None, 1, None), ("c", CUTOFF + dt.timedelta(1), 1, None)]
    few = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long, loaded_at timestamp")
    assert [tuple(r) for r in outlook.customer_return_forecast(few).collect()] == [("a", 0.5)]
    assert outlook.customer_return_forecast(few.limit(0)).count() == 0


def test_recommendations_are_new_and_as_good_as_the_best_sellers(spark):
    con = duckdb_connection(tables_dir("sf0.01"))
    bought = con.sql(
        """SELECT p.customer_id, m.product_name, MIN(p.order_date) FROM purchases p
           JOIN menu m ON p.product_id = m.product_id
           WHERE p.customer_id IS NOT NULL AND m.product_name IS NOT NULL AND p.order_date IS NOT NULL
           GROUP BY ALL"""
    ).fetchall()
    known, later = {}, {}
    for customer, name, first in bought:
        (known if first <= CUTOFF else later).setdefault(customer, set()).add(name)
    sellers = Counter(name for names in known.values() for name in names)
    advice = {}
    for row in reports.item_recommendations(spark, tables_dir("sf0.01")).collect():
        advice.setdefault(row["customer_id"], {})[row["item_rank"]] = row["product_name"]
    ranked = [name for name, _ in sellers.most_common()]
    found = plain = 0
    for customer, names in known.items():
        items = advice.get(customer, {})
        wanted = min(10, len(sellers) - len(names))
        assert sorted(items) == list(range(1, wanted + 1)) and len(set(items.values())) == wanted
        assert not names & set(items.values())
        new = later.get(customer, set())
        found += len(new & set(items.values()))
        plain += len(new & set([n for n in ranked if n not in names][:10]))
    assert found >= 0.95 * plain > 500


def test_recommendations_for_small_and_empty_tables(spark):
    menu = spark.createDataFrame([(1, "tea"), (2, "cake"), (3, None)], "product_id long, product_name string")
    menu = menu.withColumn("price", F.lit(1).cast("decimal(12,2)"))
    rows = [("a", CUTOFF, 1), ("b", CUTOFF, 1), ("b", CUTOFF, 2), ("c", CUTOFF, 3), (None, CUTOFF, 2)]
    purchases = spark.createDataFrame(rows, "customer_id string, order_date date, product_id long")
    assert [tuple(r) for r in outlook.item_recommendations(purchases, menu).collect()] == [("a", 1, "cake")]
    assert outlook.item_recommendations(purchases.limit(0), menu).count() == 0


def test_recommendations_add_up_votes_without_moving_them(spark):
    menu = spark.range(1, 7).select(
        F.col("id").alias("product_id"), F.concat(F.lit("item "), "id").alias("product_name"), F.lit(1).alias("price")
    )
    baskets = {f"c{n}": {i for i in range(1, 7) if n * 5 >> i & 1} for n in range(1, 60)}
    baskets = {customer: items for customer, items in baskets.items() if items}
    rows = [(customer, CUTOFF, i) for customer, items in baskets.items() for i in items]
    advice = outlook.item_recommendations(
        spark.createDataFrame(rows, "customer_id string, order_date date, product_id long"), menu, k=2
    )
    both = Counter(pair for items in baskets.values() for pair in itertools.product(items, items))
    want = set()
    for customer, items in baskets.items():
        votes = {new: sum(both[i, new] / both[i, i] for i in items) for new in {1, 2, 3, 4, 5, 6} - items}
        best = sorted(votes, key=lambda new: (-round(votes[new], 9), new))[:2]
        want |= {(customer, rank, f"item {new}") for rank, new in enumerate(best, 1)}
    assert {tuple(row) for row in advice.collect()} == want
    # Scores are wide rows, so they must stay in the task that made them.
    plan = advice._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_combo_rules_equal_counting_every_combination(spark):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    menu = [(i, f"item {i}", 1) for i in range(6)]
    # Visit n orders the items whose bits its number has set; some bits go together.
    visits = [[i for i in range(6) if (n * 7 | n >> 2) >> i & 1] for n in range(200)]
    rows = [
        (f"c{n}", start, i) for n, items in enumerate(visits) for i in [*items, *items[:1]]
    ]
    rules = combos.item_combo_rules(
        spark.createDataFrame(rows, "customer_id string, ordered_at timestamp, product_id long"),
        spark.createDataFrame(menu, "product_id long, product_name string, price int"),
        share=0.1,
    )
    baskets = [frozenset(items) for items in visits if items]
    holding = Counter(
        c for b in baskets for size in range(1, 7) for c in itertools.combinations(sorted(b), size)
    )
    want = {}
    for combo, count in holding.items():
        if len(combo) > 1 and count >= max(5, 0.1 * len(baskets)):
            for added in combo:
                given = tuple(i for i in combo if i != added)
                confidence = count / holding[given]
                lift = confidence / (holding[added,] / len(baskets))
                want[tuple(f"item {i}" for i in given), f"item {added}"] = (count, confidence, lift)
    got = {(tuple(r[0]), r[1]): tuple(r)[2:] for r in rules.collect()}
    assert len(want) > 50 and got.keys() == want.keys()
    assert all(got[rule] == pytest.approx(want[rule]) for rule in want)


def test_repairs_change_nothing_the_second_time(spark, scratch):
    names = ("purchases", "timed_purchases", "redemptions", "member_updates")
    t = {name: read_table(spark, tables_dir("odd"), name) for name in names}
    updates = t.pop("member_updates")
    once = repairs.anonymise_leavers(spark, t, updates, f"{scratch}/once")
    again = repairs.anonymise_leavers(spark, once, updates, f"{scratch}/again")
    report = {r[0]: r[1] for r in VersionedTable(spark, f"{scratch}/once/changes").read().collect()}
    assert report.keys() == t.keys() and report["purchases"] > 0
    for name, table in t.items():
        nulls = [df.where("customer_id IS NULL").count() for df in (table, once[name], again[name])]
        assert nulls[1] - nulls[0] == report[name] and nulls[2] == nulls[1]
        assert once[name].count() == table.count()

    dated = repairs.repair_order_dates(spark, t["purchases"], t["timed_purchases"], f"{scratch}/dates")
    missing = [df.where("order_date IS NULL").count() for df in (t["purchases"], dated)]
    repeated = repairs.recover_order_dates(dated, t["timed_purchases"])
    assert missing[1] < missing[0] and repeated.exceptAll(dated).count() == 0
    assert VersionedTable(spark, f"{scratch}/dates/differences").read().count() > 0
