"""Approximate answers checked against exact ones computed independently in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from punchcard import reports

from .conftest import tables_dir
from .oracle import assert_same_multiset, canonical_rows, duckdb_connection


@pytest.fixture(scope="module", params=["odd", "sf0.01", "sf0.1"])
def tables(request):
    path = tables_dir(request.param)
    return path, duckdb_connection(path)


def test_item_buyers_within_five_percent(spark, tables):
    path, con = tables
    exact = dict(
        con.sql(
            """SELECT m.product_name, COUNT(DISTINCT p.customer_id)
               FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY 1"""
        ).fetchall()
    )
    got = {r[0]: r[1] for r in reports.approx_item_buyers(spark, path).collect()}
    assert set(got) == set(exact)
    for name, n in exact.items():
        assert (got[name] == 0) if n == 0 else abs(got[name] - n) <= 0.05 * n


def test_daily_visitors_within_five_percent(spark, tables):
    path, con = tables
    exact = dict(
        con.sql(
            """SELECT order_date, COUNT(DISTINCT customer_id) FROM purchases
               WHERE order_date IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = {r[0]: r[1] for r in reports.approx_daily_visitors(spark, path).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_spend_percentiles_within_rank_band(spark, tables):
    path, con = tables
    values = sorted(
        float(v)
        for (v,) in con.sql(
            """SELECT SUM(m.price) FROM purchases p JOIN menu m ON p.product_id = m.product_id
               WHERE p.customer_id IS NOT NULL GROUP BY p.customer_id
               HAVING SUM(m.price) IS NOT NULL"""
        ).fetchall()
    )
    n = len(values)

    def nearest_rank(q):
        q = min(max(q, 1 / n), 1.0)
        return values[math.ceil(q * n) - 1]

    rows = {r.p: r.spend for r in reports.approx_spend_percentiles(spark, path).collect()}
    assert sorted(rows) == [0.5, 0.9, 0.99]
    for p, spend in rows.items():
        low, high = nearest_rank(p - 0.01), nearest_rank(p + 0.01)
        exact = nearest_rank(p)
        assert low <= spend <= high or abs(spend - exact) <= 0.05 * exact


def test_top_items_bounds(spark, tables):
    path, con = tables
    counts = dict(
        con.sql(
            """SELECT m.product_name, COUNT(*) FROM purchases p
               JOIN menu m ON p.product_id = m.product_id GROUP BY 1"""
        ).fetchall()
    )
    total = sum(counts.values())
    got = {r[0]: r[1] for r in reports.approx_top_items(spark, path).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * total


def test_sample_is_repeatable_sub_multiset(spark, tables):
    path, con = tables
    population = Counter(canonical_rows(con.sql("SELECT * FROM purchases").fetchall()))
    n = sum(population.values())
    first = reports.purchase_sample(spark, path).collect()
    second = reports.purchase_sample(spark, path).collect()
    sample = Counter(canonical_rows([tuple(r) for r in first]))
    assert not sample - population
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(str, first)) == sorted(map(str, second))
