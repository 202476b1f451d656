"""Learned models, checked by the properties their results must have."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from punchcard import reports

from .conftest import tables_dir
from .oracle import duckdb_connection


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_rfm_segments_are_a_kmeans_fixed_point(spark, size):
    path = tables_dir(size)
    con = duckdb_connection(path)
    exact = {
        r[0]: (r[1], r[2], float(r[3]))
        for r in con.sql(
            """SELECT p.customer_id, CAST(DATE '2024-12-31' - MAX(p.order_date) AS INTEGER),
                      COUNT(DISTINCT p.order_date), COALESCE(SUM(m.price), 0)
               FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
               WHERE p.customer_id IS NOT NULL GROUP BY 1 HAVING MAX(p.order_date) IS NOT NULL"""
        ).fetchall()
    }
    rows = reports.rfm_segments(spark, path).collect()
    got = {r.customer_id: (r.recency_days, r.frequency, float(r.monetary)) for r in rows}
    assert got == exact
    x = np.array([got[r.customer_id] for r in rows], dtype=float)
    std = x.std(axis=0)
    z = np.where(std > 0, (x - x.mean(axis=0)) / np.where(std > 0, std, 1), 0.0)
    seg = np.array([r.segment for r in rows])
    assert set(seg) == {0, 1, 2, 3}
    centroids = np.array([z[seg == s].mean(axis=0) for s in range(4)])
    d = ((z[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2) ** 0.5
    own = d[np.arange(len(z)), seg]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_join_propensity_ranks_held_out_members(spark, size):
    path = tables_dir(size)
    con = duckdb_connection(path)
    members = {r[0] for r in con.sql("SELECT customer_id FROM members").fetchall()}
    buyers = {
        r[0]
        for r in con.sql(
            "SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL"
        ).fetchall()
    }
    rows = reports.member_join_propensity(spark, path).collect()
    assert {r.customer_id for r in rows} == buyers
    assert all(r.label == (1 if r.customer_id in members else 0) for r in rows)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    held = [r for r in rows if r.customer_id[-1] in "01"]
    labels = [r.label for r in held]
    if min(labels.count(0), labels.count(1)) >= 100:
        assert _auc([r.score for r in held], labels) >= 0.60


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_revenue_forecast_error(spark, size):
    path = tables_dir(size)
    con = duckdb_connection(path)
    daily = dict(
        con.sql(
            """SELECT p.order_date, SUM(m.price) FROM purchases p
               JOIN menu m ON p.product_id = m.product_id
               WHERE p.order_date IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    rows = reports.daily_revenue_forecast(spark, path).collect()
    start = dt.date(2024, 12, 4)
    assert sorted(r.forecast_date for r in rows) == [start + dt.timedelta(d) for d in range(28)]
    assert all(r.revenue_forecast >= 0 for r in rows)
    [(avg_purchases,)] = con.sql(
        """SELECT COUNT(*) / COUNT(DISTINCT p.order_date) FROM purchases p
           JOIN menu m ON p.product_id = m.product_id
           WHERE p.order_date <= DATE '2024-12-03'"""
    ).fetchall()
    actual = [float(daily.get(r.forecast_date, 0)) for r in rows]
    if min(actual) > 0 and avg_purchases >= 200:
        errors = [abs(r.revenue_forecast - a) / a for r, a in zip(rows, actual)]
        assert sum(errors) / len(errors) <= 0.15
