"""Laws that tie the analyses together, on generated and on real tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import strategies as st

from punchcard import reports
from punchcard.plans import  purchases
from punchcard.sources.tables import MEMBERS_SCHEMA, MENU_SCHEMA, PURCHASES_SCHEMA, load_tables

from .conftest import tables_dir
from .oracle import canonical_rows

DAY0 = dt.date(2024, 1, 1)

# Generated tables are made up: short customer codes (with a look-alike lower-case
# and space-padded variant), a small menu with a shared name, NULLs and repeats.
codes = st.sampled_from(["CU1", "CU2", "CU3", "cu1", "CU1 ", None])
days = st.one_of(st.none(), st.integers(0, 70).map(lambda n: DAY0 + dt.timedelta(n)))
products = st.sampled_from([1, 2, 3, 4, 99, None])
purchase_rows = st.lists(st.tuples(codes, days, products), min_size=0, max_size=40)
member_rows = st.lists(
    st.tuples(st.sampled_from(["CU1", "CU2", "CU4"]), days), max_size=3, unique_by=lambda r: r[0]
)
MENU_ROWS = [
    (1, "sushi", Decimal("8.00")),
    (2, "noodles", Decimal("11.50")),
    (3, "sushi", Decimal("9.25")),
    (4, "Sushi", None),
]


def frames(spark, rows, members):
    loaded = dt.datetime(2024, 6, 1)
    p = spark.createDataFrame([(c, d, i, loaded) for c, d, i in rows], PURCHASES_SCHEMA)
    m = spark.createDataFrame(MENU_ROWS, MENU_SCHEMA)
    b = spark.createDataFrame(members, MEMBERS_SCHEMA)
    return p, m, b


def multiset(df):
    return Counter(canonical_rows([tuple(r) for r in df.collect()]))


def test_every_report_has_a_runner():
    for name in ("customer_spend", "ranked_purchase_ledger", "stream_late_arrivals"):
        assert callable(getattr(reports, name))


def test_shared_lines_give_the_same_marts(spark):
    from punchcard.operators.relations import priced_lines
    from punchcard.plans.publish import loyalty_marts

    t = load_tables(spark, tables_dir("odd"))
    lines = priced_lines(t.purchases, t.menu).cache()
    direct = loyalty_marts(t)
    shared = loyalty_marts(t, lines=lines)
    for name in direct:
        assert multiset(direct[name]()) == multiset(shared[name]()), name
    lines.unpersist()
