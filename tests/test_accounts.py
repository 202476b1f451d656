"""Points accounts, repaired customer codes and restated points, with their side tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from punchcard.plans import accounts, maintenance
from punchcard.sources.tables import SCHEMAS, load_tables, read_table
from punchcard.sources.versioned import VersionedTable

from .conftest import tables_dir
from .oracle import assert_same_multiset, duckdb_connection, spark_rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    path = tables_dir(request.param)
    return path, duckdb_connection(path)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_all_that_is_left_lapses_and_only_once(spark):
    day, seen = dt.date, dt.datetime(2024, 1, 1)
    # Ten dollars a visit: 100 points each. The last day of August lapses at February's end.
    purchases = frame(
        spark, "purchases",
        [("A", day(2023, 1, 5), 1, seen), ("A", day(2023, 8, 31), 1, seen), ("A", day(2024, 3, 1), 1, seen)],
    )
    menu = frame(spark, "menu", [(1, "soup", Decimal(10))])
    members = frame(spark, "members", [("A", day(2023, 1, 1))])
    redemptions = frame(
        spark, "redemptions",
        [
            (1, "A", dt.datetime(2023, 7, 5, 23, 59), 30),
            (1, "A", dt.datetime(2023, 7, 5, 23, 59), 30),
            (2, "A", dt.datetime(2023, 9, 1), 150),
            (3, "A", dt.datetime(2024, 3, 2), None),
        ],
    )
    lapsed = accounts.points_expiry(purchases, menu, members, redemptions)
    # 70 lapse in July; then 100 come in and 150 go, so nothing is left in February,
    # and of the next 100 only what exceeds that debt lapses.
    assert sorted((r.month, int(r.points_expired)) for r in lapsed.collect()) == [
        (day(2023, 7, 1), 70), (day(2024, 9, 1), 50),
    ]
    account = accounts.points_accounts(purchases, menu, members, redemptions).first()
    assert list(map(int, account[1:])) == [300, 180, 120, 0]


def test_accounts_and_quarantine(spark, tables, scratch):
    path, con = tables
    t, redemptions = load_tables(spark, path), read_table(spark, path, "redemptions")
    for _ in range(2):
        published = accounts.publish_points_accounts(
            spark, t.purchases, t.menu, t.members, redemptions, scratch
        )
        assert_same_multiset(published, con, accounts.POINTS_ACCOUNTS_SQL)
        assert_same_multiset(
            VersionedTable(spark, f"{scratch}/quarantine").read().drop("reason"),
            con,
            """SELECT DISTINCT * FROM redemptions WHERE customer_id IS NULL OR points IS NULL
               OR customer_id NOT IN (SELECT customer_id FROM members)""",
        )


def test_codes_are_repaired_and_the_rest_set_aside(spark, tables, scratch):
    path, con = tables
    purchases = load_tables(spark, path).purchases
    repaired = maintenance.repair_customer_codes(spark, purchases, scratch)
    assert_same_multiset(repaired, con, maintenance.CUSTOMER_CODE_REPAIR_SQL)
    set_aside = VersionedTable(spark, f"{scratch}/quarantine").read()
    assert repaired.count() + set_aside.count() == purchases.count()
    assert_same_multiset(
        VersionedTable(spark, f"{scratch}/repairs").read(),
        con,
        """SELECT customer_id, upper(trim(customer_id, E' \\t\\n\\r')) AS standard_code, COUNT(*) AS rows
           FROM purchases WHERE standard_code <> customer_id
           AND regexp_full_match(standard_code, 'CU[0-9]{10}') GROUP BY ALL""",
    )
    again = maintenance.repair_customer_codes(spark, repaired, f"{scratch}/again")
    assert again.exceptAll(repaired).count() == 0 == repaired.exceptAll(again).count()
    assert maintenance.repair_customer_codes(spark, purchases.where("false"), scratch).count() == 0
    assert VersionedTable(spark, f"{scratch}/quarantine").read().count() == 0


def test_restated_points_are_posted_once(spark, tables, scratch):
    path, con = tables
    t = load_tables(spark, path)

    def post(updates):
        return accounts.post_points_restatement(
            spark, t.purchases, t.menu, t.members, updates, scratch
        )

    def posted():
        rows = VersionedTable(spark, scratch).read().groupBy("customer_id").agg({"adjustment": "sum"})
        return {customer: total for customer, total in spark_rows(rows) if total}

    # The feed's first half arrives before the rest.
    post(t.member_updates.where("changed_at < TIMESTAMP '2025-02-15'"))
    restated = post(t.member_updates)
    assert_same_multiset(restated, con, accounts.POINTS_RESTATEMENT_SQL)
    expected = {r.customer_id: r.adjustment for r in restated.collect()}
    assert expected and posted() == expected
    post(t.member_updates)
    assert posted() == expected
