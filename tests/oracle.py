"""Comparing a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("purchases", "menu", "members", "member_updates", "timed_purchases", "redemptions")


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def canonical(value):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        return ("num", round(value, 6))
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, list):
        return tuple(map(canonical, value))
    return value


def canonical_rows(rows):
    return [tuple(canonical(v) for v in row) for row in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_multiset(spark_df, con, sql):
    columns, expected = duckdb_rows(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in columns]
    got = Counter(canonical_rows(spark_rows(spark_df)))
    want = Counter(canonical_rows(expected))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
