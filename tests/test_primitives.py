"""Each relational building block against the same operation written in SQL."""

from __future__ import annotations

import pytest

from punchcard import reports
from punchcard.plans import primitives

from .conftest import tables_dir
from .oracle import assert_same_multiset, duckdb_connection

NAMES = [
    "scan_table", "project_columns", "project_star", "filter_equals", "filter_date_compare",
    "filter_and", "predicate_between", "case_when", "case_null_mask", "filter_scalar_subquery",
    "cte_chain", "join_inner", "join_three_way", "join_date_inequality", "join_date_interval",
    "join_full_outer", "agg_sum", "agg_count_rows", "agg_count_column", "agg_count_distinct",
    "agg_global_min", "agg_distinct_rows", "agg_conditional_sum", "window_popularity_rank",
    "window_visit_number", "window_daily_price_rank", "window_purchase_rank", "sort_ascending",
    "top_per_group", "date_add_days", "date_month_end", "math_multiply", "string_equals",
]


@pytest.fixture(scope="module")
def odd():
    path = tables_dir("odd")
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", NAMES)
def test_building_block_matches_sql(spark, odd, name):
    path, con = odd
    result = getattr(reports, name)(spark, path)
    assert_same_multiset(result, con, getattr(primitives, f"{name.upper()}_SQL"))


def test_sort_is_by_customer_nulls_first(spark, odd):
    path, _ = odd
    keys = [r.customer_id for r in reports.sort_ascending(spark, path).select("customer_id").collect()]
    nulls = [k for k in keys if k is None]
    assert keys[: len(nulls)] == nulls
    rest = keys[len(nulls):]
    assert rest == sorted(rest)
