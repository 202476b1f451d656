"""Ready-to-run analyses over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``purchases``, ``menu``, ``members``, ``member_updates``) and returns
the analysis as a lazy DataFrame. Parameters take their documented defaults;
call the functions in :mod:`punchcard.plans` directly to change them. Every
function here can also be run by name from the command line
(``python -m punchcard NAME --tables FOLDER``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punchcard.plans import (
    accounts,
    approximate,
    balances,
    baskets,
    combos,
    ledger,
    maintenance,
    membership,
    models,
    outlook,
    points,
    primitives,
    publish,
    purchases,
    quality,
    redemptions,
    repairs,
    visits,
)
from punchcard.sources.tables import load_tables, read_table, table_path
from punchcard.sources.workspace import job_folder
from punchcard.streaming import jobs as stream_jobs
from punchcard.streaming.sources import either_shape, member_update_stream, purchase_stream


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.customer_spend(t.purchases, t.menu)


def visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.visit_days(t.purchases)


def opening_day_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.opening_day_items(t.purchases, t.menu)


def item_purchase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.item_purchase_counts(t.purchases, t.menu)


def favorite_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.favorite_items(t.purchases, t.menu)


def customer_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.customer_item_counts(t.purchases, t.menu)


def first_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.first_items(t.purchases, t.menu)


def best_selling_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.best_selling_items(t.purchases, t.menu)


def top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.top_spenders(t.purchases, t.menu)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.daily_revenue(t.purchases, t.menu)


def monthly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.monthly_item_counts(t.purchases, t.menu)


def top_items_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.top_items_per_month(t.purchases, t.menu)


def daily_price_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.daily_price_rank(t.purchases, t.menu)


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return purchases.customer_summary(t.purchases, t.menu, t.members)


def first_items_as_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.first_items_as_member(t.purchases, t.menu, t.members)


def earliest_items_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.earliest_items_before_joining(t.purchases, t.menu, t.members)


def last_items_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.last_items_before_joining(t.purchases, t.menu, t.members)


def spend_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.spend_before_joining(t.purchases, t.menu, t.members)


def spend_before_after_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.spend_before_after_joining(t.purchases, t.menu, t.members)


def join_day_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.join_day_purchases(t.purchases, t.menu, t.members)


def members_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.members_without_purchases(t.members, t.purchases)


def buyers_without_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.buyers_without_membership(t.purchases, t.members)


def days_from_first_visit_to_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.days_from_first_visit_to_join(t.purchases, t.members)


def member_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.member_cohort_activity(t.purchases, t.members)


def monthly_member_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.monthly_member_revenue(t.purchases, t.menu, t.members)


def member_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.member_points(t.purchases, t.menu, t.members)


def customer_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.customer_points(t.purchases, t.menu)


def join_month_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.join_month_points(t.purchases, t.menu, t.members)


def points_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.points_as_of(t.purchases, t.menu, t.members)


def points_per_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.points_per_purchase(t.purchases, t.menu, t.members)


def monthly_points_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.monthly_points_statement(t.purchases, t.menu, t.members)


def promotion_week_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.promotion_week_spend(t.purchases, t.menu, t.members)


def purchase_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return ledger.purchase_ledger(t.purchases, t.menu, t.members)


def ranked_purchase_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return ledger.ranked_purchase_ledger(t.purchases, t.menu, t.members)


def visit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_gaps(load_tables(spark, tables_dir).purchases)


def visit_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_streaks(load_tables(spark, tables_dir).purchases)


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.repeat_purchase_rate(load_tables(spark, tables_dir).purchases)


def customer_visit_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.customer_visit_calendar(read_table(spark, tables_dir, "timed_purchases"))


def visit_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "timed_purchases")
    return visits.visit_baskets(orders, read_table(spark, tables_dir, "menu"))


def points_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    redemptions = read_table(spark, tables_dir, "redemptions")
    return accounts.points_expiry(t.purchases, t.menu, t.members, redemptions)


def redemption_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    spent = read_table(spark, tables_dir, "redemptions")
    return redemptions.redemption_funding(t.purchases, t.menu, t.members, spent)


def seating_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.seating_peaks(read_table(spark, tables_dir, "timed_purchases"))


def joining_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return membership.joining_effect(t.purchases, t.menu, t.members)


def item_combo_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "timed_purchases")
    return combos.item_combo_rules(orders, read_table(spark, tables_dir, "menu"))


def member_churn_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return visits.member_churn_flags(t.purchases, t.members)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return baskets.basket_size_distribution(t.purchases, t.menu)


def points_liability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return points.points_liability(t.purchases, t.menu, t.members)


def unknown_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.unknown_product_sales(t.purchases, t.menu)


def repeated_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_purchase_rows(load_tables(spark, tables_dir).purchases)


def product_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.product_name_collisions(load_tables(spark, tables_dir).menu)


def purchase_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return quality.purchase_quality_report(t.purchases, t.menu)


def approx_item_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return approximate.approx_item_buyers(t.purchases, t.menu)


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_daily_visitors(load_tables(spark, tables_dir).purchases)


def approx_spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return approximate.approx_spend_percentiles(t.purchases, t.menu)


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return approximate.approx_top_items(t.purchases, t.menu)


def purchase_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.purchase_sample(load_tables(spark, tables_dir).purchases)


def same_day_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return baskets.same_day_item_pairs(t.purchases, t.menu)


def item_affinity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return baskets.item_affinity_components(t.purchases, t.menu)


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return models.rfm_segments(t.purchases, t.menu)


def member_join_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return models.member_join_propensity(t.purchases, t.menu, t.members)


def daily_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return models.daily_revenue_forecast(t.purchases, t.menu)


# --- jobs that maintain tables ---------------------------------------------------
#
# These keep their tables under the session's shared checkpoint folder, in a
# subfolder per job and input folder, so running one again on the same input
# finds its earlier work and changes nothing.


def menu_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = job_folder(spark, "menu_load", tables_dir)
    return maintenance.load_menu(spark, table_path(tables_dir, "menu"), f"{target}/menu")


def purchases_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "purchases_ingest", tables_dir)
    return maintenance.ingest_purchase_files(
        spark, table_path(tables_dir, "purchases"), f"{root}/curated", f"{root}/quarantine"
    )


def members_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "members_upsert", tables_dir)
    return maintenance.upsert_members(
        spark, t.members, t.member_updates, f"{root}/members", f"{root}/quarantine"
    )


def members_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "members_history", tables_dir)
    return maintenance.record_member_history(
        spark, t.members, t.member_updates, f"{root}/history", f"{root}/quarantine"
    )


def ledger_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "ledger_table_write", tables_dir)
    return publish.write_ledger_table(spark, load_tables(spark, tables_dir), f"{root}/ledger")


def loyalty_marts_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "loyalty_marts_publish", tables_dir)
    return publish.publish_loyalty_marts(spark, load_tables(spark, tables_dir), root)


def points_balance_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "points_balance_incremental", tables_dir)
    return balances.update_points_balance(spark, t.purchases, t.menu, t.members, root)


def customer_return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.customer_return_forecast(read_table(spark, tables_dir, "purchases"))


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return outlook.item_recommendations(t.purchases, t.menu)


def order_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "order_date_repair", tables_dir)
    purchases, timed = (read_table(spark, tables_dir, n) for n in ("purchases", "timed_purchases"))
    return repairs.repair_order_dates(spark, purchases, timed, root)


def leavers_anonymise(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "leavers_anonymise", tables_dir)
    names = ("purchases", "timed_purchases", "redemptions")
    tables = {name: read_table(spark, tables_dir, name) for name in names}
    updates = read_table(spark, tables_dir, "member_updates")
    return repairs.anonymise_leavers(spark, tables, updates, root)["purchases"]


def customer_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "customer_code_repair", tables_dir)
    return maintenance.repair_customer_codes(spark, load_tables(spark, tables_dir).purchases, root)


def points_accounts_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "points_accounts_publish", tables_dir)
    redemptions = read_table(spark, tables_dir, "redemptions")
    return accounts.publish_points_accounts(
        spark, t.purchases, t.menu, t.members, redemptions, root
    )


def points_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "points_restatement", tables_dir)
    return accounts.post_points_restatement(
        spark, t.purchases, t.menu, t.members, t.member_updates, root
    )


# --- streaming jobs over the purchases file as it lands in the tables folder ------


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_stream(spark, either_shape(table_path(tables_dir, "purchases")))


def purchases_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "purchases_stream_ingest", tables_dir)
    return stream_jobs.ingest_purchase_stream(spark, _purchases(spark, tables_dir), root)


def members_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "members_stream_upsert", tables_dir)
    updates = member_update_stream(spark, either_shape(table_path(tables_dir, "member_updates")))
    return stream_jobs.members_stream_upsert(spark, updates, t.members, root)


def stream_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "stream_customer_spend", tables_dir)
    return stream_jobs.stream_customer_spend(spark, _purchases(spark, tables_dir), t.menu, root)


def stream_member_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "stream_member_points", tables_dir)
    return stream_jobs.stream_member_points(
        spark, _purchases(spark, tables_dir), t.menu, t.members, root
    )


def stream_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_visit_days", tables_dir)
    return stream_jobs.stream_visit_days(spark, _purchases(spark, tables_dir), root)


def stream_daily_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "stream_daily_item_counts", tables_dir)
    return stream_jobs.stream_daily_item_counts(spark, _purchases(spark, tables_dir), t.menu, root)


def stream_purchase_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    root = job_folder(spark, "stream_purchase_flags", tables_dir)
    return stream_jobs.stream_purchase_flags(
        spark, _purchases(spark, tables_dir), t.menu, t.members, root
    )


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_late_arrivals", tables_dir)
    return stream_jobs.stream_late_arrivals(spark, _purchases(spark, tables_dir), root)


# --- building blocks, one relational operation each ---------------------------------


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.scan_table(spark, tables_dir)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.project_columns(load_tables(spark, tables_dir))


def project_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.project_star(load_tables(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_equals(load_tables(spark, tables_dir))


def filter_date_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_date_compare(load_tables(spark, tables_dir))


def filter_and(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_and(load_tables(spark, tables_dir))


def predicate_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.predicate_between(load_tables(spark, tables_dir))


def case_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.case_when(load_tables(spark, tables_dir))


def case_null_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.case_null_mask(load_tables(spark, tables_dir))


def filter_scalar_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.filter_scalar_subquery(load_tables(spark, tables_dir))


def cte_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.cte_chain(spark, load_tables(spark, tables_dir))


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_inner(load_tables(spark, tables_dir))


def join_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_three_way(load_tables(spark, tables_dir))


def join_date_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_date_inequality(load_tables(spark, tables_dir))


def join_date_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_date_interval(load_tables(spark, tables_dir))


def join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.join_full_outer(load_tables(spark, tables_dir))


def agg_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_sum(load_tables(spark, tables_dir))


def agg_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_count_rows(load_tables(spark, tables_dir))


def agg_count_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_count_column(load_tables(spark, tables_dir))


def agg_count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_count_distinct(load_tables(spark, tables_dir))


def agg_global_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_global_min(load_tables(spark, tables_dir))


def agg_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_distinct_rows(load_tables(spark, tables_dir))


def agg_conditional_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.agg_conditional_sum(load_tables(spark, tables_dir))


def window_popularity_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.window_popularity_rank(load_tables(spark, tables_dir))


def window_visit_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.window_visit_number(load_tables(spark, tables_dir))


def window_daily_price_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.window_daily_price_rank(load_tables(spark, tables_dir))


def window_purchase_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.window_purchase_rank(load_tables(spark, tables_dir))


def sort_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.sort_ascending(load_tables(spark, tables_dir))


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.top_per_group(load_tables(spark, tables_dir))


def date_add_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.date_add_days(load_tables(spark, tables_dir))


def date_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.date_month_end(load_tables(spark, tables_dir))


def math_multiply(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.math_multiply(load_tables(spark, tables_dir))


def string_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primitives.string_equals(load_tables(spark, tables_dir))
