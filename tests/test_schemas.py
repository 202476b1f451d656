"""Every analysis and job keeps its published output columns and types."""

from __future__ import annotations

import pytest

from punchcard import reports

from .conftest import tables_dir

SCHEMAS = {
    "agg_conditional_sum": "struct<customer_id:string,weighted_total:decimal(25,2)>",
    "agg_count_column": "struct<customer_id:string,named_items:bigint,amount:decimal(22,2)>",
    "agg_count_distinct": "struct<product_id:bigint,days_sold:bigint>",
    "agg_count_rows": "struct<customer_id:string,product_name:string,rows:bigint>",
    "agg_distinct_rows": "struct<customer_id:string,product_name:string>",
    "agg_global_min": "struct<first_order_date:date>",
    "agg_sum": "struct<product_name:string,revenue:decimal(22,2)>",
    "approx_daily_visitors": "struct<order_date:date,visitors_estimate:double>",
    "approx_item_buyers": "struct<product_name:string,buyers_estimate:double>",
    "approx_spend_percentiles": "struct<p:double,spend:double>",
    "approx_top_items": "struct<product_name:string,times_purchased_estimate:bigint>",
    "basket_size_distribution": "struct<basket_size:bigint,baskets:bigint,purchases:bigint>",
    "best_selling_items": "struct<product_name:string,times_purchased:bigint>",
    "buyers_without_membership": "struct<customer_id:string,purchases:bigint>",
    "case_null_mask": "struct<customer_id:string,order_date:date,product_name:string,member_price:decimal(12,2)>",
    "case_when": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),is_member:string>",
    "cte_chain": "struct<customer_id:string,purchases_before:bigint,spend_before:decimal(22,2)>",
    "customer_code_repair": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "customer_item_counts": "struct<customer_id:string,product_name:string,times_purchased:bigint>",
    "customer_points": "struct<customer_id:string,total_points:decimal(25,2)>",
    "customer_return_forecast": "struct<customer_id:string,return_probability:double>",
    "customer_spend": "struct<customer_id:string,total_amount:decimal(22,2)>",
    "customer_summary": "struct<customer_id:string,is_member:boolean,join_date:date,purchases:bigint,visit_days:bigint,total_amount:decimal(22,2),first_order_date:date,last_order_date:date>",
    "customer_visit_calendar": "struct<customer_id:string,weekday:int,hour_band:int,visits:bigint>",
    "daily_price_rank": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),price_rank:int>",
    "daily_revenue": "struct<order_date:date,purchases:bigint,customers:bigint,revenue:decimal(22,2)>",
    "daily_revenue_forecast": "struct<forecast_date:date,revenue_forecast:double>",
    "date_add_days": "struct<customer_id:string,join_date:date,promo_end:date>",
    "date_month_end": "struct<customer_id:string,join_date:date,month_end:date>",
    "days_from_first_visit_to_join": "struct<customer_id:string,first_order_date:date,join_date:date,days_to_join:int>",
    "earliest_items_before_joining": "struct<customer_id:string,product_name:string>",
    "favorite_items": "struct<product_name:string,customer_id:string,times_purchased:bigint,item_rank:int>",
    "filter_and": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "filter_date_compare": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),join_date:date>",
    "filter_equals": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "filter_scalar_subquery": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "first_items": "struct<customer_id:string,product_name:string>",
    "first_items_as_member": "struct<customer_id:string,product_name:string>",
    "item_affinity_components": "struct<product_name:string,component:string>",
    "item_combo_rules": "struct<given_names:array<string>,added_name:string,baskets:bigint,confidence:double,lift:double>",
    "item_purchase_counts": "struct<product_name:string,times_purchased:bigint>",
    "item_recommendations": "struct<customer_id:string,item_rank:int,product_name:string>",
    "join_date_inequality": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),join_date:date>",
    "join_date_interval": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),join_date:date>",
    "join_day_purchases": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2)>",
    "join_full_outer": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),member_id:string,join_date:date>",
    "join_inner": "struct<product_id:bigint,customer_id:string,order_date:date,loaded_at:timestamp,product_name:string,price:decimal(12,2)>",
    "join_month_points": "struct<customer_id:string,total_points:decimal(25,2)>",
    "join_three_way": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),join_date:date>",
    "joining_effect": "struct<join_month:date,members:bigint,others:bigint,member_change:double,other_change:double,effect:double>",
    "last_items_before_joining": "struct<customer_id:string,product_name:string>",
    "leavers_anonymise": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "ledger_table_write": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),is_member:string,purchase_rank:int>",
    "loyalty_marts_publish": "struct<analysis:string,row_count:bigint>",
    "math_multiply": "struct<product_id:bigint,product_name:string,price:decimal(12,2),points:decimal(15,2)>",
    "member_churn_flags": "struct<customer_id:string,month:date,last_visit_date:date,returned_on:date>",
    "member_cohort_activity": "struct<cohort_month:date,months_since_join:int,active_members:bigint,cohort_size:bigint>",
    "member_join_propensity": "struct<customer_id:string,label:int,score:double>",
    "member_points": "struct<customer_id:string,total_points:decimal(25,2)>",
    "members_history": "struct<customer_id:string,update_id:bigint,join_date:date,deleted:boolean,valid_from:timestamp,valid_to:timestamp>",
    "members_stream_upsert": "struct<customer_id:string,join_date:date>",
    "members_upsert": "struct<customer_id:string,join_date:date>",
    "members_without_purchases": "struct<customer_id:string,join_date:date>",
    "menu_load": "struct<product_id:bigint,product_name:string,price:decimal(12,2)>",
    "monthly_item_counts": "struct<month:date,product_name:string,times_purchased:bigint,revenue:decimal(22,2)>",
    "monthly_member_revenue": "struct<month:date,is_member:string,purchases:bigint,revenue:decimal(22,2)>",
    "monthly_points_statement": "struct<customer_id:string,month:date,points:decimal(25,2),cumulative_points:decimal(25,2)>",
    "opening_day_items": "struct<customer_id:string,product_name:string>",
    "order_date_repair": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "points_accounts_publish": "struct<customer_id:string,earned:decimal(25,2),redeemed:decimal(25,2),expired:decimal(25,2),outstanding:decimal(25,2)>",
    "points_as_of": "struct<customer_id:string,total_points:decimal(25,2)>",
    "points_balance_incremental": "struct<customer_id:string,total_points:decimal(25,2)>",
    "points_expiry": "struct<customer_id:string,month:date,points_expired:decimal(25,2)>",
    "points_liability": "struct<month:date,points_earned:decimal(25,2),outstanding_points:decimal(25,2)>",
    "points_per_purchase": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),points:decimal(15,2)>",
    "points_restatement": "struct<customer_id:string,points_before:decimal(25,2),points_after:decimal(25,2),adjustment:decimal(25,2)>",
    "predicate_between": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),join_date:date>",
    "product_name_collisions": "struct<product_name:string,product_ids:bigint,min_price:decimal(12,2),max_price:decimal(12,2)>",
    "project_columns": "struct<customer_id:string,item:string>",
    "project_star": "struct<product_id:bigint,product_name:string,price:decimal(12,2)>",
    "promotion_week_spend": "struct<customer_id:string,week1_items:bigint,week1_amount:decimal(22,2),week2_items:bigint,week2_amount:decimal(22,2)>",
    "purchase_ledger": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),is_member:string>",
    "purchase_quality_report": "struct<check:string,rows:bigint>",
    "purchase_sample": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "purchases_ingest": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "purchases_stream_ingest": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "ranked_purchase_ledger": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),is_member:string,purchase_rank:int>",
    "redemption_funding": "struct<redemption_id:bigint,customer_id:string,order_date:date,points_used:decimal(25,2)>",
    "repeat_purchase_rate": "struct<first_month:date,new_customers:bigint,returned:bigint,repeat_rate:double>",
    "repeated_purchase_rows": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp,copies:bigint>",
    "rfm_segments": "struct<customer_id:string,recency_days:int,frequency:bigint,monetary:decimal(22,2),segment:int>",
    "same_day_item_pairs": "struct<product_a:string,product_b:string,baskets:bigint>",
    "scan_table": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "seating_peaks": "struct<visit_date:date,hour:int,visits:bigint,peak_visits:bigint>",
    "sort_ascending": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp>",
    "spend_before_after_joining": "struct<customer_id:string,items_before:bigint,amount_before:decimal(22,2),items_after:bigint,amount_after:decimal(22,2)>",
    "spend_before_joining": "struct<customer_id:string,total_items:bigint,amount_spent:decimal(22,2)>",
    "stream_customer_spend": "struct<customer_id:string,total_amount:decimal(22,2)>",
    "stream_daily_item_counts": "struct<order_date:date,product_name:string,times_purchased:bigint>",
    "stream_late_arrivals": "struct<customer_id:string,order_date:date,product_id:bigint,loaded_at:timestamp,delay_days:int>",
    "stream_member_points": "struct<customer_id:string,total_points:decimal(25,2)>",
    "stream_purchase_flags": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),is_member:string>",
    "stream_visit_days": "struct<customer_id:string,visit_days:bigint>",
    "string_equals": "struct<product_id:bigint,product_name:string,price:decimal(12,2)>",
    "top_items_per_month": "struct<month:date,product_name:string,times_purchased:bigint,item_rank:int>",
    "top_per_group": "struct<customer_id:string,product_name:string,times_purchased:bigint>",
    "top_spenders": "struct<customer_id:string,total_amount:decimal(22,2),spend_rank:int>",
    "unknown_product_sales": "struct<product_id:bigint,rows:bigint,customers:bigint,first_order_date:date,last_order_date:date>",
    "visit_baskets": "struct<customer_id:string,visit_start:timestamp,visit_end:timestamp,items:bigint,amount:decimal(22,2),product_names:array<string>>",
    "visit_days": "struct<customer_id:string,visit_days:bigint>",
    "visit_gaps": "struct<customer_id:string,visit_date:date,previous_visit_date:date,gap_days:int>",
    "visit_streaks": "struct<customer_id:string,streak_start:date,streak_end:date,days:int>",
    "window_daily_price_rank": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),price_rank:int>",
    "window_popularity_rank": "struct<customer_id:string,product_name:string,times_purchased:bigint,popularity_rank:int>",
    "window_purchase_rank": "struct<customer_id:string,order_date:date,product_name:string,price:decimal(12,2),purchase_rank:int>",
    "window_visit_number": "struct<customer_id:string,order_date:date,visit_number:int>",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, name):
    df = getattr(reports, name)(spark, tables_dir("sf0.001"))
    assert df.schema.simpleString() == SCHEMAS[name]
