"""Every report equals its DuckDB statement on the bundled tables and on the odd-row copy."""

import pytest

from tillroll import jobs
from tillroll.plans import assortment, customers, extracts, generate, orders, products, profile, quality, regions, tables, trends, upkeep
from tillroll.sources import lineitem, raw

from oracle import duck, same_rows

CASES = {
    "customers_in_region": customers.CUSTOMERS_IN_REGION_SQL,
    "clean_customers": customers.CLEAN_CUSTOMERS_SQL,
    "validate_sales_tables": quality.VALIDATE_SALES_TABLES_SQL,
    "profile_sales_tables": profile.PROFILE_SALES_TABLES_SQL,
    "order_line_changes": upkeep.ORDER_LINE_CHANGES_SQL,
    "anonymise_lapsed_customers": upkeep.ANONYMISE_LAPSED_CUSTOMERS_SQL,
    "regional_sales_extracts": extracts.REGIONAL_SALES_EXTRACTS_SQL,
    "price_change_impact": upkeep.PRICE_CHANGE_IMPACT_SQL,
    "refresh_monthly_sales": upkeep.REFRESH_MONTHLY_SALES_SQL,
    "region_value_counts": customers.REGION_VALUE_COUNTS_SQL,
    "order_counts_by_customer": customers.ORDER_COUNTS_BY_CUSTOMER_SQL,
    "above_average_customers": customers.ABOVE_AVERAGE_CUSTOMERS_SQL,
    "customer_spend_rank": customers.CUSTOMER_SPEND_RANK_SQL,
    "customer_segments": customers.CUSTOMER_SEGMENTS_SQL,
    "segment_counts": customers.SEGMENT_COUNTS_SQL,
    "avg_order_value": customers.AVG_ORDER_VALUE_SQL,
    "top_avg_order_value": customers.TOP_AVG_ORDER_VALUE_SQL,
    "repeat_customers": customers.REPEAT_CUSTOMERS_SQL,
    "top_customers": customers.TOP_CUSTOMERS_SQL,
    "top_customers_by_region": customers.TOP_CUSTOMERS_BY_REGION_SQL,
    "customer_spend_percentile": customers.CUSTOMER_SPEND_PERCENTILE_SQL,
    "customer_summary": customers.CUSTOMER_SUMMARY_SQL,
    "units_by_product": products.UNITS_BY_PRODUCT_SQL,
    "high_volume_products": products.HIGH_VOLUME_PRODUCTS_SQL,
    "top_products": products.TOP_PRODUCTS_SQL,
    "top_products_by_category": products.TOP_PRODUCTS_BY_CATEGORY_SQL,
    "revenue_by_category": products.REVENUE_BY_CATEGORY_SQL,
    "category_performance": products.CATEGORY_PERFORMANCE_SQL,
    "category_month_revenue": products.CATEGORY_MONTH_REVENUE_SQL,
    "category_running_total": products.CATEGORY_RUNNING_TOTAL_SQL,
    "product_summary": products.PRODUCT_SUMMARY_SQL,
    "shared_product_names": products.SHARED_PRODUCT_NAMES_SQL,
    "products_bought_together": assortment.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "forecast_product_demand": assortment.FORECAST_PRODUCT_DEMAND_SQL,
    "recent_orders": orders.RECENT_ORDERS_SQL,
    "order_details": orders.ORDER_DETAILS_SQL,
    "latest_order_per_customer": orders.LATEST_ORDER_PER_CUSTOMER_SQL,
    "order_revenue": orders.ORDER_REVENUE_SQL,
    "order_revenue_preview": orders.ORDER_REVENUE_PREVIEW_SQL,
    "daily_sales": orders.DAILY_SALES_SQL,
    "late_line_counts": orders.LATE_LINE_COUNTS_SQL,
    "weekday_sales": orders.WEEKDAY_SALES_SQL,
    "revenue_by_region": regions.REVENUE_BY_REGION_SQL,
    "region_month_revenue": regions.REGION_MONTH_REVENUE_SQL,
    "region_category_revenue": regions.REGION_CATEGORY_REVENUE_SQL,
    "monthly_sales": trends.MONTHLY_SALES_SQL,
    "monthly_revenue_change": trends.MONTHLY_REVENUE_CHANGE_SQL,
    "monthly_growth": trends.MONTHLY_GROWTH_SQL,
    "running_sales_total": trends.RUNNING_SALES_TOTAL_SQL,
    "monthly_kpis": trends.MONTHLY_KPIS_SQL,
    "new_vs_returning_by_month": trends.NEW_VS_RETURNING_BY_MONTH_SQL,
    "monthly_sales_trend": trends.MONTHLY_SALES_TREND_SQL,
    "monthly_cohort_retention": trends.MONTHLY_COHORT_RETENTION_SQL,
    "monthly_revenue_restatement": trends.MONTHLY_REVENUE_RESTATEMENT_SQL,
    "revenue_reconciliation": trends.REVENUE_RECONCILIATION_SQL,
    "check_primary_key": quality.CHECK_PRIMARY_KEY_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_foreign_key": quality.CHECK_FOREIGN_KEY_SQL,
    "dedupe_order_lines": quality.DEDUPE_ORDER_LINES_SQL,
    "quarantine_bad_lines": quality.QUARANTINE_BAD_LINES_SQL,
    "generate_customers": generate.GENERATE_CUSTOMERS_SQL,
    "generate_products": generate.GENERATE_PRODUCTS_SQL,
    "generate_orders": generate.GENERATE_ORDERS_SQL,
    "load_sales_tables": tables.LOAD_SALES_TABLES_SQL,
    "append_incoming_lines": tables.APPEND_INCOMING_LINES_SQL,
    "merge_incoming_lines": tables.MERGE_INCOMING_LINES_SQL,
    "table_append": tables.TABLE_APPEND_SQL,
    "scan_order_lines": raw.SCAN_ORDER_LINES_SQL,
    "scan_customers": raw.SCAN_CUSTOMERS_SQL,
    "scan_products": raw.SCAN_PRODUCTS_SQL,
    "view_create": tables.VIEW_CREATE_SQL,
    "table_replace": tables.TABLE_REPLACE_SQL,
    "table_update": tables.TABLE_UPDATE_SQL,
    "table_inventory": tables.TABLE_INVENTORY_SQL,
    "generate_and_load_sales_data": generate.GENERATE_AND_LOAD_SALES_DATA_SQL,
    "sql_query": jobs.SQL_QUERY_SQL,
    "sql_execute": jobs.SQL_EXECUTE_SQL,
    "sql_script": jobs.SQL_SCRIPT_SQL,
}

ORDERED = {
    "order_counts_by_customer", "customer_segments", "avg_order_value", "top_avg_order_value", "top_customers",
    "units_by_product", "high_volume_products", "top_products", "revenue_by_category", "category_performance",
    "recent_orders", "order_details", "order_revenue_preview", "daily_sales", "late_line_counts", "weekday_sales", "revenue_by_region",
    "monthly_sales", "monthly_revenue_change", "monthly_growth", "running_sales_total", "monthly_kpis",
    "new_vs_returning_by_month", "monthly_cohort_retention", "monthly_revenue_restatement", "check_not_null", "segment_counts", "top_products_by_category",
    "top_customers_by_region", "category_month_revenue", "category_running_total", "sql_script",
}


@pytest.fixture(scope="module")
def sf001_duck(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_bundled_tables(spark, sf001, sf001_duck, name):
    ok, why = same_rows(getattr(jobs, name)(spark, sf001), sf001_duck, CASES[name], ordered=name in ORDERED)
    assert ok, f"{name}: {why}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, odd_duck, name):
    ok, why = same_rows(getattr(jobs, name)(spark, odd), odd_duck, CASES[name], ordered=name in ORDERED)
    assert ok, f"{name}: {why}"


def test_lineitem_stand_in(spark, sf001, sf001_duck):
    ok, why = same_rows(jobs.stand_in_sales_from_lineitem(spark, sf001), sf001_duck,
                        lineitem.STAND_IN_SALES_FROM_LINEITEM_SQL)
    assert ok, why
