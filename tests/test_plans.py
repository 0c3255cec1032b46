"""Plan shape: pushed filters, no Python in the hot path, no cartesian products,
top-n limits applied before the single-partition exchange."""

import pytest

from tillroll import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.customers_in_region(spark, sf001))
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,North)]" in text


def test_recent_orders_cut_each_partition_before_the_shuffle(spark, sf001):
    text = plan(jobs.recent_orders(spark, sf001))
    assert "MapInArrow" in text
    assert text.index("MapInArrow") > text.index("Exchange")  # the cut sits below the exchange


@pytest.mark.parametrize(
    "name",
    ["customer_spend_rank", "customer_summary", "monthly_kpis", "revenue_by_region", "product_summary",
     "top_customers_by_region", "latest_order_per_customer", "new_vs_returning_by_month"],
)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} uses {bad}"


def test_latest_line_uses_an_aggregate_not_a_sorted_window(spark, sf001):
    text = plan(jobs.latest_order_per_customer(spark, sf001))
    assert "Window" not in text
    assert "Aggregate" in text


def test_top_customers_per_region_limited_before_the_shuffle(spark, sf001):
    text = plan(jobs.top_customers_by_region(spark, sf001))
    assert "WindowGroupLimit" in text


def test_order_details_cuts_each_customer_before_joining_the_list(spark, sf001):
    text = plan(jobs.order_details(spark, sf001))
    assert "WindowGroupLimit" in text


def test_reports_read_only_the_columns_they_use(spark, sf001):
    text = plan(jobs.top_products(spark, sf001))
    read = [line for line in text.splitlines() if "order_lines.parquet" in line][0]
    assert "loaded_at" not in read
    region = plan(jobs.revenue_by_region(spark, sf001))
    customer_scan = [line for line in region.splitlines() if "customers.parquet" in line][0]
    assert "customer_name" not in customer_scan and "signup_date" not in customer_scan


def test_latest_orders_are_found_without_sorting_lines(spark, sf001):
    text = plan(jobs.latest_order_per_customer(spark, sf001))
    assert "HashAggregate" in text and "SortAggregate" not in text and "Sort [" not in text
