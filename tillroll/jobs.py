"""One entry point per report or job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw tables as ``<name>.parquet``.
Each function reads what it needs, builds the plan and returns a lazy
DataFrame; jobs that write tables do so under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.operators.sales import SalesData
from tillroll.plans import (
    assortment,
    business,
    customers,
    extracts,
    generate,
    orders,
    products,
    profile,
    propensity,
    quality,
    regions,
    sqlrun,
    tables,
    trends,
    upkeep,
)
from tillroll.session import new_work_dir
from tillroll.sources import lineitem, raw
from tillroll.sources.store import TableStore


def _sales(spark: SparkSession, tables_dir: str) -> SalesData:
    return SalesData.from_raw(spark, tables_dir)


# --- scans -----------------------------------------------------------------


def scan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.scan_order_lines(spark, tables_dir)


def scan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.scan_customers(spark, tables_dir)


def scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.scan_products(spark, tables_dir)


# --- data quality ----------------------------------------------------------


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(raw.raw_order_lines(spark, tables_dir), ["order_id"])


def validate_sales_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every key, required column and reference of the three sales tables."""
    return quality.validate_sales_tables(
        raw.raw_customers(spark, tables_dir), raw.raw_products(spark, tables_dir), raw.raw_order_lines(spark, tables_dir)
    )


def profile_sales_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, odd values and dominant keys of every column of the raw tables."""
    return profile.profile_tables(
        {
            "customers": raw.raw_customers(spark, tables_dir),
            "products": raw.raw_products(spark, tables_dir),
            "order_lines": raw.raw_order_lines(spark, tables_dir),
            "incoming_lines": raw.raw_incoming_lines(spark, tables_dir),
        }
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(raw.raw_order_lines(spark, tables_dir))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_key(
        raw.raw_order_lines(spark, tables_dir), raw.raw_products(spark, tables_dir), "product_id"
    )


def dedupe_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_order_lines(raw.raw_order_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.quarantine_bad_lines(raw.raw_order_lines(spark, tables_dir))


# --- customers -------------------------------------------------------------


def customers_in_region(spark: SparkSession, tables_dir: str, region: str = "North") -> DataFrame:
    return customers.customers_in_region(raw.raw_customers(spark, tables_dir), region)


def region_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.region_value_counts(raw.raw_customers(spark, tables_dir))


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with misspelt regions mended."""
    return customers.clean_customers(raw.raw_customers(spark, tables_dir))


def order_counts_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.order_counts_by_customer(_sales(spark, tables_dir))


def above_average_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.above_average_customers(_sales(spark, tables_dir))


def customer_spend_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spend_rank(_sales(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str, high: float = 15000, medium: float = 7000) -> DataFrame:
    return customers.customer_segments(_sales(spark, tables_dir), high, medium)


def segment_counts(spark: SparkSession, tables_dir: str, high: float = 15000, medium: float = 7000) -> DataFrame:
    return customers.segment_counts(_sales(spark, tables_dir), high, medium)


def avg_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.avg_order_value(_sales(spark, tables_dir))


def top_avg_order_value(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return customers.top_avg_order_value(_sales(spark, tables_dir), n)


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_customers(_sales(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return customers.top_customers(_sales(spark, tables_dir), n)


def top_customers_by_region(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return customers.top_customers_by_region(_sales(spark, tables_dir), n)


def customer_spend_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_spend_percentile(_sales(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str, high: float = 15000, medium: float = 7000) -> DataFrame:
    return customers.customer_summary(_sales(spark, tables_dir), high, medium)


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.approx_spend_quantiles(_sales(spark, tables_dir))


# --- products --------------------------------------------------------------


def units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.units_by_product(_sales(spark, tables_dir))


def high_volume_products(spark: SparkSession, tables_dir: str, above: int = 100) -> DataFrame:
    return products.high_volume_products(_sales(spark, tables_dir), above)


def top_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return products.top_products(_sales(spark, tables_dir), n)


def top_products_by_category(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return products.top_products_by_category(_sales(spark, tables_dir), n)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.revenue_by_category(_sales(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.category_performance(_sales(spark, tables_dir))


def category_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.category_month_revenue(_sales(spark, tables_dir))


def category_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.category_running_total(_sales(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_summary(_sales(spark, tables_dir))


def shared_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.shared_product_names(raw.raw_products(spark, tables_dir))


def approx_median_line_value_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.approx_median_line_value_by_category(_sales(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the products whose buyers overlap most with its own."""
    return assortment.products_bought_together(_sales(spark, tables_dir))


def forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's expected units of the next four weeks, beside a check on the last four."""
    return assortment.forecast_product_demand(_sales(spark, tables_dir))


# --- orders ----------------------------------------------------------------


def recent_orders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return orders.recent_orders(_sales(spark, tables_dir), n)


def order_details(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return orders.order_details(_sales(spark, tables_dir), n)


def latest_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.latest_order_per_customer(_sales(spark, tables_dir))


def order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_revenue(_sales(spark, tables_dir))


def order_revenue_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return orders.order_revenue_preview(_sales(spark, tables_dir), n)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.daily_sales(_sales(spark, tables_dir))


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.weekday_sales(_sales(spark, tables_dir))


def late_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.late_line_counts(_sales(spark, tables_dir))


# --- regions ---------------------------------------------------------------


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.revenue_by_region(_sales(spark, tables_dir))


def region_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_month_revenue(_sales(spark, tables_dir))


def region_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_category_revenue(_sales(spark, tables_dir))


# --- months ----------------------------------------------------------------


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_sales(_sales(spark, tables_dir))


def monthly_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_revenue_change(_sales(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_growth(_sales(spark, tables_dir))


def running_sales_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.running_sales_total(_sales(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_kpis(_sales(spark, tables_dir))


def new_vs_returning_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.new_vs_returning_by_month(_sales(spark, tables_dir))


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_cohort_retention(_sales(spark, tables_dir))


def monthly_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_revenue_restatement(_sales(spark, tables_dir))


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_sales_trend(_sales(spark, tables_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.approx_distinct_buyers_by_month(_sales(spark, tables_dir))


def approx_distinct_buyers_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.approx_distinct_buyers_by_quarter(_sales(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.revenue_reconciliation(_sales(spark, tables_dir))


def spend_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.spend_kmeans_segments(_sales(spark, tables_dir))


# --- stand-in data ---------------------------------------------------------


def generate_customers(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return generate.generate_customers(raw.raw_customers(spark, tables_dir), seed)


def generate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate.generate_products(raw.raw_products(spark, tables_dir))


def generate_orders(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return generate.generate_orders(
        raw.raw_order_lines(spark, tables_dir),
        raw.raw_customers(spark, tables_dir),
        raw.raw_products(spark, tables_dir),
        seed=seed,
    )


def stand_in_sales_from_lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineitem.stand_in_sales_from_lineitem(
        raw.read_table(spark, tables_dir, "lineitem"), raw.read_table(spark, tables_dir, "orders")
    )


def generate_and_load_sales_data(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "generate_and_load_sales_data"))
    return generate.generate_and_load_sales_data(
        raw.raw_customers(spark, tables_dir),
        raw.raw_products(spark, tables_dir),
        raw.raw_order_lines(spark, tables_dir),
        store,
        seed,
    )


# --- tables ----------------------------------------------------------------


def load_sales_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the sales tables; they can then be queried by name in ``database`` (a new one if not given)."""
    store = tables.named_store(spark, new_work_dir(spark, "load_sales_tables"), database)
    return tables.load_sales_tables(spark, tables_dir, store)


def _store_with_loaded_lines(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    store = tables.named_store(spark, new_work_dir(spark, job))
    base = tables.valid_loaded_lines(raw.raw_order_lines(spark, tables_dir))
    tables.store_lines(store, base, key=["order_id"])
    return store


def append_incoming_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store_with_loaded_lines(spark, tables_dir, "append_incoming_lines")
    return tables.append_incoming_lines(store, raw.raw_incoming_lines(spark, tables_dir)).select(*tables.LINE_COLUMNS)


def merge_incoming_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store_with_loaded_lines(spark, tables_dir, "merge_incoming_lines")
    return tables.merge_incoming_lines(store, raw.raw_incoming_lines(spark, tables_dir)).select(*tables.LINE_COLUMNS)


def price_change_impact(spark: SparkSession, tables_dir: str, category: str = "Books", percent: int = 10) -> DataFrame:
    """Revenue per category before and after raising the stored prices of one category."""
    store = _store_with_loaded_lines(spark, tables_dir, "price_change_impact")
    store.publish("products", raw.scan_products(spark, tables_dir), key=["product_id"])
    return upkeep.price_change_impact(store, category, percent)


def refresh_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and revenue per month before and after taking in the incoming batch."""
    store = _store_with_loaded_lines(spark, tables_dir, "refresh_monthly_sales")
    store.publish("products", raw.scan_products(spark, tables_dir), key=["product_id"])
    upkeep.store_monthly_sales(store)
    return upkeep.refresh_monthly_sales(store, raw.raw_incoming_lines(spark, tables_dir))


def order_line_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and corrected lines that the incoming batch brings, with old and new values."""
    return upkeep.order_line_changes(raw.raw_order_lines(spark, tables_dir), raw.raw_incoming_lines(spark, tables_dir))


def anonymise_lapsed_customers(spark: SparkSession, tables_dir: str, since: str = "2026-01-01") -> DataFrame:
    """Store the customer list without names and signup days of customers inactive since a day."""
    activity = [raw.raw_order_lines(spark, tables_dir), raw.raw_incoming_lines(spark, tables_dir)]
    store = TableStore(spark, new_work_dir(spark, "anonymise_lapsed_customers"))
    return upkeep.anonymise_lapsed_customers(store, raw.raw_customers(spark, tables_dir), activity, since)


def regional_sales_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one extract of detailed order lines per region, with control totals, and read all back."""
    store = TableStore(spark, new_work_dir(spark, "regional_sales_extracts"))
    return extracts.regional_sales_extracts(
        store, raw.raw_customers(spark, tables_dir), raw.raw_products(spark, tables_dir), raw.raw_order_lines(spark, tables_dir)
    )


def table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored catalogue with the raw one if its checks pass; the failing checks are the result."""
    store = TableStore(spark, new_work_dir(spark, "table_replace"))
    products = raw.scan_products(spark, tables_dir)
    return tables.replace_table(store, "products", products, "product_id", ["product_name", "category", "price"])


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the incoming batch as it is to the stored lines if its checks pass; the failing checks are the result."""
    store = TableStore(spark, new_work_dir(spark, "table_append"))
    store.publish("order_lines", raw.raw_order_lines(spark, tables_dir).distinct())
    incoming = raw.raw_incoming_lines(spark, tables_dir)
    return tables.append_rows(store, "order_lines", incoming, "order_id", ["customer_id", "product_id", "quantity", "order_date"])


def table_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise the price of every Books product by ten percent, to the cent."""
    store = tables.named_store(spark, new_work_dir(spark, "table_update"))
    store.publish("products", raw.scan_products(spark, tables_dir), key=["product_id"], required=["product_id"])
    condition, assignments = tables.raise_price("Books", 10)
    return tables.update_rows(store, "products", condition, assignments, ["product_id"], ["product_id"])


def view_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the reusable order-revenue view over the sales catalog if absent, and read it."""
    db = tables.sales_catalog(spark, tables_dir, new_work_dir(spark, "view_create"))
    return tables.create_order_revenue_view(spark, db)


def table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = tables.sales_catalog(spark, tables_dir, new_work_dir(spark, "table_inventory"))
    tables.create_order_revenue_view(spark, db)
    return tables.table_inventory(spark, db)


def business_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the ten business questions, write each answer as a table, and list them."""
    store = TableStore(spark, new_work_dir(spark, "business_questions"))
    return business.business_questions(spark, _sales(spark, tables_dir), store)


# --- SQL -------------------------------------------------------------------

CUSTOMERS_BY_REGION_QUERY = "SELECT customer_name, region FROM customers WHERE region = :region"
BULK_LINES_STATEMENT = "CREATE TABLE bulk_lines AS SELECT * FROM order_lines WHERE quantity >= :min_qty"
# DuckDB statements of what the SQL jobs return, used by the tests.
SQL_QUERY_SQL = "SELECT customer_name, region FROM customers WHERE region = 'North'"
SQL_EXECUTE_SQL = "SELECT * FROM order_lines WHERE quantity >= 5"
SQL_SCRIPT_SQL = """
SELECT * FROM (VALUES (1, 'query', 1), (2, 'command', NULL), (3, 'query', 1), (4, 'command', NULL), (5, 'query', 1))
    AS s(statement_no, kind, row_count)
UNION ALL
SELECT 6, 'query', count(*) FROM (SELECT DISTINCT region FROM customers WHERE coalesce(region, '') <> 'a;b')
"""

SALES_SCRIPT = """
-- Line counts before and after building a table of bulk lines.
SELECT count(*) AS lines FROM order_lines;
CREATE TABLE bulk_lines AS SELECT * FROM order_lines WHERE quantity >= 5;
SELECT count(*) AS bulk FROM bulk_lines;  -- bulk lines so far; this comment holds a ; too
INSERT INTO bulk_lines SELECT * FROM order_lines WHERE quantity = 4;
SELECT count(*) AS bulk FROM bulk_lines;
/* Customers per stored region value; the literal below holds a semicolon. */
WITH per_region AS (SELECT region, count(*) AS n FROM customers GROUP BY region)
SELECT region, n FROM per_region WHERE coalesce(region, '') <> 'a;b' ORDER BY n DESC, region;
"""


def sql_query(spark: SparkSession, tables_dir: str, region: str = "North") -> DataFrame:
    """Customers of one region through a SQL query with a bound parameter."""
    db = tables.sales_catalog(spark, tables_dir, new_work_dir(spark, "sql_query"))
    with sqlrun.current_database(spark, db):
        return sqlrun.run_query(spark, CUSTOMERS_BY_REGION_QUERY, {"region": region})


def sql_execute(spark: SparkSession, tables_dir: str, min_qty: int = 5) -> DataFrame:
    """Create a table of bulk lines with a parameterised statement and read it back."""
    db = tables.sales_catalog(spark, tables_dir, new_work_dir(spark, "sql_execute"))
    with sqlrun.current_database(spark, db):
        sqlrun.execute(spark, BULK_LINES_STATEMENT, {"min_qty": min_qty})
    return spark.table(f"{db}.bulk_lines")


def sql_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a script over the sales tables statement by statement and summarise each statement."""
    db = tables.sales_catalog(spark, tables_dir, new_work_dir(spark, "sql_script"))
    with sqlrun.current_database(spark, db):
        return sqlrun.run_script(spark, SALES_SCRIPT).summary


def repeat_purchase_propensity(spark: SparkSession, tables_dir: str, horizon_days: int = 90) -> DataFrame:
    return propensity.repeat_purchase_propensity(_sales(spark, tables_dir), horizon_days)
