"""The shop's ten business questions, answered in one run.

Each answer is written as its own published table in an output store, so a
dashboard or notebook can read the answers without rerunning the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sales import SalesData
from tillroll.plans import customers, products, regions, trends
from tillroll.sources.store import TableStore

QUESTIONS = [
    ("top_products", "Which products earn the most?", lambda s: products.top_products(s, 5)),
    ("monthly_sales", "How much does the shop sell each month?", trends.monthly_sales),
    ("customer_segments", "Who are the high, medium and low spenders?", customers.customer_segments),
    ("revenue_by_region", "What does each region bring in?", regions.revenue_by_region),
    ("avg_order_value", "What does a buyer's order come to?", customers.avg_order_value),
    ("repeat_customers", "How many buyers come back?", customers.repeat_customers),
    ("category_performance", "How do the categories compare?", products.category_performance),
    ("monthly_growth", "How fast do sales grow from month to month?", trends.monthly_growth),
    ("top_customers", "Who spends the most?", lambda s: customers.top_customers(s, 10)),
    ("running_sales_total", "What have sales added up to by each month?", trends.running_sales_total),
]


def business_questions(spark: SparkSession, sales: SalesData, store: TableStore) -> DataFrame:
    """Answer the ten questions, publish each answer table and list them with row counts."""
    rows = []
    shared = sales.persisted()  # ten reports read the same cleaned lines
    try:
        for no, (name, title, build) in enumerate(QUESTIONS, start=1):
            row_count = store.publish(name, build(shared))
            rows.append((no, name, title, store.version_path(name, store.current_version(name)), row_count))
    finally:
        shared.release()
    return spark.createDataFrame(
        rows, "question_no bigint, table_name string, question string, path string, row_count bigint"
    )
