"""Explicit-schema readers for the raw sales tables.

A tables folder holds one Parquet dataset per table, named
``<table>.parquet``.  Readers only declare the scan; filters and column
selection applied later are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.dates import iso_date
from tillroll.functions.money import to_price


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers", schemas.RAW_CUSTOMERS)


def raw_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products", schemas.RAW_PRODUCTS)


def raw_order_lines(spark: SparkSession, tables_dir: str, name: str = "order_lines") -> DataFrame:
    return read_table(spark, tables_dir, name, schemas.RAW_ORDER_LINES)


def raw_incoming_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_order_lines(spark, tables_dir, "incoming_lines")


def scan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored order line, repeats kept, with the order date typed.

    ``order_date`` is a DATE when the text is a real ``yyyy-MM-dd`` day and
    NULL otherwise; ``order_date_raw`` keeps the stored text.
    """
    raw = raw_order_lines(spark, tables_dir)
    return raw.select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        iso_date("order_date").alias("order_date"),
        F.col("order_date").alias("order_date_raw"),
        "loaded_at",
    )


def scan_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored customer row, repeats kept, with the signup date typed."""
    raw = raw_customers(spark, tables_dir)
    return raw.select("customer_id", "customer_name", "region", iso_date("signup_date").alias("signup_date"))


def scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalogue with the price as an exact DECIMAL(12,2)."""
    raw = raw_products(spark, tables_dir)
    return raw.select("product_id", "product_name", "category", to_price("price").alias("price"))


# DuckDB statements of the typed scans over the raw files, used by the tests.
SCAN_ORDER_LINES_SQL = """
SELECT order_id, customer_id, product_id, quantity,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       order_date AS order_date_raw, loaded_at
FROM order_lines
"""

SCAN_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, region,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date
FROM customers
"""

SCAN_PRODUCTS_SQL = """
SELECT product_id, product_name, category, CAST(price AS DECIMAL(12,2)) AS price FROM products
"""
