"""Explicit schemas for the raw and the loaded sales tables.

Raw tables are read with these schemas instead of inferring them, so a
changed file fails loudly rather than silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("signup_date", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

RAW_ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOADED_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

LOADED_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType(), False),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)

LOADED_ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ORDER_LINE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "order_date", "loaded_at"]
