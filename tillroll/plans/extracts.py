"""Extracts of the order lines for the regional offices, with control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import AMOUNT_TYPE, to_price
from tillroll.operators.cleaning import valid_lines
from tillroll.plans.customers import CLEAN_CUSTOMERS_SQL, clean_customers
from tillroll.sources.store import TableStore

EXTRACT_COLUMNS = [
    "region", "order_id", "order_date", "customer_id", "customer_name", "product_id", "product_name", "category", "quantity", "revenue"
]


def detailed_lines(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Every valid order line with its customer's mended region and name, its product, and its revenue.

    Lines with unknown customers or products stay; what isn't known is NULL.
    """
    buyers = clean_customers(customers).select("customer_id", "customer_name", "region")
    catalogue = products.select("product_id", "product_name", "category", to_price("price").alias("price"))
    known = valid_lines(lines).join(buyers, "customer_id", "left").join(catalogue, "product_id", "left")
    return known.withColumn("revenue", (F.col("quantity") * F.col("price")).cast(AMOUNT_TYPE)).select(*EXTRACT_COLUMNS)


def regional_sales_extracts(store: TableStore, customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Publish one extract per region, and one for lines without a region, and return all of them.

    The extracts are the folders of the table regional_extracts; regional_extract_totals
    holds lines, units and revenue of each, taken from the written files.  A later run
    replaces both tables.
    """
    store.publish("regional_extracts", detailed_lines(customers, products, lines), partition_by=["region"])
    extracts = store.read("regional_extracts").select(*EXTRACT_COLUMNS)
    totals = extracts.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue")
    )
    store.publish("regional_extract_totals", totals)
    return extracts


# DuckDB statement of all extracts over the raw tables, used by the tests.
REGIONAL_SALES_EXTRACTS_SQL = f"""
SELECT c.region, l.order_id, l.order_date, l.customer_id, c.customer_name, l.product_id, p.product_name, p.category, l.quantity,
       CAST(l.quantity * CAST(p.price AS DECIMAL(12,2)) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT order_id, customer_id, product_id, quantity, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date
      FROM order_lines
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
        AND regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) l
LEFT JOIN (SELECT customer_id, customer_name, region FROM ({CLEAN_CUSTOMERS_SQL})) c ON c.customer_id = l.customer_id
LEFT JOIN products p ON p.product_id = l.product_id
"""
