"""Order lines derived from a TPC-H style ``lineitem`` / ``orders`` pair.

Useful to run the sales reports over a standard benchmark data set: every
lineitem row becomes one order line of the customer who placed its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stand_in_sales_from_lineitem(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """One order line per lineitem row (repeats kept), joined to its order header.

    order_id packs (orderkey, linenumber, partkey, suppkey, quantity) into one
    number; the packing is unique only while the factors fit, which holds for
    small benchmark scales.
    """
    quantity = F.col("l_quantity").cast("bigint")
    packed = ((((F.col("l_orderkey") * 8 + F.col("l_linenumber")) * 32768 + F.col("l_partkey")) * 1024
               + F.col("l_suppkey")) * 64 + quantity)
    headers = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    joined = lineitem.join(headers, lineitem["l_orderkey"] == headers["o_orderkey"], "inner")
    return joined.select(
        packed.cast("bigint").alias("order_id"),
        F.col("o_custkey").cast("bigint").alias("customer_id"),
        F.col("l_partkey").cast("bigint").alias("product_id"),
        quantity.alias("quantity"),
        F.to_date("o_orderdate").alias("order_date"),
    )


STAND_IN_SALES_FROM_LINEITEM_SQL = """
SELECT CAST(((((l_orderkey * 8 + l_linenumber) * 32768 + l_partkey) * 1024 + l_suppkey) * 64
             + CAST(l_quantity AS BIGINT)) AS BIGINT) AS order_id,
       CAST(o_custkey AS BIGINT) AS customer_id, CAST(l_partkey AS BIGINT) AS product_id,
       CAST(l_quantity AS BIGINT) AS quantity, CAST(o_orderdate AS DATE) AS order_date
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""
