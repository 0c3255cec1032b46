"""Regional reports.

Revenue is first summed per customer (and month or category where needed)
and only then joined to the customer list, one row per customer on each
side, so the join carries no skew however many lines one customer has.
Region values are kept exactly as stored: 'north' and 'North ' are their
own groups, which ``region_value_counts`` exposes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.money import AMOUNT_TYPE
from tillroll.operators.sales import SALES_SQL, SalesData, buyer_spend, revenue_lines


def _regions(sales: SalesData) -> DataFrame:
    return sales.customers.select("customer_id", "region")


def revenue_by_region(sales: SalesData) -> DataFrame:
    """Revenue per stored region value of listed customers, highest first."""
    per_customer = buyer_spend(sales).join(_regions(sales), "customer_id", "inner")
    return (
        per_customer.groupBy("region")
        .agg(F.round(F.sum("total_spend"), 2).cast(AMOUNT_TYPE).alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("region"))
    )


REVENUE_BY_REGION_SQL = SALES_SQL + """
SELECT c.region, CAST(round(sum(l.revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM revenue_lines l JOIN customer_rows c ON l.customer_id = c.customer_id
GROUP BY c.region ORDER BY revenue DESC NULLS LAST, c.region NULLS FIRST
"""


def region_month_revenue(sales: SalesData) -> DataFrame:
    """Revenue and distinct buyers per (region, month) for listed customers."""
    per_customer_month = (
        revenue_lines(sales, ())
        .groupBy("customer_id", month_label("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    joined = per_customer_month.join(_regions(sales), "customer_id", "inner")
    return (
        joined.groupBy("region", "month")
        .agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("buyers"))
        .orderBy(F.asc_nulls_first("region"), "month")
    )


REGION_MONTH_REVENUE_SQL = SALES_SQL + """
SELECT c.region, l.month, CAST(sum(l.revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT l.customer_id) AS BIGINT) AS buyers
FROM revenue_lines l JOIN customer_rows c ON l.customer_id = c.customer_id
GROUP BY c.region, l.month ORDER BY c.region NULLS FIRST, l.month
"""


def region_category_revenue(sales: SalesData) -> DataFrame:
    """Units and revenue per (region, category) for listed customers."""
    per_customer_category = (
        revenue_lines(sales, ("category",))
        .groupBy("customer_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    joined = per_customer_category.join(_regions(sales), "customer_id", "inner")
    return (
        joined.groupBy("region", "category")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))
        .orderBy(F.asc_nulls_first("region"), F.asc_nulls_first("category"))
    )


REGION_CATEGORY_REVENUE_SQL = SALES_SQL + """
SELECT c.region, l.category, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.revenue) AS DECIMAL(38,2)) AS revenue
FROM revenue_lines l JOIN customer_rows c ON l.customer_id = c.customer_id
GROUP BY c.region, l.category ORDER BY c.region NULLS FIRST, l.category NULLS FIRST
"""
