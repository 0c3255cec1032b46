"""Product and category reports.

The catalogue does not grow with the order data, and the planner broadcasts it
where it is small; the order lines are only ever scanned and aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.money import AMOUNT_TYPE
from tillroll.operators.sales import SALES_SQL, SalesData, revenue_lines


def units_by_product(sales: SalesData) -> DataFrame:
    """Units of valid lines per product_id (known to the catalogue or not), best first."""
    return (
        sales.lines.groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("total_qty"))
        .orderBy(F.desc("total_qty"), "product_id")
    )


UNITS_BY_PRODUCT_SQL = SALES_SQL + """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_qty FROM valid_lines
GROUP BY product_id ORDER BY total_qty DESC, product_id
"""


def high_volume_products(sales: SalesData, above: int = 100) -> DataFrame:
    """Products whose units sold are strictly above ``above``, best first."""
    return units_by_product(sales).where(F.col("total_qty") > F.lit(above))


HIGH_VOLUME_PRODUCTS_SQL = SALES_SQL + """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_qty FROM valid_lines
GROUP BY product_id HAVING sum(quantity) > 100 ORDER BY total_qty DESC, product_id
"""


def sales_by_product_name(sales: SalesData) -> DataFrame:
    """Revenue per product name; namesakes with different ids are merged."""
    return (
        revenue_lines(sales, ("product_name",))
        .groupBy("product_name")
        .agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("total_sales"))
    )


def top_products(sales: SalesData, n: int = 5) -> DataFrame:
    """The ``n`` best-selling product names by revenue (ties by name)."""
    return sales_by_product_name(sales).orderBy(F.desc_nulls_last("total_sales"), "product_name").limit(n)


TOP_PRODUCTS_SQL = SALES_SQL + """
SELECT product_name, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_sales FROM revenue_lines
GROUP BY product_name ORDER BY total_sales DESC NULLS LAST, product_name LIMIT 5
"""


def top_products_by_category(sales: SalesData, n: int = 3) -> DataFrame:
    """The ``n`` best-selling product names by revenue within each category."""
    per_name = (
        revenue_lines(sales, ("product_name", "category"))
        .groupBy("category", "product_name")
        .agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("total_sales"))
    )
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("total_sales"), "product_name")
    return (
        per_name.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= n)
        .orderBy(F.asc_nulls_first("category"), "rank")
    )


TOP_PRODUCTS_BY_CATEGORY_SQL = SALES_SQL + """
SELECT * FROM (
    SELECT category, product_name, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_sales,
           CAST(row_number() OVER (PARTITION BY category
                                   ORDER BY sum(revenue) DESC NULLS LAST, product_name) AS BIGINT) AS rank
    FROM revenue_lines GROUP BY category, product_name)
WHERE rank <= 3 ORDER BY category NULLS FIRST, rank
"""


def revenue_by_category(sales: SalesData) -> DataFrame:
    """Revenue per stored category value, highest first."""
    return (
        revenue_lines(sales)
        .groupBy("category")
        .agg(F.round(F.sum("revenue"), 2).cast(AMOUNT_TYPE).alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("category"))
    )


REVENUE_BY_CATEGORY_SQL = SALES_SQL + """
SELECT category, CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS total_revenue FROM revenue_lines
GROUP BY category ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
"""


def category_performance(sales: SalesData) -> DataFrame:
    """Units and revenue per category, by revenue."""
    return (
        revenue_lines(sales)
        .groupBy("category")
        .agg(
            F.sum("quantity").cast("bigint").alias("units_sold"),
            F.round(F.sum("revenue"), 2).cast(AMOUNT_TYPE).alias("revenue"),
        )
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("category"))
    )


CATEGORY_PERFORMANCE_SQL = SALES_SQL + """
SELECT category, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS revenue
FROM revenue_lines GROUP BY category ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
"""


def category_month_revenue(sales: SalesData) -> DataFrame:
    """Units and revenue per (category, month)."""
    return (
        revenue_lines(sales)
        .groupBy("category", month_label("order_date").alias("month"))
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))
        .orderBy(F.asc_nulls_first("category"), "month")
    )


CATEGORY_MONTH_REVENUE_SQL = SALES_SQL + """
SELECT category, month, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM revenue_lines GROUP BY category, month ORDER BY category NULLS FIRST, month
"""


def category_running_total(sales: SalesData) -> DataFrame:
    """Monthly revenue per category with a running total that never resets.

    The window is partitioned by category and holds one row per month.
    """
    monthly = (
        revenue_lines(sales)
        .groupBy("category", month_label("order_date").alias("month"))
        .agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))
    )
    w = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.coalesce("revenue", F.lit(0).cast(AMOUNT_TYPE))).over(w).cast(AMOUNT_TYPE)
    return monthly.withColumn("running_total", running).orderBy(F.asc_nulls_first("category"), "month")


CATEGORY_RUNNING_TOTAL_SQL = SALES_SQL + """
, m AS (SELECT category, month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
        FROM revenue_lines GROUP BY category, month)
SELECT category, month, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (PARTITION BY category ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM m ORDER BY category NULLS FIRST, month
"""


def product_summary(sales: SalesData) -> DataFrame:
    """Every catalogue product with units, revenue, distinct buyers and revenue rank in its category.

    The rank window is partitioned by category over the catalogue, whose size
    does not grow with the order data.
    """
    per_product = sales.lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.countDistinct("customer_id").alias("buyers")
    )
    joined = sales.products.join(per_product, "product_id", "left")
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    with_revenue = joined.select(
        "product_id",
        "product_name",
        "category",
        units.alias("units_sold"),
        (units * F.col("price")).cast(AMOUNT_TYPE).alias("revenue"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
    )
    w = Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue"))
    return with_revenue.withColumn("category_rank", F.rank().over(w).cast("bigint"))


PRODUCT_SUMMARY_SQL = SALES_SQL + """
, per_product AS (SELECT product_id, sum(quantity) AS units_sold, count(DISTINCT customer_id) AS buyers
                  FROM valid_lines GROUP BY product_id),
s AS (SELECT p.product_id, p.product_name, p.category, CAST(coalesce(u.units_sold, 0) AS BIGINT) AS units_sold,
             CAST(coalesce(u.units_sold, 0) * p.price AS DECIMAL(38,2)) AS revenue,
             CAST(coalesce(u.buyers, 0) AS BIGINT) AS buyers
      FROM catalogue p LEFT JOIN per_product u ON p.product_id = u.product_id)
SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS BIGINT) AS category_rank FROM s
"""


def shared_product_names(raw_products: DataFrame) -> DataFrame:
    """Product names held by two or more product_ids, which name-based reports merge."""
    return (
        raw_products.groupBy("product_name")
        .agg(
            F.countDistinct("product_id").cast("bigint").alias("n_products"),
            F.countDistinct("category").cast("bigint").alias("n_categories"),
        )
        .where(F.col("n_products") >= 2)
        .orderBy(F.desc("n_products"), "product_name")
    )


SHARED_PRODUCT_NAMES_SQL = """
SELECT product_name, count(DISTINCT product_id) AS n_products, count(DISTINCT category) AS n_categories
FROM products GROUP BY product_name HAVING count(DISTINCT product_id) >= 2
ORDER BY n_products DESC, product_name
"""


def approx_median_line_value_by_category(sales: SalesData, accuracy: int = 10000) -> DataFrame:
    """Approximate median line revenue per category (rank error below 1/accuracy) and exact line count."""
    lines = revenue_lines(sales).where(F.col("revenue").isNotNull())
    return (
        lines.groupBy("category")
        .agg(
            F.percentile_approx("revenue", 0.5, accuracy).cast(AMOUNT_TYPE).alias("median_revenue"),
            F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        )
        .orderBy(F.asc_nulls_first("category"))
    )
