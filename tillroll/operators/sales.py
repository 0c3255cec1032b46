"""The shared sales relations every report starts from.

``SalesData`` holds three lazy DataFrames:

* ``lines``     valid order lines, one per order_id, order_date as DATE
* ``products``  the catalogue, product_id unique, price DECIMAL(12,2)
* ``customers`` one row per customer_id, text exactly as stored

A *revenue line* is a valid line whose product is in the catalogue; its
revenue is quantity times the current price (NULL when the price is NULL).
Buyer spend and monthly revenue are defined once here and reused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date, month_label
from tillroll.functions.money import AMOUNT_TYPE, to_price
from tillroll.operators.cleaning import valid_line_rows, valid_lines
from tillroll.sources import raw


@dataclass
class SalesData:
    lines: DataFrame
    products: DataFrame
    customers: DataFrame
    line_rows: DataFrame | None = None

    def __post_init__(self) -> None:
        # Valid rows before removing repeats.  Reports that are unaffected by
        # exact copies (top-n, latest line, distinct counts) read these and
        # skip the de-duplicating shuffle.
        if self.line_rows is None:
            self.line_rows = self.lines

    @classmethod
    def from_raw(
        cls, spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None
    ) -> "SalesData":
        """Clean view of the raw tables: valid, de-duplicated lines and typed dimensions.

        ``start`` and ``end`` (``yyyy-MM-dd``, both included) limit the lines to
        a period.  Valid dates are exactly ISO text, so the range is compared
        on the stored text and pushed into the Parquet scan, which skips row
        groups and files outside it.
        """
        raw_lines = within_period(raw.raw_order_lines(spark, tables_dir), start, end)
        lines = valid_lines(raw_lines)
        rows = valid_line_rows(raw_lines)
        products = raw.raw_products(spark, tables_dir).select(
            "product_id", "product_name", "category", to_price("price").alias("price")
        )
        customers = (
            raw.raw_customers(spark, tables_dir)
            .dropDuplicates(["customer_id"])
            .select("customer_id", "customer_name", "region", iso_date("signup_date").alias("signup_date"))
        )
        return cls(lines, products, customers, rows)

    @classmethod
    def with_loaded_lines(cls, spark: SparkSession, tables_dir: str, loaded_lines: DataFrame) -> "SalesData":
        """Raw dimensions with order lines that are already valid and unique per order_id.

        The order-line table written by the load job holds exactly the valid
        lines once each, so reports over it skip the de-duplicating shuffle:
        clean the lines once, then run every report from the clean table.
        """
        raw_sales = cls.from_raw(spark, tables_dir)
        return cls(loaded_lines, raw_sales.products, raw_sales.customers, loaded_lines)

    @classmethod
    def from_tables(cls, lines: DataFrame, products: DataFrame, customers: DataFrame) -> "SalesData":
        """Wrap tables that are already clean, such as the output of the load job."""
        return cls(lines, products, customers)

    def persisted(self) -> "SalesData":
        """A copy whose cleaned lines are cached, for running many reports in one session.

        Cached blocks lost with an executor are recomputed from the lineage;
        call :meth:`release` when done.
        """
        lines = self.lines.persist()
        return SalesData(lines, self.products, self.customers, lines)

    def release(self) -> None:
        self.lines.unpersist()

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    def products_for_join(self) -> DataFrame:
        """The catalogue as the build side of joins with the lines.

        No hint is forced: the planner broadcasts it only while its estimated
        size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
        execution re-checks the real size at run time; a catalogue beyond
        that is joined by a shuffled sort-merge join instead.
        """
        return self.products


def within_period(lines: DataFrame, start: str | None, end: str | None, column: str = "order_date") -> DataFrame:
    """Rows whose ISO order-date text lies in [start, end]; no filter when both are None."""
    if start is not None:
        lines = lines.where(F.col(column) >= F.lit(start))
    if end is not None:
        lines = lines.where(F.col(column) <= F.lit(end))
    return lines


def revenue_lines(sales: SalesData, extra_product_cols: tuple[str, ...] = ("category",)) -> DataFrame:
    """Valid lines whose product is known, with price and revenue."""
    cols = ["product_id", "price", *extra_product_cols]
    prods = sales.products_for_join().select(*dict.fromkeys(cols))
    joined = sales.lines.join(prods, "product_id", "inner")
    return joined.withColumn("revenue", (F.col("quantity") * F.col("price")).cast(AMOUNT_TYPE))


def lines_with_revenue(sales: SalesData, extra_product_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every valid line with ``known`` (product in catalogue) and revenue (NULL if unknown)."""
    cols = ["product_id", "price", *extra_product_cols]
    prods = sales.products_for_join().select(*dict.fromkeys(cols)).withColumn("known", F.lit(True))
    joined = sales.lines.join(prods, "product_id", "left")
    return joined.withColumn("known", F.coalesce(F.col("known"), F.lit(False))).withColumn(
        "revenue", (F.col("quantity") * F.col("price")).cast(AMOUNT_TYPE)
    )


def buyer_spend(sales: SalesData) -> DataFrame:
    """customer_id, total_spend (exact, NULL when every revenue is NULL) for each buyer.

    Aggregating per customer before any join keeps a very large customer
    (such as a walk-in till account) from landing in one task: the partial
    aggregation collapses it map-side.
    """
    return (
        revenue_lines(sales, ())
        .groupBy("customer_id")
        .agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("total_spend"))
    )


def monthly_revenue(sales: SalesData) -> DataFrame:
    """month (yyyy-MM), revenue (exact sum) for each month with revenue lines."""
    return (
        revenue_lines(sales, ())
        .groupBy(month_label("order_date").alias("month"))
        .agg(F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))
    )


# DuckDB SQL for the same shared relations.  The tests run it over the raw
# Parquet tables as an independent statement of what each report returns.
VALID_LINES_SQL = """valid_lines AS (
    SELECT DISTINCT order_id, customer_id, product_id, quantity,
           CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date, loaded_at
    FROM order_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
)"""

CATALOGUE_SQL = """catalogue AS (
    SELECT product_id, product_name, category, CAST(price AS DECIMAL(12,2)) AS price FROM products
)"""

REVENUE_LINES_SQL = """revenue_lines AS (
    SELECT v.order_id, v.customer_id, v.product_id, v.quantity, v.order_date,
           strftime(v.order_date, '%Y-%m') AS month,
           p.product_name, p.category, p.price,
           CAST(v.quantity * p.price AS DECIMAL(38,2)) AS revenue
    FROM valid_lines v JOIN catalogue p ON v.product_id = p.product_id
)"""

CUSTOMER_ROWS_SQL = """customer_rows AS (
    SELECT DISTINCT customer_id, customer_name, region, signup_date FROM customers
)"""

BUYER_SPEND_SQL = """buyer_spend AS (
    SELECT customer_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_spend
    FROM revenue_lines GROUP BY customer_id
)"""

MONTHLY_REVENUE_SQL = """monthly_revenue AS (
    SELECT month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM revenue_lines GROUP BY month
)"""

SALES_SQL = "WITH " + ",\n".join(
    [VALID_LINES_SQL, CATALOGUE_SQL, REVENUE_LINES_SQL, CUSTOMER_ROWS_SQL, BUYER_SPEND_SQL, MONTHLY_REVENUE_SQL]
)


def rounded_mean_sql(total: str, count: str) -> str:
    """DuckDB text of an exact mean of amounts rounded half away from zero to the cent."""
    n = f"CAST(({total}) * 100 AS HUGEINT)"
    d = f"CAST(NULLIF({count}, 0) AS HUGEINT)"
    q = f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))"
