"""Order-line reports: newest lines, named lines, latest line per buyer,
order-level revenue, daily figures and arrival delays.

Top-n reports keep each partition's first n distinct lines before anything
is shuffled (:mod:`tillroll.operators.topn`), so they need no full-table
de-duplication and a heavily re-sent line cannot crowd one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import MICROS_PER_DAY, day_start_micros, month_label
from tillroll.functions.money import AMOUNT_TYPE, share_pct
from tillroll.operators.sales import SALES_SQL, SalesData, lines_with_revenue, revenue_lines
from tillroll.operators.topn import first_distinct_lines

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "order_date"]
REVENUE_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "category", "price", "quantity", "revenue"]


def recent_orders(sales: SalesData, n: int = 10) -> DataFrame:
    """The ``n`` valid lines with the latest order date, larger order_id first among equal days."""
    order = [("order_date", False), ("order_id", False)]
    return first_distinct_lines(sales.line_rows.select(*ORDER_COLUMNS), order, n)


RECENT_ORDERS_SQL = SALES_SQL + """
SELECT order_id, customer_id, product_id, quantity, order_date FROM valid_lines
ORDER BY order_date DESC, order_id DESC LIMIT 10
"""


def order_details(sales: SalesData, n: int = 10) -> DataFrame:
    """The ``n`` smallest-order_id valid lines of listed customers and catalogue products, with names.

    Any line among the overall first ``n`` is among its own customer's first
    ``n``.  The de-duplicated lines are cut to ``n`` per customer first (with a
    per-partition limit before the shuffle, so a very large customer costs
    nothing extra) and only then joined to the customer list, with at most
    ``n`` rows per customer.
    """
    listed = sales.customers.select("customer_id")
    known = sales.products_for_join().select("product_id")
    rows = sales.lines.select(*ORDER_COLUMNS).join(known, "product_id", "left_semi")
    per_customer = Window.partitionBy("customer_id").orderBy("order_id")
    cut = rows.withColumn("_rank", F.row_number().over(per_customer)).where(F.col("_rank") <= n).drop("_rank")
    first = cut.join(listed, "customer_id", "left_semi").orderBy("order_id").limit(n)
    # At most n rows, so this side is broadcast to the customer list.
    named = F.broadcast(first).join(sales.customers.select("customer_id", "customer_name"), "customer_id")
    named = named.join(sales.products_for_join().select("product_id", "product_name"), "product_id")
    return named.select("order_id", "customer_name", "product_name", "quantity", "order_date").orderBy("order_id")


ORDER_DETAILS_SQL = SALES_SQL + """
SELECT v.order_id, c.customer_name, p.product_name, v.quantity, v.order_date
FROM valid_lines v JOIN customer_rows c ON v.customer_id = c.customer_id
JOIN catalogue p ON v.product_id = p.product_id
ORDER BY v.order_id LIMIT 10
"""


def latest_order_per_customer(sales: SalesData) -> DataFrame:
    """Each buyer's latest valid line (largest order_id among equal days), with rn = 1.

    Day and order_id make up one number, so this is a hash aggregate over fixed-width
    columns with a map-side step: lines aren't sorted, and a very large buyer is no single
    task's work.  Repeats do not change a maximum, so no de-duplication runs.
    """
    order = F.unix_date("order_date").cast("decimal(10,0)") * F.lit(Decimal(10**19)) + F.col("order_id")
    columns = ["order_id", "product_id", "quantity", "order_date"]
    latest = sales.line_rows.groupBy("customer_id").agg(*[F.max_by(c, order).alias(c) for c in columns])
    return latest.select("order_id", "customer_id", "product_id", "quantity", "order_date", F.lit(1).cast("bigint").alias("rn"))


LATEST_ORDER_PER_CUSTOMER_SQL = SALES_SQL + """
SELECT order_id, customer_id, product_id, quantity, order_date, CAST(rn AS BIGINT) AS rn FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
    FROM valid_lines)
WHERE rn = 1
"""


def order_revenue(sales: SalesData) -> DataFrame:
    """Every revenue line with category, price and revenue (the order-revenue view body)."""
    return revenue_lines(sales).select(*REVENUE_COLUMNS)


ORDER_REVENUE_SQL = SALES_SQL + """
SELECT order_id, customer_id, product_id, order_date, category, price, quantity, revenue FROM revenue_lines
"""


def order_revenue_preview(sales: SalesData, n: int = 10) -> DataFrame:
    """The first ``n`` revenue lines by order_id."""
    known = sales.products_for_join().select("product_id", "category", "price")
    rows = sales.line_rows.join(known, "product_id", "inner").select(
        "order_id", "customer_id", "product_id", "order_date", "category", "price", "quantity"
    )
    first = first_distinct_lines(rows, [("order_id", True)], n)
    with_revenue = first.withColumn("revenue", (F.col("quantity") * F.col("price")).cast(AMOUNT_TYPE))
    return with_revenue.select(*REVENUE_COLUMNS).orderBy("order_id")


ORDER_REVENUE_PREVIEW_SQL = SALES_SQL + """
SELECT order_id, customer_id, product_id, order_date, category, price, quantity, revenue FROM revenue_lines
ORDER BY order_id LIMIT 10
"""


def daily_sales(sales: SalesData) -> DataFrame:
    """Valid lines and revenue per order day."""
    return (
        lines_with_revenue(sales)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"))
        .orderBy("order_date")
    )


DAILY_SALES_SQL = SALES_SQL + """
SELECT v.order_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(v.quantity * p.price) AS DECIMAL(38,2)) AS revenue
FROM valid_lines v LEFT JOIN catalogue p ON v.product_id = p.product_id
GROUP BY v.order_date ORDER BY v.order_date
"""


def late_line_counts(sales: SalesData) -> DataFrame:
    """Per order month: lines, lines loaded over 1 and over 30 days after the order day, largest delay.

    The delay is ``loaded_at`` minus UTC midnight of the order day, in whole
    microseconds, so the result does not depend on the session time zone.
    """
    delay = F.unix_micros("loaded_at") - day_start_micros("order_date")
    lines = sales.lines.select(month_label("order_date").alias("month"), delay.alias("delay"))
    one_day = F.lit(MICROS_PER_DAY)
    max_delay = F.max("delay")
    return (
        lines.groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count(F.when(F.col("delay") > one_day, 1)).cast("bigint").alias("late_lines"),
            F.count(F.when(F.col("delay") > one_day * 30, 1)).cast("bigint").alias("very_late_lines"),
            ((max_delay - F.pmod(max_delay, one_day)) / one_day).cast("bigint").alias("max_delay_days"),
        )
        .orderBy("month")
    )


LATE_LINE_COUNTS_SQL = SALES_SQL + """
, d AS (SELECT strftime(order_date, '%Y-%m') AS month,
               epoch_us(loaded_at) - CAST(epoch(CAST(order_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS delay
        FROM valid_lines)
SELECT month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE delay > 30 * 86400000000) AS BIGINT) AS very_late_lines,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY month ORDER BY month
"""


def weekday_sales(sales: SalesData) -> DataFrame:
    """Valid lines, revenue and share of revenue per day of the week (1 = Monday).

    Shows the weekly rhythm of the shop (weekends are busier); one small
    aggregate over the lines, with the share taken over the seven rows.
    """
    lines = lines_with_revenue(sales).withColumn("weekday", F.weekday("order_date") + 1)
    per_day = lines.groupBy("weekday").agg(
        F.date_format(F.min("order_date"), "EEEE").alias("day_name"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())  # seven rows
    return per_day.select(
        F.col("weekday").cast("bigint").alias("weekday"),
        "day_name",
        "lines",
        "revenue",
        share_pct("revenue", total).cast("decimal(5,2)").alias("revenue_share_pct"),
    ).orderBy("weekday")


WEEKDAY_SALES_SQL = SALES_SQL + """
, l AS (SELECT isodow(v.order_date) AS weekday, v.order_date, CAST(v.quantity * p.price AS DECIMAL(38,2)) AS revenue
        FROM valid_lines v LEFT JOIN catalogue p ON v.product_id = p.product_id),
d AS (SELECT weekday, dayname(min(order_date)) AS day_name, CAST(count(*) AS BIGINT) AS lines,
             CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM l GROUP BY weekday)
SELECT CAST(weekday AS BIGINT) AS weekday, day_name, lines, revenue,
       CAST(round(revenue * 100 / sum(revenue) OVER (), 2) AS DECIMAL(5,2)) AS revenue_share_pct
FROM d ORDER BY weekday
"""
