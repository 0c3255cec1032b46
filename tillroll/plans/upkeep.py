"""Upkeep of stored sales: price changes, and monthly sales that follow the order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date, month_label
from tillroll.functions.money import AMOUNT_TYPE
from tillroll.operators.cleaning import is_valid_line
from tillroll.operators.sales import SALES_SQL, SalesData, revenue_lines
from tillroll.plans.tables import create_view, latest_per_order, merge_incoming_lines, raise_price, typed_lines, update_rows
from tillroll.sources.store import TableStore

LOADED_ORDER_REVENUE_SQL = """
SELECT l.order_id, l.customer_id, l.product_id, l.order_date, p.category, p.price, l.quantity,
       CAST(l.quantity * p.price AS DECIMAL(38,2)) AS revenue
FROM {db}.order_lines l JOIN {db}.products p ON l.product_id = p.product_id
"""


def price_change_impact(store: TableStore, category: str = "Books", percent: int = 10) -> DataFrame:
    """Raise the stored prices of ``category`` and give each category's revenue before and after.

    Both figures come from one standing view over the stored order_lines and
    products, read before and after the change.
    """
    view = f"{store.database}.vw_order_revenue"
    # The first reading keeps the table versions it was planned with, which later writes leave alone.
    before = create_view(store.spark, view, LOADED_ORDER_REVENUE_SQL.format(db=store.database))
    condition, assignments = raise_price(category, percent)
    update_rows(store, "products", condition, assignments, ["product_id"], ["product_id"])
    after = store.spark.table(view)
    nothing = F.lit(None).cast(AMOUNT_TYPE)
    sums = before.groupBy("category").agg(F.sum("revenue").alias("revenue_before")).withColumn("revenue_after", nothing)
    sums_after = after.groupBy("category").agg(F.sum("revenue").alias("revenue_after")).withColumn("revenue_before", nothing)
    columns = [F.max(c).cast(AMOUNT_TYPE).alias(c) for c in ("revenue_before", "revenue_after")]
    return sums.unionByName(sums_after).groupBy("category").agg(*columns)


def store_monthly_sales(store: TableStore) -> DataFrame:
    """Publish lines and revenue per month of the stored order lines as monthly_sales, and return that table."""
    sales = SalesData.from_tables(store.read("order_lines"), store.read("products"), customers=None)
    monthly = revenue_lines(sales, ()).groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue")
    )
    store.publish("monthly_sales", monthly)
    return store.read("monthly_sales")


def refresh_monthly_sales(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Merge incoming lines into the stored ones, renew monthly_sales, and give each month before and after.

    A run that stops between the two writes is mended by running it again:
    the merge then changes nothing and monthly_sales catches up.
    """
    before = store.read("monthly_sales").select("month", F.col("lines").alias("lines_before"), F.col("revenue").alias("revenue_before"))
    merge_incoming_lines(store, incoming)
    after = store_monthly_sales(store).select("month", F.col("lines").alias("lines_after"), F.col("revenue").alias("revenue_after"))
    both = before.join(after, "month", "full").fillna(0, ["lines_before", "lines_after"])
    return both.select("month", "lines_before", "lines_after", "revenue_before", "revenue_after")


def order_line_changes(lines: DataFrame, incoming: DataFrame) -> DataFrame:
    """What merging the raw incoming batch changes in the raw order lines: new and corrected lines, with old and new values.

    Only the order_ids of the batch are looked up among the stored lines, so a small batch
    doesn't shuffle them.  A later loaded_at alone is no change.
    """
    batch = typed_lines(incoming.where(is_valid_line())).withColumn("incoming", F.lit(1))
    ids = batch.select("order_id").distinct()
    named = typed_lines(lines.where(is_valid_line())).join(ids, "order_id", "left_semi")
    values = ["customer_id", "product_id", "quantity", "order_date"]
    # Stored copies of a line are equal, so a maximum per column gives the line itself.
    before = named.groupBy("order_id").agg(*[F.max(c).alias(f"old_{c}") for c in values])
    after = latest_per_order(named.withColumn("incoming", F.lit(0)).unionByName(batch), F.col("incoming"))
    both = after.join(before, "order_id", "left")
    new = F.col("old_order_date").isNull()
    differs = reduce(Column.__or__, [F.col(c) != F.col(f"old_{c}") for c in values])
    changes = both.withColumn("change", F.when(new, "new").when(differs, "corrected")).where("change is not null")
    return changes.select("order_id", "change", *values, *[f"old_{c}" for c in values])


def anonymise_lapsed_customers(store: TableStore, customers: DataFrame, activity: list[DataFrame], since: str) -> DataFrame:
    """Store the customers without names and signup days of those inactive since a day, and return them.

    A customer is active on their signup day and on the order_date of any line in
    ``activity``, valid or not.  Regions and ids stay, so revenue reports don't change.

    The store must not hold a customers table yet: its earlier versions, which are never
    deleted, would keep what is removed here.
    """
    if store.exists("customers"):
        raise ValueError("an earlier version of customers would keep the removed names; store the result elsewhere")
    day = F.lit(since).cast("date")
    active = reduce(DataFrame.unionAll, [rows.where(iso_date("order_date") >= day).select("customer_id") for rows in activity])
    known = customers.dropDuplicates(["customer_id"]).join(active.distinct().withColumn("active", F.lit(True)), "customer_id", "left")
    lapsed = ~(F.coalesce("active", F.lit(False)) | F.coalesce(iso_date("signup_date") >= day, F.lit(False)))
    kept = [F.when(~F.col("anonymised"), F.col(c)).alias(c) for c in ("customer_name", "signup_date")]
    result = known.withColumn("anonymised", lapsed).select("customer_id", kept[0], "region", kept[1], "anonymised")
    store.publish("customers", result, key=["customer_id"])
    return store.read("customers")


# DuckDB statements of the job results over the raw tables, used by the tests.
PRICE_CHANGE_IMPACT_SQL = SALES_SQL + """
SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue_before,
       CAST(sum(quantity * CASE WHEN category = 'Books' THEN CAST(round(price * 1.10, 2) AS DECIMAL(12,2)) ELSE price END)
            AS DECIMAL(38,2)) AS revenue_after
FROM revenue_lines GROUP BY category
"""

REFRESH_MONTHLY_SALES_SQL = SALES_SQL + """,
incoming_valid AS (
    SELECT order_id, customer_id, product_id, quantity, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date, loaded_at
    FROM incoming_lines
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
),
merged AS (
    SELECT * FROM (SELECT *, 0 AS incoming FROM valid_lines UNION ALL SELECT *, 1 FROM incoming_valid)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, incoming DESC) = 1
),
before AS (SELECT month, count(*) AS n, sum(revenue) AS revenue FROM revenue_lines GROUP BY month),
after AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS n, sum(quantity * price) AS revenue
    FROM merged JOIN catalogue USING (product_id) GROUP BY ALL
)
SELECT month, coalesce(before.n, 0) AS lines_before, coalesce(after.n, 0) AS lines_after,
       CAST(before.revenue AS DECIMAL(38,2)) AS revenue_before, CAST(after.revenue AS DECIMAL(38,2)) AS revenue_after
FROM before FULL JOIN after USING (month)
"""

_VALID = """SELECT DISTINCT order_id, customer_id, product_id, quantity, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date, loaded_at, {} AS incoming
    FROM {} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL"""

ORDER_LINE_CHANGES_SQL = f"""
WITH before AS ({_VALID.format(0, "order_lines")}),
after AS (
    SELECT * FROM (SELECT * FROM before UNION ALL {_VALID.format(1, "incoming_lines")})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, incoming DESC) = 1
)
SELECT a.order_id, CASE WHEN b.order_id IS NULL THEN 'new' ELSE 'corrected' END AS change,
       a.customer_id, a.product_id, a.quantity, a.order_date, b.customer_id AS old_customer_id, b.product_id AS old_product_id,
       b.quantity AS old_quantity, b.order_date AS old_order_date
FROM after a LEFT JOIN before b USING (order_id)
WHERE (a.customer_id, a.product_id, a.quantity, a.order_date) IS DISTINCT FROM (b.customer_id, b.product_id, b.quantity, b.order_date)
"""

ANONYMISE_LAPSED_CUSTOMERS_SQL = """
WITH days AS (
    SELECT customer_id, signup_date AS day FROM customers
    UNION ALL SELECT customer_id, order_date FROM order_lines UNION ALL SELECT customer_id, order_date FROM incoming_lines
),
active AS (
    SELECT DISTINCT customer_id FROM days
    WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(day, '%Y-%m-%d') >= TIMESTAMP '2026-01-01'
)
SELECT DISTINCT c.customer_id, CASE WHEN a.customer_id IS NOT NULL THEN customer_name END AS customer_name, region,
       CASE WHEN a.customer_id IS NOT NULL THEN signup_date END AS signup_date, a.customer_id IS NULL AS anonymised
FROM customers c LEFT JOIN active a ON a.customer_id = c.customer_id
"""
