"""Customer reports: regions, order counts, spend, ranks, segments, summaries.

Every per-customer figure is aggregated from the order lines first and only
then joined to the customer list, one row to one row.  A customer holding a
large share of all lines (the walk-in till account) is collapsed by the
map-side partial aggregation instead of overloading a join task.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import AMOUNT_TYPE, mean_amount
from tillroll.operators.kmeans import assign_clusters, kmeans_1d
from tillroll.operators.ranking import rank_descending, value_counts_ranked
from tillroll.operators.sales import (
    SALES_SQL,
    SalesData,
    buyer_spend,
    lines_with_revenue,
    revenue_lines,
    rounded_mean_sql,
)
from tillroll.session import checkpointed

CANONICAL_REGIONS = ["North", "South", "East", "West"]


def segment_of(spend: str, high: float, medium: float):
    """'High' from ``high``, 'Medium' from ``medium``, else 'Low' (NULL spend is 'Low')."""
    s = F.col(spend)
    return F.when(s >= F.lit(high), "High").when(s >= F.lit(medium), "Medium").otherwise("Low")


def customers_in_region(raw_customers: DataFrame, region: str = "North") -> DataFrame:
    """Customers whose stored region equals ``region`` exactly, one row per customer_id.

    The filter runs before the de-duplication so it is pushed into the scan.
    """
    matching = raw_customers.where(F.col("region") == F.lit(region))
    return matching.dropDuplicates(["customer_id"]).select("customer_name", "region")


CUSTOMERS_IN_REGION_SQL = """
SELECT customer_name, region FROM (SELECT DISTINCT * FROM customers) WHERE region = 'North'
"""


def region_value_counts(raw_customers: DataFrame) -> DataFrame:
    """Each stored region value (NULL included) with its number of customers."""
    distinct_pairs = raw_customers.select("customer_id", "region").distinct()
    counts = distinct_pairs.groupBy("region").agg(F.count(F.lit(1)).alias("customers"))
    canonical = F.coalesce(F.col("region").isin(CANONICAL_REGIONS), F.lit(False))
    return counts.select("region", "customers", canonical.alias("canonical")).orderBy(F.desc("customers"), "region")


REGION_VALUE_COUNTS_SQL = """
SELECT region, count(DISTINCT customer_id) AS customers,
       coalesce(region IN ('North', 'South', 'East', 'West'), false) AS canonical
FROM customers GROUP BY region
"""


def order_counts_by_customer(sales: SalesData) -> DataFrame:
    """Valid lines per listed customer, zero for customers who never ordered."""
    counts = sales.lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("num_orders"))
    joined = sales.customers.select("customer_id", "customer_name").join(counts, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_name", F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders")
    ).orderBy("num_orders", "customer_id")


ORDER_COUNTS_BY_CUSTOMER_SQL = SALES_SQL + """
SELECT c.customer_id, c.customer_name, CAST(count(v.order_id) AS BIGINT) AS num_orders
FROM customer_rows c LEFT JOIN valid_lines v ON c.customer_id = v.customer_id
GROUP BY c.customer_id, c.customer_name
ORDER BY num_orders, c.customer_id
"""


def above_average_customers(sales: SalesData) -> DataFrame:
    """Listed customers whose spend is strictly above the mean spend of all buyers.

    The comparison ``spend * buyers > total`` is exact; the two totals come
    from one scalar subquery over the per-buyer spend, which is checkpointed
    first so the lines are aggregated once, not once per use.
    """
    spend = checkpointed(buyer_spend(sales).where(F.col("total_spend").isNotNull()))
    stats = spend.select(
        F.struct(F.sum("total_spend").alias("total"), F.count(F.lit(1)).alias("buyers")).alias("s")
    ).scalar()
    above = spend.where(F.col("total_spend") * stats.getField("buyers") > stats.getField("total"))
    return sales.customers.join(above.select("customer_id"), "customer_id", "inner").select(
        "customer_id", "customer_name"
    )


ABOVE_AVERAGE_CUSTOMERS_SQL = SALES_SQL + """
, spenders AS (SELECT * FROM buyer_spend WHERE total_spend IS NOT NULL)
SELECT c.customer_id, c.customer_name
FROM customer_rows c JOIN spenders s ON c.customer_id = s.customer_id
WHERE s.total_spend * (SELECT count(*) FROM spenders) > (SELECT sum(total_spend) FROM spenders)
"""


def customer_spend_rank(sales: SalesData) -> DataFrame:
    """Every buyer with total spend and a gapped rank (1 = largest spend)."""
    # Ranking reads the spend several times (cut points, counts, join back);
    # checkpointing the customer-sized table scans the lines only once.
    spend = checkpointed(buyer_spend(sales))
    return rank_descending(spend, "total_spend", "spend_rank").select(
        "customer_id", "total_spend", "spend_rank"
    )


CUSTOMER_SPEND_RANK_SQL = SALES_SQL + """
SELECT customer_id, total_spend,
       CAST(rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS BIGINT) AS spend_rank
FROM buyer_spend
"""


def customer_segments(sales: SalesData, high: float = 15000, medium: float = 7000) -> DataFrame:
    """Every buyer with total spend and its High, Medium or Low segment."""
    spend = buyer_spend(sales)
    return spend.select("customer_id", "total_spend", segment_of("total_spend", high, medium).alias("segment")).orderBy(
        F.desc_nulls_last("total_spend"), "customer_id"
    )


CUSTOMER_SEGMENTS_SQL = SALES_SQL + """
SELECT customer_id, total_spend,
       CASE WHEN total_spend >= 15000 THEN 'High' WHEN total_spend >= 7000 THEN 'Medium' ELSE 'Low' END AS segment
FROM buyer_spend ORDER BY total_spend DESC NULLS LAST, customer_id
"""


def segment_counts(sales: SalesData, high: float = 15000, medium: float = 7000) -> DataFrame:
    """Buyers per spend segment, most frequent first."""
    segments = customer_segments(sales, high, medium)
    return (
        segments.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "segment")
    )


SEGMENT_COUNTS_SQL = SALES_SQL + """
SELECT segment, count(*) AS count FROM (
    SELECT CASE WHEN total_spend >= 15000 THEN 'High' WHEN total_spend >= 7000 THEN 'Medium' ELSE 'Low' END AS segment
    FROM buyer_spend)
GROUP BY segment ORDER BY count DESC, segment
"""


def avg_order_value(sales: SalesData) -> DataFrame:
    """Mean line revenue per buyer, rounded half away from zero, highest first."""
    per_buyer = revenue_lines(sales, ()).groupBy("customer_id").agg(
        F.sum("revenue").alias("total"), F.count("revenue").alias("n")
    )
    return per_buyer.select("customer_id", mean_amount("total", "n").alias("avg_order_value")).orderBy(
        F.desc_nulls_last("avg_order_value"), "customer_id"
    )


AVG_ORDER_VALUE_SQL = SALES_SQL + f"""
SELECT customer_id, {rounded_mean_sql('sum(revenue)', 'count(revenue)')} AS avg_order_value
FROM revenue_lines GROUP BY customer_id
ORDER BY avg_order_value DESC NULLS LAST, customer_id
"""


def top_avg_order_value(sales: SalesData, n: int = 10) -> DataFrame:
    """The ``n`` buyers with the highest average line value (ties by customer_id)."""
    return avg_order_value(sales).limit(n)


TOP_AVG_ORDER_VALUE_SQL = AVG_ORDER_VALUE_SQL.rstrip() + "\nLIMIT 10\n"


def repeat_customers(sales: SalesData) -> DataFrame:
    """Buyers with more than one valid line against buyers with exactly one."""
    per_buyer = sales.lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    kind = F.when(F.col("n") > 1, "Repeat Customer").otherwise("One-time Customer")
    return per_buyer.groupBy(kind.alias("customer_type")).agg(F.count(F.lit(1)).alias("num_customers"))


REPEAT_CUSTOMERS_SQL = SALES_SQL + """
SELECT CASE WHEN n > 1 THEN 'Repeat Customer' ELSE 'One-time Customer' END AS customer_type,
       count(*) AS num_customers
FROM (SELECT customer_id, count(*) AS n FROM valid_lines GROUP BY customer_id)
GROUP BY customer_type
"""


def top_customers(sales: SalesData, n: int = 10) -> DataFrame:
    """The ``n`` listed customers with the largest spend, by name, with their rank.

    Sorting and cutting first keeps every larger spender in the cut, so the
    rank computed over the ``n`` kept rows equals the rank over all buyers.
    """
    spend = buyer_spend(sales).join(sales.customers.select("customer_id", "customer_name"), "customer_id", "inner")
    top = spend.orderBy(F.desc_nulls_last("total_spend"), "customer_id").limit(n)
    w = Window.orderBy(F.desc_nulls_last("total_spend"))
    return top.select(
        "customer_name", "total_spend", F.rank().over(w).cast("bigint").alias("rank"), "customer_id"
    ).orderBy("rank", "customer_id").drop("customer_id")


TOP_CUSTOMERS_SQL = SALES_SQL + """
SELECT customer_name, total_spend, rank FROM (
    SELECT s.customer_id, c.customer_name, s.total_spend,
           CAST(rank() OVER (ORDER BY s.total_spend DESC NULLS LAST) AS BIGINT) AS rank
    FROM buyer_spend s JOIN customer_rows c ON s.customer_id = c.customer_id)
ORDER BY rank, customer_id LIMIT 10
"""


def top_customers_by_region(sales: SalesData, n: int = 5) -> DataFrame:
    """The ``n`` biggest-spending listed customers within each stored region value.

    The per-region cut (``row_number <= n``) is applied partially on each map
    partition before the shuffle, so a region's whole customer list never
    meets in one task.
    """
    spend = buyer_spend(sales).join(
        sales.customers.select("customer_id", "customer_name", "region"), "customer_id", "inner"
    )
    order = [F.desc_nulls_last("total_spend"), F.asc("customer_id")]
    w = Window.partitionBy("region").orderBy(*order)
    kept = spend.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    w_rank = Window.partitionBy("region").orderBy(F.desc_nulls_last("total_spend"))
    return kept.select(
        "region",
        "customer_id",
        "customer_name",
        "total_spend",
        F.rank().over(w_rank).cast("bigint").alias("rank"),
    ).orderBy(F.asc_nulls_first("region"), "rank", "customer_id")


TOP_CUSTOMERS_BY_REGION_SQL = SALES_SQL + """
SELECT region, customer_id, customer_name, total_spend,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_spend DESC NULLS LAST) AS BIGINT) AS rank
FROM (
    SELECT c.region, s.customer_id, c.customer_name, s.total_spend,
           CAST(row_number() OVER (PARTITION BY c.region
                                   ORDER BY s.total_spend DESC NULLS LAST, s.customer_id) AS BIGINT) AS position
    FROM buyer_spend s JOIN customer_rows c ON s.customer_id = c.customer_id)
WHERE position <= 5
ORDER BY region NULLS FIRST, rank, customer_id
"""


def customer_spend_percentile(sales: SalesData) -> DataFrame:
    """Each buyer's exact percent rank on the spend distribution and its decile."""
    spend = checkpointed(buyer_spend(sales).where(F.col("total_spend").isNotNull()))
    stats = value_counts_ranked(spend, "total_spend")
    joined = spend.join(stats.select("total_spend", "smaller", "n_rows"), "total_spend", "inner")
    denom = F.col("n_rows") - 1
    pct = F.when(denom == 0, F.lit(0.0)).otherwise(F.col("smaller").cast("double") / denom.cast("double"))
    decile = F.least(
        F.lit(10).cast("bigint"),
        (F.lit(1) + F.when(denom == 0, F.lit(0)).otherwise(F.floor((F.col("smaller") * 10) / denom))).cast("bigint"),
    )
    return joined.select("customer_id", "total_spend", pct.alias("pct_rank"), decile.alias("decile"))


CUSTOMER_SPEND_PERCENTILE_SQL = SALES_SQL + """
, ranked AS (
    SELECT customer_id, total_spend,
           CAST(rank() OVER (ORDER BY total_spend) AS BIGINT) - 1 AS smaller,
           count(*) OVER () AS n
    FROM buyer_spend WHERE total_spend IS NOT NULL)
SELECT customer_id, total_spend,
       CASE WHEN n = 1 THEN 0.0 ELSE smaller / (n - 1) END AS pct_rank,
       CAST(least(10, 1 + CASE WHEN n = 1 THEN 0 ELSE (smaller * 10) // (n - 1) END) AS BIGINT) AS decile
FROM ranked
"""


def customer_summary(sales: SalesData, high: float = 15000, medium: float = 7000) -> DataFrame:
    """One row per buyer: counts, units, spend, average line value, first and last day, segment."""
    per_buyer = lines_with_revenue(sales).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").cast(AMOUNT_TYPE).alias("total_spend"),
        F.count("revenue").alias("n_revenue"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    names = sales.customers.select("customer_id", "customer_name", "region")
    joined = per_buyer.join(names, "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "region",
        F.col("num_orders").cast("bigint").alias("num_orders"),
        F.col("units").cast("bigint").alias("units"),
        "total_spend",
        mean_amount("total_spend", "n_revenue").alias("avg_order_value"),
        "first_order",
        "last_order",
        (F.col("num_orders") > 1).alias("is_repeat"),
        segment_of("total_spend", high, medium).alias("segment"),
    )


CUSTOMER_SUMMARY_SQL = SALES_SQL + f"""
, lines AS (
    SELECT v.*, CAST(v.quantity * p.price AS DECIMAL(38,2)) AS revenue
    FROM valid_lines v LEFT JOIN catalogue p ON v.product_id = p.product_id),
per_buyer AS (
    SELECT customer_id, count(*) AS num_orders, sum(quantity) AS units,
           CAST(sum(revenue) AS DECIMAL(38,2)) AS total_spend,
           {rounded_mean_sql('sum(revenue)', 'count(revenue)')} AS avg_order_value,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM lines GROUP BY customer_id)
SELECT b.customer_id, c.customer_name, c.region, CAST(b.num_orders AS BIGINT) AS num_orders,
       CAST(b.units AS BIGINT) AS units, b.total_spend, b.avg_order_value, b.first_order, b.last_order,
       b.num_orders > 1 AS is_repeat,
       CASE WHEN b.total_spend >= 15000 THEN 'High' WHEN b.total_spend >= 7000 THEN 'Medium' ELSE 'Low' END AS segment
FROM per_buyer b LEFT JOIN customer_rows c ON b.customer_id = c.customer_id
"""


def approx_spend_quantiles(
    sales: SalesData, quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Buyer-spend quantiles from one pass of a mergeable quantile sketch.

    ``percentile_approx`` returns stored values whose rank is within
    ``1 / accuracy`` of the asked rank.
    """
    spend = buyer_spend(sales).where(F.col("total_spend").isNotNull())
    cuts = spend.agg(F.percentile_approx("total_spend", list(quantiles), accuracy).alias("cuts"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = cuts.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("cuts").alias("spend"))).alias("z"))
    return zipped.select(
        F.col("z.quantile").cast("double").alias("quantile"), F.col("z.spend").cast(AMOUNT_TYPE).alias("spend")
    )


def spend_kmeans_segments(sales: SalesData) -> DataFrame:
    """Buyers clustered into up to three spend groups by one-dimensional k-means.

    Starts from the smallest, lower-median and largest spend; clusters are
    numbered by ascending centre and empty ones vanish.  The per-buyer spend
    is checkpointed once so every round rereads it instead of the lines.
    """
    spend = buyer_spend(sales).where(F.col("total_spend").isNotNull())
    fixed = checkpointed(spend)
    thresholds, centers = kmeans_1d(fixed, "total_spend")
    return assign_clusters(fixed, "total_spend", thresholds, centers).select(
        "customer_id", "total_spend", "cluster", "center"
    )


REGIONS = ["North", "South", "East", "West"]


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer with the region spelt as one of REGIONS, or NULL where it can't be told.

    White space around the stored value and the case of its letters don't
    count. A value one character away from exactly one region is that region.
    """
    trimmed = F.regexp_replace("region", r"(?U)\A\s+|\s+\z", "")
    stored = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    distances = {name: F.levenshtein(stored, F.lit(name.lower()), 1) for name in REGIONS}
    near = F.array_compact(F.array(*[F.when(d == 1, name) for name, d in distances.items()]))
    region = F.coalesce(*[F.when(d == 0, name) for name, d in distances.items()], F.when(F.size(near) == 1, F.get(near, F.lit(0))))
    unique = raw_customers.dropDuplicates(["customer_id"])
    return unique.select("customer_id", "customer_name", region.alias("region"), "signup_date", F.col("region").alias("region_stored"))


CLEAN_CUSTOMERS_SQL = r"""
WITH unique_rows AS (SELECT DISTINCT customer_id, customer_name, region, signup_date FROM customers),
near AS (
    SELECT u.customer_id, r.name, levenshtein(lower(regexp_replace(u.region, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')), lower(r.name)) AS d
    FROM unique_rows u CROSS JOIN (VALUES ('North'), ('South'), ('East'), ('West')) r(name)
),
chosen AS (
    SELECT customer_id, coalesce(max(name) FILTER (WHERE d = 0), CASE WHEN count(*) FILTER (WHERE d = 1) = 1 THEN max(name) FILTER (WHERE d = 1) END) AS region
    FROM near GROUP BY customer_id
)
SELECT customer_id, customer_name, c.region, signup_date, u.region AS region_stored
FROM unique_rows u JOIN chosen c USING (customer_id)
"""
