"""Planning the assortment: which products sell together, and how much of each will be needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.sales import SALES_SQL, SalesData
from tillroll.session import checkpointed

#: Weight of each period of sales history, latest first.
HISTORY_WEIGHTS = (6, 5, 4, 3, 2, 1)


def shared_buyers(baskets: DataFrame, part_size: int) -> DataFrame:
    """product_id < partner_id and the number of customers (``buyers``) in ``baskets`` who have both.

    A basket of more than ``part_size`` products is cut into parts, and every two
    parts are paired on their own, so one customer's pairs spread over many tasks.
    """
    sizes = baskets.groupBy("customer_id").agg(F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    sides = (
        baskets.join(sizes, "customer_id")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("customer_id", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .agg(
            F.collect_list(F.when(F.col("part") == F.least("part", "other"), F.col("product_id"))).alias("one"),
            F.collect_list(F.when(F.col("part") == F.greatest("part", "other"), F.col("product_id"))).alias("two"),
        )
    )
    pairs = sides.select("i", "j", "two", F.explode("one").alias("a")).select("i", "j", "a", F.explode("two").alias("b"))
    return (
        pairs.where("i < j or a < b")
        .groupBy(F.least("a", "b").alias("product_id"), F.greatest("a", "b").alias("partner_id"))
        .agg(F.count("*").alias("buyers"))
    )


def products_bought_together(sales: SalesData, n: int = 5, min_buyers: int = 2, part_size: int = 256) -> DataFrame:
    """For each product the ``n`` products whose buyers overlap most with its own (ties by partner_id).

    ``overlap`` is the number of customers who bought both over those who bought
    either; partners share at least ``min_buyers``.  So every pair of partners has a
    buyer outside any ``min_buyers - 1`` customers.  The customers with the most
    products, such as a till account that bought everything, are therefore never
    expanded into pairs: they are only added to the pairs that others make.
    """
    bought = checkpointed(sales.line_rows.select("customer_id", "product_id").distinct())
    widest = bought.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(min_buyers - 1)
    widest = F.broadcast(checkpointed(widest.select("customer_id", F.lit(True).alias("wide"))))
    marked = bought.join(widest, "customer_id", "left")
    per_product = checkpointed(
        marked.groupBy("product_id").agg(
            F.count("*").alias("buyers"), F.collect_list(F.when(F.col("wide"), F.col("customer_id"))).alias("wide_buyers")
        )
    )

    def of(side: str, prefix: str) -> DataFrame:
        return per_product.select(F.col("product_id").alias(side), *(F.col(c).alias(f"{prefix}_{c}") for c in ("buyers", "wide_buyers")))

    common = F.col("buyers") + F.size(F.array_intersect("own_wide_buyers", "partner_wide_buyers"))
    pairs = (
        shared_buyers(marked.where("wide is null").select("customer_id", "product_id"), part_size)
        .join(of("product_id", "own"), "product_id")
        .join(of("partner_id", "partner"), "partner_id")
        .withColumn("common_buyers", common.cast("bigint"))
        .where(F.col("common_buyers") >= min_buyers)
        .withColumn("overlap", F.col("common_buyers") / (F.col("own_buyers") + F.col("partner_buyers") - F.col("common_buyers")))
    )
    both_ways = F.explode(F.array(F.struct("product_id", "partner_id"), F.struct(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("overlap"), "partner_id")
    return (
        pairs.select(both_ways.alias("pair"), "common_buyers", "overlap")
        .select("pair.*", "common_buyers", "overlap")
        .withColumn("position", F.row_number().over(best).cast("bigint"))
        .where(F.col("position") <= n)
        .select("product_id", "partner_id", "position", "common_buyers", "overlap")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = SALES_SQL + """,
bought AS (SELECT DISTINCT customer_id, product_id FROM valid_lines),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS common_buyers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2),
measured AS (
    SELECT p.product_id, partner_id, common_buyers,
           CAST(common_buyers AS DOUBLE) / CAST(x.n + y.n - common_buyers AS DOUBLE) AS overlap
    FROM pairs p JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = partner_id)
SELECT product_id, partner_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, partner_id) AS BIGINT) AS position,
       common_buyers, overlap
FROM measured QUALIFY position <= 5
"""


def forecast_product_demand(sales: SalesData, horizon: int = 28) -> DataFrame:
    """Units expected of every catalogue product in the ``horizon`` days after the latest order day.

    The forecast is a weighted mean of the units sold in the last periods of
    ``horizon`` days, in which later ones weigh more; periods before the first order
    day don't count.  ``backtest_units`` is the same forecast made one period earlier,
    to be compared with ``actual_units``, what was then sold.
    """
    days = sales.lines.agg(F.max("order_date").alias("last_day"), F.min("order_date").alias("first_day"))
    period = F.floor(F.datediff("last_day", "order_date") / horizon)
    spans = len(HISTORY_WEIGHTS) + 1
    units = (
        sales.lines.join(F.broadcast(days))
        .where(period < spans)
        .groupBy("product_id")
        .agg(*(F.sum(F.when(period == k, F.col("quantity")).otherwise(0)).alias(f"units_{k}") for k in range(spans)))
    )
    history = F.floor(F.datediff("last_day", "first_day") / horizon)

    def sold(k: int) -> Column:
        return F.coalesce(F.col(f"units_{k}"), F.lit(0))

    def forecast(latest: int) -> Column:
        weights = [F.when(history >= latest + k, weight).otherwise(0) for k, weight in enumerate(HISTORY_WEIGHTS)]
        total = sum((sold(latest + k) * weight for k, weight in enumerate(HISTORY_WEIGHTS)), F.lit(0))
        return F.greatest(F.lit(0.0), F.coalesce(F.try_divide(total.cast("double"), sum(weights, F.lit(0)).cast("double")), F.lit(0.0)))

    return (
        sales.products.select("product_id")
        .join(units, "product_id", "left")
        .join(F.broadcast(days))
        .select("product_id", sold(0).cast("bigint").alias("actual_units"), forecast(1).alias("backtest_units"), forecast(0).alias("expected_units"))
    )


FORECAST_PRODUCT_DEMAND_SQL = SALES_SQL + """,
days AS (SELECT max(order_date) AS last_day, min(order_date) AS first_day FROM valid_lines),
periods AS (SELECT unnest(range(0, 7)) AS period),
counted AS (SELECT period FROM periods, days WHERE (last_day - first_day) // 28 >= period),
sold AS (
    SELECT product_id, (last_day - order_date) // 28 AS period, sum(quantity) AS units
    FROM valid_lines, days GROUP BY ALL)
SELECT p.product_id,
       CAST(coalesce((SELECT units FROM sold s WHERE s.product_id = p.product_id AND period = 0), 0) AS BIGINT) AS actual_units,
       greatest(0.0, coalesce((SELECT CAST(sum(units * (7 - period)) AS DOUBLE) FROM sold s WHERE s.product_id = p.product_id AND period BETWEEN 1 AND 6)
                / (SELECT CAST(sum(7 - period) AS DOUBLE) FROM counted WHERE period BETWEEN 1 AND 6), 0.0)) AS backtest_units,
       greatest(0.0, coalesce((SELECT CAST(sum(units * (6 - period)) AS DOUBLE) FROM sold s WHERE s.product_id = p.product_id AND period BETWEEN 0 AND 5)
                / (SELECT CAST(sum(6 - period) AS DOUBLE) FROM counted WHERE period BETWEEN 0 AND 5), 0.0)) AS expected_units
FROM products p
"""
