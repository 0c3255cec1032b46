"""Repeat-purchase propensity: each buyer's chance of buying again soon.

The model is a table of observed repurchase rates by customer cell
(frequency band x recency band x spend segment), learned from the order
history itself:

1. take a cutoff ``horizon_days`` before the last order day;
2. describe every buyer as of the cutoff, using only lines before it;
3. label the buyer 1 when it bought again within the horizon after it;
4. the rate of each cell, shrunk toward the overall rate for small cells,
   is the propensity of any buyer who falls in that cell.

Buyers are then described as of the last order day and scored with the
rates.  Everything is grouping and joins on at most a few dozen cells, so it
scales with the lines, not with a model object on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import AMOUNT_TYPE
from tillroll.operators.sales import SalesData, lines_with_revenue
from tillroll.plans.customers import segment_of
from tillroll.session import checkpointed

PRIOR_WEIGHT = 20.0


def frequency_band(n: Column) -> Column:
    return (
        F.when(n <= 1, "1").when(n <= 2, "2").when(n <= 4, "3-4").when(n <= 9, "5-9").otherwise("10+")
    )


def recency_band(days: Column) -> Column:
    return (
        F.when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90")
        .when(days <= 180, "91-180").otherwise("181+")
    )


def daily_buyer_lines(sales: SalesData) -> DataFrame:
    """Lines and revenue per (buyer, order day): the only input the model needs.

    Much smaller than the lines (one row per buyer and day), so it is
    checkpointed once and every later step rereads it instead of the lines.
    """
    per_day = lines_with_revenue(sales).groupBy("customer_id", "order_date")
    return checkpointed(per_day.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")))


def buyer_profiles(daily: DataFrame, as_of: Column) -> DataFrame:
    """Per buyer, from days on or before ``as_of``: lines, spend, days since last line, and the cell."""
    history = daily.where(F.col("order_date") <= as_of)
    per_buyer = history.groupBy("customer_id").agg(
        F.sum("n").alias("num_orders"),
        F.sum("revenue").cast(AMOUNT_TYPE).alias("total_spend"),
        F.max("order_date").alias("last_order"),
    )
    days = F.datediff(as_of, F.col("last_order"))
    return per_buyer.select(
        "customer_id",
        "num_orders",
        "total_spend",
        days.alias("days_since_last"),
        frequency_band(F.col("num_orders")).alias("frequency_band"),
        recency_band(days).alias("recency_band"),
        segment_of("total_spend", 15000, 7000).alias("segment"),
    )


CELL = ["frequency_band", "recency_band", "segment"]


def _buyers_between(daily: DataFrame, after: Column, until: Column) -> DataFrame:
    window = daily.where((F.col("order_date") > after) & (F.col("order_date") <= until))
    return window.select("customer_id").distinct().withColumn("bought_again", F.lit(1))


def fit_cell_rates(daily: DataFrame, cutoff: Column, horizon_days: int) -> DataFrame:
    """Repurchase rate per cell: buyers described at ``cutoff``, labelled by the following horizon."""
    profiles = buyer_profiles(daily, cutoff)
    again = _buyers_between(daily, cutoff, F.date_add(cutoff, horizon_days))
    labelled = profiles.join(again, "customer_id", "left").withColumn(
        "bought_again", F.coalesce("bought_again", F.lit(0))
    )
    overall = labelled.select(F.avg("bought_again")).scalar()
    cells = labelled.groupBy(*CELL).agg(F.count(F.lit(1)).alias("buyers"), F.sum("bought_again").alias("repeaters"))
    rate = (F.col("repeaters") + overall * F.lit(PRIOR_WEIGHT)) / (F.col("buyers") + F.lit(PRIOR_WEIGHT))
    return cells.select(*CELL, "buyers", "repeaters", rate.alias("propensity"), overall.alias("overall_rate"))


def _scored(profiles: DataFrame, rates: DataFrame) -> DataFrame:
    """Each profile with its cell's rate; a cell unseen in training gets the overall rate."""
    # The rate table has at most 5 x 5 x 3 rows, so it is broadcast.
    cells = F.broadcast(rates.select(*CELL, "propensity"))
    overall = rates.select(F.max("overall_rate")).scalar()
    return profiles.join(cells, CELL, "left").withColumn(
        "propensity", F.coalesce(F.col("propensity"), overall).cast("double")
    )


def repeat_purchase_propensity(sales: SalesData, horizon_days: int = 90) -> DataFrame:
    """Score every buyer's chance of buying again within ``horizon_days`` after the last order day."""
    daily = daily_buyer_lines(sales)
    last_day = daily.select(F.max("order_date")).scalar()
    rates = fit_cell_rates(daily, F.date_sub(last_day, horizon_days), horizon_days)
    scored = _scored(buyer_profiles(daily, last_day), rates)
    names = sales.customers.select("customer_id", "customer_name", "region")
    return scored.join(names, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "region",
        F.col("num_orders").cast("bigint").alias("num_orders"),
        "total_spend",
        F.col("days_since_last").cast("bigint").alias("days_since_last"),
        *CELL,
        "propensity",
    )


def holdout_auc(sales: SalesData, horizon_days: int = 90) -> float:
    """Area under the ROC curve of the cell rates on a later, held-out horizon.

    Rates are fitted on the horizon before ``last - horizon`` and evaluated on
    buyers described at ``last - horizon`` against the final horizon.
    """
    daily = daily_buyer_lines(sales)
    last_day = daily.select(F.max("order_date")).scalar()
    eval_cut = F.date_sub(last_day, horizon_days)
    rates = fit_cell_rates(daily, F.date_sub(last_day, 2 * horizon_days), horizon_days)
    again = _buyers_between(daily, eval_cut, last_day).withColumnRenamed("bought_again", "y")
    scored = _scored(buyer_profiles(daily, eval_cut), rates).join(again, "customer_id", "left").select(
        F.col("propensity").alias("score"), F.coalesce("y", F.lit(0)).alias("y")
    )
    # Rank-sum AUC over the few distinct scores: grouped counts, no per-row sort on one task.
    per_score = scored.groupBy("score").agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
    rows = per_score.orderBy("score").collect()  # one row per cell score: at most 75 rows
    total_pos = sum(r["pos"] for r in rows)
    total_neg = sum(r["neg"] for r in rows)
    if not total_pos or not total_neg:
        return float("nan")
    below_neg = 0
    area = 0.0
    for r in rows:
        area += r["pos"] * (below_neg + 0.5 * r["neg"])
        below_neg += r["neg"]
    return area / (total_pos * total_neg)
