"""Monthly reports: revenue, neighbours, growth, running totals, KPIs,
new against returning buyers, a fitted trend and a sketch of distinct buyers.

Monthly windows see one row per month, so an unpartitioned window over the
monthly table is bounded by the number of months, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_start_micros, month_label, month_label_from_number, month_number
from tillroll.functions.money import AMOUNT_TYPE, growth_pct, mean_amount, share_pct
from tillroll.operators.sales import (
    SALES_SQL,
    SalesData,
    buyer_spend,
    lines_with_revenue,
    monthly_revenue,
    revenue_lines,
    rounded_mean_sql,
)



def _by_month() -> Window:
    """Order of the monthly table; it holds one row per month, so no partitioning is needed."""
    return Window.orderBy("month")


def monthly_sales(sales: SalesData) -> DataFrame:
    """Revenue per calendar month, rounded to the cent, in month order."""
    return monthly_revenue(sales).select(
        "month", F.round("revenue", 2).cast(AMOUNT_TYPE).alias("monthly_sales")
    ).orderBy("month")


MONTHLY_SALES_SQL = SALES_SQL + """
SELECT month, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS monthly_sales FROM monthly_revenue ORDER BY month
"""


def monthly_revenue_change(sales: SalesData) -> DataFrame:
    """Monthly revenue beside the previous and next listed month and the change."""
    m = monthly_revenue(sales)
    prev = F.lag("revenue").over(_by_month())
    return m.select(
        "month",
        "revenue",
        prev.cast(AMOUNT_TYPE).alias("prev_month_revenue"),
        (F.col("revenue") - prev).cast(AMOUNT_TYPE).alias("change_vs_prev_month"),
        F.lead("revenue").over(_by_month()).cast(AMOUNT_TYPE).alias("next_month_revenue"),
    ).orderBy("month")


MONTHLY_REVENUE_CHANGE_SQL = SALES_SQL + """
SELECT month, revenue,
       CAST(lag(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS prev_month_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS change_vs_prev_month,
       CAST(lead(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS next_month_revenue
FROM monthly_revenue ORDER BY month
"""


def monthly_growth(sales: SalesData) -> DataFrame:
    """Month-over-month revenue growth in percent, exact then rounded to 2 decimals."""
    m = monthly_revenue(sales)
    with_prev = m.withColumn("prev", F.lag("revenue").over(_by_month()))
    return with_prev.select("month", "revenue", growth_pct("revenue", "prev").alias("mom_growth_pct")).orderBy("month")


MONTHLY_GROWTH_SQL = SALES_SQL + """
, g AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM monthly_revenue),
c AS (SELECT month, revenue, CAST((revenue - prev) * 100 * 10000 AS HUGEINT) AS n,
             CAST(NULLIF(prev, 0) * 100 AS HUGEINT) AS d FROM g)
SELECT month, revenue,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS mom_growth_pct
FROM c ORDER BY month
"""


def running_sales_total(sales: SalesData) -> DataFrame:
    """Monthly revenue with a cumulative total that never resets."""
    w = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = monthly_revenue(sales)
    running = F.sum(F.coalesce("revenue", F.lit(0).cast(AMOUNT_TYPE))).over(w).cast(AMOUNT_TYPE)
    return m.select("month", "revenue", running.alias("running_total")).orderBy("month")


RUNNING_SALES_TOTAL_SQL = SALES_SQL + """
SELECT month, revenue,
       CAST(sum(coalesce(revenue, 0)) OVER (ORDER BY month) AS DECIMAL(38,2)) AS running_total
FROM monthly_revenue ORDER BY month
"""


def monthly_kpis(sales: SalesData) -> DataFrame:
    """Per month: valid lines, units, distinct buyers, revenue and mean line value."""
    lines = lines_with_revenue(sales).withColumn("month", month_label("order_date"))
    per_month = lines.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.countDistinct("customer_id").alias("buyers"),
        F.sum("revenue").cast(AMOUNT_TYPE).alias("revenue"),
        F.count("revenue").alias("n_revenue"),
    )
    return per_month.select(
        "month",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("units").cast("bigint").alias("units"),
        F.col("buyers").cast("bigint").alias("buyers"),
        "revenue",
        mean_amount("revenue", "n_revenue").alias("avg_line_value"),
    ).orderBy("month")


MONTHLY_KPIS_SQL = SALES_SQL + f"""
, l AS (SELECT strftime(v.order_date, '%Y-%m') AS month, v.customer_id, v.quantity,
               CAST(v.quantity * p.price AS DECIMAL(38,2)) AS revenue
        FROM valid_lines v LEFT JOIN catalogue p ON v.product_id = p.product_id)
SELECT month, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       {rounded_mean_sql('sum(revenue)', 'count(revenue)')} AS avg_line_value
FROM l GROUP BY month ORDER BY month
"""


def new_vs_returning_by_month(sales: SalesData) -> DataFrame:
    """Per month, buyers in their first month against buyers seen in an earlier month.

    Works on distinct (buyer, month) pairs, which repeats do not change, so
    the valid rows are used without de-duplicating the lines.
    """
    pairs = sales.line_rows.select("customer_id", month_label("order_date").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    tagged = pairs.withColumn("is_new", F.col("month") == first)
    return (
        tagged.groupBy("month")
        .agg(
            F.count(F.when(F.col("is_new"), 1)).cast("bigint").alias("new_buyers"),
            F.count(F.when(~F.col("is_new"), 1)).cast("bigint").alias("returning_buyers"),
        )
        .orderBy("month")
    )


NEW_VS_RETURNING_BY_MONTH_SQL = SALES_SQL + """
, pairs AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS month FROM valid_lines),
f AS (SELECT customer_id, min(month) AS first_month FROM pairs GROUP BY customer_id)
SELECT p.month, CAST(count(*) FILTER (WHERE p.month = f.first_month) AS BIGINT) AS new_buyers,
       CAST(count(*) FILTER (WHERE p.month <> f.first_month) AS BIGINT) AS returning_buyers
FROM pairs p JOIN f ON p.customer_id = f.customer_id GROUP BY p.month ORDER BY p.month
"""


def monthly_sales_trend(sales: SalesData) -> DataFrame:
    """Least-squares line through monthly revenue and the forecast for the next month.

    x counts months from the first month with revenue (gaps keep their
    distance).  The sums are exact decimals; only the final ratios are doubles.
    """
    m = monthly_revenue(sales).withColumn("m", month_number(F.to_date(F.concat("month", F.lit("-01")))))
    first = F.min("m").over(Window.partitionBy())
    points = m.select((F.col("m") - first).alias("x"), F.col("revenue").alias("y"), "m")
    s = points.agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
        F.sum(F.col("x").cast("decimal(38,0)")).alias("sx"),
        F.sum(F.col("x").cast("decimal(38,0)") * F.col("x")).alias("sxx"),
        F.sum(F.coalesce("y", F.lit(0).cast(AMOUNT_TYPE))).alias("sy"),
        F.sum(F.col("x").cast("decimal(38,0)") * F.coalesce("y", F.lit(0).cast(AMOUNT_TYPE))).alias("sxy"),
        F.min("m").alias("m0"),
        F.max("m").alias("m1"),
    )
    denom = (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    numer = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    has_points = F.col("n") > 0
    slope = F.when(has_points & (denom == 0), F.lit(0.0)).when(has_points, numer / denom)
    intercept = F.when(
        has_points, (F.col("sy").cast("double") - F.col("slope") * F.col("sx").cast("double")) / F.col("n").cast("double")
    )
    fitted = s.withColumn("slope", slope).withColumn("intercept", intercept)
    next_x = (F.col("m1") - F.col("m0") + 1).cast("double")
    return fitted.select(
        "slope",
        "intercept",
        month_label_from_number(F.col("m1") + 1).alias("next_month"),
        (F.col("intercept") + F.col("slope") * next_x).alias("forecast"),
    )


MONTHLY_SALES_TREND_SQL = SALES_SQL + """
, p AS (SELECT month, CAST(revenue AS DOUBLE) AS y,
               CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) - 1 AS m
        FROM monthly_revenue),
q AS (SELECT m - min(m) OVER () AS x, y, m FROM p),
f AS (SELECT CASE WHEN count(*) * sum(x * x) - sum(x) * sum(x) = 0 THEN 0.0
                  ELSE (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) END AS slope,
             sum(x) AS sx, sum(y) AS sy, count(*) AS n, min(m) AS m0, max(m) AS m1 FROM q)
SELECT slope, (sy - slope * sx) / n AS intercept,
       printf('%04d-%02d', (m1 + 1) // 12, (m1 + 1) % 12 + 1) AS next_month,
       (sy - slope * sx) / n + slope * (m1 - m0 + 1) AS forecast
FROM f
"""


def monthly_buyer_sketches(sales: SalesData, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of buyer ids per month (about 16 KB each, mergeable).

    lgConfigK 14 gives a relative standard error near 0.8%, so a 5% error
    bound sits beyond six standard errors.
    """
    rows = sales.line_rows.select(month_label("order_date").alias("month"), "customer_id")
    return rows.groupBy("month").agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))


def approx_distinct_buyers_by_month(sales: SalesData, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per month from per-month sketches."""
    sketches = monthly_buyer_sketches(sales, lg_config_k)
    return sketches.select("month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_buyers")).orderBy(
        "month"
    )


def approx_distinct_buyers_by_quarter(sales: SalesData, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per calendar quarter, by merging the monthly sketches.

    No line is read again for the quarters: each is the union of its three
    monthly sketches.
    """
    sketches = monthly_buyer_sketches(sales, lg_config_k)
    quarter = F.concat(
        F.substring("month", 1, 4), F.lit("-Q"), (F.floor((F.substring("month", 6, 2).cast("int") - 1) / 3) + 1).cast("string")
    )
    merged = sketches.groupBy(quarter.alias("quarter")).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("quarter", F.hll_sketch_estimate("sketch").cast("double").alias("approx_buyers")).orderBy(
        "quarter"
    )


def merged_buyer_estimate(sketches: DataFrame, months: list[str]) -> DataFrame:
    """Estimated distinct buyers over several months by merging their sketches (no rescan)."""
    chosen = sketches.where(F.col("month").isin(months))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_buyers"))


def revenue_reconciliation(sales: SalesData) -> DataFrame:
    """Check that monthly, category, running and regional revenue totals agree with the grand total."""
    lines = lines_with_revenue(sales, ("category",)).where(F.col("known"))
    expected = lines.select(F.sum("revenue").cast(AMOUNT_TYPE).alias("e")).scalar()
    monthly = monthly_revenue(sales)
    by_category = lines.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    running = running_sales_total(sales)
    last_running = running.select(F.max_by("running_total", "month").cast(AMOUNT_TYPE).alias("total"))
    regional = buyer_spend(sales).join(sales.customers.select("customer_id", "region"), "customer_id").groupBy(
        "region"
    ).agg(F.sum("total_spend").alias("revenue"))

    def total(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("report"), F.sum("revenue").cast(AMOUNT_TYPE).alias("total"))

    parts = [
        total("monthly_sales", monthly),
        total("revenue_by_category", by_category),
        last_running.select(F.lit("running_sales_total").alias("report"), "total"),
        total("revenue_by_region", regional),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select(
        "report", "total", expected.alias("expected"), F.col("total").eqNullSafe(expected).alias("matches")
    )


REVENUE_RECONCILIATION_SQL = SALES_SQL + """
, e AS (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) AS expected FROM revenue_lines),
t AS (
    SELECT 'monthly_sales' AS report, CAST(sum(revenue) AS DECIMAL(38,2)) AS total FROM monthly_revenue
    UNION ALL
    SELECT 'revenue_by_category', CAST(sum(r) AS DECIMAL(38,2))
    FROM (SELECT category, sum(revenue) AS r FROM revenue_lines GROUP BY category)
    UNION ALL
    SELECT 'running_sales_total', CAST(sum(coalesce(revenue, 0)) AS DECIMAL(38,2)) FROM monthly_revenue
    UNION ALL
    SELECT 'revenue_by_region', CAST(sum(r) AS DECIMAL(38,2))
    FROM (SELECT c.region, sum(l.revenue) AS r FROM revenue_lines l JOIN customer_rows c
          ON l.customer_id = c.customer_id GROUP BY c.region))
SELECT t.report, t.total, e.expected, t.total IS NOT DISTINCT FROM e.expected AS matches FROM t, e
"""


def monthly_cohort_retention(sales: SalesData) -> DataFrame:
    """Buyers of each first-purchase month (cohort) still buying in each later month.

    One row per (cohort, month) with any buyer of the cohort active:
    months_since counts calendar months from the cohort month, retention is
    the share of the cohort active that month.  Built from distinct (buyer,
    month) pairs, so repeats need no de-duplication and a busy buyer adds at
    most one row per month.
    """
    pairs = sales.line_rows.select("customer_id", month_number("order_date").alias("m")).distinct()
    tagged = pairs.withColumn("cohort_m", F.min("m").over(Window.partitionBy("customer_id")))
    active = tagged.groupBy("cohort_m", "m").agg(F.count(F.lit(1)).cast("bigint").alias("active_buyers"))
    sizes = active.where(F.col("m") == F.col("cohort_m")).select("cohort_m", F.col("active_buyers").alias("cohort_size"))
    # cohorts x months rows: bounded by the calendar, not by the data
    joined = active.join(F.broadcast(sizes), "cohort_m")
    return joined.select(
        month_label_from_number("cohort_m").alias("cohort"),
        month_label_from_number("m").alias("month"),
        (F.col("m") - F.col("cohort_m")).cast("bigint").alias("months_since"),
        "active_buyers",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        (F.col("active_buyers") / F.col("cohort_size")).cast("double").alias("retention"),
    ).orderBy("cohort", "month")


MONTHLY_COHORT_RETENTION_SQL = SALES_SQL + """
, pairs AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM valid_lines),
tagged AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort_m FROM pairs),
active AS (SELECT cohort_m, m, count(*) AS active_buyers FROM tagged GROUP BY cohort_m, m),
sizes AS (SELECT cohort_m, active_buyers AS cohort_size FROM active WHERE m = cohort_m)
SELECT printf('%04d-%02d', a.cohort_m // 12, a.cohort_m % 12 + 1) AS cohort,
       printf('%04d-%02d', a.m // 12, a.m % 12 + 1) AS month,
       CAST(a.m - a.cohort_m AS BIGINT) AS months_since, CAST(a.active_buyers AS BIGINT) AS active_buyers,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, a.active_buyers / s.cohort_size AS retention
FROM active a JOIN sizes s ON a.cohort_m = s.cohort_m ORDER BY cohort, month
"""


def monthly_revenue_restatement(sales: SalesData) -> DataFrame:
    """Per month: revenue known when the month closed, final revenue, and the late part.

    A line counts as known at close when it reached the warehouse before
    00:00 UTC on the first day of the next month.  Late lines restate the
    month afterwards; ``late_share_pct`` is their share of the final revenue,
    rounded half away from zero to 2 decimals.  One aggregate over the lines.
    """
    lines = revenue_lines(sales, ()).withColumn("month", month_label("order_date"))
    next_month_start = F.add_months(F.trunc("order_date", "month"), 1)
    on_time = F.unix_micros("loaded_at") < day_start_micros(next_month_start)
    per_month = lines.groupBy("month").agg(
        F.sum(F.when(on_time, F.col("revenue"))).cast(AMOUNT_TYPE).alias("revenue_at_close"),
        F.sum("revenue").cast(AMOUNT_TYPE).alias("final_revenue"),
        F.count(F.when(~on_time, 1)).cast("bigint").alias("late_lines"),
    )
    late = (F.col("final_revenue") - F.coalesce("revenue_at_close", F.lit(0).cast(AMOUNT_TYPE))).cast(AMOUNT_TYPE)
    return per_month.select(
        "month",
        "revenue_at_close",
        "final_revenue",
        late.alias("late_revenue"),
        "late_lines",
        share_pct(late, "final_revenue").alias("late_share_pct"),
    ).orderBy("month")


MONTHLY_REVENUE_RESTATEMENT_SQL = SALES_SQL + """
, l AS (SELECT month, revenue,
               epoch_us(v.loaded_at) < CAST(epoch(CAST(date_trunc('month', r.order_date) + INTERVAL 1 MONTH AS TIMESTAMP))
                                            AS BIGINT) * 1000000 AS on_time
        FROM revenue_lines r JOIN valid_lines v ON r.order_id = v.order_id),
m AS (SELECT month, CAST(sum(revenue) FILTER (WHERE on_time) AS DECIMAL(38,2)) AS revenue_at_close,
             CAST(sum(revenue) AS DECIMAL(38,2)) AS final_revenue,
             CAST(count(*) FILTER (WHERE NOT on_time) AS BIGINT) AS late_lines
      FROM l GROUP BY month),
c AS (SELECT *, CAST(final_revenue - coalesce(revenue_at_close, 0) AS DECIMAL(38,2)) AS late_revenue FROM m),
q AS (SELECT *, CAST(late_revenue * 100 * 10000 AS HUGEINT) AS n, CAST(NULLIF(final_revenue, 0) * 100 AS HUGEINT) AS d FROM c)
SELECT month, revenue_at_close, final_revenue, late_revenue, late_lines,
       CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS late_share_pct
FROM q ORDER BY month
"""
