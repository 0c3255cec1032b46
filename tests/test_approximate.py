"""Approximate reports stay within their stated error against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.dates import month_label
from tillroll.operators.sales import SalesData, buyer_spend, revenue_lines
from tillroll.plans import trends


def test_distinct_buyers_within_five_percent(spark, sf001):
    sales = SalesData.from_raw(spark, sf001)
    exact = dict(
        sales.lines.groupBy(month_label("order_date").alias("m")).agg(F.countDistinct("customer_id")).collect()
    )
    approx = dict(jobs.approx_distinct_buyers_by_month(spark, sf001).collect())
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_merged_sketches_estimate_a_union_of_months(spark, sf001):
    sales = SalesData.from_raw(spark, sf001)
    sketches = trends.monthly_buyer_sketches(sales)
    months = sorted(r[0] for r in sketches.select("month").collect())[:3]
    exact = sales.lines.where(month_label("order_date").isin(months)).select("customer_id").distinct().count()
    estimate = trends.merged_buyer_estimate(sketches, months).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def _rank_ok(values, picked, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_spend_quantiles_within_one_percent_of_rank(spark, sf001):
    sales = SalesData.from_raw(spark, sf001)
    spends = [r["total_spend"] for r in buyer_spend(sales).where(F.col("total_spend").isNotNull()).collect()]
    for q, spend in jobs.approx_spend_quantiles(spark, sf001).collect():
        assert _rank_ok(spends, spend, q), q


def test_median_line_value_per_category(spark, sf001):
    sales = SalesData.from_raw(spark, sf001)
    by_cat = {}
    for cat, rev in revenue_lines(sales).where(F.col("revenue").isNotNull()).select("category", "revenue").collect():
        by_cat.setdefault(cat, []).append(rev)
    got = jobs.approx_median_line_value_by_category(spark, sf001).collect()
    assert {r[0] for r in got} == set(by_cat)
    for cat, median, n in got:
        assert n == len(by_cat[cat])
        assert _rank_ok(by_cat[cat], median, 0.5), cat


def test_trend_matches_least_squares(spark, sf001):
    monthly = trends.monthly_revenue(SalesData.from_raw(spark, sf001)).orderBy("month").collect()
    idx = [int(m[:4]) * 12 + int(m[5:7]) - 1 for m, _ in monthly]
    xs = [i - idx[0] for i in idx]
    ys = [float(r) for _, r in monthly]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    intercept = my - slope * mx
    got = jobs.monthly_sales_trend(spark, sf001).first()
    assert math.isclose(got["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(got["forecast"], intercept + slope * (xs[-1] + 1), rel_tol=1e-9)


def test_quarters_come_from_merged_month_sketches(spark, sf001):
    sales = SalesData.from_raw(spark, sf001)
    quarter = F.concat(F.year("order_date").cast("string"), F.lit("-Q"), F.quarter("order_date").cast("string"))
    exact = dict(sales.lines.groupBy(quarter.alias("q")).agg(F.countDistinct("customer_id")).collect())
    approx = dict(jobs.approx_distinct_buyers_by_quarter(spark, sf001).collect())
    assert set(exact) == set(approx)
    for q, n in exact.items():
        assert abs(approx[q] - n) <= 0.05 * n
