"""Held-out accuracy of the propensity model, and the written business answers read back."""

from tillroll.operators.sales import SalesData
from tillroll.plans import business
from tillroll.plans.propensity import holdout_auc, repeat_purchase_propensity
from tillroll.sources.store import TableStore


def test_propensity_ranks_held_out_repeaters_above_others(spark, sf001):
    sales = SalesData.from_raw(spark, sf001)
    assert holdout_auc(sales) > 0.7
    scored = repeat_purchase_propensity(sales)
    assert scored.count() == sales.lines.select("customer_id").distinct().count()
    assert scored.where("propensity < 0 OR propensity > 1 OR propensity IS NULL").count() == 0


def test_business_answers_are_written_and_read_back(spark, sf0001, scratch):
    sales = SalesData.from_raw(spark, sf0001)
    store = TableStore(spark, scratch)
    summary = {r["table_name"]: r["row_count"] for r in business.business_questions(spark, sales, store).collect()}
    assert len(summary) == 10
    for name, _, build in business.QUESTIONS:
        written = sorted(map(tuple, store.read(name).collect()))
        assert written == sorted(map(tuple, build(sales).collect()))
        assert summary[name] == len(written)


def test_added_reports_hold_their_invariants(spark, sf001):
    from decimal import Decimal

    from tillroll import jobs

    shares = [r["revenue_share_pct"] for r in jobs.weekday_sales(spark, sf001).collect()]
    assert len(shares) == 7 and abs(sum(shares) - Decimal(100)) <= Decimal("0.05")
    for r in jobs.monthly_revenue_restatement(spark, sf001).collect():
        assert (r["revenue_at_close"] or 0) + r["late_revenue"] == r["final_revenue"]
    cohorts = jobs.monthly_cohort_retention(spark, sf001).collect()
    assert all(r["retention"] == 1.0 for r in cohorts if r["months_since"] == 0)
