"""Reports on a tiny hand-made shop with known answers."""

from decimal import Decimal as D

import pytest

from tillroll import jobs

from fixture_tables import write_shop


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


@pytest.fixture(scope="module")
def shop_with_orphan(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop_orphan")), with_orphan=True)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_units_and_strict_threshold(spark, shop):
    assert rows(jobs.units_by_product(spark, shop)) == [(1, 8), (2, 2), (3, 1), (4, 1), (5, 1)]
    assert rows(jobs.high_volume_products(spark, shop, above=2)) == [(1, 8)]


def test_order_counts_include_customers_without_lines(spark, shop):
    got = {r[0]: r[2] for r in rows(jobs.order_counts_by_customer(spark, shop))}
    assert got == {1: 2, 2: 1, 3: 2, 4: 2, 5: 0, 6: 0}


def test_above_average_uses_buyers_only(spark, shop):
    assert rows(jobs.above_average_customers(spark, shop)) == [(1, "Ann Lee")]


def test_latest_line_breaks_same_day_ties_by_order_id(spark, shop):
    got = {r[1]: r[0] for r in rows(jobs.latest_order_per_customer(spark, shop))}
    assert got == {1: 2, 2: 3, 3: 5, 4: 7}


def test_spend_rank_shares_ties_and_leaves_gaps(spark, shop):
    got = {r[0]: (r[1], r[2]) for r in rows(jobs.customer_spend_rank(spark, shop))}
    assert got == {1: (D("15000.00"), 1), 2: (D("7000.00"), 2), 3: (D("7000.00"), 2), 4: (D("6999.99"), 4)}


def test_top_products_merge_namesakes(spark, shop):
    assert rows(jobs.top_products(spark, shop)) == [
        ("Desk", D("29000.00")), ("Lamp", D("6999.98")), ("Pen", D("0.01")), ("Sample", D("0.00"))
    ]


def test_monthly_reports_skip_empty_months(spark, shop):
    assert rows(jobs.monthly_sales(spark, shop)) == [
        ("2025-11", D("15000.00")), ("2025-12", D("7000.00")), ("2026-02", D("0.00")), ("2026-03", D("13999.99"))
    ]
    assert [r[2] for r in rows(jobs.monthly_growth(spark, shop))] == [None, D("-53.33"), D("-100.00"), None]
    assert [r[2] for r in rows(jobs.running_sales_total(spark, shop))] == [
        D("15000.00"), D("22000.00"), D("22000.00"), D("35999.99")
    ]


def test_segments_use_inclusive_bounds(spark, shop):
    got = {r[0]: r[2] for r in rows(jobs.customer_segments(spark, shop))}
    assert got == {1: "High", 2: "Medium", 3: "Medium", 4: "Low"}
    assert dict(rows(jobs.segment_counts(spark, shop))) == {"Medium": 2, "High": 1, "Low": 1}


def test_region_and_category_revenue(spark, shop):
    assert rows(jobs.revenue_by_region(spark, shop)) == [
        ("North", D("22000.00")), ("South", D("7000.00")), ("East", D("6999.99"))
    ]
    assert rows(jobs.category_performance(spark, shop)) == [
        ("Home", 9, D("34999.98")), ("Office", 3, D("1000.01")), ("Promo", 1, D("0.00"))
    ]


def test_average_order_value_rounds_half_away_from_zero(spark, shop):
    got = dict(rows(jobs.avg_order_value(spark, shop)))
    assert got == {1: D("7500.00"), 2: D("7000.00"), 3: D("3500.00"), 4: D("3500.00")}


def test_repeat_customers_count_lines(spark, shop):
    assert dict(rows(jobs.repeat_customers(spark, shop))) == {"Repeat Customer": 3, "One-time Customer": 1}


def test_top_customers_keep_namesakes_apart_and_cut_ties(spark, shop):
    assert rows(jobs.top_customers(spark, shop, n=2)) == [("Ann Lee", D("15000.00"), 1), ("Ann Lee", D("7000.00"), 2)]


def test_orphan_line_counts_in_units_but_not_revenue(spark, shop, shop_with_orphan):
    assert (99, 1) in rows(jobs.units_by_product(spark, shop_with_orphan))
    counts = {r[0]: r[2] for r in rows(jobs.order_counts_by_customer(spark, shop_with_orphan))}
    assert counts[5] == 1
    assert dict(rows(jobs.repeat_customers(spark, shop_with_orphan)))["One-time Customer"] == 2
    assert rows(jobs.monthly_sales(spark, shop_with_orphan)) == rows(jobs.monthly_sales(spark, shop))
    assert [r[0] for r in rows(jobs.check_foreign_key(spark, shop_with_orphan))] == [8]


def test_quarantine_reasons(spark, shop):
    got = {r[0]: r[-1] for r in rows(jobs.quarantine_bad_lines(spark, shop))}
    assert got == {9: "bad order_date", 10: "null quantity"}


def test_reconciliation_matches_without_orphans(spark, shop):
    assert all(r[3] for r in rows(jobs.revenue_reconciliation(spark, shop)))
