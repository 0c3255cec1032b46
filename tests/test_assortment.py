"""Products bought together and demand forecasts on rows made up for the tests."""

import datetime
import itertools
from collections import Counter, defaultdict

import pytest

from tillroll import jobs
from tillroll.operators.sales import SalesData
from tillroll.plans.assortment import forecast_product_demand, products_bought_together

LINES = "order_id long, customer_id long, product_id long, quantity long, order_date date"
DAY = datetime.date(2026, 6, 1)


def sales_of(spark, rows, n_products=40):
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], LINES)
    return SalesData(lines, spark.range(n_products).withColumnRenamed("id", "product_id"), None)


@pytest.mark.parametrize("min_buyers", [1, 2, 3])
def test_buyers_of_everything_count_like_others(spark, min_buyers):
    baskets = {1: range(40), 2: range(40), 3: range(0, 40, 2), 4: [1, 2], 5: [2, 3, 5], 6: [7], 7: [1, 2, 5]}
    rows = [(customer, product, 1, DAY) for customer, basket in baskets.items() for product in [*basket, *basket]]
    found = defaultdict(list)
    for row in products_bought_together(sales_of(spark, rows), 4, min_buyers, part_size=7).orderBy("product_id", "position").collect():
        found[row.product_id].append((row.partner_id, row.common_buyers, row.overlap))
    buyers = Counter(product for basket in baskets.values() for product in basket)
    common = Counter(pair for basket in baskets.values() for pair in itertools.permutations(basket, 2))
    for product in range(40):
        partners = [(q, n, n / (buyers[p] + buyers[q] - n)) for (p, q), n in common.items() if p == product and n >= min_buyers]
        assert found[product] == sorted(partners, key=lambda partner: (-partner[2], partner[0]))[:4]


def test_no_lines(spark):
    sales = sales_of(spark, [(1, 1, 1, DAY)])
    sales = SalesData(sales.lines.limit(0), sales.products, None)
    assert products_bought_together(sales).count() == 0
    assert {tuple(row)[1:] for row in forecast_product_demand(sales).collect()} == {(0, 0.0, 0.0)}


def test_forecast_of_steady_sales_and_short_history(spark):
    rows = [(1, 3, 2, DAY - datetime.timedelta(days)) for days in range(84)] + [(1, 4, 5, DAY)]
    found = {row.product_id: tuple(row)[1:] for row in forecast_product_demand(sales_of(spark, rows)).collect()}
    assert found[3] == (56, 56.0, 56.0)
    assert found[4] == (5, 0.0, 5 * 6 / 15) and found[5] == (0, 0.0, 0.0) and len(found) == 40


def test_forecast_beats_repeating_the_last_period(spark, sf001):
    sales = SalesData.from_raw(spark, sf001)
    last = sales.lines.selectExpr("max(order_date)").first()[0]
    before = sales.lines.where(f"datediff(date'{last}', order_date) between 28 and 55").groupBy("product_id").sum("quantity").collect()
    repeated = {row[0]: row[1] for row in before}
    rows = jobs.forecast_product_demand(spark, sf001).collect()
    error = sum(abs(row.backtest_units - row.actual_units) for row in rows)
    print(f"forecast {error:.0f}, repetition {sum(abs(repeated.get(row.product_id, 0) - row.actual_units) for row in rows)}")
    assert error < sum(abs(repeated.get(row.product_id, 0) - row.actual_units) for row in rows)
