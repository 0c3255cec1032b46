"""First-n distinct lines when one line is re-sent many times (made-up lines)."""

import datetime as dt

from tillroll.operators.topn import first_distinct_lines


def test_heavily_repeated_line_counts_once(spark):
    base = dt.date(2026, 1, 1)
    lines = [(i, 100 + i % 7, base + dt.timedelta(days=i % 40)) for i in range(1, 2001)]
    hot = (5000, 1, base + dt.timedelta(days=60))  # the newest line, re-sent 30,000 times
    rows = lines + [hot] * 30000
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date").repartition(9)
    got = [tuple(r) for r in first_distinct_lines(df, [("order_date", False), ("order_id", False)], 10).collect()]
    expected = sorted(set(rows), key=lambda r: (r[2], r[0]), reverse=True)[:10]
    assert got == expected


def test_fewer_lines_than_n(spark):
    df = spark.createDataFrame([(3, 1, None), (1, 2, None), (3, 1, None)], "order_id bigint, customer_id bigint, x string")
    assert [r[0] for r in first_distinct_lines(df, [("order_id", True)], 10).collect()] == [1, 3]
