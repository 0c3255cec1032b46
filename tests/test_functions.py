from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date, month_label_from_number, month_number
from tillroll.functions.draws import uniform_int, weighted_pick
from tillroll.functions.money import div_round_half_away, growth_pct, mean_amount
from tillroll.plans.sqlrun import split_statements


def test_iso_date_accepts_only_real_exact_days(spark):
    values = ["2025-07-01", "2025-02-30", "2025-7-1", " 2025-07-01", "", None, "2025.12.24", "2025-13-01", "03/11/2025"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(iso_date("s").cast("string")).collect()]
    assert got == ["2025-07-01"] + [None] * 8


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(699999, 2), (-699999, 2), (10, 4), (-10, 4), (1, 3), (5, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(div_round_half_away("n", "d")).collect()]
    assert got == [D(350000), D(-350000), D(3), D(-3), D(0), None]


def test_mean_and_growth(spark):
    df = spark.createDataFrame([(D("6999.99"), 2, D("7000.00"), D("15000.00"))],
                               "t decimal(38,2), n bigint, cur decimal(38,2), prev decimal(38,2)")
    mean, growth = df.select(mean_amount("t", "n"), growth_pct("cur", "prev")).first()
    assert mean == D("3500.00") and growth == D("-53.33")


def test_month_numbers_round_trip(spark):
    df = spark.createDataFrame([("2025-12-31",), ("2026-01-01",)], "s string")
    got = [r[0] for r in df.select(month_label_from_number(month_number(F.to_date("s")) + 1)).collect()]
    assert got == ["2026-01", "2026-02"]


def test_draws_do_not_depend_on_partitioning(spark):
    ids = spark.range(1, 5001).withColumnRenamed("id", "k")
    cols = [uniform_int(42, "a", "k", 0, 500).alias("u"), weighted_pick(42, "q", "k", [(1, 60), (2, 25), (3, 10), (4, 5)]).alias("q")]
    one = sorted(ids.coalesce(1).select("k", *cols).collect())
    many = sorted(ids.repartition(13).select("k", *cols).collect())
    assert one == many
    qs = [r["q"] for r in one]
    assert 0.55 < qs.count(1) / len(qs) < 0.65 and all(0 <= r["u"] <= 500 for r in one)


def test_split_statements_respects_quotes_and_comments():
    script = """
    -- leading comment; with a semicolon
    SELECT 'a;b' AS x;  -- trailing; comment
    WITH t AS (SELECT 1 AS y) SELECT * FROM t;
    /* block; comment */ INSERT INTO z VALUES ('it''s;fine');
    ;
    SELECT "q;uoted" FROM `we;ird`
    """
    assert split_statements(script) == [
        "SELECT 'a;b' AS x",
        "WITH t AS (SELECT 1 AS y) SELECT * FROM t",
        "INSERT INTO z VALUES ('it''s;fine')",
        'SELECT "q;uoted" FROM `we;ird`',
    ]


def test_generated_tables_do_not_depend_on_partitioning(spark, sf0001):
    from tillroll.plans import generate
    from tillroll.sources import raw

    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        lines = raw.raw_order_lines(spark, sf0001).repartition(partitions)
        customers = raw.raw_customers(spark, sf0001).repartition(partitions)
        products = raw.raw_products(spark, sf0001)
        orders = sorted(map(tuple, generate.generate_orders(lines, customers, products).collect()))
        people = sorted(map(tuple, generate.generate_customers(customers).collect()))
        return orders, people

    try:
        assert run(3) == run(11)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_split_statements_handles_backslash_escapes_and_unterminated_comments():
    script = "SELECT 'it\\'s;one' AS a; SELECT \"x\\\";y\" AS b; SELECT 1 /* open comment ; never closed"
    assert split_statements(script) == ["SELECT 'it\\'s;one' AS a", 'SELECT "x\\";y" AS b', "SELECT 1"]
