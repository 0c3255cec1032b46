"""Publishing checks, rerun safety of the table jobs, and bound SQL parameters."""

import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import customers, extracts, sqlrun, tables, upkeep
from tillroll.sources import raw
from tillroll.sources.store import TableCheckError, TableStore


def test_store_refuses_repeated_keys_and_nulls(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("t", spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"), key=["id"], required=["v"])
    with pytest.raises(TableCheckError):
        store.publish("t", spark.createDataFrame([(1, "a"), (1, "a")], "id bigint, v string"), key=["id"])
    with pytest.raises(TableCheckError):
        store.publish("t", spark.createDataFrame([(3, None)], "id bigint, v string"), key=["id"], required=["v"])
    assert sorted(r["id"] for r in store.read("t").collect()) == [1, 2]


def test_append_and_merge_are_idempotent(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    base = tables.valid_loaded_lines(raw.raw_order_lines(spark, sf0001))
    store.publish("order_lines", base, key=["order_id"], required=tables.LINE_REQUIRED)
    incoming = raw.raw_incoming_lines(spark, sf0001)
    first = sorted(map(tuple, tables.append_incoming_lines(store, incoming).collect()))
    again = sorted(map(tuple, tables.append_incoming_lines(store, incoming).collect()))
    assert first == again and len(first) > base.count()
    merged = sorted(map(tuple, tables.merge_incoming_lines(store, incoming).collect()))
    merged_again = sorted(map(tuple, tables.merge_incoming_lines(store, incoming).collect()))
    assert merged == merged_again
    quarantined = store.read("order_lines_incoming_quarantine")
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_update_raises_only_matching_prices(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    products = raw.scan_products(spark, sf0001)
    store.publish("products", products, key=["product_id"], required=["product_id"])
    condition, assignments = tables.raise_price("Books", 10)
    after = {r["product_id"]: r["price"] for r in tables.update_rows(store, "products", condition, assignments,
                                                                      ["product_id"], ["product_id"]).collect()}
    for r in products.collect():
        if r["category"] == "Books" and r["price"] is not None:
            assert after[r["product_id"]] == (r["price"] * 11 / 10).quantize(r["price"].__class__("0.01"), "ROUND_HALF_UP")
        else:
            assert after[r["product_id"]] == r["price"]


def test_query_parameters_are_bound_not_spliced(spark):
    # Made-up customer rows for the test.
    spark.createDataFrame([("O'Dare", "North"), ("x", "North' OR '1'='1")], "customer_name string, region string") \
        .createOrReplaceTempView("param_test_customers")
    sql = "SELECT customer_name FROM param_test_customers WHERE region = :region OR customer_name = :name"
    assert [r[0] for r in sqlrun.run_query(spark, sql, {"region": "nowhere", "name": "O'Dare"}).collect()] == ["O'Dare"]
    assert sqlrun.run_query(spark, sql, {"region": "North' OR '1'='1", "name": "-"}).count() == 1


def test_script_returns_every_query_and_sees_earlier_writes(spark, sf0001, scratch):
    db = tables.sales_catalog(spark, sf0001, f"{scratch}/catalog")
    script = """
    SELECT count(*) FROM order_lines WHERE quantity >= 5;
    CREATE TABLE bulk AS SELECT * FROM order_lines WHERE quantity >= 5;  -- a ; in a comment
    SELECT count(*) AS n FROM bulk;
    INSERT INTO bulk SELECT * FROM order_lines WHERE quantity = 4;
    WITH c AS (SELECT count(*) AS n FROM bulk) SELECT n, 'a;b' AS s FROM c;
    """
    with sqlrun.current_database(spark, db):
        result = sqlrun.run_script(spark, script)
    summary = [tuple(r) for r in result.summary.collect()]
    assert [k for _, k, _ in summary] == ["query", "command", "query", "command", "query"]
    before = result.results[1].first()[0]
    after = result.results[2].first()[0]
    assert result.results[0].first()[0] == before and after > before


def test_append_writes_only_the_batch_and_refuses_known_keys(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("t", spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"), key=["id"])
    store.append("t", spark.createDataFrame([(3, "c")], "id bigint, v string"), key=["id"])
    assert sorted(r["id"] for r in store.read("t").collect()) == [1, 2, 3]
    assert spark.read.parquet(store.version_path("t", 2)).count() == 1
    with pytest.raises(TableCheckError):
        store.append("t", spark.createDataFrame([(2, "again")], "id bigint, v string"), key=["id"])
    store.publish("t", spark.createDataFrame([(9, "z")], "id bigint, v string"), key=["id"])
    assert [r["id"] for r in store.read("t").collect()] == [9]


def test_existing_view_wins(spark):
    first = tables.create_view(spark, "view_test_numbers", "SELECT 1 AS n", temporary=True)
    second = tables.create_view(spark, "view_test_numbers", "SELECT 2 AS n", temporary=True)
    assert first.first()[0] == 1 and second.first()[0] == 1


def test_script_file(spark, scratch):
    path = f"{scratch}/script.sql"
    with open(path, "w") as handle:
        handle.write("SELECT 1 AS a; -- one\nSELECT 'x;y' AS b;\n")
    result = sqlrun.run_script_file(spark, path)
    assert [tuple(r) for r in result.summary.collect()] == [(1, "query", 1), (2, "query", 1)]


def test_reports_from_loaded_lines_equal_reports_from_raw_lines(spark, sf0001, scratch):
    from tillroll.operators.sales import SalesData
    from tillroll.plans import products, trends

    store = TableStore(spark, scratch)
    tables.load_sales_tables(spark, sf0001, store)
    raw_sales = SalesData.from_raw(spark, sf0001)
    loaded = SalesData.with_loaded_lines(spark, sf0001, store.read("order_lines"))
    for report in (trends.monthly_kpis, customers.customer_summary, products.product_summary, trends.running_sales_total):
        assert sorted(map(tuple, report(loaded).collect())) == sorted(map(tuple, report(raw_sales).collect()))


def test_period_filter_reaches_the_scan_and_matches_a_later_filter(spark, sf0001):
    from pyspark.sql import functions as F

    from tillroll.operators.sales import SalesData
    from tillroll.plans import trends

    period = SalesData.from_raw(spark, sf0001, start="2025-10-01", end="2025-12-31")
    got = [tuple(r) for r in trends.monthly_kpis(period).collect()]
    whole = trends.monthly_kpis(SalesData.from_raw(spark, sf0001))
    expected = [tuple(r) for r in whole.where(F.col("month").between("2025-10", "2025-12")).collect()]
    assert got == expected
    text = period.lines._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2025-10-01)" in text


def test_month_partitioned_lines_prune_folders(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    store = TableStore(spark, scratch)
    tables.load_sales_tables(spark, sf0001, store, partition_lines_by_month=True)
    lines = store.read("order_lines")
    assert "order_month" in lines.columns
    december = lines.where(F.col("order_month") == "2025-12")
    text = december._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in text
    assert december.count() == lines.where(F.month("order_date") == 12).count()


def test_loaded_tables_have_the_declared_types(spark, sf0001, scratch):
    from tillroll import schemas

    store = TableStore(spark, scratch)
    tables.load_sales_tables(spark, sf0001, store)
    for name, schema in [("customers", schemas.LOADED_CUSTOMERS), ("products", schemas.LOADED_PRODUCTS),
                         ("order_lines", schemas.LOADED_ORDER_LINES)]:
        got = [(f.name, f.dataType) for f in store.read(name).schema.fields]
        assert got == [(f.name, f.dataType) for f in schema.fields], name


def test_load_refuses_a_key_with_conflicting_rows(spark, scratch):
    from fixture_tables import write_shop
    from tillroll import schemas

    folder = write_shop(spark, f"{scratch}/shop")
    # made-up conflicting customer row: same id as customer 1, different name
    spark.createDataFrame([(1, "Someone Else", "North", "2024-01-01")], schemas.RAW_CUSTOMERS) \
        .write.mode("append").parquet(f"{folder}/customers.parquet")
    with pytest.raises(TableCheckError):
        tables.load_sales_tables(spark, folder, TableStore(spark, f"{scratch}/store"))


def test_failing_checks_are_reported_and_nothing_is_written(spark, scratch):
    store = TableStore(spark, scratch)
    kind = "product_id bigint, product_name string, price double"
    good = spark.createDataFrame([(1, "Lamp", 5.0), (2, "Kettle", 7.5)], kind)
    assert tables.replace_table(store, "products", good, "product_id", ["product_name", "price"]).count() == 0
    bad = spark.createDataFrame([(1, "Lamp", None), (1, None, 2.0), (None, "Pan", None), (3, "Pot", 1.0)], kind)
    report = {tuple(row) for row in tables.replace_table(store, "products", bad, "product_id", ["product_name", "price"]).collect()}
    assert report == {("primary_key", "product_id", 3), ("not_null", "product_name", 1), ("not_null", "price", 2)}
    batch = spark.createDataFrame([(2, "Kettle", 7.5), (4, "Mug", 3.0), (4, "Mug", 3.0)], kind)
    report = {tuple(row) for row in tables.append_rows(store, "products", batch, "product_id", ["product_name"]).collect()}
    assert report == {("duplicate_key", "product_id", 2), ("existing_key", "product_id", 1)}
    assert {tuple(row) for row in store.read("products").collect()} == {tuple(row) for row in good.collect()}
    more = spark.createDataFrame([(5, "Tray", 9.0)], kind)
    assert tables.append_rows(store, "products", more, "product_id", ["product_name"]).count() == 0
    assert store.read("products").count() == 3


def test_an_invalid_row_does_not_block_the_valid_one_with_its_key(spark, scratch):
    spark.createDataFrame([(1, "Ann", "North", "2024-05-01"), (1, "Ann", None, "2024-05-01")], "customer_id bigint, customer_name string, region string, signup_date string").write.parquet(f"{scratch}/customers.parquet")
    spark.createDataFrame([(1, "Lamp", "Books", 5.0)], "product_id bigint, product_name string, category string, price double").write.parquet(f"{scratch}/products.parquet")
    lines = spark.sql("SELECT 1L order_id, 1L customer_id, 1L product_id, 2L quantity, '2025-07-01' order_date, timestamp'2025-07-01 10:00:00' loaded_at")
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    found = {row.table_name: tuple(row)[1:] for row in tables.load_sales_tables(spark, scratch, TableStore(spark, f"{scratch}/store")).collect()}
    assert found == {"customers": (2, 1, 1, 0), "products": (1, 1, 0, 0), "order_lines": (1, 1, 0, 0)}


def test_hints_stay_in_scripts():
    assert sqlrun.split_statements("SELECT /*+ BROADCAST(t) */ 1 /* note */; SELECT 2") == ["SELECT /*+ BROADCAST(t) */ 1", "SELECT 2"]


LINES = "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, order_date string, loaded_at timestamp"


def test_lines_stored_by_month_take_appends_and_merges(spark, sf0001, scratch):
    plain, by_month = TableStore(spark, f"{scratch}/plain"), TableStore(spark, f"{scratch}/by_month")
    tables.load_sales_tables(spark, sf0001, plain)
    tables.load_sales_tables(spark, sf0001, by_month, partition_lines_by_month=True)
    incoming = raw.raw_incoming_lines(spark, sf0001)
    for job in (tables.append_incoming_lines, tables.merge_incoming_lines):
        stored = job(by_month, incoming)
        assert stored.where("order_month <> date_format(order_date, 'yyyy-MM')").isEmpty()
        assert sorted(map(tuple, stored.drop("order_month").select(tables.LINE_COLUMNS).collect())) == sorted(
            map(tuple, job(plain, incoming).select(tables.LINE_COLUMNS).collect())
        )


def test_names_and_views_follow_every_write(spark, scratch):
    store = tables.named_store(spark, scratch)
    rows = "product_id bigint, category string, price decimal(12,2)"
    store.publish("products", spark.createDataFrame([(1, "Books", Decimal("1.05")), (2, "Toys", Decimal("3.00"))], rows))
    view = f"{store.database}.prices"
    tables.create_view(spark, view, f"SELECT product_id, price FROM {store.database}.products")
    condition, assignments = tables.raise_price("Books", 10)
    tables.update_rows(store, "products", condition, assignments, ["product_id"], ["product_id"])
    store.append("products", spark.createDataFrame([(3, "Books", None)], rows))
    assert {tuple(row) for row in spark.table(view).collect()} == {(1, Decimal("1.16")), (2, Decimal("3.00")), (3, None)}


def test_a_correction_moves_a_line_to_another_month(spark, scratch):
    # made-up order lines for the test
    day = datetime(2025, 3, 1)
    store = TableStore(spark, scratch)
    lines = spark.createDataFrame([(1, 1, 1, 2, "2025-01-05", day), (2, 1, 1, 1, "2025-02-05", day), (3, 1, 9, 1, "2025-02-06", day)], LINES)
    store.publish("order_lines", tables.valid_loaded_lines(lines))
    store.publish("products", spark.createDataFrame([(1, Decimal("5.00"))], "product_id bigint, price decimal(12,2)"))
    upkeep.store_monthly_sales(store)
    batch = spark.createDataFrame(
        [(1, 1, 1, 3, "2025-02-07", day), (2, 1, 1, None, "2025-02-05", datetime(2025, 3, 2)), (4, 2, 1, 1, "2025-03-01", day)], LINES
    )
    assert {tuple(row) for row in upkeep.refresh_monthly_sales(store, batch).collect()} == {
        ("2025-01", 1, 0, Decimal("10.00"), None), ("2025-02", 1, 2, Decimal("5.00"), Decimal("20.00")), ("2025-03", 0, 1, None, Decimal("5.00"))
    }
    again = upkeep.refresh_monthly_sales(store, batch)
    assert again.where("lines_before <> lines_after OR revenue_before <> revenue_after").isEmpty() and again.count() == 2


def test_regions_are_mended_only_where_one_name_is_near(spark):
    # made-up spellings for the test
    found = {"\u00a0nORTH\t": "North", "Nort": "North", "Soutth": "South", "Wast": None, "Eest": None, "Easst": "East", "W\u00e9st": "West", "": None, "Centre": None, None: None}
    rows = [(i, None, stored, None) for i, stored in enumerate(found)]
    cleaned = customers.clean_customers(spark.createDataFrame(rows + rows, "customer_id bigint, customer_name string, region string, signup_date string"))
    assert {row.region_stored: row.region for row in cleaned.collect()} == found and cleaned.count() == len(found)


def _line(order_id, day, quantity=1, loaded=1):
    return order_id, 1, 1, quantity, day, datetime(2026, 7, loaded)


def _stored_by_month(spark, scratch, database=False):
    store = tables.named_store(spark, scratch) if database else TableStore(spark, scratch)
    lines = [_line(1, "2026-01-05"), _line(2, "2026-02-05"), _line(3, "2026-03-05"), _line(4, "2026-03-06")]
    tables.store_lines(store, tables.typed_lines(spark.createDataFrame(lines, raw.schemas.RAW_ORDER_LINES)), key=["order_id"])
    return store


def _months(path):
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


def test_a_merge_writes_only_the_months_it_touches(spark, scratch):
    store = _stored_by_month(spark, scratch, database=True)
    first = {file: file.read_bytes() for file in Path(scratch, "order_lines/v=1").rglob("*.parquet")}
    before = store.read("order_lines")
    # Line 1 moves from January to February; line 5 is new; line 4 comes again as it was.
    batch = spark.createDataFrame([_line(1, "2026-02-07", 9, 2), _line(5, "2026-04-01"), _line(4, "2026-03-06")], raw.schemas.RAW_ORDER_LINES)
    tables.merge_incoming_lines(store, batch)
    assert _months(store.version_path("order_lines", 2)) == ["order_month=2026-02", "order_month=2026-04"]
    now = {row.order_id: (str(row.order_date), row.quantity) for row in store.read("order_lines").collect()}
    assert now == {1: ("2026-02-07", 9), 2: ("2026-02-05", 1), 3: ("2026-03-05", 1), 4: ("2026-03-06", 1), 5: ("2026-04-01", 1)}
    assert sorted(map(tuple, spark.table(f"{store.database}.order_lines").collect())) == sorted(map(tuple, store.read("order_lines").collect()))
    # Whoever read the table before still sees it whole, and nothing written before has changed.
    assert before.count() == 4
    assert {file: file.read_bytes() for file in first} == first
    tables.merge_incoming_lines(store, batch)
    assert store.current_version("order_lines") == 2  # nothing new, nothing written


def test_small_merges_write_only_changed_lines(spark, scratch, monkeypatch):
    store = _stored_by_month(spark, scratch, database=True)

    def merge(*lines):
        batch = tables.typed_lines(spark.createDataFrame(lines, raw.schemas.RAW_ORDER_LINES))
        tables.upsert_lines(store, batch, whole_months=False)
        version = store.current_version("order_lines")
        return version, spark.read.parquet(store.version_path("order_lines", version)).count()

    def stored():
        rows = store.read("order_lines").select("order_id", "order_month", "quantity")
        named = spark.table(f"{store.database}.order_lines").select("order_id", "order_month", "quantity")
        assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, named.collect()))
        return {row.order_id: (row.order_month, row.quantity) for row in rows.collect()}, rows.count()

    # Line 1 moves from January to February; line 5 is new; line 4 comes again as it was; line 3 comes in an older state.
    batch = [_line(1, "2026-02-07", 9, 2), _line(5, "2026-04-01"), _line(4, "2026-03-06"), (3, 1, 1, 7, "2026-03-05", datetime(2026, 6, 1))]
    assert merge(*batch) == (2, 2)
    assert merge(*batch) == (2, 2)  # nothing new, nothing written
    assert merge(_line(1, "2026-01-08", 8, 3), _line(2, "2026-02-05", 6, 3)) == (3, 3)  # with line 5 of the merge before
    now = {1: ("2026-01", 8), 2: ("2026-02", 6), 3: ("2026-03", 1), 4: ("2026-03", 1), 5: ("2026-04", 1)}
    assert stored() == (now, 5)
    # Other kinds of writes in between
    change = {"quantity": F.col("quantity") + 1}
    tables.update_rows(store, "order_lines", F.col("order_id") == 1, change, ["order_id"], tables.LINE_REQUIRED, "order_month")
    tables.append_incoming_lines(store, spark.createDataFrame([_line(6, "2026-01-09")], raw.schemas.RAW_ORDER_LINES))
    assert merge(_line(6, "2026-05-09", 2, 4)) == (6, 1)
    now |= {1: ("2026-01", 9), 6: ("2026-05", 2)}
    assert stored() == (now, 6)
    monkeypatch.setattr(tables, "MOST_VERSIONS", 6)
    assert merge(_line(6, "2026-05-09", 3, 5)) == (7, 6) and len(store.version_chain("order_lines")) == 1
    assert stored() == (now | {6: ("2026-05", 3)}, 6)


def test_an_update_writes_only_partitions_with_matching_rows(spark, scratch):
    store = _stored_by_month(spark, scratch)
    change = {"quantity": F.col("quantity") + 1}
    stored = tables.update_rows(store, "order_lines", F.col("order_id") == 3, change, ["order_id"], tables.LINE_REQUIRED, "order_month")
    assert {row.order_id: row.quantity for row in stored.collect()} == {1: 1, 2: 1, 3: 2, 4: 1}
    assert _months(store.version_path("order_lines", 2)) == ["order_month=2026-03"]
    tables.update_rows(store, "order_lines", F.col("order_id") == 99, change, ["order_id"], tables.LINE_REQUIRED, "order_month")
    assert store.current_version("order_lines") == 2
    with pytest.raises(ValueError):
        tables.update_rows(store, "order_lines", F.lit(True), {"order_month": F.lit("x")}, ["order_id"], [], "order_month")
    with pytest.raises(TableCheckError):
        store.replace_partitions("order_lines", store.read("order_lines"), "order_month", ["2026-03"])


def test_partitions_named_by_odd_texts_and_null(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [(1, "it's"), (2, "a\\b"), (3, None), (4, "plain")]
    store.publish("t", spark.createDataFrame(rows, "id bigint, kind string"), partition_by=["kind"])
    store.replace_partitions("t", spark.createDataFrame([(9, None)], "id bigint, kind string"), "kind", ["it's", "a\\b", None])
    assert sorted(row.id for row in store.read("t").collect()) == [4, 9]


def test_names_catch_up_after_a_stop_before_renaming(spark, scratch):
    store = _stored_by_month(spark, scratch, database=True)
    batch = spark.createDataFrame([_line(7, "2026-04-01")], raw.schemas.RAW_ORDER_LINES)
    tables.append_incoming_lines(TableStore(spark, scratch), batch)  # as if stopped: the name isn't renewed
    assert spark.table(f"{store.database}.order_lines").count() == 4
    tables.append_incoming_lines(store, batch)
    assert spark.table(f"{store.database}.order_lines").count() == 5


def test_counts_are_taken_without_reading_columns(spark, sf0001):
    plan = jobs.table_inventory(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "products.parquet" in line and "ReadSchema" in line]
    assert any(line.rstrip().endswith("ReadSchema: struct<>") for line in scans)


def test_checks_read_each_table_once(spark, sf0001):
    plan = jobs.validate_sales_tables(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3


def test_anonymising_twice_changes_nothing_and_refuses_to_keep_earlier_names(spark, sf0001, scratch):
    lines = [raw.raw_order_lines(spark, sf0001)]
    once = upkeep.anonymise_lapsed_customers(TableStore(spark, f"{scratch}/a"), raw.raw_customers(spark, sf0001), lines, "2026-05-01")
    twice = upkeep.anonymise_lapsed_customers(TableStore(spark, f"{scratch}/b"), once, lines, "2026-05-01")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert 0 < once.where("anonymised").count() < once.count()
    with pytest.raises(ValueError):
        upkeep.anonymise_lapsed_customers(TableStore(spark, f"{scratch}/a"), once, lines, "2026-05-01")


def test_extracts_are_one_folder_per_region_with_totals(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    sources = [read(spark, sf0001) for read in (raw.raw_customers, raw.raw_products, raw.raw_order_lines)]
    for _ in range(2):  # a rerun replaces what the first run wrote
        found = extracts.regional_sales_extracts(store, *sources)
    names = _months(store.version_path("regional_extracts", 2))
    assert names == ["region=" + name for name in ("East", "North", "South", "West", "__HIVE_DEFAULT_PARTITION__")]
    totals = store.read("regional_extract_totals").collect()
    assert len(totals) == 5 and sum(row.lines for row in totals) == found.count()
