"""Table jobs: load with quarantine, append, upsert, replace, update, views, inventory.

Tables are kept in a :class:`~tillroll.sources.store.TableStore`: every write
becomes a new version that is published only after its key and
required-value checks pass, so reruns and restarts never expose partial or
unchecked data and never double rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import iso_date, month_label
from tillroll.functions.money import PRICE_TYPE, to_price
from tillroll.operators.cleaning import first_failure, is_valid_line, line_failure, one_per_order
from tillroll.plans.quality import key_and_null_counts
from tillroll.session import checkpointed
from tillroll.sources import raw
from tillroll.sources.store import TableCheckError, TableStore, only

LINE_COLUMNS = schemas.ORDER_LINE_COLUMNS
LINE_REQUIRED = ["order_id", "customer_id", "product_id", "quantity", "order_date"]

#: Versions since a table was last written whole, at which a merge writes it whole again.
MOST_VERSIONS = 12


def _customer_failure() -> Column:
    return first_failure(
        [
            ("null customer_id", F.col("customer_id").isNull()),
            ("null customer_name", F.col("customer_name").isNull()),
            ("null region", F.col("region").isNull()),
            ("null signup_date", F.col("signup_date").isNull()),
            ("bad signup_date", iso_date("signup_date").isNull()),
        ]
    )


def _product_failure() -> Column:
    return first_failure(
        [
            ("null product_id", F.col("product_id").isNull()),
            ("null product_name", F.col("product_name").isNull()),
            ("null category", F.col("category").isNull()),
            ("null price", F.col("price").isNull()),
        ]
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Order lines with order_date as DATE (rows must already be valid)."""
    return lines.select(
        "order_id", "customer_id", "product_id", "quantity", iso_date("order_date").alias("order_date"), "loaded_at"
    )


def _split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without a reason, rows with one) from a checkpointed, tagged frame."""
    fixed = checkpointed(tagged)
    return fixed.where(F.col("reason").isNull()).drop("reason"), fixed.where(F.col("reason").isNotNull())


def unique_rows(source: DataFrame, key: list[str], name: str) -> DataFrame:
    """One row per key, dropping exact repeats; refuses keys stored with different values.

    An aggregate keyed on the whole row collapses copies before they are shuffled.  What it
    leaves is one row per key, unless a key is held by conflicting rows.
    """
    fixed = checkpointed(source.distinct())
    if fixed.groupBy(*key).count().where("count > 1").limit(1).count():
        raise TableCheckError(f"{name}: a key of {key} is stored with different values; not published")
    return fixed


def load_sales_tables(
    spark: SparkSession, raw_dir: str, store: TableStore, partition_lines_by_month: bool = False
) -> DataFrame:
    """Load raw customers, products and order lines into typed, checked tables.

    Exact repeats are dropped; rows failing a required-value or date check go
    to ``<table>_quarantine`` with their first failing reason.  Orphan lines
    (unknown customer or product) still load and are counted.  Returns one row
    per table with rows read, loaded and quarantined and the orphan count.

    With ``partition_lines_by_month`` the loaded lines get an ``order_month``
    (``yyyy-MM``) column and one folder per month, so reports over a period
    read only its months.
    """
    sources = {
        "customers": (raw.raw_customers(spark, raw_dir), _customer_failure(), ["customer_id"],
                      ["customer_id", "customer_name", "region", "signup_date"]),
        "products": (raw.raw_products(spark, raw_dir), _product_failure(), ["product_id"],
                     ["product_id", "product_name", "category", "price"]),
        "order_lines": (raw.raw_order_lines(spark, raw_dir), line_failure(), ["order_id"], LINE_REQUIRED),
    }
    typers = {
        "customers": lambda d: d.select(
            "customer_id", "customer_name", "region", iso_date("signup_date").alias("signup_date")
        ),
        "products": lambda d: d.select("product_id", "product_name", "category", to_price("price").alias("price")),
        "order_lines": typed_lines,
    }
    stats = {}
    for name, (source, failure, key, required) in sources.items():
        # Invalid rows are set aside first: their keys say nothing about the valid ones.
        tagged = source.withColumn("reason", failure)
        good = unique_rows(tagged.where(F.col("reason").isNull()).drop("reason"), key, name)
        bad = tagged.where(F.col("reason").isNotNull()).distinct()
        typed = typers[name](good)
        partition_by = None
        if name == "order_lines" and partition_lines_by_month:
            typed = typed.withColumn("order_month", month_label("order_date"))
            partition_by = ["order_month"]
        # unique_rows already refused conflicting keys, so only required values are checked here
        loaded = store.publish(name, typed, required=required, partition_by=partition_by)
        stats[name] = [source.count(), loaded, store.publish(f"{name}_quarantine", bad)]

    lines = store.read("order_lines")
    known_products = store.read("products").select("product_id", F.lit(True).alias("known"))
    per_customer = (
        lines.join(known_products, "product_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("known").isNull()).alias("unknown_product"))
    )
    listed = store.read("customers").select("customer_id", F.lit(True).alias("listed"))
    orphans = per_customer.join(listed, "customer_id", "left").select(
        F.sum(F.when(F.col("listed").isNull(), F.col("n")).otherwise(F.col("unknown_product"))).alias("o")
    ).first()["o"] or 0
    rows = [(name, *stats[name], int(orphans) if name == "order_lines" else 0) for name in sources]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint, orphan_lines bigint"
    )


def latest_per_order(lines: DataFrame, precedence: Column | None = None) -> DataFrame:
    """The row with the latest loaded_at for each order_id; at equal times that with ``precedence`` (0 or 1).

    One maximum per fixed-width column keeps this a hash aggregate with a map-side step.
    """
    order = F.unix_micros("loaded_at") * 2 + (F.lit(0) if precedence is None else precedence)
    cols = [c for c in LINE_COLUMNS if c != "order_id"]
    return lines.groupBy("order_id").agg(*[F.max_by(c, order).alias(c) for c in cols])


def _laid_out_like(stored: DataFrame, lines: DataFrame) -> tuple[DataFrame, list[str] | None]:
    """``lines`` with the month column of a table stored by month, and the columns to partition it by."""
    if "order_month" in stored.columns:
        return lines.withColumn("order_month", month_label("order_date")), ["order_month"]
    return lines, None


def append_incoming_lines(store: TableStore, incoming: DataFrame, table: str = "order_lines") -> DataFrame:
    """Append valid incoming lines whose order_id is not yet loaded; return the table.

    Incoming rows that are invalid or whose order_id is already loaded are
    published to ``<table>_incoming_quarantine`` with a reason.  Running the
    job again with the same batch adds nothing, so the table is unchanged.
    """
    current = store.read(table)
    batch = checkpointed(incoming.distinct())
    # Only the batch's ids are looked up; a small batch is broadcast and the stored lines aren't shuffled.
    loaded = current.select("order_id").join(batch.select("order_id").distinct(), "order_id", "left_semi")
    tagged = (
        batch.join(loaded.withColumn("loaded", F.lit(True)), "order_id", "left")
        .withColumn("reason", F.coalesce(line_failure(), F.when(F.col("loaded"), F.lit("order_id already loaded"))))
        .drop("loaded")
    )
    good, bad = _split(tagged)
    store.publish(f"{table}_incoming_quarantine", bad)
    new_rows, partition_by = _laid_out_like(current, latest_per_order(typed_lines(good)))
    if new_rows.isEmpty():
        store.point_name(table)
        return current
    # new_rows are one per order_id (keyed aggregate) and none is loaded (tagged
    # above), so only required values are checked; no second table-sized key join.
    store.append(table, new_rows, required=LINE_REQUIRED, partition_by=partition_by)
    return store.read(table)


def merge_incoming_lines(store: TableStore, incoming: DataFrame, table: str = "order_lines") -> DataFrame:
    """Upsert incoming lines: for each order_id the newest valid version wins, at equal times the incoming one.

    Invalid incoming rows (for example a correction with a NULL quantity)
    neither replace nor delete anything; they are published to
    ``<table>_incoming_quarantine``.  Merging the same batch again changes
    nothing.
    """
    good, bad = _split(incoming.distinct().withColumn("reason", line_failure()))
    store.publish(f"{table}_incoming_quarantine", bad)
    upsert_lines(store, typed_lines(good), table)
    return store.read(table)


def store_lines(store: TableStore, lines: DataFrame, table: str = "order_lines", key: list[str] | None = None) -> int:
    """Publish typed order lines with one folder per order month, so that later changes rewrite only the months they touch."""
    return store.publish(table, lines.withColumn("order_month", month_label("order_date")), key, LINE_REQUIRED, ["order_month"])


def upsert_lines(store: TableStore, lines: DataFrame, table: str = "order_lines", whole_months: bool = True) -> None:
    """Publish ``table`` with valid, typed ``lines`` merged in.

    Of a table stored by month, only the months that changed lines leave or enter are
    read whole and written again.  Lines that bring nothing new write nothing.  A table
    that has come to consist of MOST_VERSIONS versions is written whole, so that many small
    merges, as of a stream, don't make it slow to read.

    Without ``whole_months`` only the changed lines are written, and readers take them in
    the place of the stored ones.  This suits small batches that touch many months.
    """
    current = store.read(table)
    newest = checkpointed(latest_per_order(lines))
    ids = newest.select("order_id")
    # The batch's ids are looked up in the whole table; a small batch is broadcast, so stored lines aren't shuffled.
    named = checkpointed(current.join(ids, "order_id", "left_semi").select(*LINE_COLUMNS))
    both = named.withColumn("incoming", F.lit(0)).unionByName(newest.withColumn("incoming", F.lit(1)))
    settled = latest_per_order(both, F.col("incoming")).select(*LINE_COLUMNS)
    chain = store.version_chain(table)
    many_versions = chain[0][0] - chain[-1][0] + 1 >= MOST_VERSIONS
    if not whole_months and not many_versions:
        changed = checkpointed(settled.exceptAll(named))
        if not changed.isEmpty():
            store.merge(table, _laid_out_like(current, changed)[0], "order_id", LINE_REQUIRED)
        return store.point_name(table)
    settled = checkpointed(settled)
    changed = settled.exceptAll(named).select("order_id")
    if "order_month" not in current.columns or many_versions:
        if not changed.isEmpty():
            merged = current.join(ids, "order_id", "left_anti").select(*LINE_COLUMNS).unionByName(settled)
            merged, partition_by = _laid_out_like(current, merged)
            # one row per order_id by construction: no key check
            store.publish(table, merged, required=LINE_REQUIRED, partition_by=partition_by)
        return store.point_name(table)
    moved = named.unionByName(settled).join(changed, "order_id", "left_semi")
    months = sorted(row[0] for row in moved.select(month_label("order_date")).distinct().collect())
    if months:
        touched = current.where(F.col("order_month").isin(months))
        kept = touched.join(ids, "order_id", "left_anti").select(*LINE_COLUMNS)
        merged = kept.unionByName(settled).withColumn("order_month", month_label("order_date")).where(F.col("order_month").isin(months))
        store.replace_partitions(table, merged, "order_month", months, LINE_REQUIRED)
    store.point_name(table)


def replace_table(
    store: TableStore, name: str, rows: DataFrame, key: str, required: list[str], partition_by: list[str] | None = None
) -> DataFrame:
    """Replace ``name`` with ``rows`` if no check fails, and return the report of failing checks.

    A report with rows means that nothing was written and the earlier table stands.
    ``partition_by`` writes one folder per value of those columns.
    """
    rows = checkpointed(rows)
    report = checkpointed(key_and_null_counts(rows, key, "primary_key", required).where("violations > 0"))
    if report.isEmpty():
        store.publish(name, rows, partition_by=partition_by)
    return report


def append_rows(store: TableStore, name: str, batch: DataFrame, key: str, required: list[str]) -> DataFrame:
    """Append ``batch`` to ``name`` if no check fails, and return the report of failing checks.

    The batch must not repeat a key, hold a key already stored, or hold a NULL
    required value.  A report with rows means that the table is unchanged.
    """
    batch = checkpointed(batch)
    # Keys of the batch that are stored: the small side can be broadcast, so the table isn't shuffled for it.
    stored = store.read(name).select(key).join(batch.select(key).distinct(), key, "left_semi").distinct()
    existing = batch.join(stored, key, "left_semi").agg(F.count(F.lit(1)).alias("violations")).where(F.col("violations") > 0)
    existing = existing.select(F.lit("existing_key").alias("check_name"), F.lit(key).alias("column_name"), "violations")
    failing = key_and_null_counts(batch, key, "duplicate_key", required).where("violations > 0")
    report = checkpointed(failing.unionByName(existing))
    if report.isEmpty():
        store.append(name, batch)
    return report


def update_rows(
    store: TableStore,
    name: str,
    condition: Column,
    assignments: dict[str, Column],
    key: list[str],
    required: list[str],
    partition: str | None = None,
) -> DataFrame:
    """Give the matching rows of ``name`` new values (column -> value), publish the table and return it.

    partition: the text column by which the table is partitioned.  Partitions without
    matching rows are then left as they are; neither this column nor the key may change.
    """
    if partition and {partition, *key} & set(assignments):
        raise ValueError(f"{name}: the update changes {partition} or its key {key}")
    current = store.read(name)
    touched = current
    if partition:
        values = [row[0] for row in current.where(condition).select(partition).distinct().collect()]
        if not values:
            store.point_name(name)
            return current
        touched = current.where(only(partition, values))
    cols = []
    for c in current.columns:
        if c in assignments:
            cols.append(F.when(condition, assignments[c]).otherwise(F.col(c)).cast(current.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    if partition:
        store.replace_partitions(name, touched.select(*cols), partition, values, required)
    else:
        store.publish(name, touched.select(*cols), key=key, required=required)
    return store.read(name)


def raise_price(category: str, percent: int) -> tuple[Column, dict[str, Column]]:
    """Condition and assignment raising prices of ``category`` by ``percent``, to the cent."""
    factor = F.lit(100 + percent).cast("decimal(5,0)") / F.lit(100)
    return F.col("category") == F.lit(category), {"price": F.round(F.col("price") * factor, 2).cast(PRICE_TYPE)}


# --- catalog: databases, views and the inventory -----------------------------

ORDER_REVENUE_VIEW_SQL = """
SELECT l.order_id, l.customer_id, l.product_id, l.order_date, p.category, p.price, l.quantity,
       CAST(l.quantity * p.price AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT order_id, customer_id, product_id, quantity,
             try_to_date(order_date, 'yyyy-MM-dd') AS order_date
      FROM {db}.order_lines
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
        AND order_date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
        AND try_to_date(order_date, 'yyyy-MM-dd') IS NOT NULL) l
JOIN (SELECT product_id, category, CAST(price AS DECIMAL(12,2)) AS price FROM {db}.products) p
  ON l.product_id = p.product_id
"""


def sales_catalog(spark: SparkSession, raw_dir: str, location: str, name: str | None = None) -> str:
    """A catalog database whose tables are the raw sales tables (external, no copy)."""
    db = name or f"sales_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    for table in ["customers", "products", "order_lines", "incoming_lines"]:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{table} USING parquet LOCATION '{raw.table_path(raw_dir, table)}'"
        )
    return db


def named_store(spark: SparkSession, root: str, name: str | None = None) -> TableStore:
    """A table store whose tables can be queried by name in a catalog database, always at their current version."""
    db = name or f"sales_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/_names'")
    return TableStore(spark, root, db)


def create_view(spark: SparkSession, name: str, sql: str, temporary: bool = False) -> DataFrame:
    """Create a view if it does not exist (an existing one wins) and read it.

    Stored views live in the catalog; temporary views live in the session.
    Spark has no ``IF NOT EXISTS`` for temporary views, so their existence is
    checked in the catalog first.
    """
    if temporary:
        if not spark.catalog.tableExists(name):
            spark.sql(sql).createTempView(name)
    else:
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {sql}")
    return spark.table(name)


def create_order_revenue_view(spark: SparkSession, db: str) -> DataFrame:
    """The reusable order-revenue view of a sales catalog database."""
    return create_view(spark, f"{db}.vw_order_revenue", ORDER_REVENUE_VIEW_SQL.format(db=db))


def table_inventory(spark: SparkSession, db: str) -> DataFrame:
    """Tables and views of a catalog database with their row counts, in one job."""
    entries = spark.catalog.listTables(db)
    parts = [
        spark.table(f"{db}.{t.name}").select(
            F.lit(t.name).alias("name"),
            F.lit("view" if t.tableType == "VIEW" else "table").alias("kind"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
        )
        for t in sorted(entries, key=lambda t: t.name)
        if not t.isTemporary
    ]
    if not parts:
        return spark.createDataFrame([], "name string, kind string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def valid_loaded_lines(raw_lines: DataFrame) -> DataFrame:
    """Valid lines, one per order_id, typed: the starting content of a loaded order-line table."""
    return one_per_order(typed_lines(raw_lines.where(is_valid_line())))


# DuckDB statements of the job results over the raw tables, used by the tests.
_VALID_TYPED = """SELECT DISTINCT order_id, customer_id, product_id, quantity,
           CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date, loaded_at
    FROM {t}
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
      AND regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL"""

APPEND_INCOMING_LINES_SQL = f"""
WITH loaded AS ({_VALID_TYPED.format(t='order_lines')}),
new_rows AS (SELECT * FROM ({_VALID_TYPED.format(t='incoming_lines')}) i
             WHERE order_id NOT IN (SELECT order_id FROM loaded)
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT * FROM loaded UNION ALL SELECT * FROM new_rows
"""

MERGE_INCOMING_LINES_SQL = f"""
WITH candidates AS ({_VALID_TYPED.format(t='order_lines')} UNION ALL {_VALID_TYPED.format(t='incoming_lines')})
SELECT DISTINCT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""

LOAD_SALES_TABLES_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
c_ok AS (SELECT * FROM c WHERE customer_name IS NOT NULL AND region IS NOT NULL AND signup_date IS NOT NULL
         AND regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(signup_date, '%Y-%m-%d') IS NOT NULL),
p AS (SELECT DISTINCT * FROM products),
p_ok AS (SELECT * FROM p WHERE product_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL),
o AS (SELECT DISTINCT * FROM order_lines),
o_ok AS (SELECT * FROM o WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
         AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM c_ok) AS rows_loaded,
       (SELECT count(*) FROM c) - (SELECT count(*) FROM c_ok) AS rows_quarantined, 0 AS orphan_lines
UNION ALL
SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p_ok),
       (SELECT count(*) FROM p) - (SELECT count(*) FROM p_ok), 0
UNION ALL
SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM o_ok),
       (SELECT count(*) FROM o) - (SELECT count(*) FROM o_ok),
       (SELECT count(*) FROM o_ok WHERE customer_id NOT IN (SELECT customer_id FROM c_ok)
                                   OR product_id NOT IN (SELECT product_id FROM p_ok))
"""

VIEW_CREATE_SQL = """
WITH l AS (""" + _VALID_TYPED.format(t="order_lines") + """)
SELECT l.order_id, l.customer_id, l.product_id, l.order_date, p.category, CAST(p.price AS DECIMAL(12,2)) AS price,
       l.quantity, CAST(l.quantity * CAST(p.price AS DECIMAL(12,2)) AS DECIMAL(38,2)) AS revenue
FROM l JOIN products p ON l.product_id = p.product_id
"""

TABLE_REPLACE_SQL = """
SELECT * FROM (
    SELECT 'primary_key' AS check_name, 'product_id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products GROUP BY product_id
                                             HAVING count(*) > 1 OR product_id IS NULL))::BIGINT AS violations
    UNION ALL SELECT 'not_null', 'product_name', count(*) FILTER (WHERE product_name IS NULL) FROM products
    UNION ALL SELECT 'not_null', 'category', count(*) FILTER (WHERE category IS NULL) FROM products
    UNION ALL SELECT 'not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM products)
WHERE violations > 0
"""

TABLE_APPEND_SQL = """
SELECT * FROM (
    SELECT 'duplicate_key' AS check_name, 'order_id' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM incoming_lines GROUP BY order_id
                                             HAVING count(*) > 1))::BIGINT AS violations
    UNION ALL SELECT 'existing_key', 'order_id', count(*) FROM incoming_lines WHERE order_id IN (SELECT order_id FROM order_lines)
    UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM incoming_lines
    UNION ALL SELECT 'not_null', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM incoming_lines
    UNION ALL SELECT 'not_null', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM incoming_lines
    UNION ALL SELECT 'not_null', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM incoming_lines)
WHERE violations > 0
"""

TABLE_UPDATE_SQL = """
SELECT product_id, product_name, category,
       CASE WHEN category = 'Books'
            THEN CAST(round(CAST(price AS DECIMAL(12,2)) * 1.10, 2) AS DECIMAL(12,2))
            ELSE CAST(price AS DECIMAL(12,2)) END AS price
FROM products
"""

TABLE_INVENTORY_SQL = """
SELECT 'customers' AS name, 'table' AS kind, count(*) AS row_count FROM customers
UNION ALL SELECT 'incoming_lines', 'table', count(*) FROM incoming_lines
UNION ALL SELECT 'order_lines', 'table', count(*) FROM order_lines
UNION ALL SELECT 'products', 'table', count(*) FROM products
UNION ALL SELECT 'vw_order_revenue', 'view', count(*) FROM (""" + VIEW_CREATE_SQL + """)
"""
