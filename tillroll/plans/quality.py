"""Data-quality checks: key uniqueness, required values, references, quarantine.

The raw tables come from a source system that enforces none of these, so
the checks run as ordinary Spark jobs and return the offending rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import dedupe_order_lines, quarantine_bad_lines

__all__ = [
    "check_primary_key",
    "check_not_null",
    "check_foreign_key",
    "dedupe_order_lines",
    "quarantine_bad_lines",
]


def check_primary_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values stored in more than one row, with ``n_rows``; exact repeats count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).where(F.col("n_rows") > 1)


CHECK_PRIMARY_KEY_SQL = """
SELECT order_id, count(*) AS n_rows FROM order_lines GROUP BY order_id HAVING count(*) > 1
"""


def check_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count of each column in table order, in a single pass; zero counts listed."""
    cols = columns if columns is not None else df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = F.array(
        *[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
          for i, c in enumerate(cols)]
    )
    exploded = counts.select(F.inline(pairs))
    return exploded.orderBy("pos").select("column_name", F.col("null_count").cast("bigint").alias("null_count"))


CHECK_NOT_NULL_SQL = """
SELECT column_name, null_count FROM (
    SELECT 1 AS pos, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_lines
    UNION ALL SELECT 2, 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_lines
    UNION ALL SELECT 3, 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
    UNION ALL SELECT 4, 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM order_lines
    UNION ALL SELECT 5, 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_lines
    UNION ALL SELECT 6, 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM order_lines)
ORDER BY pos
"""


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` names no row of ``parent`` (repeats kept)."""
    pcol = parent_column or column
    keys = parent.select(F.col(pcol).alias(column)).where(F.col(column).isNotNull())
    orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.select(*child.columns)


CHECK_FOREIGN_KEY_SQL = """
SELECT * FROM order_lines o
WHERE o.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""



def key_and_null_counts(rows: DataFrame, key: str, key_check: str, required: list[str]) -> DataFrame:
    """check_name, column_name and violations of the key and of each required column, zero counts included.

    Rows that repeat a key, or have none, violate ``key_check``; NULLs in required columns 'not_null'.
    """
    keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | F.col(key).isNull())
    repeated = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
    nulls = check_not_null(rows, required)
    return repeated.select(F.lit(key_check).alias("check_name"), F.lit(key).alias("column_name"), "violations").unionByName(
        nulls.select(F.lit("not_null").alias("check_name"), "column_name", F.col("null_count").alias("violations"))
    )


@dataclass(frozen=True)
class TableRules:
    """The constraints of a table: its key, its other required columns, and references (column -> name of the table it names)."""

    key: str
    required: tuple[str, ...]
    references: tuple[tuple[str, str], ...] = ()


SALES_RULES = {
    "customers": TableRules("customer_id", ("customer_name", "region", "signup_date")),
    "products": TableRules("product_id", ("product_name", "category", "price")),
    "order_lines": TableRules(
        "order_id", ("customer_id", "product_id", "quantity", "order_date"), (("customer_id", "customers"), ("product_id", "products"))
    ),
}


def constraint_violations(tables: dict[str, DataFrame], rules: dict[str, TableRules]) -> DataFrame:
    """table_name, check_name, column_name and violations of every constraint, zero counts included.

    Each table is read once.  A row gives one entry for each constraint that it has a part
    in: its own key, each value that refers to another table, each required value that is
    missing, and for tables that refer to it the value that they may name.  Entries are
    counted by constraint and value, which collapses frequent values before the shuffle.
    Keys must be whole numbers.
    """
    constraints = [
        (table, check, column)
        for table, own in rules.items()
        for check, columns in (("primary_key", [own.key]), ("not_null", own.required), ("foreign_key", [c for c, _ in own.references]))
        for column in columns
    ]
    number = {constraint: i for i, constraint in enumerate(constraints)}

    def entry(constraint: tuple[str, str, str], value: Column, stored: int = 1) -> Column:
        return F.struct(F.lit(number[constraint]).alias("rule"), value.cast("bigint").alias("value"), F.lit(stored).alias("stored"))

    entries = []
    for table, own in rules.items():
        parts = [entry((table, "primary_key", own.key), F.col(own.key))]
        parts += [F.when(F.col(c).isNull(), entry((table, "not_null", c), F.lit(None))) for c in own.required]
        parts += [F.when(F.col(c).isNotNull(), entry((table, "foreign_key", c), F.col(c))) for c, _ in own.references]
        parts += [
            entry((child, "foreign_key", c), F.col(own.key), stored=0)
            for child, others in rules.items()
            for c, parent in others.references
            if parent == table
        ]
        entries.append(tables[table].select(F.inline(F.array_compact(F.array(*parts)))))
    values = reduce(DataFrame.unionAll, entries).groupBy("rule", "value").agg(F.sum("stored").alias("n"), F.min("stored").alias("unnamed"))

    kind = {check: [i for (_, c, _), i in number.items() if c == check] for check in ("primary_key", "not_null", "foreign_key")}
    broken = (
        F.col("rule").isin(kind["not_null"])
        | F.col("rule").isin(kind["primary_key"]) & (F.col("value").isNull() | (F.col("n") > 1))
        | F.col("rule").isin(kind["foreign_key"]) & (F.col("unnamed") == 1)
    )
    found = values.where(broken).groupBy("rule").agg(F.sum("n").alias("violations"))
    spark = values.sparkSession
    named = spark.createDataFrame([(i, *c) for c, i in number.items()], "rule int, table_name string, check_name string, column_name string")
    zero = F.coalesce("violations", F.lit(0).cast("bigint")).alias("violations")
    return named.join(found, "rule", "left").select("table_name", "check_name", "column_name", zero)


def validate_sales_tables(customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Violations of every key, required column and reference declared for the sales tables, one row each."""
    return constraint_violations({"customers": customers, "products": products, "order_lines": lines}, SALES_RULES)


VALIDATE_SALES_TABLES_SQL = """
SELECT 'customers' AS table_name, 'primary_key' AS check_name, 'customer_id' AS column_name,
       (SELECT count(*) FROM customers WHERE customer_id IS NULL OR customer_id IN
           (SELECT customer_id FROM customers GROUP BY ALL HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'products', 'primary_key', 'product_id',
       (SELECT count(*) FROM products WHERE product_id IS NULL OR product_id IN
           (SELECT product_id FROM products GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'order_lines', 'primary_key', 'order_id',
       (SELECT count(*) FROM order_lines WHERE order_id IS NULL OR order_id IN
           (SELECT order_id FROM order_lines GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'customers', 'not_null', 'customer_name', count(*) - count(customer_name) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'region', count(*) - count(region) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'signup_date', count(*) - count(signup_date) FROM customers
UNION ALL SELECT 'products', 'not_null', 'product_name', count(*) - count(product_name) FROM products
UNION ALL SELECT 'products', 'not_null', 'category', count(*) - count(category) FROM products
UNION ALL SELECT 'products', 'not_null', 'price', count(*) - count(price) FROM products
UNION ALL SELECT 'order_lines', 'not_null', 'customer_id', count(*) - count(customer_id) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null', 'product_id', count(*) - count(product_id) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null', 'quantity', count(*) - count(quantity) FROM order_lines
UNION ALL SELECT 'order_lines', 'not_null', 'order_date', count(*) - count(order_date) FROM order_lines
UNION ALL SELECT 'order_lines', 'foreign_key', 'customer_id', count(*) FROM order_lines o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'order_lines', 'foreign_key', 'product_id', count(*) FROM order_lines o
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""

DEDUPE_ORDER_LINES_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date, loaded_at FROM order_lines
"""

QUARANTINE_BAD_LINES_SQL = """
SELECT DISTINCT order_id, customer_id, product_id, quantity, order_date, loaded_at,
       CASE WHEN customer_id IS NULL THEN 'null customer_id'
            WHEN product_id IS NULL THEN 'null product_id'
            WHEN quantity IS NULL THEN 'null quantity'
            WHEN order_date IS NULL THEN 'null order_date'
            ELSE 'bad order_date' END AS reason
FROM order_lines
WHERE customer_id IS NULL OR product_id IS NULL OR quantity IS NULL OR order_date IS NULL
   OR NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(order_date, '%Y-%m-%d') IS NULL
"""
