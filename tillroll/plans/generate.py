"""Seeded stand-in data: customers, products and order lines of any size.

Each generated value is a function of (seed, field, key) only, through
:mod:`tillroll.functions.draws`, so the same input ids give the same rows on
any cluster and with any partitioning, and a key keeps its row when other
keys are added.  Nothing passes through the driver: ids come from the given
tables and the work is column expressions plus one equi-join that maps a
uniform draw to the n-th customer id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import pick, uniform_int, weighted_pick
from tillroll.functions.money import PRICE_TYPE
from tillroll.operators.ranking import value_counts_ranked
from tillroll.plans.quality import check_foreign_key
from tillroll.session import checkpointed
from tillroll.sources.store import TableCheckError, TableStore, check_rows

FIRST_NAMES = [
    "Agnes", "Bruno", "Chiara", "Dmitri", "Elif", "Farah", "Gustav", "Hanna", "Imani", "Jonas",
    "Keiko", "Lorenzo", "Mirela", "Noor", "Oskar", "Paloma", "Quentin", "Rosa", "Soren", "Tamar",
]
LAST_NAMES = ["Abbott", "Bergman", "Castillo", "Dube", "Eriksen", "Fontaine", "Grady", "Horvat", "Ito", "Jansen"]
REGIONS = ["North", "South", "East", "West"]

# The stand-in catalogue: name, category and price.
CATALOGUE = [
    ("Pocket Radio", "Electronics", 745),
    ("Trail Camera", "Electronics", 4280),
    ("Desk Scanner", "Electronics", 3960),
    ("Travel Keyboard", "Electronics", 1150),
    ("Solar Power Bank", "Electronics", 1825),
    ("Stoneware Casserole", "Home & Kitchen", 1640),
    ("Baker's Scale", "Home & Kitchen", 875),
    ("Pour-over Coffee Stand", "Home & Kitchen", 1090),
    ("Linen Tablecloth", "Home & Kitchen", 955),
    ("Cast Iron Skillet", "Home & Kitchen", 1730),
    ("Wool Cardigan", "Apparel", 2350),
    ("Fisherman's Cap", "Apparel", 560),
    ("Rain Poncho", "Apparel", 1210),
    ("Climbing Rope", "Sports", 4999),
    ("Table Tennis Bats", "Sports", 925),
    ("Swim Goggles", "Sports", 430),
    ("Camping Hammock", "Sports", 1985),
    ("Field Guide to Mosses", "Books", 610),
    ("A History of Lighthouses", "Books", 520),
    ("Knots for Every Day", "Books", 349),
]

SIGNUP_START = "2024-01-01"
SIGNUP_DAYS = 500
QUANTITY_WEIGHTS = [(1, 60), (2, 25), (3, 10), (4, 5)]


def generate_customers(customer_ids: DataFrame, seed: int = 42) -> DataFrame:
    """One stand-in customer per distinct customer_id of ``customer_ids``."""
    ids = customer_ids.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    key = F.col("customer_id")
    name = F.concat_ws(" ", pick(seed, "first_name", key, FIRST_NAMES), pick(seed, "last_name", key, LAST_NAMES))
    signup = F.date_add(F.lit(SIGNUP_START).cast("date"), uniform_int(seed, "signup_day", key, 0, SIGNUP_DAYS).cast("int"))
    return ids.select(
        "customer_id",
        name.alias("customer_name"),
        pick(seed, "region", key, REGIONS).alias("region"),
        signup.alias("signup_date"),
    )


def generate_products(product_ids: DataFrame) -> DataFrame:
    """One stand-in product per distinct product_id: item 1 + (id - 1) mod 20 of the catalogue."""
    ids = product_ids.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    item = (F.pmod(F.col("product_id") - 1, F.lit(len(CATALOGUE))) + 1).cast("int")
    names = F.array(*[F.lit(n) for n, _, _ in CATALOGUE])
    categories = F.array(*[F.lit(c) for _, c, _ in CATALOGUE])
    prices = F.array(*[F.lit(p) for _, _, p in CATALOGUE])
    return ids.select(
        "product_id",
        F.element_at(names, item).alias("product_name"),
        F.element_at(categories, item).alias("category"),
        F.element_at(prices, item).cast(PRICE_TYPE).alias("price"),
    )


def _numbered_ids(ids: DataFrame, column: str) -> DataFrame:
    """Distinct ids numbered 1..n in ascending order, with an exact distributed rank."""
    stats = value_counts_ranked(ids.select(column).distinct(), column)
    return stats.select(column, (F.col("smaller") + 1).alias("position"))


def generate_orders(
    order_ids: DataFrame,
    customer_ids: DataFrame,
    product_ids: DataFrame,
    start: str = "2025-07-01",
    end: str = "2026-06-30",
    seed: int = 42,
) -> DataFrame:
    """One stand-in order line per distinct order_id, drawing from the given id sets.

    The customer is the k-th smallest customer id for a uniform k, joined on
    k: an equi-join with an even key, so no task gets more than its share.
    The planner broadcasts the product list where it is small.
    """
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    orders = order_ids.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    known_customers = customer_ids.where(F.col("customer_id").isNotNull())
    known_products = product_ids.where(F.col("product_id").isNotNull())
    customers = _numbered_ids(known_customers, "customer_id")
    products = _numbered_ids(known_products, "product_id")
    n_customers = known_customers.select(F.count_distinct("customer_id")).scalar()
    n_products = known_products.select(F.count_distinct("product_id")).scalar()
    key = F.col("order_id")
    drawn = orders.select(
        "order_id",
        uniform_int(seed, "customer", key, F.lit(1).cast("bigint"), n_customers).alias("customer_pos"),
        uniform_int(seed, "product", key, F.lit(1).cast("bigint"), n_products).alias("product_pos"),
        weighted_pick(seed, "quantity", key, QUANTITY_WEIGHTS).alias("quantity"),
        F.date_add(F.lit(start).cast("date"), uniform_int(seed, "order_day", key, 0, days).cast("int")).alias(
            "order_date"
        ),
    )
    with_customer = drawn.join(customers.withColumnRenamed("position", "customer_pos"), "customer_pos")
    with_product = with_customer.join(
        products.withColumnRenamed("position", "product_pos"), "product_pos"
    )
    return with_product.select("order_id", "customer_id", "product_id", "quantity", "order_date")


def _hash_sql(seed: int, field: str, key: str) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws(':', '{seed}', '{field}', CAST({key} AS VARCHAR))), 1, 15)) AS BIGINT)"


def _list_sql(values: list) -> str:
    return "[" + ", ".join("'" + str(v).replace("'", "''") + "'" if isinstance(v, str) else str(v) for v in values) + "]"


GENERATE_CUSTOMERS_SQL = f"""
SELECT customer_id,
       {_list_sql(FIRST_NAMES)}[1 + ({_hash_sql(42, 'first_name', 'customer_id')} % 20)] || ' ' ||
       {_list_sql(LAST_NAMES)}[1 + ({_hash_sql(42, 'last_name', 'customer_id')} % 10)] AS customer_name,
       {_list_sql(REGIONS)}[1 + ({_hash_sql(42, 'region', 'customer_id')} % 4)] AS region,
       CAST(DATE '2024-01-01' + CAST({_hash_sql(42, 'signup_day', 'customer_id')} % 501 AS INTEGER) AS DATE) AS signup_date
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
"""

GENERATE_PRODUCTS_SQL = f"""
SELECT product_id,
       {_list_sql([n for n, _, _ in CATALOGUE])}[1 + ((product_id - 1) % 20)] AS product_name,
       {_list_sql([c for _, c, _ in CATALOGUE])}[1 + ((product_id - 1) % 20)] AS category,
       CAST({_list_sql([p for _, _, p in CATALOGUE])}[1 + ((product_id - 1) % 20)] AS DECIMAL(12,2)) AS price
FROM (SELECT DISTINCT product_id FROM products)
"""

GENERATE_ORDERS_SQL = f"""
WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS pos
           FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS pos
      FROM (SELECT DISTINCT product_id FROM products)),
o AS (SELECT DISTINCT order_id FROM order_lines),
d AS (SELECT order_id,
             1 + ({_hash_sql(42, 'customer', 'order_id')} % (SELECT count(*) FROM c)) AS cpos,
             1 + ({_hash_sql(42, 'product', 'order_id')} % (SELECT count(*) FROM p)) AS ppos,
             {_hash_sql(42, 'quantity', 'order_id')} % 100 AS qb,
             {_hash_sql(42, 'order_day', 'order_id')} % 365 AS dd
      FROM o)
SELECT d.order_id, c.customer_id, p.product_id,
       CAST(CASE WHEN qb < 60 THEN 1 WHEN qb < 85 THEN 2 WHEN qb < 95 THEN 3 ELSE 4 END AS BIGINT) AS quantity,
       CAST(DATE '2025-07-01' + CAST(dd AS INTEGER) AS DATE) AS order_date
FROM d JOIN c ON d.cpos = c.pos JOIN p ON d.ppos = p.pos
"""


def generate_and_load_sales_data(
    customer_ids: DataFrame, product_ids: DataFrame, order_ids: DataFrame, store: TableStore, seed: int = 42
) -> DataFrame:
    """Generate stand-in customers, products and orders, check them all, then publish them.

    Every row is generated once.  Keys, required values and references are checked
    before the first table is published, so a failed check leaves all three earlier
    tables in place.
    """
    tables = {
        "customers": checkpointed(generate_customers(customer_ids, seed)),
        "products": checkpointed(generate_products(product_ids)),
        "orders": checkpointed(generate_orders(order_ids, customer_ids, product_ids, seed=seed)),
    }
    for name, rows in tables.items():
        check_rows(name, rows, key=rows.columns[:1], required=rows.columns)
    for column, parent in (("customer_id", "customers"), ("product_id", "products")):
        if not check_foreign_key(tables["orders"], tables[parent], column).isEmpty():
            raise TableCheckError(f"orders: {column} names rows missing from the generated table")
    published = [(name, store.publish(name, rows)) for name, rows in tables.items()]
    return customer_ids.sparkSession.createDataFrame(published, "table_name string, row_count bigint")


GENERATE_AND_LOAD_SALES_DATA_SQL = """
SELECT 'customers' AS table_name, count(DISTINCT customer_id) AS row_count FROM customers
UNION ALL SELECT 'products', count(DISTINCT product_id) FROM products
UNION ALL SELECT 'orders', count(DISTINCT order_id) FROM order_lines
"""
