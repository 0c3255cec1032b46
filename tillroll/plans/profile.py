"""Profiles of raw tables: gaps, odd values and dominant keys of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _written(column: str, kind: str) -> Column:
    """A value as text: money with two decimals, times in UTC whatever the session's zone."""
    value = F.col(column)
    if kind == "double":
        return value.cast("decimal(38,2)").cast("string")
    if kind == "timestamp":
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank texts, different values, rows of the commonest value, least and greatest value.

    Texts are compared as stored and ordered by code point.  Values are counted by column
    and value, with a map-side step that collapses frequent ones.
    """
    kinds = dict(table.dtypes)
    ends, values = [], []
    for column, kind in kinds.items():
        blank = F.count_if(F.col(column).rlike(r"(?U)\A\s*\z")) if kind == "string" else F.lit(0).cast("bigint")
        least, greatest = F.min(column).alias(column), F.max(column).alias(column)
        ends.append((column, F.count(F.lit(1)), F.count_if(F.col(column).isNull()), blank, least, greatest))
        values.append(F.struct(F.lit(column).alias("column_name"), _written(column, kind).alias("value")))
    figures = ["row_count", "nulls", "blanks"]
    totals = table.agg(*[figure.alias(f"{column} {i}") for column, *row in ends for i, figure in enumerate(row)])
    written = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[F.col(f"`{column} {i}`").alias(figure) for i, figure in enumerate(figures)],
            _written(f"`{column} 3`", kind).alias("min_value"),
            _written(f"`{column} 4`", kind).alias("max_value"),
        )
        for column, kind in kinds.items()
    ]
    counted = table.select(F.inline(F.array(*values))).where("value is not null").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    spread = counted.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"), F.max("n").alias("top_count"))
    profile = totals.select(F.inline(F.array(*written))).join(spread, "column_name", "left").fillna(0, ["distinct_values", "top_count"])
    return profile.select(
        F.lit(name).alias("table_name"), "column_name", *figures, "distinct_values", "top_count", "min_value", "max_value"
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(table, name) for name, table in tables.items()])


def _profile_sql(table: str, column: str, kind: str) -> str:
    text = {"price": "printf('%.2f', {})", "loaded_at": "strftime({}::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f')"}.get(column, "CAST({} AS VARCHAR)")
    blanks = rf"count(*) FILTER (WHERE regexp_full_match({column}, '[\s\v\x{{85}}\p{{Z}}]*'))" if kind == "text" else "0"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls, {blanks} AS blanks,
       count(DISTINCT {column}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})), 0) AS top_count,
       {text.format(f"min({column})")} AS min_value, {text.format(f"max({column})")} AS max_value
FROM {table}"""


_LINE_COLUMNS = {"order_id": "", "customer_id": "", "product_id": "", "quantity": "", "order_date": "text", "loaded_at": ""}
# DuckDB statement of the profile of the sales tables, used by the tests.
PROFILE_SALES_TABLES_SQL = " UNION ALL ".join(
    _profile_sql(table, column, kind)
    for table, columns in {
        "customers": {"customer_id": "", "customer_name": "text", "region": "text", "signup_date": "text"},
        "products": {"product_id": "", "product_name": "text", "category": "text", "price": ""},
        "order_lines": _LINE_COLUMNS,
        "incoming_lines": _LINE_COLUMNS,
    }.items()
    for column, kind in columns.items()
)
