"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ["customers", "products", "order_lines", "incoming_lines", "lineitem", "orders"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def rows(values) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in values]


def same_rows(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    got = rows(spark_df.collect())
    exp = rows(con.execute(sql).fetchall())
    if not ordered:
        got, exp = sorted(got, key=repr), sorted(exp, key=repr)
    if got == exp:
        return True, ""
    extra = [r for r in got if r not in exp][:3]
    missing = [r for r in exp if r not in got][:3]
    return False, f"{len(got)} vs {len(exp)} rows; extra {extra}; missing {missing}"
