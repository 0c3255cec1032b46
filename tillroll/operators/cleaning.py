"""Validity rules for order lines, repeats and quarantine.

An order line is *valid* when customer_id, product_id and quantity are
present and order_date is a real ``yyyy-MM-dd`` day.  Rows sharing an
order_id are exact copies (re-sent files), so each order_id counts once.
Validity is a property of the row, so it is applied before the de-duplicating
shuffle and only valid rows travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_date

LINE_KEY = "order_id"


def line_checks() -> list[tuple[str, Column]]:
    """Checks for an order line, in the order they are reported: (reason, failing condition)."""
    return [
        ("null customer_id", F.col("customer_id").isNull()),
        ("null product_id", F.col("product_id").isNull()),
        ("null quantity", F.col("quantity").isNull()),
        ("null order_date", F.col("order_date").isNull()),
        ("bad order_date", iso_date("order_date").isNull()),
    ]


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, NULL when every check passes."""
    expr = None
    for reason, failing in checks:
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    return expr


def line_failure() -> Column:
    """Reason a raw order line is invalid, or NULL for a valid line."""
    return first_failure(line_checks())


def is_valid_line() -> Column:
    """True for raw lines that pass every check (raw text order_date)."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("quantity").isNotNull()
        & iso_date("order_date").isNotNull()
    )


def one_per_order(lines: DataFrame) -> DataFrame:
    """Keep one row per order_id (copies are identical, so any copy will do).

    The de-duplicating aggregate runs a partial step on every map partition
    before the shuffle, so even if one line were re-sent so often that its
    copies made up a large share of the table, each partition would send it
    once: copies never pile up in a single task.
    """
    return lines.dropDuplicates([LINE_KEY])


def dedupe_order_lines(raw_lines: DataFrame) -> DataFrame:
    """One row per order_id with values exactly as stored; invalid rows are kept."""
    return one_per_order(raw_lines)


def valid_line_rows(raw_lines: DataFrame) -> DataFrame:
    """Valid order lines with order_date typed as DATE, repeats still present."""
    return raw_lines.where(is_valid_line()).select(
        "order_id", "customer_id", "product_id", "quantity", iso_date("order_date").alias("order_date"), "loaded_at"
    )


def valid_lines(raw_lines: DataFrame) -> DataFrame:
    """Valid order lines, one per order_id, with order_date typed as DATE."""
    return one_per_order(valid_line_rows(raw_lines))


def quarantine_bad_lines(raw_lines: DataFrame) -> DataFrame:
    """Distinct order lines that fail a check, with the first failing reason."""
    tagged = raw_lines.withColumn("reason", line_failure()).where(F.col("reason").isNotNull())
    return one_per_order(tagged)
