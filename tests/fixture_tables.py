"""A tiny hand-made shop, written as raw Parquet tables for the tests.

All names and values are made up for the tests.  It pins the reporting
rules: namesake products merge by name, equal spends share a rank, months
without lines are skipped, 3499.995 rounds to 3500.00, and repeated,
invalid and orphan lines are handled.
"""

from __future__ import annotations

import datetime as dt

from tillroll import schemas

CUSTOMERS = [
    (1, "Ann Lee", "North", "2024-01-01"),
    (2, "Ann Lee", "South", "2024-02-01"),
    (3, "Bo Kim", "North", "2024-03-01"),
    (4, "Cy O'Day", "East", "2024-04-01"),
    (5, "Di Fox", "West", "2024-05-01"),
    (6, "Ed Gray", "West", "2024-06-01"),
    (6, "Ed Gray", "West", "2024-06-01"),  # an exact repeat of a customer row
]

PRODUCTS = [
    (1, "Desk", "Home", 3500.00),
    (2, "Desk", "Office", 500.00),
    (3, "Pen", "Office", 0.01),
    (4, "Lamp", "Home", 6999.98),
    (5, "Sample", "Promo", 0.00),
    (6, "Rug", "Garden", 10.00),
]

LINES = [
    (1, 1, 1, 4, "2025-11-03"),
    (2, 1, 2, 2, "2025-11-03"),
    (3, 2, 1, 2, "2025-12-31"),
    (4, 3, 5, 1, "2026-02-10"),
    (5, 3, 1, 2, "2026-03-01"),
    (6, 4, 4, 1, "2026-03-02"),
    (7, 4, 3, 1, "2026-03-02"),
    (1, 1, 1, 4, "2025-11-03"),  # re-sent copy of line 1
    (9, 2, 1, 1, "2026-02-30"),  # not a calendar day: invalid
    (10, 2, 1, None, "2026-01-15"),  # no quantity: invalid
]

ORPHAN = (8, 5, 99, 1, "2026-03-03")


def _loaded_at(day: str) -> dt.datetime:
    try:
        return dt.datetime.fromisoformat(day) + dt.timedelta(hours=1)
    except ValueError:
        return dt.datetime(2026, 3, 1, 12, 0)


def write_shop(spark, folder: str, with_orphan: bool = False) -> str:
    lines = LINES + ([ORPHAN] if with_orphan else [])
    spark.createDataFrame(CUSTOMERS, schemas.RAW_CUSTOMERS).write.parquet(f"{folder}/customers.parquet")
    spark.createDataFrame(PRODUCTS, schemas.RAW_PRODUCTS).write.parquet(f"{folder}/products.parquet")
    rows = [(*r, _loaded_at(r[4])) for r in lines]
    spark.createDataFrame(rows, schemas.RAW_ORDER_LINES).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame([], schemas.RAW_ORDER_LINES).write.parquet(f"{folder}/incoming_lines.parquet")
    return folder
