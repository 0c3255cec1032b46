"""Date handling for the raw tables.

Dates arrive as ISO text.  A value counts as a date only when it is written
exactly ``yyyy-MM-dd`` and names a real calendar day; anything else
(``2025-02-30``, ``03/11/2025``, empty text, padded text) becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text: str | Column) -> Column:
    """DATE for exact ``yyyy-MM-dd`` text naming a real day, else NULL.

    The text is cast with ``try_cast`` (NULL for impossible days such as
    2025-02-30) and kept only when the date prints back as the same ten
    characters, which rules out padding, one-digit fields and other layouts.
    This is the same rule as ``ISO_DATE_PATTERN`` plus a calendar check, at a
    fraction of the cost of a pattern-based parser.
    """
    c = _col(text)
    day = c.try_cast("date")
    return F.when((F.length(c) == 10) & (day.cast("string") == c), day)


def month_label(day: str | Column) -> Column:
    """Calendar month of a DATE as ``yyyy-MM`` text."""
    return F.date_format(_col(day), "yyyy-MM")


def month_number(day: str | Column) -> Column:
    """Months since year 0 (year * 12 + month - 1), for month arithmetic."""
    c = _col(day)
    return (F.year(c) * 12 + F.month(c) - 1).cast("bigint")


def month_label_from_number(n: str | Column) -> Column:
    """Inverse of :func:`month_number`, as ``yyyy-MM`` text."""
    c = _col(n)
    return F.format_string("%04d-%02d", F.floor(c / 12).cast("int"), (F.pmod(c, F.lit(12)) + 1).cast("int"))


def day_start_micros(day: str | Column) -> Column:
    """Microseconds since the epoch at UTC midnight starting a DATE."""
    return F.unix_date(_col(day)).cast("bigint") * F.lit(MICROS_PER_DAY)
