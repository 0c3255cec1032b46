"""Seeded pseudo-random draws that depend only on (seed, field, key).

Spark's ``rand(seed)`` changes with the partitioning of its input, so stand-in
data built with it would differ between clusters.  Each draw here hashes the
text ``"<seed>:<field>:<key>"`` with MD5 and keeps the first 15 hex digits
(60 bits), so a row's values are the same on any cluster, in any partition,
and when other keys are added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(seed: int, field: str, key: str | Column) -> Column:
    """A 60-bit non-negative BIGINT determined by seed, field name and key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), _col(key).cast("string"))
    # 15 hex digits always convert; the coalesce only tells the optimizer the
    # value is never NULL, so it does not add (and push down) NULL checks that
    # would compute every hash twice.
    return F.coalesce(F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))


def uniform_int(seed: int, field: str, key: str | Column, low: int | Column, high: int | Column) -> Column:
    """Uniform whole number in [low, high], both ends included."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return (lo + F.pmod(seeded_hash(seed, field, key), hi - lo + 1)).cast("bigint")


def pick(seed: int, field: str, key: str | Column, values: list[str]) -> Column:
    """Uniform pick from a fixed list of strings."""
    idx = uniform_int(seed, field, key, 1, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx.cast("int"))


def weighted_pick(seed: int, field: str, key: str | Column, choices: list[tuple[int, int]]) -> Column:
    """Pick a value by integer percentage weights: ``[(value, weight), ...]`` summing to 100."""
    if sum(w for _, w in choices) != 100:
        raise ValueError("weights must sum to 100")
    bucket = F.pmod(seeded_hash(seed, field, key), F.lit(100))
    expr = None
    upper = 0
    for value, weight in choices[:-1]:
        upper += weight
        cond = bucket < upper
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(choices[-1][0])
    return (last if expr is None else expr.otherwise(last)).cast("bigint")
