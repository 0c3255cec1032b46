"""One-dimensional k-means over an amount column, computed exactly.

Each round is one distributed aggregate (sum and count per cluster), so only
a handful of numbers reach the driver.  In one dimension the nearest centre
is decided by the midpoints between neighbouring centres; amounts are whole
cents, so "nearest, ties to the lower centre" is ``cents <= floor(midpoint)``,
an exact DECIMAL comparison with no floating point.  The rounds stop when
the midpoints, and therefore the assignments, no longer change.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import AMOUNT_TYPE
from tillroll.operators.ranking import value_counts_ranked


def _thresholds(centers: list[Fraction]) -> list[Decimal]:
    """Largest amounts (in whole cents) that still belong to the lower of two neighbouring centres."""
    out = []
    for a, b in zip(centers, centers[1:]):
        cents = math.floor((a + b) * 50)
        out.append(Decimal(cents).scaleb(-2))
    return out


def _cluster_index(value: str, thresholds: list[Decimal]) -> Column:
    idx = F.lit(0)
    for t in thresholds:
        idx = idx + F.when(F.col(value) > F.lit(t).cast(AMOUNT_TYPE), 1).otherwise(0)
    return idx.cast("bigint")


def initial_centers(df: DataFrame, value: str) -> list[Fraction]:
    """Smallest, lower-median and largest value, found with the exact distributed rank."""
    stats = value_counts_ranked(df, value)
    target = F.ceil(F.col("n_rows") / 2)
    chosen = stats.where(
        (F.col("smaller") == 0)
        | (F.col("greater") == 0)
        | ((F.col("smaller") < target) & (F.col("smaller") + F.col("cnt") >= target))
    ).select(
        value,
        (F.col("smaller") == 0).alias("is_min"),
        (F.col("greater") == 0).alias("is_max"),
    )
    rows = chosen.collect()  # at most three rows
    if not rows:
        return []
    lo = next(Fraction(r[value]) for r in rows if r["is_min"])
    hi = next(Fraction(r[value]) for r in rows if r["is_max"])
    mids = [Fraction(r[value]) for r in rows if not (r["is_min"] or r["is_max"])]
    med = mids[0] if mids else None
    if med is None:
        # The lower median equals the smallest or the largest value.
        n_rows, lower = stats.select(F.first("n_rows"), F.min(F.when(F.col("smaller") == 0, F.col("cnt")))).first()
        med = lo if lower >= math.ceil(n_rows / 2) else hi
    return [lo, med, hi]


def kmeans_1d(df: DataFrame, value: str) -> tuple[list[Decimal], list[Fraction]]:
    """Run the rounds on ``df`` (which should be checkpointed) and return (thresholds, centres)."""
    centers = initial_centers(df, value)
    if not centers:
        return [], []
    previous: list[Decimal] | None = None
    final_centers = sorted(set(centers))
    while True:  # each round lowers the squared distances, so assignments settle
        distinct = sorted(set(final_centers))
        thresholds = _thresholds(distinct)
        if thresholds == previous:
            break
        per_cluster = (
            df.groupBy(_cluster_index(value, thresholds).alias("cluster"))
            .agg(F.sum(value).alias("s"), F.count(F.lit(1)).alias("n"))
            .orderBy("cluster")
            .collect()
        )
        final_centers = [Fraction(r["s"]) / r["n"] for r in per_cluster]
        previous = thresholds
    return _thresholds(sorted(set(final_centers))), sorted(set(final_centers))


def assign_clusters(df: DataFrame, value: str, thresholds: list[Decimal], centers: list[Fraction]) -> DataFrame:
    """``df`` with ``cluster`` (0 = lowest centre) and ``center`` (the cluster mean, double)."""
    idx = _cluster_index(value, thresholds)
    center_values = F.array(*[F.lit(float(c)) for c in centers]) if centers else F.array().cast("array<double>")
    return df.withColumn("cluster", idx).withColumn("center", F.element_at(center_values, (F.col("cluster") + 1).cast("int")))
