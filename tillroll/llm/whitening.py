"""Whitening embeddings: projecting them so that their components are uncorrelated and have variance one.

Equal vectors are grouped first and weigh as much as they are many: covariances are
weighted matrix products over the distinct vectors, and each distinct vector is
projected once, then joined back to its rows.  Vectors are centred before they are
multiplied, so a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpointed


@dataclass(frozen=True)
class Whitening:
    """A fit to `n` vectors of one length with the sums `sums`; directions are columns scaled to variance one."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n times each vector's difference from the mean, exact in whole numbers."""
        return self.n * vectors - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.deviations(vectors) / self.n @ self.directions


def usable(vector: Column) -> Column:
    """True for vectors that are neither null nor empty and have only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each length of x, with x as a matrix."""
    for batch in batches:
        lengths = np.diff(batch["x"].offsets.to_numpy())
        for length in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == length))
            yield rows, rows["x"].flatten().to_numpy().reshape(-1, length)


def summed_rows(distinct: DataFrame, make: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type) -> dict[int, np.ndarray]:
    """For each length of vector, the sum of the matrices that `make` gives for vectors and their multiplicities.

    Tasks add up their own vectors; then each row of the matrices is added up by itself,
    so that neither a task nor the driver holds more than one matrix and one row of all others.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for rows, matrix in by_length(batches):
            totals[matrix.shape[1]] = totals.get(matrix.shape[1], 0) + make(matrix, rows["times"].to_numpy())
        for length, total in totals.items():
            values = pa.array([row.astype(kind).tobytes() for row in total], pa.binary())
            yield pa.record_batch([np.full(len(total), length), np.arange(len(total)), values], ["length", "row", "total"])

    def add_up(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, kind) for part in group["total"].to_pylist())
        return group.slice(0, 1).set_column(2, "total", pa.array([total.tobytes()], pa.binary()))

    schema = "length long, row long, total binary"
    found: dict[int, list] = {}
    for row in distinct.mapInArrow(parts, schema).groupBy("length", "row").applyInArrow(add_up, schema).collect():
        found.setdefault(row.length, []).append((row.row, np.frombuffer(row.total, kind)))
    return {length: np.array([total for _, total in sorted(rows, key=lambda row: row[0])]) for length, rows in found.items()}


def fit_whitening(distinct: DataFrame, components: int, least_share: float = 1e-11) -> dict[int, Whitening]:
    """A fit for each length of vector in `distinct`, whose columns are x (array<long>) and times.

    Components whose share of the variance is under `least_share` of the first one's
    have none but rounding errors and are left out.
    """
    fits: dict[int, Whitening] = {}
    for length, row in summed_rows(distinct, lambda x, times: np.r_[times @ x, times.sum()][None, :], np.int64).items():
        fits[length] = Whitening(int(row[0, -1]), row[0, :-1], np.zeros((length, 0)), np.zeros(0))

    def products(x: np.ndarray, times: np.ndarray) -> np.ndarray:
        fit = fits[x.shape[1]]
        centred = fit.deviations(x) / fit.n
        return centred.T @ (centred * times[:, None])

    for length, covariance in summed_rows(distinct, products, np.float64).items():
        n, sums = fits[length].n, fits[length].sums
        values, vectors = np.linalg.eigh(covariance / n)
        order = np.argsort(-values)[:components]
        order = order[values[order] > max(least_share * values.max(), 0)]
        fits[length] = Whitening(n, sums, vectors[:, order] / np.sqrt(values[order]), values[order] / max(values.sum(), 1e-300))

    def whitened_products(x: np.ndarray, times: np.ndarray) -> np.ndarray:
        rows = fits[x.shape[1]].project(x)
        return np.c_[rows, np.ones(len(rows))].T @ (rows * times[:, None])  # the last row holds the sums

    for length, total in summed_rows(distinct, whitened_products, np.float64).items():
        fit = fits[length]
        mean = total[-1] / fit.n
        errors = np.abs(total[:-1] / fit.n - np.outer(mean, mean) - np.eye(len(mean)))
        fits[length] = Whitening(fit.n, fit.sums, fit.directions, fit.explained, float(errors.max(initial=0)))
    return fits


def squared_lengths(rows: np.ndarray) -> list[int | None]:
    """Exact sums of squares; null where one doesn't fit 64 bits."""
    if float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] < 2**62:
        return (rows**2).sum(axis=1).tolist()
    exact = [sum(value * value for value in row) for row in rows.tolist()]
    return [value if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error of every vector and component.

    `vectors`: vec_id and x, an array of whole numbers without nulls; other columns are
    ignored.  n: the number of vectors fitted.  deviation: the squared length of n times
    the vector's difference from the mean.  explained: the component's share of all
    variance.  identity_error: the largest difference between the covariance of the
    whitened vectors and the identity matrix.

    All rows count in the fit, repeated ones too.  Vectors of different lengths are fitted
    apart.  Components without variance are left out, so vectors that are all equal give
    no rows.
    """
    # Two hashes stand for a vector in the join, so that only the distinct ones are shuffled whole.
    key = [F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("second_key")]
    distinct = checkpointed(vectors.groupBy("x").agg(F.count("*").alias("times")).select("x", "times", *key))
    fits = fit_whitening(distinct, components)
    parts = pa.struct([("component", pa.int32()), ("whitened", pa.float64()), ("explained", pa.float64())])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in by_length(batches):
            fit = fits[x.shape[1]]
            projected, found = fit.project(x), len(fit.explained)
            entries = [np.tile(np.arange(1, found + 1, dtype=np.int32), len(x)), projected.ravel(), np.tile(fit.explained, len(x))]
            values = pa.StructArray.from_arrays(list(map(pa.array, entries)), fields=list(parts))
            columns = {
                "key": rows["key"],
                "second_key": rows["second_key"],
                "n": np.full(len(x), fit.n),
                "deviation": pa.array(squared_lengths(fit.deviations(x)), pa.int64()),
                "identity_error": np.full(len(x), fit.identity_error),
                "parts": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found, values),
            }
            yield pa.record_batch(list(columns.values()), list(columns))

    schema = (
        "key long, second_key long, n long, deviation long, identity_error double, "
        "parts array<struct<component: int, whitened: double, explained: double>>"
    )
    joined = vectors.select("vec_id", *key).join(distinct.mapInArrow(project, schema), ["key", "second_key"])
    return joined.select("vec_id", "n", "deviation", "identity_error", F.inline("parts")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )


def whole_vectors(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id and x, the components times `scale`, rounded down, plus `offset`; unusable vectors are left out."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))
    return embeddings.where(usable(F.col("embedding"))).select("vec_id", steps.alias("x"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest components of all embeddings, whitened."""
    return whiten(whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")))
