"""Approximate nearest neighbours from one-bit codes of randomly rotated vectors.

A vector's code holds the signs of its rotated components.  With one correction
scalar, the product of the vector's direction and its code's, a code gives an
unbiased estimate of inner products, whose error has a known bound.  A search
estimates all distances from codes, and computes the true distance only where the
bound leaves a chance of being among the k nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vectors import ENTRIES, best_entries, matrices, query_blocks, ranked
from tillroll.session import checkpoint_root

INDEX = "vec_id long, embedding array<double>, code binary, norm double, correction double"


@lru_cache(maxsize=8)
def rotation(length: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is drawn."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length)))
    return q * np.sign(np.diag(r))


def index_vectors(vectors: DataFrame, seed: int = 7) -> DataFrame:
    """Every usable vector with its packed code, its norm and its correction scalar.

    Rows without an id or vector, zero vectors, and vectors with a null or
    non-finite component are left out; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in matrices(batch["vec_id"], batch["embedding"]):
                norm = np.linalg.norm(matrix, axis=1)
                ids, matrix, norm = ids[norm > 0], matrix[norm > 0], norm[norm > 0]
                turned = (matrix / norm[:, None]) @ rotation(matrix.shape[1], seed)
                codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                correction = np.abs(turned).sum(axis=1) / np.sqrt(matrix.shape[1])
                lists = pa.array(list(matrix), pa.list_(pa.float64()))
                yield pa.record_batch([pa.array(ids), lists, pa.array(codes, pa.binary()), norm, correction], ["vec_id", "embedding", "code", "norm", "correction"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(encode, INDEX)


def nearest_vectors(vectors: DataFrame, chosen: Column, k: int, error_width: float = 2.5, seed: int = 7, block: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance): the k nearest found for each chosen row.

    Ties go to the smaller vec_id.  error_width: standard errors of an estimate
    within which a candidate is reranked; wider finds more and costs more.  What
    index_vectors() leaves out takes no part, and vectors of different length are
    not compared.  A repeated row is ranked as often as it occurs.
    """
    checkpoint_root(vectors.sparkSession)
    index = index_vectors(vectors, seed)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def entries(queries: dict) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            for batch in batches:
                lengths = np.diff(batch["embedding"].offsets.to_numpy())
                for length in np.unique(lengths).tolist():
                    own = batch.filter(pa.array(lengths == length))
                    for start in range(0, own.num_rows if length in queries else 0, 2048):
                        found = near(own.slice(start, 2048), length, best)
                        best = best_entries([np.r_[a, b] for a, b in zip(best, found)], k)
            yield pa.record_batch(best, schema=schema)

        def near(part: pa.RecordBatch, length: int, best: list[np.ndarray]) -> list[np.ndarray]:
            query_ids, wanted = queries[length]
            ids, norm, correction = (part[name].to_numpy() for name in ("vec_id", "norm", "correction"))
            matrix = part["embedding"].flatten().to_numpy().reshape(-1, length)
            packed = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1, count=length).astype(np.float32) * 2 - 1
            query_norm = np.linalg.norm(wanted, axis=1)
            turned = (wanted @ rotation(length, seed)).astype(np.float32)
            products = (signs @ turned.T) * (norm / correction / np.sqrt(length))[:, None]
            error = np.sqrt(np.maximum(0, 1 - correction**2) / max(1, length - 1)) / correction * norm * error_width
            squares = norm[:, None] ** 2 + query_norm**2
            margin = 2 * error[:, None] * query_norm
            distance = squares - 2 * products
            distance[ids[:, None] == query_ids] = np.inf
            # The k-th least upper bound, or the k-th true distance known so far, is a limit for lower bounds.
            limit = np.partition(distance + margin, min(k, len(ids)) - 1, axis=0)[min(k, len(ids)) - 1] if len(ids) >= k else np.full(len(query_ids), np.inf)
            seen, count = np.unique(best[0], return_counts=True)
            last = dict(zip(seen[count == k].tolist(), best[2][np.cumsum(count) - 1][count == k].tolist()))
            limit = np.minimum(limit, np.array([last.get(i, np.inf) for i in query_ids.tolist()]) ** 2)
            row, query = np.nonzero((distance - margin <= limit * (1 + 1e-5) + 1e-9) & (distance < np.inf))
            true = [np.sqrt(((matrix[row[i : i + 65536]] - wanted[query[i : i + 65536]]) ** 2).sum(axis=1)) for i in range(0, len(row), 65536)]
            return [query_ids[query], ids[row], np.concatenate([np.zeros(0), *true])]

        return index.mapInArrow(search, ENTRIES.format(kind="double"))

    results = []
    for queries in query_blocks(vectors.select(F.col("vec_id").cast("long"), "embedding"), chosen, block):
        queries = {length: (ids[matrix.any(axis=1)], matrix[matrix.any(axis=1)]) for length, (ids, matrix) in queries.items() if matrix.any()}
        results.append(ranked(entries(queries), k, F.asc("score")).checkpoint())
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionAll, results or [empty])


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)
