"""Shared steps of the vector searches: reading vectors as matrices, query blocks, and best entries per query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ENTRIES = "query_id long, vec_id long, score {kind}"


def matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (as rows, in double precision), one pair of arrays for each length of vector.

    Rows without an id or a vector, with an empty vector, or with a null or
    non-finite component are left out.
    """
    lengths = pc.if_else(pc.is_valid(ids), pc.list_value_length(vectors), None)
    for length in filter(None, pc.unique(lengths).to_pylist()):
        rows = pc.fill_null(pc.equal(lengths, length), False)
        matrix = vectors.filter(rows).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        good = np.isfinite(matrix).all(axis=1)
        if good.any():
            yield ids.filter(rows).to_numpy(zero_copy_only=False).astype(np.int64)[good], matrix[good]


def query_blocks(vectors: DataFrame, chosen: Column, size: int) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The chosen rows in blocks of about `size` queries: ids and matrix by length of vector.

    A block is all that a task or the driver holds of the queries at a time.
    """
    queries = vectors.where(chosen & F.col("embedding").isNotNull()).select("vec_id", "embedding")
    blocks = -(-queries.count() // size)
    for block in range(blocks):
        own = queries if blocks == 1 else queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        table = own.toArrow().combine_chunks()
        if table.num_rows:
            found = {}
            for ids, matrix in matrices(table["vec_id"].combine_chunks(), table["embedding"].combine_chunks()):
                ids, first = np.unique(ids, return_index=True)
                found[matrix.shape[1]] = ids, matrix[first]
            yield found


def best_entries(entries: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of (query, vec_id, cost) columns, the k entries of least cost for each query; ties go to the smaller vec_id."""
    query, vec_id, cost = entries
    order = np.lexsort((vec_id, cost, query))
    query = query[order]
    starts = np.r_[True, query[1:] != query[:-1]] if len(query) else np.zeros(0, bool)
    position = np.arange(len(query))
    kept = position - np.maximum.accumulate(np.where(starts, position, 0)) < k
    return [query[kept], vec_id[order][kept], cost[order][kept]]


def ranked(entries: DataFrame, k: int, order: Column) -> DataFrame:
    """The k first entries of each query by `order`, then vec_id, with their rank from 1."""
    window = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return entries.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
