"""Exact top-k search by inner product of integer vectors, in three phases.

Tasks first send a short list of their best entries for each query.  The k-th best
of all lists is a safe cutoff: no worse entry can be among the k best.  With the
cutoffs at hand, tasks send only entries at least as good, at most k for a query,
and these are ranked exactly.  Entries are compared by score and then by id, so the
cutoff also holds back ties, as between copies of a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vectors import ENTRIES, best_entries, matrices, query_blocks, ranked
from tillroll.session import checkpoint_root

#: Doubles hold whole numbers up to here.
EXACT = 2.0**53


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of whole-number rows as 64-bit integers, by floating-point matrix routines where these are exact."""
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < EXACT:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def top_scores(vectors: DataFrame, chosen: Column, k: int, scale: int = 64, list_length: int = 5, block: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score: each chosen row's k highest inner products with all other rows.

    Components are scaled and rounded down to whole numbers first.  Ties go to the
    smaller vec_id; a query with fewer than k others gets them all.  Vectors of
    different length are not compared.  Rows without id or vector, or with null or
    non-finite components, take no part; other columns are ignored.  A repeated row
    is ranked as often as it occurs.  Scores must fit 64 bits.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def entries(queries: dict, most: int, cutoffs: dict[int, tuple[int, int]]) -> DataFrame:
        """Each task's best `most` entries for each query, none worse than the query's cutoff."""

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [np.zeros(0, np.int64)] * 3
            for batch in batches:
                for ids, matrix in matrices(batch["vec_id"], batch["embedding"]):
                    query_ids, wanted = queries.get(matrix.shape[1], ((), ()))
                    for r in range(0, len(ids), 1024):
                        for q in range(0, len(query_ids), 1024):
                            best = best_entries([np.r_[a, b] for a, b in zip(best, near(ids[r : r + 1024], matrix[r : r + 1024], query_ids[q : q + 1024], wanted[q : q + 1024]))], most)
            yield pa.record_batch([best[0], best[1], -best[2]], schema=schema)

        def near(ids, matrix, query_ids, wanted) -> list[np.ndarray]:
            scores = inner_products(np.floor(matrix * scale), wanted)
            least = np.partition(scores, max(0, len(ids) - most - 1), axis=0)[max(0, len(ids) - most - 1)]  # one more, for the query itself
            cut = np.array([cutoffs.get(i, (np.iinfo(np.int64).min, 0)) for i in query_ids.tolist()])
            good = (scores >= least) & ((scores > cut[:, 0]) | (scores == cut[:, 0]) & (ids[:, None] <= cut[:, 1]))
            row, query = np.nonzero(good & (ids[:, None] != query_ids))
            return [query_ids[query], ids[row], -scores[row, query]]

        return rows.mapInArrow(search, ENTRIES.format(kind="long"))

    results = []
    for queries in query_blocks(rows, chosen, block):
        queries = {length: (ids, np.floor(matrix * scale)) for length, (ids, matrix) in queries.items()}
        lists = ranked(entries(queries, min(list_length, k), {}), k, F.desc("score"))
        cutoffs = {r.query_id: (r.score, r.vec_id) for r in lists.where(F.col("rank") == k).collect()}
        results.append(ranked(entries(queries, k, cutoffs), k, F.desc("score")).checkpoint())
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionAll, results or [empty])


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-scoring partners of every twentieth vector."""
    return top_scores(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
