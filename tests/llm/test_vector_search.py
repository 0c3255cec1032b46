"""Vector searches against brute force, with ties, copies and unusable vectors."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.nearest_vectors import nearest_vectors
from tillroll.llm.top_scores import top_scores


def rows_of(count: int, seed: int) -> list[tuple]:
    dice = np.random.default_rng(seed)
    centres = dice.standard_normal((12, 24))
    vectors = (centres[dice.integers(0, 12, count)] + 0.6 * dice.standard_normal((count, 24))).astype(np.float32)
    vectors[count // 3 : count // 2] = vectors[0]  # many copies of one vector
    rows = [(i, vector.tolist(), "clash") for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [math.nan], [math.inf] * 24, [1.0, 2.0]]
    return rows + [(count + 100 * i, vector, None) for i, vector in enumerate(odd)] + [(None, vectors[1].tolist(), "no id")]


@pytest.fixture(scope="module")
def vectors(spark):
    return rows_of(2000, 3), spark.createDataFrame(rows_of(2000, 3), "vec_id long, embedding array<float>, score string").repartition(6)


def usable(rows, zero: bool) -> dict:
    good = {i: v for i, v, _ in rows if i is not None and v and len(v) == 24 and all(x is not None and math.isfinite(x) for x in v)}
    return {i: np.array(v) for i, v in good.items() if zero or any(v)}


def by_query(found) -> dict:
    lists = defaultdict(list)
    for row in sorted(found.collect(), key=lambda row: (row.query_id, row["rank"])):
        assert row["rank"] == len(lists[row.query_id]) + 1
        lists[row.query_id].append((row.vec_id, row.score))
    return lists


@pytest.mark.parametrize("block", [4096, 40])
def test_top_scores_are_exact(vectors, block):
    rows, frame = vectors
    whole = {i: np.floor(64 * v).astype(np.int64) for i, v in usable(rows, zero=True).items()}
    found = by_query(top_scores(frame, F.col("vec_id") % 20 == 0, k=20, block=block))
    found.pop(2600, None)  # the only vector of its length has no partner
    assert set(found) == {i for i in whole if i % 20 == 0}
    for query, entries in found.items():
        expected = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:20]
        assert entries == [(i, -score) for score, i in expected]


def test_nearest_vectors_find_nine_of_ten(vectors):
    rows, frame = vectors
    good = usable(rows, zero=False)
    found = by_query(nearest_vectors(frame, F.col("vec_id") % 10 == 0, k=10))
    assert set(found) == {i for i in good if i % 10 == 0}
    hits = 0
    for query, entries in found.items():
        true = {i: float(np.sqrt(((v - good[query]) ** 2).sum())) for i, v in good.items() if i != query}
        assert len(entries) == 10
        assert all(math.isclose(score, true[i], abs_tol=1e-12) for i, score in entries)
        assert entries == sorted(entries, key=lambda entry: (entry[1], entry[0]))
        hits += len({i for i, _ in entries} & set(sorted(true, key=lambda i: (true[i], i))[:10]))
    assert hits >= 0.95 * 10 * len(found)


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    for rows, count in (([], 0), ([(0, [1.0, 2.0])], 0), ([(0, [1.0, 2.0]), (1, [1.0, 2.5]), (1, [1.0, 2.5])], 2)):
        frame = spark.createDataFrame(rows, kind)
        assert top_scores(frame, F.col("vec_id") == 0, k=5).count() == count
        assert nearest_vectors(frame, F.col("vec_id") == 0, k=5).count() == count


def test_scores_beyond_doubles_are_exact(spark):
    frame = spark.createDataFrame([(0, [3e7 + 1.0, 1.0]), (1, [3e7, 1.0]), (2, [3e7, 2.0])], "vec_id long, embedding array<double>")
    found = [(row.vec_id, row.score) for row in top_scores(frame, F.col("vec_id") == 0, k=2).orderBy("rank").collect()]
    assert found == [(2, 4096 * ((30000001) * 30000000 + 2)), (1, 4096 * ((30000001) * 30000000 + 1))]
