"""Whitened vectors against numpy over the written-out rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.whitening import squared_lengths, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, key string, n string"


def embeddings():
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(60, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, vector.tolist(), "x", None) for i, vector in enumerate(vectors)]
    rows += [(100 + i, vectors[7].tolist(), "x", None) for i in range(90)]  # one vector holds more than half of all rows
    return rows + rows[:1]


ODD = [(900, None, "", ""), (901, [], "", ""), (902, [1.0, None, 2.0, 0.0, 0.0, 0.0], "", ""), (903, [float("nan")] * 6, "", ""), (904, [float("-inf")] * 6, "", "")]


def test_equals_numpy(spark):
    rows = embeddings()
    found = whiten(whole_vectors(spark.createDataFrame(rows + ODD, SCHEMA)), components=4).toPandas()
    x = np.floor(64 * np.array([row[1] for row in rows], np.float64)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 4 * len(x)
    assert set(found["vec_id"]) == {row[0] for row in rows}
    assert (found["n"] == len(x)).all()
    assert found["identity_error"].max() < 1e-9
    deviations = dict(zip([row[0] for row in rows], ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    assert (found["deviation"] == found["vec_id"].map(deviations)).all()
    for component in range(1, 5):
        own = found[found["component"] == component].drop_duplicates("vec_id").set_index("vec_id")
        assert own["explained"].iloc[0] == pytest.approx(values[-component] / values.sum(), rel=1e-9)
        expected = dict(zip([row[0] for row in rows], centred @ vectors[:, -component] / np.sqrt(values[-component])))
        expected = own.index.map(expected).to_numpy()
        sign = np.sign(expected @ own["whitened"])
        np.testing.assert_allclose(own["whitened"] * sign, expected, atol=1e-8)


def test_lengths_are_fitted_apart_and_equal_vectors_have_no_components(spark):
    rows = [(1, [0, 0]), (2, [2, 0]), (3, [0, 0, 1]), (4, [0, 0, 5]), (5, [7]), (6, [7])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).orderBy("vec_id").collect()
    assert [(row.vec_id, row.component, row.n, row.deviation, abs(round(row.whitened, 9)), row.explained) for row in found] == [
        (1, 1, 2, 4, 1.0, 1.0), (2, 1, 2, 4, 1.0, 1.0), (3, 1, 2, 16, 1.0, 1.0), (4, 1, 2, 16, 1.0, 1.0)
    ]


def test_no_rows(spark):
    nothing = spark.createDataFrame(ODD, SCHEMA)
    assert whiten(whole_vectors(nothing)).count() == 0
    assert whiten(whole_vectors(nothing.where(F.lit(False)))).count() == 0


def test_squares_are_exact_or_null():
    assert squared_lengths(np.array([[3, 4], [0, 0]])) == [25, 0]
    assert squared_lengths(np.array([[3_000_000_000, 1], [2**40, 0]])) == [9 * 10**18 + 1, None]
