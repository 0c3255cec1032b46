"""Toxicity scores: held-out quality, and odd rows."""

import pytest
from pyspark.sql import functions as F

from tillroll.llm.toxicity import toxicity, toxicity_scores, train_toxicity


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001.replace("sf0.01", "sf0.1")


def test_held_out_labels_are_ranked_well(spark, tables):
    scored = toxicity_scores(spark, tables).cache()
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    toxic, ordinary = ([row for row in rows if row.toxic == kind] for kind in (1, 0))
    wins = sum((t.score > o.score) + (t.score == o.score) / 2 for t in toxic for o in ordinary) / len(toxic) / len(ordinary)
    recall, alarms = sum(t.predicted for t in toxic) / len(toxic), sum(o.predicted for o in ordinary) / len(ordinary)
    print(f"AUC {wins:.3f}, recall {recall:.3f}, false alarms {alarms:.4f}")
    assert wins > 0.95 and recall > 0.75 and alarms < 0.02


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000), (3, " \n"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    assert [row[0] for row in docs.select(toxicity(F.col("text"), model)).collect()] == [0.0] * 5
