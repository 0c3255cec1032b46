"""The corpus pipeline: each stage's decisions take effect, and clean documents pass."""

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, steps = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns
        steps.append({row.doc_id: row.text for row in docs.collect()})
    toxic, single, clean = steps
    assert toxic.keys() > single.keys() == clean.keys()
    assert len(set(single.values())) == len(single)
    packed = corpus_pipeline.pack(spark, docs, sf001)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == clean.keys()


def test_run_reads_back_the_last_stage(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).columns[:3] == ["doc_id", "start", "length"]


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_repeated_rows_and_rows_without_id_stay_once(spark, sf0001):
    one, two, three = (" ".join(f"{word}{i}" for i in range(20)) for word in ("one", "two", "three"))
    rows = [(5, one), (5, one), (5, one), (6, one), (None, one), (None, two), (None, two), (None, f"{three} end"), (7, three), (8, None), (8, None), (9, "")]
    docs = spark.createDataFrame([(text, doc_id, "x") for doc_id, text in rows], "text string, doc_id long, source string").repartition(3)
    left = corpus_pipeline.drop_near_copies(spark, docs, sf0001)
    assert left.columns == docs.columns
    assert sorted(((row.doc_id or 0, row.text) for row in left.collect()), key=str) == [(0, two), (5, one), (7, three), (8, None), (9, "")]


def test_different_texts_under_one_id_are_judged_apart(spark, sf0001):
    one, two = (" ".join(f"{word}{i}" for i in range(20)) for word in ("one", "two"))
    docs = spark.createDataFrame([(3, one), (5, f"{one} end"), (5, two), (-7, two), (2**60, f"{two} end")], "doc_id long, text string")
    left = {(row.doc_id, row.text) for row in corpus_pipeline.drop_near_copies(spark, docs, sf0001).collect()}
    assert left == {(3, one), (5, two)}
