"""The language model: base scores against plain counting, gradients, and held-out likelihood."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.language_model import (
    CLASSES,
    OWN_CLASSES,
    STATE,
    WINDOW,
    KnownWords,
    Network,
    WordOutputs,
    document_likelihoods,
    most_frequent,
    score_documents,
    train_language_model,
    windows,
    words_of,
)


def test_scores_of_all_documents(spark, sf001):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    tokens = {i: [*(text or "").encode().lower().split(), b""] for i, text in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(word for i, words in tokens.items() if i not in held for word in words)
    total = sum(counts.values())
    rows = document_likelihoods(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(own), total)
        assert row.n_known == sum(counts[word] > 0 for word in own)
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    gain = sum(row.score - row.base_score for row in rows if row.held_out) / sum(row.n_tokens for row in rows if row.held_out)
    print(f"gain over counts alone: {gain:.4f} per token")
    assert gain > 0.05


def test_gradient_equals_differences():
    dice = np.random.default_rng(0)
    ids, going_on, owner = next(windows([dice.integers(0, CLASSES, n) for n in (5, 9, 20, 3)]))
    start = Network(class_shares=np.full(CLASSES, 1 / CLASSES)).values
    start += dice.normal(0, 0.2, len(start)).astype(np.float32)
    state = np.zeros((STATE, ids.shape[1]), np.float32)

    def loss(values):
        network = Network(values)
        chosen = network.chances(network.run(ids, going_on, state)[0], ids)[0]
        return -chosen[owner >= 0].sum(dtype=float) / ids.size

    network = Network(start)
    network.train(ids, going_on, owner >= 0, state)
    gradient = network.moments[0] / 0.1
    for i in dice.choice(len(start), 60, replace=False):
        step = np.zeros_like(start)
        step[i] = 0.02
        assert math.isclose((loss(start + step) - loss(start - step)) / 0.04, gradient[i], abs_tol=2e-4, rel_tol=0.05)


def test_a_documents_score_does_not_depend_on_its_neighbours(spark):
    texts = ["the cat sat " * 400, "", None, "a dog", "the cat sat " * 3, "a dog"]
    docs = spark.createDataFrame([(i, text, 1.0) for i, text in enumerate(texts)] + [(None, "no id", 0.0)], "doc_id long, text string, score double")
    model = train_language_model(docs, frequent_words=4)
    together = {row.doc_id: row for row in score_documents(docs.coalesce(1), model).collect()}
    for i in (0, 1, 4):
        alone = score_documents(docs.where(f"doc_id = {i}"), model).first()
        assert alone.score == pytest.approx(together[i].score, rel=1e-5)
    assert together[1].score == pytest.approx(together[2].score) and together[3].score == pytest.approx(together[5].score)
    assert together[None].n_tokens == 3
    assert score_documents(docs.limit(0), model).count() == 0
    assert score_documents(docs, train_language_model(docs.limit(0))).where("score < 0").count() == 7


def test_windows_hold_every_word_once_and_no_more_than_they_need():
    dice = np.random.default_rng(3)
    documents = [dice.integers(0, CLASSES, n) for n in [1_000_000, *dice.integers(1, 90, 700)]]
    found, cells = [[] for _ in documents], 0
    for ids, going_on, owner in windows(documents):
        cells += ids.size
        for lane in range(ids.shape[1]):
            column = owner[:, lane]
            for i in dict.fromkeys(column[column >= 0].tolist()):
                at = np.nonzero(column == i)[0]
                assert (going_on[at[0], lane] == 0) == (not found[i])
                assert going_on[at[1:], lane].all()
                found[i].extend(ids[at, lane])
    assert all(np.array_equal(a, b) for a, b in zip(found, documents))
    assert cells < sum(map(len, documents)) + 256 * 4 * WINDOW


def test_most_frequent_words(spark):
    rows = [(b"a", 900), (b"b", 500), (b"c", 7), (b"d", 7), (b"e", 1), (b"x" * 100, 5000)]
    counts = spark.createDataFrame([(bytearray(word), n) for word, n in rows], "word binary, n long")
    assert most_frequent(counts, 10) == rows[:5]
    assert most_frequent(counts, 4) == rows[:4]
    assert most_frequent(counts, 3) == rows[:2]  # equally frequent words come together or not at all
    assert most_frequent(counts, 0) == most_frequent(counts.limit(0), 5) == []


def test_context_tells_words_of_a_class_apart(spark):
    common = " ".join(f"w{i}" for i in range(14))
    text = f"red {common} blue {common} red moving blue saving " * 20
    model = train_language_model(spark.createDataFrame([(i, text) for i in range(256)], "doc_id long, text string").coalesce(1))
    probes = ["red moving", "red saving", "blue saving", "blue moving"]
    docs = spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string")
    scores = [row.score for row in score_documents(docs, model).orderBy("doc_id").collect()]
    assert scores[0] > scores[1] + 0.01 and scores[2] > scores[3] + 0.01


def test_chances_within_a_class_add_up_to_one():
    dice = np.random.default_rng(5)
    classes = np.r_[np.arange(OWN_CLASSES), dice.integers(OWN_CLASSES, CLASSES, 5000), np.arange(OWN_CLASSES, CLASSES)]
    counts = np.sort(dice.integers(1, 900, OWN_CLASSES + 5000))[::-1].astype(float)
    totals = 1 + np.bincount(classes[: len(counts)], counts + 1, CLASSES)
    outputs = WordOutputs.by_counts(classes, counts, totals)
    outputs.values[OWN_CLASSES:, :STATE] = dice.normal(0, 0.3, (len(outputs.values) - OWN_CLASSES, STATE))
    ids = np.arange(len(outputs.classes))[:, None]
    states = np.repeat(dice.uniform(-1, 1, (1, STATE, 1)), len(ids), axis=0).astype(np.float32)
    chances = np.exp(outputs.choice(ids, np.ones(ids.shape, bool)).chances(states)[:, 0])
    assert np.bincount(outputs.classes, chances, CLASSES) == pytest.approx(np.ones(CLASSES), rel=1e-4)
    # Words that share an output divide its chance by their counts, and leave room for one that was never seen.
    within = np.bincount(outputs.of_number[: len(counts)], (counts + 1) / 10 ** outputs.log_totals[: len(counts)], len(ids))
    assert (within <= 1 + 1e-9).all() and (outputs.classes[outputs.of_number] == classes).all()


def test_columns_of_texts_hold_the_same_words():
    texts = ["The cat\tsat  ON\x0bthe Mat.", None, "", "  ", " \n\u00c4pfel\u00a0und \x1c x\r", "cat", "a" * 40 + " zyx?"]
    known = KnownWords([b"", b"the", b"cat"])
    begins, numbers, others = [], [], []
    for found in known.numbered(pa.array(texts), rows=3):
        begins += (found[0][:-1] + len(numbers)).tolist()
        numbers += found[1].tolist()
        others += found[2].to_pylist()
    words = [words_of(text) for text in texts]
    assert [numbers[a:b] for a, b in zip(begins, [*begins[1:], len(numbers)])] == [known.numbers(part).tolist() for part in words]
    assert others == [word for part in words for word in part if word not in known.frequent]


def test_words_of_a_large_class_all_learn():
    dice = np.random.default_rng(6)
    classes = np.r_[np.arange(OWN_CLASSES), np.full(600, OWN_CLASSES), np.arange(OWN_CLASSES, CLASSES)]
    counts = np.ones(OWN_CLASSES + 600)
    outputs = WordOutputs.by_counts(classes, counts, 1 + np.bincount(classes[: len(counts)], counts + 1, CLASSES))
    ids = np.full((WINDOW, 256), OWN_CLASSES + 500, np.int16)
    states = dice.uniform(-1, 1, (WINDOW, STATE, 256)).astype(np.float32)
    choice = outputs.choice(ids, np.ones(ids.shape, bool))
    before = choice.chances(states).mean()
    for _ in range(20):
        choice.train(states)
    assert choice.chances(states).mean() > before + 1
