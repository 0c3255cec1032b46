"""Near copies against comparing all pairs of documents."""

import random

import numpy as np
import pytest

from tillroll.llm.near_copies import near_copies, prefix_runs, shingle_set


def brute_force(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for doc_id, text in texts.items():
        parts = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
        sets[doc_id] = {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    names = {doc_id: doc_id for doc_id in texts}

    def root(x):
        while names[x] != x:
            x = names[x]
        return x

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                names[y] = x
    return {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in texts}


def corpus(seed: int) -> dict:
    dice = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Zürich", "THE", "of"]
    passage = dice.choices(vocabulary, k=60)
    texts = {}
    for group in range(45):
        base = dice.choices(vocabulary, k=dice.choice([1, 2, 5, 9, 12, 30, 80, 300]))
        if group % 3 == 0:
            base[len(base) // 2 : len(base) // 2] = passage
        for _ in range(dice.choice([1, 1, 2, 3, 12])):
            words = list(base)
            for _ in range(dice.choice([0, 0, 1, 2, 3, 6])):
                at = dice.randrange(len(words) + 1)
                words[at : at + dice.choice([0, 1, 4])] = dice.choices(vocabulary, k=dice.choice([0, 1, 3]))
            texts[dice.randrange(10**6)] = " ".join(words)
    return texts | {-5: None, -4: "", -3: "  "}


@pytest.mark.parametrize("seed, words, percent, block", [(1, 4, 85, 200_000), (2, 5, 80, 200_000), (3, 2, 60, 1500)])
def test_components_equal_brute_force(spark, seed, words, percent, block):
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], "doc_id long, text string, component string").repartition(5)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_copies(docs, words, percent, block).collect()}
    assert found == brute_force(texts, words, percent)


def test_similar_sets_always_share_a_run():
    dice = np.random.default_rng(4)
    for n in [*range(6, 60), 200, 990, 1005, 1170, 9000]:
        for _ in range(20):
            one = dice.integers(0, 2**64 - 1, n, np.uint64)
            out = dice.integers(0, int(0.15 * n) + 1)
            new = int((0.15 * n - out) / 0.85 + 1e-9)
            other = np.r_[one[out:], dice.integers(0, 2**64 - 1, new, np.uint64)]
            assert len(np.intersect1d(one, other)) >= 0.85 * len(np.union1d(one, other)) - 1e-6
            assert set(prefix_runs(np.unique(one), 0.85)) & set(prefix_runs(np.unique(other), 0.85)) or len(other) == n == len(np.intersect1d(one, other))


def test_short_texts_at_exactly_the_given_similarity(spark):
    text = "one two three four five six seven eight"  # 4 shingles of 5 words; one more word makes 5
    docs = spark.createDataFrame([(1, text), (2, f"{text} nine"), (3, f"zero {text}"), (4, f"{text} nine ten")], "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in near_copies(docs.where("doc_id < 4"), 5, 80).collect()} == {1: 1, 2: 1, 3: 1}
    assert {row.doc_id: row.component_id for row in near_copies(docs.where("doc_id in (1, 4)"), 5, 80).collect()} == {1: 1, 4: 4}


def test_missing_ids_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven eight nine ten " * 3
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (1, text), (3, "x" * 100_000)], "doc_id long, text string")
    rows = sorted(((row.doc_id or 0, row.component_id) for row in near_copies(docs).collect()))
    assert rows == [(0, None), (1, 1), (2, 1), (2, 1), (3, 3)]
    assert near_copies(docs.limit(0)).count() == 0


def test_shingles_of_short_texts():
    assert len(shingle_set("a b", 4)) == 1 and len(shingle_set("A  b", 4)) == 1
    assert shingle_set("a b", 4) == shingle_set("A\tb", 4) != shingle_set("b a", 4)
