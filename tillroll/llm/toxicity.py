"""Toxicity scores by compression distance.

Two zstandard dictionaries hold the same sample of ordinary text; one also holds the
wording found in toxic text, the other as many neutral bytes.  A window of text that
resembles toxic wording compresses shorter with the first.  The distribution of these
savings over a document's windows gives its score.  Windows are single words: toxic
words stand scattered, and in longer windows the cost of their matches hides them.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Both dictionaries and every window end in these bytes. zstandard seeks no matches in the last
#: bytes of its input, and stores an input as it is unless matches shorten it.
ENDING = bytes(range(1, 32)) + bytes(range(128, 160))
#: Savings count by their excess over each of these, in bytes; small ones are often chance.
EXCESS_OVER = (0, 1, 2, 3, 4, 6)
PUNCTUATION = b".,%&$#*!?;:\"'()|"


@dataclass(frozen=True)
class ToxicityModel:
    """ordinary and toxic: dictionary contents of equal length. weights: of a constant and a document's features."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def word_savings(ordinary: bytes, toxic: bytes) -> Callable[[bytes], int]:
    """A function that tells how many bytes shorter a word compresses with the toxic dictionary."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=200, dict_size=len(ordinary), min_match=5, write_content_size=False, write_dict_id=False
    )
    sides = []
    for content in (ordinary, toxic):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        sides.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary).compress)

    def saved(word: bytes) -> int:
        window = b" " + word + b" " + ENDING
        return len(sides[0](window)) - len(sides[1](window))

    remembered = lru_cache(maxsize=100_000)(saved)
    return lambda word: remembered(word) if len(word) <= 40 else saved(word)


def plain_words(text: str) -> list[bytes]:
    """The words of a whole text in lower case, without punctuation around them."""
    return [word.strip(PUNCTUATION) for word in text.encode("utf-8", "replace").lower().split()]


def features(text: str, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """The windows' savings in excess of several limits: their means and, on a logarithmic scale, their sums."""
    saved = np.fromiter(map(word_savings(ordinary, toxic), plain_words(text)), int)
    excess = np.array([np.maximum(saved - limit, 0).sum() for limit in EXCESS_OVER])
    return np.r_[excess / max(1, len(saved)), np.log1p(excess), math.log1p(len(saved))]


def distinctive_starts(toxic: list[str], ordinary: list[str], least_documents: int = 5, deviations: float = 8.0) -> set[bytes]:
    """Starts of words, of four bytes and more, found in far more toxic documents than chance would put there.

    Copies of a document, recognised by their least hash of three words, count once.
    """

    def starts(texts: list[str]):
        seen = set()
        for text in texts:
            words = text.encode("utf-8", "replace").lower().split()
            mark = min((zlib.crc32(b" ".join(words[i : i + 3])) for i in range(len(words))), default=0)
            if mark not in seen:
                seen.add(mark)
                yield {word[:n] for word in {word.strip(PUNCTUATION) for word in words} for n in range(4, min(len(word), 24) + 1)}

    in_toxic: Counter = Counter()
    n_toxic = n_ordinary = 0
    for found in starts(toxic):
        n_toxic += 1
        in_toxic.update(found)
    in_toxic = Counter({start: n for start, n in in_toxic.items() if n >= least_documents})
    in_ordinary: Counter = Counter()
    for found in starts(ordinary):
        n_ordinary += 1
        in_ordinary.update(found & in_toxic.keys())
    share = n_toxic / max(1, n_toxic + n_ordinary)
    expected = {start: (n + in_ordinary[start]) * share for start, n in in_toxic.items()}
    return {start for start, n in in_toxic.items() if n - expected[start] > deviations * math.sqrt(expected[start])}


def ordinary_dictionary(texts: list[str], size: int = 16_384) -> bytes:
    """Dictionary contents trained on ordinary texts, or the texts themselves where they are too few to train on."""
    words = [text.encode("utf-8", "replace").lower().split() for text in texts]
    samples = [b" " + b" ".join(found[i : i + 16]) + b" " for found in words for i in range(0, len(found), 16)]
    samples = [samples[i] for i in np.random.default_rng(1).permutation(len(samples))[:40_000]]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def toxic_dictionary(toxic: list[str], ordinary: list[str], size: int = 2048) -> bytes:
    """The distinctive starts of the words in toxic texts, the most frequent last, where matches cost least."""
    starts = distinctive_starts(toxic, ordinary)
    found: Counter = Counter()
    for word, n in Counter(word for text in toxic for word in plain_words(text)).items():
        longest = max((k for k in range(4, len(word) + 1) if word[:k] in starts), default=0)
        if longest:
            found[word[:longest]] += n
    return b" ".join([b"", *sorted(found, key=lambda start: (found[start], start)), b""])[-size:]


def fit_weights(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; both classes weigh the same."""
    rows = np.c_[np.ones(len(rows)), rows]
    importance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = ridge * np.eye(rows.shape[1])
    penalty[0, 0] = 1e-6
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (importance * (p - labels)) + penalty @ weights
        weights -= np.linalg.solve((rows * (importance * p * (1 - p))[:, None]).T @ rows + penalty, gradient)
    return weights


def fit_model(toxic: list[str], ordinary: list[str], false_alarms: float = 0.01) -> ToxicityModel:
    """Train both dictionaries, then calibrate the scores that they give to the same texts.

    false_alarms: the share of ordinary texts that may score one half or more.
    Without texts of both classes every score is 0.
    """
    if len(toxic) < 4 or len(ordinary) < 4:
        return ToxicityModel(b"", b"", (-30.0,))
    base, wording = ordinary_dictionary(ordinary), toxic_dictionary(toxic, ordinary)
    sides = base + bytes(len(wording)) + ENDING, base + wording + ENDING
    labels = np.r_[np.ones(len(toxic)), np.zeros(len(ordinary))]
    rows = np.array([features(text, *sides) for text in toxic + ordinary])
    weights = fit_weights(rows, labels)
    margins = weights[0] + rows[labels == 0] @ weights[1:]
    weights[0] -= max(0.0, float(np.quantile(margins, 1 - false_alarms)))
    return ToxicityModel(*sides, tuple(weights))


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1500, ordinary_rows: int = 3000) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents, the same for equal tables.

    toxic_rows and ordinary_rows bound the sample of each class; the text of so many
    documents is held by the driver.  Null labels are passed over.
    """
    texts = []
    for toxic, most in ((1, toxic_rows), (0, ordinary_rows)):
        chosen = labels.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").collect()
        texts.append([row.text for row in sorted(rows, key=lambda row: (zlib.crc32(str(row.doc_id).encode()), row.doc_id))])
    return fit_model(*texts)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 of a whole text; null and empty texts score like texts without toxic passages."""

    def score(texts: pd.Series) -> pd.Series:
        weights = np.array(model.weights)
        if len(weights) == 1:
            return pd.Series(np.zeros(len(texts)))
        rows = np.array([features(text or "", model.ordinary, model.toxic) for text in texts]).reshape(len(texts), -1)
        return pd.Series(1 / (1 + np.exp(-np.clip(weights[0] + rows @ weights[1:], -30, 30))))

    return F.pandas_udf(score, "double")(text)


def held_out(doc_id: str, folds: int) -> Column:
    """A fold number from the id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score; a fifth of the labels is held out to measure the scores by."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train_toxicity(docs, labels.where(held_out("doc_id", 5) != 0))
    scored = docs.select("doc_id", (held_out("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
