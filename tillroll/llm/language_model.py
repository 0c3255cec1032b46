"""Scoring documents with a gated recurrent language model.

The output is factored by word classes: a small recurrent network gives the chances
of the next word's class, and then those of the word within its class.  Very frequent
words have classes of their own; others are classed by their ending, so that every word,
seen or not, has a class.  Words too rare to learn from share one output of their class,
and are told apart by their counts over all training documents.

Tasks train copies of the network side by side, each on the documents of its
partition, by truncated backpropagation; the copies' mean, weighted by words, starts
the next round and in the end is the model.  Documents run through the network in parallel lanes, one after the other in
each; a document's state is carried from window to window up to its end.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vocabulary import slices
from tillroll.session import checkpoint_root

#: Ends every document and counts as a word; no word of a text is empty.
END = b""
OWN_CLASSES, ENDING_CLASSES = 16, 32
CLASSES = OWN_CLASSES + ENDING_CLASSES
STATE = 16
WINDOW = 32
LANES = 256
#: The most frequent words, which have outputs of their own within their classes.
OUTPUT_WORDS = 4096


def words_of(text: str | None) -> list[bytes]:
    """A text's words with A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def split_texts(texts: pa.Array) -> pa.Array:
    """The words of every text, as words_of gives them, in columns."""
    empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), empty)))
    # What follows the last space is empty: the end.
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, empty), empty, pc.binary_join_element_wise(trimmed, empty, space)))


class KnownWords(dict):
    """Word to number: frequent words from 0 on, most frequent first; all others by their ending, after these."""

    def __init__(self, frequent: list[bytes]):
        super().__init__((word, i) for i, word in enumerate(frequent))
        self.frequent = frequent
        self.size = len(frequent)

    @staticmethod
    def ending(word: bytes) -> int:
        return zlib.crc32(word.rstrip(b".,;:!?%&$#*\"')")[-3:]) % ENDING_CLASSES

    def __missing__(self, word: bytes) -> int:
        number = self.size + self.ending(word)
        if len(self) < self.size + 200_000 and len(word) <= 32:
            self[word] = number  # only to save time
        return number

    def classes(self) -> np.ndarray:
        """The class of every number."""
        own = [i if i < OWN_CLASSES else OWN_CLASSES + self.ending(word) for i, word in enumerate(self.frequent)]
        return np.array(own + list(range(OWN_CLASSES, CLASSES)))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def numbered(self, texts: pa.Array, rows: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """For some texts at a time: where each begins and the last ends, the numbers of all their words, and the words without one of their own."""
        frequent = pa.array(self.frequent, pa.large_binary())
        for start in range(0, len(texts), rows):
            split = split_texts(texts[start : start + rows])
            words = split.values.cast(pa.large_binary())
            numbers = pc.fill_null(pc.index_in(words, value_set=frequent), -1).to_numpy().astype(np.int64)
            others = words.filter(pa.array(numbers < 0))
            numbers[numbers < 0] = self.numbers(others.to_pylist())
            yield split.offsets.to_numpy().astype(np.int64), numbers, others


@dataclass
class WordOutputs:
    """The chances of words within their classes, by the network's states.

    A class by ending has an output for each of its most frequent words, and a last one for
    all its others.  A class of one word has only that one output, numbered like the class.
    """

    of_number: np.ndarray  #: the output of every word number
    classes: np.ndarray  #: the class of every output, rising
    shares: np.ndarray  #: the part of its class that every output has by counts
    log_totals: np.ndarray  #: for every word number, log10 of the count of all words of its output
    values: np.ndarray  #: for every output, weights of the state and a bias

    @classmethod
    def by_counts(cls, classes: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> WordOutputs:
        """Outputs that leave the choice to the counts, as training starts.

        classes: of every word number; counts: of the frequent words; totals: of every class, each word counted once more than found.
        """
        own = np.arange(OWN_CLASSES, min(len(counts), OUTPUT_WORDS))
        shared = np.arange(OWN_CLASSES, CLASSES)
        order = np.argsort(np.r_[classes[own], shared], kind="stable")
        places = np.empty(len(order), np.int64)
        places[order] = np.arange(OWN_CLASSES, OWN_CLASSES + len(order))
        outputs = np.r_[np.arange(OWN_CLASSES), places[len(own) :]][classes]
        outputs[own] = places[: len(own)]
        of_output = np.r_[np.arange(OWN_CLASSES), np.r_[classes[own], shared][order]]
        sums = totals.copy()
        sums -= np.bincount(classes[own], counts[own] + 1, CLASSES)
        by_output = np.r_[sums[:OWN_CLASSES], np.r_[counts[own] + 1, sums[OWN_CLASSES:]][order]]
        shares = by_output / totals[of_output]
        values = np.zeros((len(shares), STATE + 1), np.float32)
        values[:, STATE] = np.log(shares)
        return cls(outputs, of_output, shares, np.log10(by_output)[outputs], values)

    def choice(self, ids: np.ndarray, used: np.ndarray) -> WordChoice:
        return WordChoice(self, ids, used)


class WordChoice:
    """The words of a window, sorted by output, so that those of a class stand together."""

    def __init__(self, outputs: WordOutputs, ids: np.ndarray, used: np.ndarray):
        self.outputs, self.shape = outputs, ids.shape
        places = np.nonzero((used & (ids >= OWN_CLASSES)).ravel())[0]
        found = ids.ravel()[places]
        order = np.argsort(found, kind="stable")
        self.places, self.ids = places[order], found[order].astype(np.intp)

    def by_class(self, states: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For each class its words, its outputs, the words' states, the places of their own outputs, and the logits of all its outputs.

        Words come last, in states as in logits, so that sums over outputs run along the memory.
        """
        inputs = np.ones((STATE + 1, len(self.places)), np.float32)
        np.take(states.transpose(1, 0, 2).reshape(STATE, -1), self.places, axis=1, out=inputs[:STATE], mode="clip")
        borders = np.searchsorted(self.outputs.classes, np.arange(OWN_CLASSES, CLASSES + 1)).tolist()
        ends = np.searchsorted(self.ids, borders).tolist()
        for first, last, begin, end in zip(borders, borders[1:], ends, ends[1:]):
            if begin < end:
                own = (self.ids[begin:end] - first) * (end - begin) + np.arange(end - begin)
                yield slice(begin, end), slice(first, last), inputs[:, begin:end], own, self.outputs.values[first:last] @ inputs[:, begin:end]

    def chances(self, states: np.ndarray) -> np.ndarray:
        """The log-probability of each step's word within its class."""
        found, chosen, totals = np.zeros(self.shape, np.float32), *np.ones((2, len(self.places)), np.float32)
        for words, _, _, own, logits in self.by_class(states):
            chosen[words] = logits.ravel()[own]
            np.exp(logits, out=logits).sum(axis=0, out=totals[words])
        found.ravel()[self.places] = chosen - np.log(totals)
        return found

    def train(self, states: np.ndarray, rate: float = 0.1, caution: float = 20) -> None:
        """One update of the outputs from the states before the words.

        An output moves by its mean error, and by less the fewer of its words a window should have.
        Rates under 2 / (STATE + 1) can't overshoot, whatever the states.
        """
        for _, outputs, inputs, own, logits in self.by_class(states):
            errors = np.exp(logits, out=logits)
            total = errors.sum(axis=0)
            errors.ravel()[own] -= total
            expected = inputs.shape[1] * self.outputs.shares[outputs, None] + caution
            self.outputs.values[outputs] -= (rate / expected).astype(np.float32) * (errors @ (inputs / total).T)


class Network:
    """An update-gated recurrent network over word classes, with plain numpy training.

    All arrays have the lanes last, so that gates and states are contiguous.
    """

    def __init__(self, values: np.ndarray | None = None, class_shares: np.ndarray | None = None):
        shapes = {"inputs": (2 * STATE, CLASSES), "recurrent": (2 * STATE, STATE), "outputs": (CLASSES, STATE), "bias": (CLASSES, 1)}
        sizes = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])
        if values is None:
            values = np.random.default_rng(11).normal(0, 0.25, sizes[-1])
            values[sizes[1] : sizes[2]] = 0  # at first the classes' shares alone decide
            values[sizes[2] :] = np.log(class_shares)
        self.values = values.astype(np.float32)
        self.parts = [part.reshape(shape) for part, shape in zip(np.split(self.values, sizes[:-1]), shapes.values())]
        self.moments = np.zeros((2, len(self.values)), np.float32)
        self.steps = 0

    def run(self, classes: np.ndarray, going_on: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States before each step of a window, its gates and candidates, and the state after it."""
        inputs, recurrent = self.parts[:2]
        length, lanes = classes.shape
        classes = classes.astype(np.intp, copy=False)
        states = np.empty((length, STATE, lanes), np.float32)
        active = np.empty((length, 2 * STATE, lanes), np.float32)
        for t in range(length):
            before = np.multiply(state, going_on[t], out=states[t])
            now = np.take(inputs, classes[t], axis=1, out=active[t], mode="clip")
            now += recurrent @ before
            np.tanh(now, out=now)
            new = now[STATE:]
            state = new + (0.5 + 0.5 * now[:STATE]) * (before - new)  # the gate is a sigmoid
        return states, active, state

    def chances(self, states: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log-probability of each step's class, the weights of all classes, and their sums."""
        weights = self.parts[2] @ states
        weights += self.parts[3]
        chosen = weights.ravel()[self.places(classes)]
        total = np.exp(weights, out=weights).sum(axis=1)
        return chosen - np.log(total), weights, total

    @staticmethod
    def places(classes: np.ndarray) -> np.ndarray:
        """Where each step's class stands in an array of steps, classes and lanes."""
        length, lanes = classes.shape
        return (np.arange(length)[:, None] * CLASSES + classes) * lanes + np.arange(lanes)

    def train(
        self, classes: np.ndarray, going_on: np.ndarray, used: np.ndarray, state: np.ndarray, rate: float = 0.03, words: WordChoice | None = None
    ) -> np.ndarray:
        """One update from a window, by backpropagation to its start; returns the state after it.

        words: the window's words within their classes, whose outputs learn along.
        """
        states, active, after = self.run(classes, going_on, state)
        _, recurrent, outputs, _ = self.parts
        _, errors, total = self.chances(states, classes)
        share = used / np.float32(used.size)
        errors *= (share / total)[:, None, :]
        errors.ravel()[self.places(classes)] -= share
        above = outputs.T @ errors
        if words is not None:
            words.train(states)
        # What a change of the state after a step does to its gate and its candidate.
        gates, new = 0.5 + 0.5 * active[:, :STATE], active[:, STATE:]
        changes = 1 - active**2
        changes[:, :STATE] *= 0.5 * (states - new)
        changes[:, STATE:] *= 1 - gates
        later = np.zeros_like(state)
        for t in range(len(classes) - 1, -1, -1):
            changes[t, :STATE] *= later
            changes[t, STATE:] *= later
            later = (later * gates[t] + recurrent.T @ changes[t] + above[t]) * going_on[t]
        seen = np.zeros((classes.size, CLASSES), np.float32)
        seen[np.arange(classes.size), classes.ravel()] = 1
        products = (
            changes @ seen.reshape(*classes.shape, CLASSES),
            changes @ states.transpose(0, 2, 1),
            errors @ states.transpose(0, 2, 1),
            errors.sum(axis=2),
        )
        gradient = np.concatenate([part.sum(axis=0).ravel() for part in products])
        self.steps += 1
        self.moments[0] += 0.1 * (gradient - self.moments[0])
        self.moments[1] += 0.01 * (gradient**2 - self.moments[1])
        mean, square = self.moments[0] / (1 - 0.9**self.steps), self.moments[1] / (1 - 0.99**self.steps)
        # Windows with few documents left move the weights by as much less.
        self.values -= rate * used.sum() / (WINDOW * LANES) * mean / (np.sqrt(square) + 1e-6)
        return after


def windows(documents: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Classes, whether a step goes on with its document, and document numbers (-1: none), by step and lane.

    Long documents are dealt out first, each to the lane that is shortest so far.
    Lanes are sorted by length, and later windows have only those that still go on.
    """
    queue = [(0, lane) for lane in range(min(LANES, len(documents)))]
    lanes: list[list[int]] = [[] for _ in queue]
    for i in sorted(range(len(documents)), key=lambda i: -len(documents[i])):
        length, lane = heapq.heappop(queue)
        lanes[lane].append(i)
        heapq.heappush(queue, (length + len(documents[i]), lane))
    queue.sort(reverse=True)
    # All lanes stand in a row, so memory follows the number of words, not the longest document.
    order = [i for _, lane in queue for i in lanes[lane]]
    sizes = np.array([len(documents[i]) for i in order])
    classes = np.concatenate([documents[i] for i in order]).astype(np.int16)
    owners, goes_on = np.repeat(np.array(order, np.int32), sizes), np.ones(len(classes), np.float32)
    goes_on[np.cumsum(sizes) - sizes] = 0
    lengths = np.array([length for length, _ in queue])
    begins = np.cumsum(lengths) - lengths
    for start in range(0, int(lengths[0]), WINDOW):
        live = int((lengths > start).sum())
        step = np.arange(start, start + WINDOW)[:, None]
        inside = step < lengths[:live]
        at = np.where(inside, begins[:live] + step, 0)
        yield np.where(inside, classes[at], 0), np.where(inside, goes_on[at], np.float32(1)), np.where(inside, owners[at], -1)


@dataclass
class LanguageModel:
    """counts: word and n, of all training documents, as a table. frequent: the first of them, with their counts."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: list[bytes]
    frequent_counts: np.ndarray
    outputs: WordOutputs
    weights: np.ndarray


def count_words(docs: DataFrame, held_words: int = 300_000) -> DataFrame:
    """word (binary) and n over all texts. Each task adds up its words, at most so many different ones at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(totals), pa.binary()), pa.array(list(totals.values()), pa.int64())], ["word", "n"])

        totals: Counter = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                totals.update(words_of(text))
            if len(totals) > held_words:
                yield batch()
                totals.clear()
        yield batch()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int, longest: int = 64) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, most frequent first: at most `most`, none longer than `longest` bytes.

    Counts are cut into narrow ranges, and the words of a range are taken all or
    none.  So only the ranges' sizes and the words taken leave the tasks.
    """
    ranged = counts.where(F.length("word") <= longest).withColumn("range", F.floor(F.log2("n") * 32))
    taken, lowest = 0, None
    for row in sorted(ranged.groupBy("range").count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        lowest = row.range
    if lowest is None:
        return []
    found = ranged.where(F.col("range") >= lowest).select("word", "n").collect()
    return sorted(((bytes(row.word), row.n) for row in found), key=lambda pair: (-pair[1], pair[0]))


def train_language_model(docs: DataFrame, frequent_words: int = 65_536, rounds: int = 2, words_a_copy: int = 1_000_000) -> LanguageModel:
    """Count all words of `docs`, then train on all of them.

    frequent_words bounds what tasks are sent of the counts; scoring looks up the
    other words' counts by a join.  Each round trains on all documents, from the mean
    of the last round's copies.  Small partitions are joined until a copy has about
    words_a_copy words to learn from, so that it makes enough steps.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = most_frequent(counts, frequent_words)
    known = KnownWords([word for word, _ in top])

    def class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, totals = known.classes(), np.zeros(CLASSES)
        for batch in batches:
            numbers = known.numbers(batch["word"].to_pylist())
            totals += np.bincount(classes[numbers], batch["n"].to_numpy() + 1, CLASSES)
        yield pa.record_batch([np.arange(CLASSES), totals], ["position", "value"])

    totals = np.ones(CLASSES)  # every class has room for one word more
    for row in counts.mapInArrow(class_counts, "position long, value double").groupBy("position").agg(F.sum("value").alias("value")).collect():
        totals[row.position] += row.value
    weights = Network(class_shares=totals / totals.sum()).values
    top_counts = np.array([n for _, n in top], float)
    outputs = WordOutputs.by_counts(known.classes(), top_counts, totals)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, words, tokens = Network(weights), replace(outputs, values=outputs.values.copy()), 0
        for batch in batches:
            documents = [ids for begins, numbers, _ in known.numbered(batch["text"]) for ids in np.split(words.of_number[numbers], begins[1:-1])]
            if documents:
                state = np.zeros((STATE, LANES), np.float32)
                for ids, going_on, owner in windows(documents):
                    used = owner >= 0
                    state = network.train(words.classes[ids], going_on, used, state[:, : ids.shape[1]], words=words.choice(ids, used))
                tokens += sum(map(len, documents))
        if tokens:
            values = np.r_[network.values, words.values.ravel()].astype(float)
            yield pa.record_batch([np.arange(len(values)), values * tokens, np.full(len(values), float(tokens))], ["position", "value", "tokens"])

    copies = docs.select("text").coalesce(max(1, total.n // words_a_copy))
    for _ in range(rounds):
        trained = copies.mapInArrow(train, "position long, value double, tokens double")
        means = trained.groupBy("position").agg((F.sum("value") / F.sum("tokens")).alias("value")).collect()
        values = np.r_[weights, outputs.values.ravel()]
        for row in means:
            values[row.position] = row.value
        weights, outputs = values[: len(weights)], replace(outputs, values=values[len(weights) :].reshape(outputs.values.shape))
    return LanguageModel(counts, total.n, total.v, known.frequent, top_counts, outputs, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row, logarithms to base 10 over its whole text.

    base_score is that of word counts alone.  A null text counts as empty and has
    the end as its only token.  Other columns of `docs` are ignored.
    """
    frequent, frequent_counts, weights, outputs = model.frequent, model.frequent_counts, model.weights, model.outputs

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = KnownWords(frequent), Network(weights)
        logs = np.r_[np.log10(frequent_counts + 1), np.zeros(ENDING_CLASSES)]
        for batch in batches:
            sums, rare, documents = [], [], []
            for begins, numbers, others in known.numbered(batch["text"]):
                documents += np.split(outputs.of_number[numbers], begins[1:-1])
                unknown = np.r_[0, np.cumsum(numbers >= known.size)][begins]
                rare.append(pa.ListArray.from_arrays(pa.array(unknown, pa.int32()), others.cast(pa.binary())))
                sizes, by_word = np.diff(begins), (logs[numbers], -outputs.log_totals[numbers])
                sums.append((sizes, sizes - np.diff(unknown), *(np.add.reduceat(values, begins[:-1]) for values in by_word)))
            if not documents:
                continue
            state, totals = np.zeros((STATE, LANES), np.float32), np.zeros(len(documents))
            for ids, going_on, owner in windows(documents):
                used, classes = owner >= 0, outputs.classes[ids]
                states, _, state = network.run(classes, going_on, state[:, : ids.shape[1]])
                chosen = network.chances(states, classes)[0] + outputs.choice(ids, used).chances(states)
                totals += np.bincount(owner[used], chosen[used], len(documents))
            n_tokens, n_known, log_counts, class_logs = map(np.concatenate, zip(*sums))
            columns = [batch["doc_id"], n_tokens, n_known, log_counts, class_logs + totals / np.log(10), pa.concat_arrays(rare)]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "log_counts", "class_score", "rare"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, log_counts double, class_score double, rare array<binary>"
    )
    scored = scored.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row_id", F.explode("rare").alias("word")).join(model.counts, "word")
    rare = rare.groupBy("row_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare_known"))
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * F.log10(F.lit(float(model.train_tokens + model.distinct_tokens + 1)))).alias("base_score"),
        (log_counts + F.col("class_score")).alias("score"),
    )


def set_aside(doc_id: str) -> Column:
    """One document in seven, by its id alone."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihoods of all documents under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_language_model(docs.where(~set_aside("doc_id")))
    return score_documents(docs, model).select(
        "doc_id", set_aside("doc_id").alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).alias("train_tokens"), "base_score", "score"
    )
