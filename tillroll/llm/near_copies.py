"""Joining near copies: documents whose sets of word shingles overlap by a given Jaccard similarity.

Shingles are hashed and ordered the same way everywhere: those that many documents
have come last, for they would bring many candidates.  Two similar sets differ in
few elements, so they agree on the start of that order but for a few places.  A
prefix of length 0.15 n + 1 must share one element with every partner; a longer one
must share a run of several neighbouring elements, which unrelated documents hardly
ever do.  The longer a document, the more partners would share single elements by
chance, so prefixes grow, and with them the runs that must match.

Documents that share a run form candidate groups.  Within these all sets are
compared exactly, large groups in pairs of blocks of bounded size, and only links
that keep linked documents connected leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.components import connected_components
from tillroll.llm.vocabulary import slices
from tillroll.session import checkpoint_root

#: Shingles from which on one more neighbouring element must match.
LONGER_RUNS_FROM = (0, 0, 1000, 8000)


class WordHashes(dict):
    """64-bit hashes of words, kept for a bounded number of them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORDS = WordHashes()


def mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One well-spread 64-bit hash for each position of equally long arrays, depending on their order."""
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        total = (total ^ part) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `size` words, A-Z in lower case; of a shorter text, its one sequence."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    return np.unique(mixed([hashes[i : len(words) - size + 1 + i] for i in range(size)]))


def cells(elements: np.ndarray) -> np.ndarray:
    """Hashes by their first 20 bits."""
    return (elements >> np.uint64(44)).astype(np.int64)


def frequent_cells(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Which of 2**20 cells hold far more occurrences of shingles than chance would put there.

    Counts of all texts are added up in two steps, so that no task reads those of
    very many others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, held = np.zeros(2**20, np.int64), []
        for part in slices(batches):
            held += [cells(shingle_set(text, shingle_words)) for text in part["text"].to_pylist()]
            if sum(map(len, held)) > 2**20:
                totals += np.bincount(np.concatenate(held), minlength=2**20)
                held = []
        totals += np.bincount(np.concatenate([np.zeros(0, np.int64), *held]), minlength=2**20)
        WORDS.clear()
        pack = zstandard.ZstdCompressor(level=1).compress  # most counts are small or 0
        parts = pa.array([pack(part.tobytes()) for part in np.split(totals, 64)], pa.binary())
        yield pa.record_batch([np.arange(64), np.full(64, TaskContext.get().partitionId() // 128), parts], ["part", "tasks", "counts"])

    def unpacked(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), np.int64)

    def add_up(group: pa.Table) -> pa.Table:
        total = sum(unpacked(counts.as_py()) for counts in group["counts"])
        return group.slice(0, 1).set_column(2, "counts", pa.array([zstandard.compress(total.tobytes(), 1)], pa.binary()))

    kind = "part long, tasks long, counts binary"
    counted = texts.select("text").mapInArrow(count, kind).groupBy("part", "tasks").applyInArrow(add_up, kind)
    rows = counted.groupBy("part").applyInArrow(add_up, kind).collect()
    totals = np.zeros((64, 2**14))
    for row in rows:
        totals[row.part] = unpacked(bytes(row.counts))
    return totals.ravel() > totals.mean() + 8 * np.sqrt(totals.mean()) + 8


def rare_first(elements: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    late = frequent[cells(elements)]
    return np.concatenate([elements[~late], elements[late]])


def run_length(n: int) -> int:
    return sum(n >= least for least in LONGER_RUNS_FROM)


def prefix_runs(elements: np.ndarray, similarity: float) -> np.ndarray:
    """Hashes of the neighbouring elements in an ordered set's prefix, of which similar sets share one at least.

    Say k elements differ between two sets.  Among their first (k + 1)(run - 1) + 1
    common elements, some `run` must then be neighbours in both, and these lie
    within the first run * (1 - similarity) * n + run elements of either.  The run
    length goes by the smaller set, so a set near a limit takes part with both.
    """
    n = len(elements)
    if n * (1 - similarity) < similarity - 1e-9:
        return np.zeros(0, np.uint64)  # only an equal set is so similar
    found = []
    for run in {run_length(n), run_length(int(np.ceil(n * similarity - 1e-9)))}:
        prefix = elements[: int(run * (1 - similarity) * n + 1e-9) + run]
        found.append(mixed([prefix[i : len(prefix) - run + 1 + i] for i in range(run)]))
    return np.unique(np.concatenate(found))


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    _, element = np.unique(element[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, 2048):
        part = slice(*np.searchsorted(element, [first, first + 2048]))
        members = np.zeros((len(sets), 2048), np.float32)
        members[owner[part], element[part] - first] = 1
        total += members @ members.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document the smallest id that it reaches by links between the given sets."""
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)
    row, column = np.nonzero(linked)  # every document links to itself
    starts = np.searchsorted(row, np.arange(len(ids)))
    labels = ids
    while True:
        least = np.minimum.reduceat(labels[column], starts)
        if (least == labels).all():
            return labels
        labels = least


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, block: int = 200_000) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    Two documents link when their common shingles are at least `percent` of all
    shingles of either.  Documents without words link with nothing.  Rows with the
    same id count as one document; a row without id has no component.  Other columns
    of `docs` are ignored.  `block`: about how many shingles are compared with as many
    others at a time; a document counts as 400 more than it has.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    frequent = frequent_cells(texts, shingle_words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [shingle_set(text, shingle_words) for text in part["text"].to_pylist()]
            keys = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())
            yield pa.record_batch([part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), keys], ["doc_id", "n_shingles", "set_key"])
        WORDS.clear()  # workers live on, and other steps need their memory

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # copies within a task are left to their first
        for part in slices(batches):
            ids, found = [], []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                elements = shingle_set(text, shingle_words)
                key = hashlib.blake2b(elements.tobytes(), digest_size=16).digest()
                if key not in seen:
                    if len(seen) > 200_000:
                        seen.clear()
                    seen.add(key)
                    found.append(prefix_runs(rare_first(elements, frequent), percent / 100))
                    ids.append(np.full(len(found[-1]), doc_id, np.int64))
            if ids:
                yield pa.record_batch([np.concatenate(found).view(np.int64), np.concatenate(ids)], ["run", "doc_id"])
        WORDS.clear()

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = pa.array([shingle_set(text, shingle_words).tobytes() for text in part["text"].to_pylist()], pa.binary())
            yield pa.record_batch([part["doc_id"], part["component"], part["blocks"], sets], ["doc_id", "component", "blocks", "elements"])
        WORDS.clear()

    def compare(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        labels = linked_groups(ids, [np.frombuffer(s, np.uint64) for s in group["elements"].to_pylist()], percent)
        return pa.table({"a": ids[ids != labels], "b": labels[ids != labels]})

    described = texts.mapInArrow(describe, "doc_id long, n_shingles long, set_key binary").checkpoint()
    named = described.where("doc_id is not null and set_key is not null")
    first_copy = named.groupBy("set_key").agg(F.min("doc_id").alias("b"))
    copies = named.select(F.col("doc_id").alias("a"), "set_key").join(first_copy, "set_key").select("a", "b")

    # Every document of a run is linked to the run's first.
    members = Window.partitionBy("run").orderBy("doc_id")
    sharing = texts.where("doc_id is not null").mapInArrow(runs, "run long, doc_id long").select(F.col("doc_id").alias("a"), F.first("doc_id").over(members).alias("b"))
    nodes = connected_components(sharing).withColumnRenamed("node", "doc_id")
    # Of documents with the same shingles one is compared.
    candidates = (
        nodes.join(named, "doc_id").groupBy("component", "set_key").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")).checkpoint()
    )
    blocks = candidates.groupBy("component").agg(F.ceil(F.sum(F.col("n_shingles") + 400) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    compared = (
        texts.join(candidates.join(blocks, "component").select("doc_id", "component", "blocks"), "doc_id")
        .mapInArrow(with_sets, "doc_id long, component long, blocks int, elements binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("component", F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"))
        .applyInArrow(compare, "a long, b long")
    )
    components = connected_components(copies.unionAll(compared))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return described.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: four-word shingles, at least 85 percent in common."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4, percent=85)
