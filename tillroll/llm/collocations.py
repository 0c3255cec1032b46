"""Mining collocations: phrases whose words stand together more often than their parts would suggest.

Every task counts the phrases of its texts, sorts them, and builds from them an acyclic
automaton whose arcs carry words and counts; equal endings share their states.  Automata
of one range of phrases are united by adding up their counts.  Longer phrases are
counted only where all their parts are frequent, which loses none that is frequent itself.
The counts of a phrase's parts are then looked up by running the parts, sorted, through
the automaton of the range that they lie in.
"""

from __future__ import annotations

import gc
import pickle
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.near_copies import WORDS, mixed
from tillroll.llm.vocabulary import slices
from tillroll.session import checkpoint_root

#: A byte that no text holds in UTF-8 marks the ends of pieces.
END = b"\xff"
ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)

#: Bits of the sets that tell frequent parts from others; 32768 of them are one row while they are made.
SET_BITS = 2**26

Phrase = tuple[bytes, ...]
Arc = tuple[bytes, int, int]
State = tuple[Arc, ...]


@contextmanager
def without_cycle_search() -> Iterator[None]:
    """Python's search for reference cycles is off inside: automata have none, but it would visit their millions of tuples again and again."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, with END after each piece."""
    return (text or "").encode("utf-8", "replace").lower().translate(ENDS).replace(b"\n", b" \xff ").split() + [END]


class CountAutomaton:
    """Phrases with counts. A state is the tuple of its arcs (word, count of the phrase ending there, next state).

    It is built from sorted phrases, given as their first words and the arcs that follow
    these.  What lies off the path to the newest phrase is final, and is kept once for all
    phrases that end alike.
    """

    def __init__(self, phrases: Iterable[tuple[Phrase, Iterable[Arc]]]):
        self.states: list[State] = [()]
        known: dict[State, int] = {(): 0}
        path: list[list[Arc]] = [[]]  # the unfinished states along the newest phrase
        begun: Phrase = ()  # the words that lead to the last of these

        def finish(depth: int) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                number = known.setdefault(state, len(self.states))
                if number == len(self.states):
                    self.states.append(state)
                word, count, _ = path[-1][-1]
                path[-1][-1] = word, count, number

        for before, arcs in phrases:
            common = 0
            while common < min(len(begun), len(before)) and begun[common] == before[common]:
                common += 1
            finish(common)
            for word in before[common:]:
                if not path[-1] or path[-1][-1][0] != word:
                    path[-1].append((word, 0, 0))
                path.append([])
            begun = before
            path[-1].extend(arcs)
        finish(0)
        self.start: State = tuple(path[0])

    def phrases(self) -> Iterator[tuple[Phrase, State]]:
        """The first words of phrases with the arcs that follow them."""
        waiting: list[tuple[Phrase, State]] = [((), self.start)]
        while waiting:
            before, arcs = waiting.pop()
            yield before, arcs
            waiting.extend(((*before, word), self.states[after]) for word, _, after in arcs if after)

    def look_up(self, phrases: Iterable[Phrase]) -> Iterator[int]:
        """The count of each of the given phrases, in their order; neighbours that start alike share their steps."""
        last: Phrase = ()
        path = [(self.start, 0)]
        for phrase in phrases:
            common = 0
            while common < min(len(last), len(phrase)) and last[common] == phrase[common]:
                common += 1
            del path[common + 1 :]
            for word in phrase[common:]:
                arcs = path[-1][0]
                at = bisect_left(arcs, word, key=itemgetter(0))
                found = at < len(arcs) and arcs[at][0] == word
                path.append((self.states[arcs[at][2]], arcs[at][1]) if found else ((), 0))
            last = phrase
            yield path[-1][1]


def range_starts(frequent: list[tuple[bytes, int]], words: int, ranges: int) -> list[Phrase]:
    """The phrases at which ranges start, so that each has about as many phrases; `frequent`: the words that may be one.

    A word that starts more phrases than a range should have is cut further by the second word.
    """
    least, passed, starts = words / ranges, 0, []
    for word, n in sorted(frequent):
        passed += n
        if passed >= least:
            starts.append((word,))
            passed = 0
    cut = [(word, *second) for word, n in frequent if n > least for second in starts[:: max(1, int(words / n))]]
    return sorted({*starts, *cut})


def as_batch(rows: list[tuple], columns: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    arrays = [pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(columns)]
    return pa.record_batch(arrays, [name for name, _ in columns])


def count_words(texts: DataFrame, held: int = 300_000) -> DataFrame:
    """lang, word (binary) and n of all words. `held`: the different words that a task holds at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = {}

        def batch() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, counts in totals.items() for word, n in counts.items() if word != END]
            totals.clear()
            return as_batch(rows, [("lang", pa.string()), ("word", pa.binary()), ("n", pa.int64())])

        for part in slices(batches):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                totals.setdefault(lang, Counter()).update(tokens_of(text))
            if sum(map(len, totals.values())) > held:
                yield batch()
        yield batch()

    return texts.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def phrase_hashes(lang: str, words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` words, given by their own hashes, in a language."""
    runs = [words[i : len(words) - length + 1 + i] for i in range(length)]
    return mixed([*runs, np.full(len(runs[0]), WORDS[lang.encode("utf-8", "replace") + END], np.uint64)])


def bit_set(phrases: DataFrame) -> np.ndarray:
    """A set of phrases (columns lang and phrase) as bits, at most SET_BITS / 8 bytes whatever their number.

    With more phrases than bits, others look as if they were in it: that costs time, but loses none.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            hashes = [np.zeros(0, np.uint64)]
            for lang, phrase in zip(part["lang"].to_pylist(), part["phrase"].to_pylist()):
                words = phrase.split(b" ")
                hashes.append(phrase_hashes(lang, np.array([WORDS[word] for word in words], np.uint64), len(words)))
            yield pa.record_batch([(np.concatenate(hashes) % np.uint64(SET_BITS)).astype(np.int64) + 1], ["bit"])

    found = phrases.select("lang", "phrase").mapInArrow(places, "bit long")
    buckets = found.select(F.bitmap_bucket_number("bit").alias("bucket"), F.bitmap_bit_position("bit").alias("at"))
    bits = np.zeros((SET_BITS // 32768, 4096), np.uint8)
    for row in buckets.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).collect():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def in_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(SET_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class Numbering(dict):
    """Numbers for words, in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def counted_runs(numbers: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of `length` numbers that start at the wanted positions, as sorted rows, and their counts."""
    at = np.nonzero(wanted)[0]
    key = numbers[at].astype(np.int64)
    for i in range(1, length):
        if i > 1:
            key = np.unique(key, return_inverse=True)[1].astype(np.int64)
        key = key << 32 | numbers[at + i]
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return np.stack([numbers[at[first] + i] for i in range(length)], axis=1), counts


def cut_automata(words: list[bytes], runs: np.ndarray, counts: np.ndarray, starts: list[Phrase]) -> Iterator[tuple[int, bytes]]:
    """The number of each range that has any of the phrases, and their automaton. `runs`: sorted rows of places in `words`."""
    arcs = list(zip(map(words.__getitem__, runs[:, -1].tolist()), counts.tolist(), repeat(0)))
    changes = np.nonzero((runs[1:, :-1] != runs[:-1, :-1]).any(axis=1))[0] + 1  # where other first words begin
    borders = [0, *(bisect_left(range(len(runs)), start, key=lambda i: tuple(words[j] for j in runs[i])) for start in starts), len(runs)]
    for place, (first, end) in enumerate(zip(borders, borders[1:])):
        if first < end:
            inner = changes[slice(*np.searchsorted(changes, [first + 1, end]))].tolist()
            heads = runs[[first, *inner], :-1].tolist()
            phrases = ((tuple(map(words.__getitem__, head)), arcs[i:k]) for head, i, k in zip(heads, [first, *inner], [*inner, end]))
            automaton = CountAutomaton(phrases)
            yield place, pickle.dumps((automaton.states, automaton.start))


def frequent_phrases(
    texts: DataFrame, lengths: list[int], parts: np.ndarray, part_words: int, starts: list[Phrase], least: int, held: int = 3_000_000
) -> DataFrame:
    """lang, phrase (binary, words joined by spaces) and n of all phrases of these lengths found `least` times.

    parts: the set of frequent phrases of `part_words` words; phrases with other parts are passed over.
    held: the words of text of which a task makes one set of automata.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbering, texts_held = Numbering({END: 0}), {}

        def automata() -> Iterator[tuple]:
            words = sorted(numbering)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            place = np.empty(len(words), np.int32)
            place[[numbering[word] for word in words]] = np.arange(len(words))
            for lang, found in texts_held.items():
                numbers = place[np.concatenate(found)]
                inside = numbers != place[0]
                good = in_set(parts, phrase_hashes(lang, hashes[numbers], part_words))
                for length in lengths:
                    n = len(numbers) - length + 1
                    wanted = [inside[i : n + i] for i in range(length)] + [good[i : n + i] for i in range(length - part_words + 1)]
                    runs, counts = counted_runs(numbers, np.logical_and.reduce(wanted), length) if n > 0 else (np.zeros((0, length), int), np.zeros(0, int))
                    yield from ((lang, length, place, content) for place, content in cut_automata(words, runs, counts, starts))

        def flush() -> pa.RecordBatch:
            with without_cycle_search():
                rows = list(automata())
            numbering.clear()
            numbering[END] = 0
            texts_held.clear()
            return as_batch(rows, [("lang", pa.string()), ("length", pa.int32()), ("place", pa.int32()), ("automaton", pa.binary())])

        words_held = 0
        for part in slices(batches):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                tokens = tokens_of(text)
                texts_held.setdefault(lang, []).append(np.fromiter(map(numbering.__getitem__, tokens), np.int32, len(tokens)))
                words_held += len(tokens)
            if words_held > held:
                yield flush()
                words_held = 0
        yield flush()

    def unite(group: pa.Table) -> pa.Table:
        with without_cycle_search():
            total: dict[Phrase, dict[bytes, int]] = {}
            for content in group["automaton"]:
                automaton = CountAutomaton(())
                automaton.states, automaton.start = pickle.loads(content.as_py())
                for before, arcs in automaton.phrases():
                    own = total.setdefault(before, {})
                    for word, n, _ in arcs:
                        own[word] = own.get(word, 0) + n
            frequent = [((*before, word), n) for before, own in total.items() for word, n in own.items() if n >= least]
            lang = group["lang"][0].as_py()
            columns = {
                "lang": pa.array([lang] * len(frequent), pa.string()),
                "phrase": pa.array([b" ".join(phrase) for phrase, _ in frequent], pa.binary()),
                "n": pa.array([n for _, n in frequent], pa.int64()),
            }
            return pa.table(columns)

    counted = texts.mapInArrow(count, "lang string, length int, place int, automaton binary")
    return counted.groupBy("lang", "length", "place").applyInArrow(unite, "lang string, phrase binary, n long")


def part_counts(counted: DataFrame, starts: list[Phrase]) -> DataFrame:
    """lang, phrase, n, cut, first and rest of each way to cut a phrase in two; one row for either part, the other's count null.

    `counted`: lang, phrase and n of all frequent words and phrases.  These and the parts
    to look up go to the range that they lie in, where an automaton of the former is run
    on the latter.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            rows = []
            for lang, phrase, n in zip(*(part[name].to_pylist() for name in ("lang", "phrase", "n"))):
                words = tuple(phrase.split(b" "))
                rows.append((lang, bisect_right(starts, words), phrase, n, None, 0))
                for cut in range(1, len(words)):
                    for piece, sign in ((words[:cut], 1), (words[cut:], -1)):
                        rows.append((lang, bisect_right(starts, piece), b" ".join(piece), n, phrase, sign * cut))
            yield as_batch(rows, [("lang", pa.string()), ("place", pa.int32()), ("piece", pa.binary()), ("n", pa.int64()), ("phrase", pa.binary()), ("cut", pa.int32())])

    def compose(group: pa.Table) -> pa.Table:
        with without_cycle_search():
            pieces = [tuple(piece.split(b" ")) for piece in group["piece"].to_pylist()]
            n, cuts, phrases = (group[name].to_pylist() for name in ("n", "cut", "phrase"))
            order = sorted(range(len(pieces)), key=pieces.__getitem__)
            automaton = CountAutomaton((pieces[i][:-1], [(pieces[i][-1], n[i], 0)]) for i in order if not cuts[i])
            wanted = [i for i in order if cuts[i]]
            lang = group["lang"][0].as_py()
            found = [
                (lang, phrases[i], n[i], abs(cuts[i]), count if cuts[i] > 0 else None, count if cuts[i] < 0 else None)
                for i, count in zip(wanted, automaton.look_up(pieces[i] for i in wanted))
            ]
            kinds = [("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64()), ("cut", pa.int32()), ("first", pa.int64()), ("rest", pa.int64())]
            return pa.Table.from_batches([as_batch(found, kinds)])

    dealt = counted.select("lang", "phrase", "n").mapInArrow(deal, "lang string, place int, piece binary, n long, phrase binary, cut int")
    return dealt.groupBy("lang", "place").applyInArrow(compose, "lang string, phrase binary, n long, cut int, first long, rest long")


def best_scores(cuts: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of every phrase, by the cut that gives the lowest score, the first of equal ones."""
    both = cuts.groupBy("lang", "phrase", "cut").agg(F.max("n").alias("a"), F.max("first").alias("l"), F.max("rest").alias("r"))
    # Products may pass 64 bits, decimals of 38 digits hold them.
    both = both.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))
    order = F.col("score") * 1024 + F.col("cut")
    best = [F.min_by(name, order).alias(name) for name in ("l", "r", "score")]
    return both.groupBy("lang", "phrase").agg(F.max("a").alias("a"), *best)


def within_longer(counted: DataFrame) -> DataFrame:
    """lang, phrase and longer: the greatest count of a longer phrase that holds the phrase's words in a row."""
    words, size = F.split(F.col("phrase").cast("string"), " "), F.size(F.split(F.col("phrase").cast("string"), " "))
    longer = counted.select("lang", "n", words.alias("words")).where(size > 2)

    def runs(length):
        return F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.array_join(F.slice("words", at, length), " "))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), runs))
    return longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, best: int = 2000, range_words: int = 1_000_000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the `best` phrases of each language.

    Texts are cut at punctuation and line ends, so no phrase reaches over these.  a is a
    phrase's count, l and r those of its two parts, n that of all words of its language.
    The score compares a with l and r at the cut where it is lowest.  Phrases found fewer
    than `least` times have none, and those that mostly stand within one longer phrase
    are left out.

    A null lang is `und`, a null text is empty; repeated rows count each time.  Columns
    other than lang and text are ignored.  range_words: the words of text for each range
    of phrases, which one task unites; each range adds some hundred bytes to every task.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = count_words(texts).checkpoint()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ranges = 1 + total // range_words
    # So frequent words are at most four for each range.
    often = words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") * 4 * ranges >= total).collect()
    starts = range_starts([(bytes(row.word), row.n) for row in often], total, ranges)

    known = words.where(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n")
    pairs = frequent_phrases(texts, [2], bit_set(known), 1, starts, least).checkpoint()
    counted = pairs
    if longest > 2:
        counted = pairs.unionAll(frequent_phrases(texts, list(range(3, longest + 1)), bit_set(pairs), 2, starts, least).checkpoint())

    scored = best_scores(part_counts(known.unionAll(counted), starts)).withColumn("phrase", F.col("phrase").cast("string"))
    kept = scored.join(within_longer(counted), ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 80 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    all_words = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(all_words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of each language among all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
