"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import gc
import random
import re
from collections import Counter, defaultdict

from tillroll.llm.collocations import CountAutomaton, collocations, range_starts, without_cycle_search

SCHEMA = "doc_id long, lang string, text string, rank string, n string"


def plain_collocations(rows, least, best):
    """The definition, with exact whole numbers."""
    counts, n = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    found = []
    for lang, count in counts.items():
        phrases = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        longer = Counter()
        for phrase, a in phrases.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        scored = []
        for phrase, a in phrases.items():
            if 100 * longer[phrase] < 80 * a:
                score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


def rows():
    # Made-up texts: few words, so that phrases repeat, with odd characters and separators among them.
    draw = random.Random(5)
    words = ["the", "The", "ice", "cream", "é", "É", "a\x01b", "\x00", "new", "york", "city", " ", "\x1c"]
    texts = []
    for i in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", " ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(draw.randint(0, 40)))
        texts.append((i, draw.choice(["en", "en", "de", None]), text, "x", None))
    texts += [(900, "en", None, None, None), (901, "xx", "", None, None), (902, "en", "new york " * 3000, None, None), (None, "en", "ice cream", None, None)]
    return texts + texts[:50]


def test_equals_a_plain_count(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    expected = plain_collocations(rows(), 12, 40)
    assert len(expected) > 50
    assert sorted(map(tuple, collocations(docs, least=12, best=40).collect())) == expected
    assert sorted(map(tuple, collocations(docs, least=12, best=40, range_words=500).collect())) == expected


def test_no_rows_and_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "en", "one two", "", "")], SCHEMA)).count() == 0


def automaton_of(phrases):
    return CountAutomaton((phrase[:-1], [(phrase[-1], n, 0)]) for phrase, n in sorted(phrases.items()))


def test_automaton_keeps_counts_and_shares_endings():
    phrases = {(b"a",): 2, (b"a", b"b"): 3, (b"a", b"b", b"c"): 1, (b"b",): 7, (b"d", b"b", b"c"): 1}
    automaton = automaton_of(phrases)
    assert {(*before, word): n for before, arcs in automaton.phrases() for word, n, _ in arcs if n} == phrases
    wanted = sorted([*phrases, (b"a", b"c"), (b"z",), (b"d",), (b"d", b"b", b"c", b"x")])
    assert list(automaton.look_up(wanted)) == [phrases.get(phrase, 0) for phrase in wanted]
    assert len(automaton_of({(bytes([first]), b"x", b"y"): 1 for first in range(65, 90)}).states) == 3


def test_ranges_divide_frequent_first_words():
    frequent = [(b"of", 500), (b"and", 20), (b"no", 40), (b"the", 60)]
    starts = range_starts(frequent, 1000, 20)
    assert starts == sorted(starts)
    assert sum(start[0] == b"of" for start in starts) > 1


def test_building_automata_searches_for_no_cycles():
    searches = []

    def note(phase: str, info: dict) -> None:
        searches.append(phase)

    gc.callbacks.append(note)
    try:
        with without_cycle_search():
            CountAutomaton(((b"%05d" % i,), [(b"%d" % (i * k), i, 0) for k in range(1, 4)]) for i in range(20_000))
            during = len(searches)
    finally:
        gc.callbacks.remove(note)
    assert during == 0 and gc.isenabled()
