"""Token counts that follow edits without encoding a document again.

A document is cut into leaves of a few hundred characters, each starting where a
pre-token is sure to start, so that leaves can be encoded apart.  A segment tree
over the leaves holds sums of characters and tokens.  An edit finds its leaves by
character position, encodes only those (and a neighbour where the edit touches
the characters that make a cut safe), and updates the sums on their paths.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vocabulary import load_encoding, slices, vocabulary_path

LEAF_BREAK = re.compile(r"(?<=\S) (?=\S)")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EDITS = "array<struct<start: int, stop: int, replacement: string>>"


def cut_leaves(text: str, size: int) -> list[str]:
    """Cut before single spaces between visible characters, the first such place after `size` characters."""
    leaves, start = [], 0
    while found := LEAF_BREAK.search(text, start + size):
        leaves.append(text[start : found.start()])
        start = found.start()
    return [*leaves, text[start:]]


class TokenTree:
    """Sums of characters and tokens over a document's leaves; node 1 is the root, node i has children 2i and 2i+1."""

    def __init__(self, leaves: list[str], tokens: list[int], count: Callable[[str], int]):
        self.count = count
        self.leaves = leaves
        self.width = 1 << (len(leaves) - 1).bit_length()
        padding = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [len(leaf) for leaf in leaves] + padding
        self.tokens = [0] * self.width + tokens + padding
        self.encoded_chars = 0
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character position, and the position inside it."""
        node = 1
        while node < self.width:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node - self.width, position

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        self.chars[node], self.tokens[node] = len(text), tokens
        while node := node // 2:
            self._add_up(node)

    def replace(self, start: int, stop: int, replacement: str) -> None:
        """Replace the characters from start up to stop; both are cut to the text's length."""
        length = self.chars[1]
        start, stop = min(max(start, 0), length), min(max(start, stop, 0), length)
        if not length:
            first = last = offset = 0
        else:
            first, offset = self.find(max(0, start - 2))
            last, _ = self.find(min(stop, length - 1))
            offset += start - max(0, start - 2)
        region = "".join(self.leaves[first : last + 1])
        region = region[:offset] + replacement + region[offset + stop - start :]
        self.encoded_chars += len(region)
        self._set(first, region, self.count(region))
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "", 0)


def count_documents(docs: DataFrame, vocabulary: str, leaf_chars: int = 400) -> DataFrame:
    """doc_id, text, n_tokens, and the tree's leaves as two arrays: their characters and their tokens.

    One row per input row; a null text counts as empty and has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(vocabulary).encode_ordinary
        for part in slices(batches):
            leaves = [cut_leaves(text or "", leaf_chars) for text in part["text"].to_pylist()]
            tokens = [[len(encode(leaf)) for leaf in own] for own in leaves]
            columns = [
                part["doc_id"],
                part["text"],
                pa.array(map(sum, tokens), pa.int64()),
                pa.array([list(map(len, own)) for own in leaves], pa.list_(pa.int32())),
                pa.array(tokens, pa.list_(pa.int32())),
            ]
            yield pa.record_batch(columns, ["doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        count, f"doc_id {kind}, text string, n_tokens long, leaf_chars array<int>, leaf_tokens array<int>"
    )


def recount_documents(counted: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's `edits` to its counted document and return the counts and leaves after them.

    `counted`: rows of count_documents() with a column `edits` of type EDITS.  The
    edits' positions refer to the text as counted, and edits don't overlap; null
    edits change nothing, a null replacement deletes.  encoded_chars says how much
    text was encoded for the edits.
    """

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(vocabulary).encode_ordinary
        for part in slices(batches):
            rows = []
            for row in part.to_pylist():
                text, leaves, start = row["text"] or "", [], 0
                for length in row["leaf_chars"]:
                    leaves.append(text[start : start + length])
                    start += length
                tree = TokenTree(leaves, row["leaf_tokens"], lambda region: len(encode(region)))
                edits = row["edits"] or []
                for edit in sorted(edits, key=lambda edit: (edit["start"], edit["stop"]), reverse=True):
                    tree.replace(edit["start"], edit["stop"], edit["replacement"] or "")
                used = slice(tree.width, tree.width + len(leaves))
                rows.append((row["doc_id"], row["n_tokens"], len(edits), tree.tokens[1], tree.encoded_chars, tree.chars[used], tree.tokens[used]))
            if rows:
                yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_edits", pa.int64()), ("n_tokens_edited", pa.int64())]
        + [("encoded_chars", pa.int64()), ("leaf_chars", pa.list_(pa.int32())), ("leaf_tokens", pa.list_(pa.int32()))]
    )
    return counted.select("doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens", "edits").mapInArrow(
        recount,
        "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, encoded_chars long, leaf_chars array<int>, leaf_tokens array<int>",
    )


def email_edits(column: str) -> Column:
    """Edits that put a placeholder in the place of every e-mail address of a text column."""

    def edits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [(m.start(), m.end(), "<email>") for m in EMAIL.finditer(text or "")])

    return F.pandas_udf(edits, EDITS)(column)


def redacted_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document before and after its e-mail addresses are replaced, for budgeting a training run."""
    vocabulary = vocabulary_path("byte_bpe_50k.tiktoken")
    counted = count_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
    return recount_documents(counted.withColumn("edits", email_edits("text")), vocabulary)
