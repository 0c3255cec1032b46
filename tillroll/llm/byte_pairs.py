"""Byte-level BPE encoding and decoding of documents.

A pre-token's encoding is the one token sequence in which every adjacent pair is
*compatible*: merging the pair's own bytes by rank gives the pair back.  The
encoder therefore never merges a whole text.  An Aho-Corasick automaton over the
vocabulary, with each byte mapped to the Latin-1 character of the same number,
finds all tokens in a pre-token in one pass; the encoder takes the longest token
at each position, steps back where it is incompatible with the token before it,
and remembers positions that lead nowhere.  A position is dropped at most once,
so the work grows linearly with the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vocabulary import SPLIT_PATTERN, load_ranks, slices, vocabulary_path

#: A single space between two visible characters always starts a new pre-token.
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


class BytePairEncoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit) and back.

    Encodings of short words are kept, up to `kept_words` of them at a time.
    """

    def __init__(self, ranks: dict[bytes, int], kept_words: int = 400_000):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.kept_words = kept_words
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def merged(self, data: bytes) -> list[int]:
        """Merge bytes by rank, lowest first: the definition, used on two tokens' bytes only."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def compatible(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= 4 * self.kept_words:
                self.pairs.clear()
            known = self.merged(self.token_bytes[left] + self.token_bytes[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        starting: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            starting[end - token[0] + 1].append(token)  # the longest comes last
        ids: list[int] = []
        ends = [0]
        while ends[-1] < len(piece):
            options = starting[ends[-1]]
            while options:
                length, rank = options.pop()
                if not ids or self.compatible(ids[-1], rank):
                    ids.append(rank)
                    ends.append(ends[-1] + length)
                    break
            else:  # nothing fits here: no encoding has a boundary at this place
                ids.pop()
                ends.pop()
        return ids

    def encode_word(self, word: str) -> bytes:
        """The packed ids of a word, several pre-tokens perhaps, cut where pre-tokens are sure to start."""
        ids = array("I")
        for piece in self.split(word):
            ids.extend(self.encode_piece(piece.encode("utf-8", "replace")))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        first, *others = WORD_BREAK.split(text)
        if len(self.words) > self.kept_words:
            self.words.clear()
        words, found = self.words, [self.encode_word(first)]
        for word in others:
            ids = words.get(word)
            if ids is None:
                ids = self.encode_word(" " + word)
                if len(word) <= 64:
                    words[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(load_ranks(path))


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and token_ids (binary: little-endian unsigned 32-bit ids) of every text.

    One row per input row.  A null or empty text has no ids.  Other columns of
    `docs` are ignored, whatever their names.  `vocabulary`: a rank file's path.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for part in slices(batches):
            ids = pa.array([encoder.encode(text or "") for text in part["text"].to_pylist()], pa.binary())
            yield pa.record_batch([part["doc_id"], ids], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, token_ids and the decoded bytes as `content`, one row per input row; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for part in slices(batches):
            content = pa.array([encoder.decode(ids or b"") for ids in part["token_ids"].to_pylist()], pa.binary())
            yield pa.record_batch([part["doc_id"], part["token_ids"], content], ["doc_id", "token_ids", "content"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, token_ids binary, content binary")


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary_path("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )
