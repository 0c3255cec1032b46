"""Byte-level BPE vocabularies, loaded once per Python process from public tokenizer files."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken

#: How byte-level BPE vocabularies of this family cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a rank file (`.tiktoken`) or a tokenizer description (`.json`).

    In the JSON form each byte is written as a printable character: itself where
    it is printable, else the next free character from code point 256 on.
    """
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in printable]
    as_byte = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(as_byte[c] for c in token): rank for token, rank in content["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=4)
def load_encoding(path: str, added_tokens: bool = False) -> tiktoken.Encoding:
    """An encoder that takes special tokens' strings in a text as ordinary text.

    With `added_tokens` it knows those that a tokenizer description (`.json`) adds to its vocabulary.
    """
    added = {}
    if added_tokens and path.endswith(".json"):
        with open(path, encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens=added)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that a step's own arrays stay small whatever Spark's batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
