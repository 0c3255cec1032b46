"""Packing documents into training sequences of a fixed length.

Every task packs the documents of its partition as they come, so nothing is
shuffled.  Whole windows of a long document are sequences of their own.  The rest
goes by the sum-of-squares rule: an array counts the partly filled windows at
each fill level, and a document is placed where the sum of the squared counts
grows least, which keeps windows of all levels at hand.  Windows still open at the
end are run together, cutting documents where a sequence is full; what remains is
laid out in sequences as long as powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.vocabulary import load_encoding, slices, vocabulary_path

#: doc_id, start, ids, doc_tokens
Piece = tuple[int, int, np.ndarray, int]


class Packer:
    """Packs pieces into windows of `length` tokens, holding at most about `held_tokens` tokens in open windows."""

    def __init__(self, length: int, first_id: int = 0, held_tokens: int = 4_000_000):
        self.length = length
        self.next_id = first_id
        self.held_tokens = held_tokens
        self.held = 0
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def _closed(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def best_level(self, size: int) -> int:
        """The fill level to add `size` tokens to; 0 opens a window. Of equal levels the fullest."""
        counts = self.counts
        grown = 2 * counts[size:] + 1
        grown[-1] = 0  # a full window is closed and counts no more
        grown[1:] -= 2 * counts[1 : self.length + 1 - size] - 1
        grown[1:][counts[1 : self.length + 1 - size] == 0] = np.iinfo(np.int64).max
        return self.length - size - int(np.argmin(grown[::-1]))

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        """Place a document; yields the pieces of the sequences that it closes."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            yield from self._closed([(doc_id, start, ids[start : start + self.length], len(ids))])
        size = len(ids) - whole
        if not size:
            return
        level = self.best_level(size)
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append((doc_id, whole, ids[whole:].copy(), len(ids)))
        if level + size == self.length:
            self.held -= level
            yield from self._closed(window)
            return
        self.held += size
        self.open[level + size].append(window)
        self.counts[level + size] += 1
        if self.held > self.held_tokens:
            yield from self._run_together(final=False)

    def _run_together(self, final: bool) -> Iterator[tuple]:
        """Fill sequences from the open windows, the fullest first, cutting pieces at their ends."""
        pieces = [piece for level in reversed(self.open) for window in level for piece in window]
        left = self.held
        self.open, self.held = [[] for _ in range(self.length)], 0
        self.counts[:] = 0
        room = self.length
        window: list[Piece] = []
        for doc_id, start, ids, doc_tokens in pieces:
            while len(ids):
                if not window:
                    room = self.length if left >= self.length or not final else 1 << (left.bit_length() - 1)
                part, ids = ids[:room], ids[room:]
                window.append((doc_id, start, part, doc_tokens))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield from self._closed(window)
                    window = []
        if window:
            self.held = self.length - room
            self.open[self.held].append(window)
            self.counts[self.held] = 1

    def finish(self) -> Iterator[tuple]:
        yield from self._run_together(final=True)


PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's ids (binary: little-endian unsigned 32-bit).

    A document is the ids of its text, then `end_id`; a null text counts as empty.  The
    vocabulary's added tokens count as such where a text holds their strings.
    Each id lies in one piece, pieces lie gapless from offset 0 in their sequence,
    and repeated rows are packed each on their own.  Sequences are numbered by task.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(vocabulary, added_tokens=True).encode_to_numpy
        packer = Packer(length, TaskContext.get().partitionId() << 36)
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
            rows.clear()
            return pa.record_batch(columns, schema=schema)

        for part in slices(batches):
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = np.append(encode(text or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
                rows.extend(packer.add(doc_id, ids))
            if rows:
                yield batch()
        for row in packer.finish():
            rows.append(row)
            if len(rows) == 4096:
                yield batch()
        if rows:
            yield batch()

    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in map(str.split, PIECES.split(","))])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
