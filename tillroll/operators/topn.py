"""The first n distinct order lines in a given order, without a full shuffle.

A top-n over rows that may hold many exact copies of one line cannot use a
plain ``dense_rank`` limit: copies tie, so a heavily repeated line near the
top would carry all its copies into the single final task.  Instead every
partition keeps only its own first ``n`` *distinct* lines (copies are
adjacent once sorted by the full key, which ends in order_id), in Arrow, as
its batches stream past; at most ``n`` rows per partition then meet in one
small ordered step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_distinct(table: pa.Table, keys: list[tuple[str, str]], n: int) -> pa.Table:
    if table.num_rows == 0:
        return table
    ordered = table.take(pc.sort_indices(table, sort_keys=keys))
    ids = ordered.column("order_id").to_numpy(zero_copy_only=False)
    first_copy = np.ones(len(ids), dtype=bool)
    first_copy[1:] = ids[1:] != ids[:-1]
    return ordered.filter(pa.array(first_copy)).slice(0, n)


def first_distinct_lines(rows: DataFrame, order: list[tuple[str, bool]], n: int) -> DataFrame:
    """The first ``n`` distinct lines of ``rows`` by ``order`` = [(column, ascending), ...].

    ``order`` must end with order_id, which identifies a line; rows sharing an
    order_id must be identical.
    """
    if not order or order[-1][0] != "order_id":
        raise ValueError("the order must end with order_id")
    keys = [(c, "ascending" if asc else "descending") for c, asc in order]
    schema = rows.schema

    def local_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: pa.Table | None = None
        for batch in batches:
            current = pa.Table.from_batches([batch])
            merged = current if best is None else pa.concat_tables([best, current])
            best = _first_distinct(merged, keys, n)
        if best is not None:
            yield from best.to_batches()

    candidates = rows.mapInArrow(local_first, schema)
    sort_cols = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    # At most n rows per partition reach this step.
    return candidates.dropDuplicates(["order_id"]).orderBy(*sort_cols).limit(n)
