"""Reading groups of sorted rows as a stream inside a task, however many rows a group has."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Groups of consecutive rows that agree in the first ``keys`` columns, with their rows as tuples.

    Only one batch is held at a time, so a group may be larger than memory.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[:keys])


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of ``size``."""
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema.names)
