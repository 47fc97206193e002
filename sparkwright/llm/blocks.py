"""Cutting a stream of Arrow batches into blocks of bounded text size.

Operators that work on many texts at once (a shared vocabulary, one merge
replay) take a block at a time, so a task's memory follows the block size and
the longest single text, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """Tables of consecutive rows with about ``max_bytes`` of ``column`` each.

    A row is never cut, so one text longer than ``max_bytes`` makes a block.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, done + max_bytes - size, "left")) + 1
            stop = min(max(stop, start + 1), batch.num_rows)
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1]) - done
            start, done = stop, int(ends[stop - 1])
            if size >= max_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def texts_of(table: pa.Table, column: str) -> list[str]:
    """The column as Python strings; null is the empty text."""
    return [t or "" for t in table.column(column).to_pylist()]


def text_windows(text: bytes, max_bytes: int = 1 << 20) -> Iterator[bytes]:
    """A text in stretches that end at a blank or a line feed, so that no word
    is cut. A longer word makes a longer stretch."""
    start = 0
    while start < len(text):
        near = start + max_bytes
        stops = [p for p in (text.find(b" ", near), text.find(b"\n", near)) if p >= 0]
        stop = min(stops, default=len(text))
        yield text[start:stop]
        start = stop
