"""Walking Arrow batches in small slices, so that a task holds few long texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS_PER_SLICE = 256


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_PER_SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, at most ``rows`` per batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def raw_texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    """The UTF-8 bytes of a text column; a null reads as an empty text."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]


def texts(batch: pa.RecordBatch, column: int) -> list[str]:
    """A text column as strings; a null reads as an empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]
