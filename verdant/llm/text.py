"""Texts as flat byte arrays: batches cut by bytes, and words found for a whole batch at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4 << 20

# ASCII white space separates words; every other byte belongs to one.
PLAIN_WORD = np.ones(256, bool)
PLAIN_WORD[[9, 10, 11, 12, 13, 32]] = False

# Digits, ASCII letters and every byte of a non-ASCII character make up a word.
LETTER_WORD = np.zeros(256, bool)
LETTER_WORD[48:58] = LETTER_WORD[65:91] = LETTER_WORD[97:123] = LETTER_WORD[128:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a batch of texts; those of text i are ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray  # place of each word in ``distinct``
    distinct: pa.Array  # the different words, as bytes
    bounds: np.ndarray
    starts: np.ndarray  # first byte of each word in the batch's data
    ends: np.ndarray  # the byte after its last


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets between its texts; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(offsets) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut ``data`` into values of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """The words of each text: longest runs of ``word_bytes``, never across two texts."""
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    kept = data[inside]
    found = byte_array(LOWER[kept] if lower else kept, ends - starts).dictionary_encode()
    return Words(found.indices.to_numpy().astype(np.int64), found.dictionary, np.searchsorted(starts, offsets), starts, ends)


def byte_slices(batch: pa.RecordBatch, text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, or a single row."""
    if not batch.num_rows:
        return
    _, offsets = flat_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def map_texts(docs: DataFrame, columns: list[str], kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, most: int = SLICE_BYTES) -> DataFrame:
    """Apply ``kernel`` to the given columns, the last of which is the text, in slices of about ``most`` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, len(columns) - 1, most):
                yield kernel(part)

    return docs.select(*columns).mapInArrow(run, schema)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def place_of(docs: DataFrame, column: str | None) -> int | None:
    """The position of a column, or None if the table does not have it."""
    return docs.columns.index(column) if column in docs.columns else None


def with_texts(part: pa.RecordBatch, changed: dict[int, str], text: int, length: int | None) -> pa.RecordBatch:
    """The batch with new texts in some rows, and with their number of characters in the column ``length``."""
    if not changed:
        return part
    columns = list(part.columns)
    for at, value in ((text, lambda t: t), (length, len)):
        if at is not None:
            values = columns[at].to_pylist()
            for row, own in changed.items():
                values[row] = value(own)
            columns[at] = pa.array(values, columns[at].type)
    return pa.RecordBatch.from_arrays(columns, schema=part.schema)
