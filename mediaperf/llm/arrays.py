"""Helpers for converting between Arrow columns and flat NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary column, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values`` between consecutive bounds."""
    offsets = pa.array(np.asarray(bounds, np.int64) * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive identical rows. All columns must have the same length."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment in double precision. Empty segments sum to zero."""
    sums = np.zeros(len(bounds) - 1)
    is_nonempty = bounds[:-1] < bounds[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items whose total size is at most ``max_size``. An oversized item gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Spark's record batches by a column's byte size, to limit working memory when rows are large."""
    for batch in batches:
        for row_slice in chunk_by_size(
            np.diff(flatten_bytes(batch[column])[1]), max_bytes
        ):
            yield batch[row_slice]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, including the end offset, padding with zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function that distributes 64-bit values evenly."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER
    return values


def approximate_word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. Suitable only for candidate generation."""
    windows = sliding_uint64(data)
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = np.uint64(64) - np.uint64(8) * np.minimum(lengths, 8)
    prefix = (windows[starts] << excess_bits) >> excess_bits
    suffix = windows[np.maximum(ends - 8, starts)] << excess_bits
    return mix64(mix64(prefix) + suffix + lengths)


def ngram_hashes(
    values: np.ndarray, offsets: Iterable[int], n_grams: int
) -> np.ndarray:
    """Compute a polynomial hash of the values at ``offsets`` relative to each of the first ``n_grams`` positions."""
    hashes = np.zeros(n_grams, np.uint64)
    for offset in offsets:
        hashes += values[offset : offset + n_grams]
        hashes *= HASH_MULTIPLIER
    return hashes
