"""Conversions between Arrow columns and flat NumPy arrays within a task, without per-row copies."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``max_size`` by at most their last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // max_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` of ``column``, which must have no nulls."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def binary_to_numpy(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of a binary or string column as a flat array, along with row offsets."""
    _, offsets_buffer, data_buffer = (
        large_array := column.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def numpy_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of :func:`binary_to_numpy`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
