"""Helpers for running NumPy and Arrow code over text columns in size-limited slices.

Variable-length rows are stored as a flat array plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MEGABYTE = 1 << 20


def slice_by_size(sizes: np.ndarray, target_size: int = MEGABYTE) -> Iterator[slice]:
    """Yield consecutive row ranges whose ``sizes`` sum to about ``target_size``. Oversized rows are never split."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, slice_bytes: int = MEGABYTE) -> Iterator[slice]:
    """Yield consecutive row ranges of about ``slice_bytes`` each, without splitting a text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def batched_text_udf(
    compute: Callable[..., pa.Array], returns: str, slice_bytes: int = MEGABYTE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``compute`` on slices of its input columns. The first column must be text."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_texts(columns[0], slice_bytes):
                # Copy each slice, because Arrow's if_else misreads string arrays with a non-zero offset.
                yield compute(
                    *(pa.concat_arrays([column[row_slice]]) for column in columns)
                )

    return F.arrow_udf(process_batches, returns)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their row offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and row ``offsets`` without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to one binary value."""
    return binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to one list."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of ``lists`` and their row offsets. Nulls are treated as empty lists."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, along with the new row offsets."""
    sorted_values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_values[start:stop].sort()
    is_first = np.ones(len(sorted_values) + 1, bool)
    is_first[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return sorted_values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def find_split_offsets(
    data: np.ndarray, offsets: np.ndarray, split_table: np.ndarray
) -> np.ndarray:
    """Return ``offsets`` plus every position between two bytes where ``split_table[256 * first + second]`` is true."""
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_split[offsets] = True
    return np.flatnonzero(is_split)
