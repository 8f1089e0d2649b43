"""Vectorised helpers for processing Arrow batches inside a task.

A ragged array is a flat array of values with ``offsets``: row i is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 3 * 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * 0x9E3779B97F4A7C15 + second)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to one of ``n_buckets`` equal-width ranges of the hash space."""
    return (((hashes >> 32) * n_buckets) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows where any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pad_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.StringArray:
    return pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )


def chunk_slices(
    columns: Iterable[pa.Array], chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_size`` bytes or list items to bound memory usage."""
    row_sizes = 1
    for column in columns:
        if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        elif not pa.types.is_primitive(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        group_start_mask(lengths_to_offsets(row_sizes)[:-1] // chunk_size)
    )
    for start, end in pairwise([*starts, len(row_sizes)]):
        yield slice(start, end)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Batches:
    for batch in batches:
        yield from (batch[chunk] for chunk in chunk_slices(batch.columns, chunk_size))
        pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of rows at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
