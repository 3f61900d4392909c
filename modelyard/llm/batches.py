"""Helpers for passing Arrow text batches to NumPy code in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from modelyard.tasks import Batches, ship_package

CHUNK_BYTES = 2**20


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous layout, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. ``offsets`` must run from 0 to ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(value, sorted indices)`` for each distinct value in an array of small non-negative integers."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    for start, end in pairwise(run_offsets(downcast[order])):
        yield int(downcast[order[start]]), order[start:end]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_text_batches(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of about ``chunk_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for start, end in _chunk_ranges(batch["text"], chunk_bytes):
            yield batch.slice(start, end - start)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole texts. It must return one value per text."""
    ship_package(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        ranges = _chunk_ranges(texts, chunk_bytes)
        return pa.concat_arrays([func(texts[start:end]) for start, end in ranges])

    return arrow_udf(apply_in_chunks, return_type)(col(text_col).cast("string"))


def _chunk_ranges(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    starts = offsets_from_sizes(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return pairwise(run_offsets(starts // chunk_bytes).tolist())
