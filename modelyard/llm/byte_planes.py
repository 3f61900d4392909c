"""Compact byte-plane encoding for integer columns.

A *plane* holds the byte at one position of every value in a column. All-zero planes are omitted and
the rest are compressed sequentially, so small or sorted values compress well.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import zstandard

from modelyard.llm.batches import offsets_from_sizes

# Row count, column count, plane count and compressed size. The plane ids follow the header.
_HEADER = struct.Struct("<IBBI")
# Minimum row count at which a separate entropy coding table per plane is worth the overhead.
_MIN_ROWS_FOR_SEPARATE_TABLES = 512


def encode(columns: Sequence[np.ndarray], offsets: Iterable[int]) -> Iterator[bytes]:
    """Encode equal-length columns, yielding one segment per row range delimited by ``offsets``."""
    planes_by_id = {}
    for column_index, column in enumerate(columns):
        values = np.asarray(column).astype("<u8")
        for byte_index in range((int(values.max(initial=0)).bit_length() + 7) // 8):
            planes_by_id[8 * column_index + byte_index] = values.view(np.uint8)[
                byte_index::8
            ].copy()
    planes = np.array(list(planes_by_id.values()), np.uint8).reshape(
        len(planes_by_id), len(columns[0])
    )
    plane_ids = bytes(planes_by_id)
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise(offsets):
        payload = _compress(compressor, planes[:, start:end])
        yield _HEADER.pack(
            end - start, len(columns), len(plane_ids), len(payload)
        ) + plane_ids + payload


def decode(segments: Sequence[bytes]) -> np.ndarray:
    """Decode and concatenate one or more segments into a uint64 matrix of shape (columns, rows)."""
    headers = [_HEADER.unpack_from(segment) for segment in segments]
    offsets = offsets_from_sizes([header[0] for header in headers]).tolist()
    n_columns = headers[0][1]
    planes = np.zeros((8 * n_columns, offsets[-1]), np.uint8)
    used_plane_ids = set()
    decompressor = zstandard.ZstdDecompressor()
    for segment, (n_rows, _, n_planes, _), start in zip(
        segments, headers, offsets, strict=False
    ):
        plane_ids = list(segment[_HEADER.size : _HEADER.size + n_planes])
        data = np.frombuffer(
            decompressor.decompress(segment[_HEADER.size + n_planes :]), np.uint8
        )
        planes[plane_ids, start : start + n_rows] = data.reshape(n_planes, n_rows)
        used_plane_ids.update(plane_ids)
    matrix = np.zeros((n_columns, offsets[-1]), "<u8")
    for plane_id in used_plane_ids:
        matrix[plane_id // 8].view(np.uint8)[plane_id % 8 :: 8] = planes[plane_id]
    return matrix


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize integer arrays of arbitrary lengths into a single byte string."""
    return b"".join(
        segment for array in arrays for segment in encode([array], [0, len(array)])
    )


def unpack(data: bytes) -> Iterator[np.ndarray]:
    """Deserialize the output of :func:`pack`, yielding each array as uint64."""
    while data:
        end = _HEADER.size + sum(_HEADER.unpack_from(data)[2:])
        yield decode([data[:end]])[0]
        data = data[end:]


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    if planes.shape[1] < _MIN_ROWS_FOR_SEPARATE_TABLES:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])
