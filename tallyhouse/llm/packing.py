"""Serialisation of arrays to compressed bytes, so that one Spark row can hold thousands of words or counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.arrays import list_array, string_array, string_bytes


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so that the high bytes take almost no space."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = (
        np.ascontiguousarray(numbers)
        .view(np.uint8)
        .reshape(-1, numbers.itemsize)
        .T[:width]
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *parts, stream.flush()])


def unpack_numbers(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress the output of `pack_numbers` into an array of `dtype`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    for i, plane in enumerate(planes):
        value_bytes[:, i] = plane
    return value_bytes.view(dtype).ravel()


def pack_batch(batch: pa.RecordBatch) -> list[bytes]:
    """Serialise a batch of non-null columns: strings, int32 lists, ascending uint64 fingerprints or int64 counts."""
    return [part for column in batch.columns for part in _pack_column(column)]


def unpack_batch(parts: Iterable[bytes], schema: pa.Schema) -> pa.RecordBatch:
    """Deserialise the output of `pack_batch` into a record batch with the given schema."""
    parts_iter = iter(parts)
    return pa.record_batch(
        [_unpack_column(parts_iter, field.type) for field in schema], schema=schema
    )


def _pack_column(column: pa.Array) -> list[bytes]:
    if pa.types.is_string(column.type):
        data, lengths = string_bytes(column)
        return [zstandard.compress(data.tobytes()), pack_numbers(lengths)]
    if pa.types.is_list(column.type):
        return [
            pack_numbers(column.flatten().to_numpy()),
            pack_numbers(column.value_lengths().to_numpy()),
        ]
    if pa.types.is_uint64(column.type):
        return [pack_numbers(np.diff(column.to_numpy(), prepend=np.uint64(0)))]
    return [pack_numbers(column.to_numpy())]


def _unpack_column(parts: Iterator[bytes], data_type: pa.DataType) -> pa.Array:
    if pa.types.is_string(data_type):
        return string_array(
            np.frombuffer(zstandard.decompress(next(parts)), np.uint8),
            unpack_numbers(next(parts)),
        )
    if pa.types.is_list(data_type):
        return list_array(
            unpack_numbers(next(parts), np.int32), unpack_numbers(next(parts))
        )
    if pa.types.is_uint64(data_type):
        return pa.array(np.cumsum(unpack_numbers(next(parts), np.uint64)))
    return pa.array(unpack_numbers(next(parts)))
