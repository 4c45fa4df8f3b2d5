"""Serialize NumPy arrays to compressed bytes, which Spark can cache and shuffle without per-element overhead."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def pack_array(array: np.ndarray, codec: str = "lz4") -> bytes:
    """Serialize an array losslessly. Compression is best when similar values are adjacent along the last axis."""
    data = pa.py_buffer(np.ascontiguousarray(array).reshape(-1).view(np.uint8))
    return pickle.dumps(
        (
            array.dtype.str,
            array.shape,
            codec,
            data.size,
            pa.compress(data, codec, asbytes=True),
        )
    )


def unpack_array(packed: bytes | pa.Buffer) -> np.ndarray:
    """Deserialize the output of `pack_array` into a read-only array."""
    dtype, shape, codec, size, data = pickle.loads(packed)
    return np.frombuffer(pa.decompress(data, size, codec, asbytes=True), dtype).reshape(
        shape
    )


def pack_rows(
    rows: Iterable[np.ndarray], dtype: np.dtype, shape: tuple[int, ...]
) -> bytes:
    """Serialize a matrix, or a vector as one row. Rows are compressed individually so that they can be streamed."""
    packed = list(map(pack_array, rows))
    return b"".join([pickle.dumps((dtype.str, shape, list(map(len, packed)))), *packed])


def get_packed_dtype_and_shape(
    packed: bytes | pa.Buffer,
) -> tuple[np.dtype, tuple[int, ...]]:
    """Read the dtype and shape from the header written by `pack_rows`."""
    dtype, shape, _ = pickle.loads(packed)
    return np.dtype(dtype), shape


def each_row(packed: bytes | pa.Buffer) -> Iterator[np.ndarray]:
    """Iterate over the rows serialized by `pack_rows`, decompressing one at a time."""
    *_, sizes = pickle.loads(packed)
    offsets = itertools.accumulate(sizes, initial=len(packed) - sum(sizes))
    return (
        unpack_array(packed[start:end]) for start, end in itertools.pairwise(offsets)
    )


def unpack_rows(packed: bytes | pa.Buffer) -> np.ndarray:
    """Deserialize the output of `pack_rows` into a single read-only array."""
    dtype, shape = get_packed_dtype_and_shape(packed)
    array = np.empty(shape, dtype)
    for out_row, row in zip(np.atleast_2d(array), each_row(packed)):
        out_row[:] = row
    array.flags.writeable = False
    return array
