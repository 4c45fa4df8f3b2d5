"""Pack small fixed-size records so that Spark shuffles one binary row per chunk and shard instead of one per record."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import counts_to_offsets, to_binary_array

SHARD_BYTES = 2**23
PACKED_SHARD_SCHEMA = "shard int, rows binary"


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive record arrays into chunks of at least ``target_bytes``. The last may be smaller, but not empty."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        if (buffered_bytes := buffered_bytes + array.nbytes) >= target_bytes:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def pack_by_shard(
    records: np.ndarray, hashes: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Hash-partition the records and return one `PACKED_SHARD_SCHEMA` row per non-empty shard."""
    shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
    nonempty_shards, counts = np.unique(shard_ids, return_counts=True)
    payloads = to_binary_array(
        records[np.argsort(shard_ids, kind="stable")].tobytes(),
        records.itemsize * counts_to_offsets(counts),
    )
    return pa.record_batch(
        {"shard": nonempty_shards.astype(np.int32), "rows": payloads.cast(pa.binary())}
    )
