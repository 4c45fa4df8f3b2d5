"""NumPy and Arrow helpers for kernels that work on many texts at once."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: Sequence[np.ndarray]) -> np.ndarray:
    """One hash for each tuple of hashes, in which their order counts."""
    total = hashes[0].astype(np.uint64)
    for following in hashes[1:]:
        total *= GOLDEN_RATIO_64
        total += following
    return mix_hashes(total)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """One value for each run of ``width`` values, by merging two overlapping runs of up to half that length."""
    covered = 1
    while step := min(covered, width - covered):
        values = merge(values[:-step], values[step:])
        covered = covered + step
    return values


def find_minimizers(
    hashes: np.ndarray, width: int, wanted: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """The place of the least of each ``wanted`` run of ``width`` hashes, by their top half and leftmost on a tie."""
    placed = hashes & np.uint64(2**64 - 2**32)
    placed |= np.arange(len(hashes), dtype=np.uint64)
    places = sliding_reduce(placed, width, np.minimum)[wanted].astype(np.uint32)
    return np.concatenate(
        [places[:1], places[1:][places[1:] != places[:-1]]], dtype=np.int64
    )


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The integers ``start, start + 1, ...`` of each run, laid end to end."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def owners(counts: np.ndarray) -> np.ndarray:
    """For runs laid end to end, the run that each item belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The runs of values as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """The bytes between each pair of neighbouring bounds, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def get_byte_offsets(strings: pa.Array) -> np.ndarray:
    """Where each byte string starts when they are laid end to end, and where the last one ends."""
    return counts_to_offsets(pc.binary_length(strings).to_numpy())


def rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one byte string."""
    bounds = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return to_binary_array(matrix.tobytes(), bounds).cast(pa.binary())


def concat_bytes(strings: pa.Array) -> np.ndarray:
    """Byte strings laid end to end."""
    whole = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), np.array([0, len(strings)])), b""
    )
    return np.frombuffer(whole[0].as_py(), np.uint8)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices that exceed the limit by one row's weight at most."""
    cuts = np.flatnonzero(np.diff(counts_to_offsets(weights)[:-1] // limit)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *cuts.tolist(), len(weights)])
    )


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Whole texts as UTF-8, in chunks of about ``limit`` bytes, which bounds a kernel's memory. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for rows in slice_by_weight(pc.binary_length(texts).to_numpy(), limit):
        yield rows, texts[rows].to_pylist()
    # Workers outlive their tasks, and Arrow would otherwise keep their largest batch's memory for good.
    pa.default_memory_pool().release_unused()


def apply_to_texts(
    kernel: Callable[[list[bytes]], pa.Array],
    text: Column | str,
    returns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column computed by a kernel that gives one value for each text of a chunk."""

    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    in_chunks.__name__ = kernel.__name__
    return arrow_udf(in_chunks, returns)(text)
