"""Training data cached as blocks of arrays, with scans shared across model fits.

Every statistic the models train on is a sum over rows: a histogram, a gradient or a Gram matrix. A fit is a generator
that yields a `ScanRequest` and receives the aggregated result. `run_in_lockstep` can therefore combine any number of
fits, so that one Spark job serves all folds and candidates. The size of an aggregate depends on the features, never on
the row count.
"""

from __future__ import annotations

import functools
import math
import pickle
import time
from collections.abc import Callable, Collection, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from tablewright.functions.packing import (
    each_row,
    pack_rows,
    get_packed_dtype_and_shape,
    unpack_rows,
)
from tablewright.operators.tiles import to_matrix, iter_slices
from tablewright.runtime import map_concurrently, materialize

# Named arrays whose last axis indexes the rows.
Block = Mapping[str, np.ndarray]
# Returns an array, or nested lists of arrays, that can be summed across blocks.
Kernel = Callable[[Block], Any]

# Each scan launches one task per partition, so blocks should not be tiny, but they should still fit in the CPU cache.
_FEWEST_BLOCK_ROWS = 12_000
_MOST_BLOCK_VALUES = 2**22
_MOST_SMALL_PARTITIONS = 64
_BLOCKS_PER_PARTITION = 4
_FAN_IN, _TASKS_PER_CORE = 16, 2
_SLICE_VALUES = 2**17


@dataclass(frozen=True)
class ScanRequest:
    """A request to sum ``kernel`` over all blocks, reading only the arrays named in ``reads``.

    The arrays in ``keeps`` are computed first, from the same inputs, and are cached for later scans in the same run.
    """

    reads: Collection[str]
    kernel: Kernel
    keeps: Mapping[str, Kernel] = field(default_factory=dict)


Result = TypeVar("Result")
Fit = Generator[ScanRequest, Any, Result]


@dataclass(frozen=True)
class TrainingView:
    """One fit's view of the blocks: the ``features`` stored in the arrays ``parts``, excluding the fold ``left_out``.

    If ``subset`` is set, it names a boolean array that selects the training rows instead.
    """

    features: Sequence[str]
    parts: Sequence[str]
    left_out: int | None = None
    subset: str | None = None

    @property
    def key(self) -> str | int | None:
        """The identifier that distinguishes this view from other views of the same blocks."""
        return self.subset or self.left_out

    @property
    def bins(self) -> str:
        """The name of the array that holds the binned features."""
        return f"bins_{self.key}"

    def scan(self, kernel: Kernel, *array_names: str) -> ScanRequest:
        """Build a scan request that reads the given arrays in addition to the labels and folds."""
        return ScanRequest(
            {"label", "fold", self.subset, *array_names} - {None}, kernel
        )

    def values(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Return a (features, rows) matrix for the rows selected by the mask ``rows``. Missing values are NaN."""
        indices = np.flatnonzero(rows)
        values = np.empty((len(self.features), len(indices)))
        for feature_values, column in zip(values, self.columns(block), strict=True):
            feature_values[:] = column.take(indices)
        return values

    def in_slices(
        self, block: Block, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and `values` of the selected rows, in slices small enough to fit in the CPU cache."""
        indices = np.flatnonzero(rows)
        for slice_indices in (
            iter_slices(indices, _SLICE_VALUES // max(len(self.features), 1))
            if len(indices)
            else [indices]
        ):
            yield slice_indices, np.concatenate(
                [block[part].take(slice_indices, axis=1) for part in self.parts]
            )

    def learning_sum(
        self, kernel: Callable[[np.ndarray, np.ndarray], Any]
    ) -> ScanRequest:
        """Build a scan request that sums ``kernel(values, labels)`` over slices of the training rows."""

        def sum_slices(block: Block) -> Any:
            slices = self.in_slices(block, self.learning(block))
            return functools.reduce(
                _add_results,
                (kernel(values, block["label"][indices]) for indices, values in slices),
            )

        return self.scan(sum_slices, *self.parts)

    def columns(self, block: Block) -> Iterator[np.ndarray]:
        """Yield each feature's values for all rows. A packed block is unpacked one feature at a time."""
        for part in self.parts:
            yield from (
                each_row(block.cells[part])
                if isinstance(block, _PackedBlock)
                else block[part]
            )

    def held_out(self, block: Block) -> np.ndarray:
        if self.subset:
            return ~block[self.subset]
        return block["fold"] == (-1 if self.left_out is None else self.left_out)

    def learning(self, block: Block) -> np.ndarray:
        return ~self.held_out(block)


class RowBlocks:
    """A cached DataFrame with one row per block and one column per compressed array. Use it as a context manager."""

    def __init__(self, table: DataFrame, num_partitions: int):
        self._table = table.persist()
        self._partitions = num_partitions
        self._read = functools.cache(lambda names: table.select(*sorted(names)))

    @classmethod
    def pack(cls, rows: DataFrame, count: int, width: int) -> RowBlocks:
        """Pack ``count`` rows into blocks. Each has a unique ``id`` and ``width`` values in numeric and array columns.

        The layout depends only on the ids, so every aggregate, and therefore every model, is deterministic regardless
        of input order or cluster size.
        """
        num_blocks = max(
            min(count // _FEWEST_BLOCK_ROWS, _MOST_SMALL_PARTITIONS),
            count * width // _MOST_BLOCK_VALUES + 1,
        )
        num_partitions = max(
            min(num_blocks, _MOST_SMALL_PARTITIONS),
            math.ceil(num_blocks / _BLOCKS_PER_PARTITION),
        )
        names = rows.columns

        def pack_group(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = dict(
                zip(
                    names,
                    zip(
                        *(
                            [
                                _pack_array(_column_to_numpy(batch[name]))
                                for name in names
                            ]
                            for batch in group
                        )
                    ),
                )
            )
            order = np.argsort(
                np.concatenate(list(map(unpack_rows, chunks["id"]))), kind="stable"
            )
            yield pa.record_batch(
                {
                    name: _to_binary_array(
                        _concat_packed_arrays(chunks.pop(name), order)
                    )
                    for name in names
                }
            )

        bucketed_df = rows.withColumn(
            "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
        )
        grouped = bucketed_df.repartitionById(num_partitions, "block").groupBy("block")
        return cls(
            grouped.applyInArrow(pack_group, _build_binary_schema(names)),
            num_partitions,
        )

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._table.unpersist()

    def with_arrays(self, array_kernels: Mapping[str, Kernel]) -> RowBlocks:
        """Return new blocks with added arrays. They are checkpointed, so a lost executor's partitions are just reread."""
        names = list(dict.fromkeys([*self._table.columns, *array_kernels]))

        def add_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in iter_slices(batch, 1)):
                (block,) = _iter_blocks([row])
                new_columns = {
                    name: _to_binary_array(_pack_array(compute(block)))
                    for name, compute in array_kernels.items()
                }
                yield pa.record_batch(
                    dict(zip(row.column_names, row.columns)) | new_columns
                )

        return RowBlocks(
            materialize(
                self._table.mapInArrow(add_arrays, _build_binary_schema(names))
            ),
            self._partitions,
        )

    def run(self, fit: Fit[Result]) -> Result:
        """Execute a fit's scan requests until it finishes, and return its result."""
        blocks, sums = self, None
        try:
            while True:
                scan = fit.send(sums)
                if scan.keeps:
                    previous_blocks, blocks = blocks, blocks.with_arrays(scan.keeps)
                    if previous_blocks is not self:
                        previous_blocks.release()
                sums = blocks.total(scan)
        except StopIteration as stop:
            return stop.value
        finally:
            if blocks is not self:
                blocks.release()

    def run_all(self, fits: Sequence[Fit[Result]]) -> list[Result]:
        """Run fits in lockstep, split into concurrent groups if there are too few partitions to keep all cores busy."""
        spark = self._table.sparkSession
        num_groups = min(
            max(
                _TASKS_PER_CORE
                * spark.sparkContext.defaultParallelism
                // self._partitions,
                1,
            ),
            len(fits),
        )
        results = map_concurrently(
            spark,
            lambda group: self.run(run_in_lockstep(fits[group::num_groups])),
            range(num_groups),
        )
        return [results[i % num_groups][i // num_groups] for i in range(len(fits))]

    def total(self, scan: ScanRequest) -> Any:
        """Sum a kernel over all blocks, using tree aggregation to limit the partial results merged at each step."""
        kernel = scan.kernel

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = functools.reduce(
                _add_results, map(kernel, _iter_blocks(batches)), None
            )
            yield pa.record_batch({"sums": [pickle.dumps(sums)]})

        partials_df = self._read(frozenset(scan.reads)).mapInArrow(
            sum_partition, "sums binary"
        )
        num_partitions = self._partitions
        while num_partitions > _FAN_IN:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            indexed_df = partials_df.withColumn("part", spark_partition_id())
            partials_df = indexed_df.repartitionById(
                num_partitions, "part"
            ).sortWithinPartitions("part")
            partials_df = partials_df.mapInArrow(_sum_partial_results, "sums binary")
        return functools.reduce(
            _add_results,
            (pickle.loads(row.sums) for row in partials_df.collect()),
            None,
        )

    def rows(self, scan: ScanRequest, schema: str) -> DataFrame:
        """Return a DataFrame of the Arrow batches that the kernel yields for each block."""
        kernel = scan.kernel

        def flat_map_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                yield from kernel(block)

        return self._read(frozenset(scan.reads)).mapInArrow(flat_map_blocks, schema)


def run_in_lockstep(fits: Sequence[Fit[Result]]) -> Fit[list[Result]]:
    """Combine several fits into one, so that all unfinished fits share each scan."""
    results = [None] * len(fits)
    sums_by_fit = dict.fromkeys(range(len(fits)))
    while True:
        scans = {}
        for i, sums in sums_by_fit.items():
            try:
                scans[i] = fits[i].send(sums)
            except StopIteration as stop:
                results[i] = stop.value
        if not scans:
            return results
        reads = {name for scan in scans.values() for name in scan.reads}
        array_kernels = {
            name: compute
            for scan in scans.values()
            for name, compute in scan.keeps.items()
        }
        kernel = functools.partial(
            _apply_kernels, [scan.kernel for scan in scans.values()]
        )
        sums_by_fit = dict(
            zip(scans, (yield ScanRequest(reads, kernel, array_kernels)))
        )


def run_with_deadline(deadline: float, fit: Fit[Result]) -> Fit[Result | None]:
    """Wrap a fit so that it returns None instead of starting a scan after ``deadline``, a `time.monotonic` value."""
    sums = None
    try:
        while True:
            scan = fit.send(sums)
            if time.monotonic() >= deadline:
                return None
            sums = yield scan
    except StopIteration as stop:
        return stop.value


class _PackedBlock(Mapping):
    """A block that lazily unpacks an array from ``cells`` when a kernel first accesses the full array."""

    def __init__(self, cells: Mapping[str, pa.Buffer]):
        self.cells, self._arrays = cells, {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._arrays:
            self._arrays[name] = unpack_rows(self.cells[name])
        return self._arrays[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.cells)

    def __len__(self) -> int:
        return len(self.cells)


def _apply_kernels(kernels: Sequence[Kernel], block: Block) -> list:
    return [kernel(block) for kernel in kernels]


def _add_results(one: Any, other: Any) -> Any:
    if one is None or other is None:
        return other if one is None else one
    return (
        list(map(_add_results, one, other))
        if isinstance(one, list)
        else np.add(one, other, dtype=np.float64)
    )


def _sum_partial_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = (
        pickle.loads(cell.as_buffer()) for batch in batches for cell in batch["sums"]
    )
    yield pa.record_batch(
        {"sums": [pickle.dumps(functools.reduce(_add_results, partials, None))]}
    )


def _column_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array with rows on the last axis."""
    return (
        to_matrix(column).T
        if pa.types.is_nested(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def _pack_array(array: np.ndarray) -> bytes:
    return pack_rows(np.atleast_2d(array), array.dtype, array.shape)


def _concat_packed_arrays(chunks: Sequence[bytes], order: np.ndarray) -> bytes:
    """Concatenate packed arrays along their last axis and reorder by ``order``, one feature at a time."""
    dtype, shape = get_packed_dtype_and_shape(chunks[0])
    features = (
        np.concatenate(parts).take(order) for parts in zip(*map(each_row, chunks))
    )
    return pack_rows(features, dtype, (*shape[:-1], len(order)))


def _to_binary_array(packed: bytes) -> pa.Array:
    """Wrap bytes in a single-row Arrow binary array without copying."""
    offsets = np.array([0, len(packed)], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield _PackedBlock(
                {name: batch[name][row].as_buffer() for name in batch.column_names}
            )


def _build_binary_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} binary" for name in names)
