"""Top-k vector matching within tiles, used by nearest-neighbour and catalog search.

Spark co-locates a tile's members (candidate vectors) and probes (query vectors) in one task. The task compares
them by matrix multiplication and emits only each probe's best matches, so candidate pairs are never
materialised as rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, lit, sequence, shiftleft
from pyspark.sql.types import StructType

from tablewright.functions.draws import random_index
from tablewright.operators.joins import broadcast_if_small
from tablewright.runtime import materialize

# Probe indices, member indices and match scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
# Takes a tile's member vectors and returns a function that matches a batch of probes against them.
Matcher = Callable[[np.ndarray], Callable[[pa.RecordBatch], Matches]]
TileFunction = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
]

MAX_MATRIX_ENTRIES = 2**19
_MAX_PAIRS_PER_BATCH = 4096


def match_in_tiles(
    members: DataFrame, probes: DataFrame, matcher: Matcher, score_col: str
) -> DataFrame:
    """Return one row per match, with the probe's and member's payload columns and the score in ``score_col``.

    Both inputs must have ``tile`` and ``vector`` columns. All other columns are payload, and their names must
    not overlap. Each tile's members are held in memory, sorted by the first payload column, so callers must
    limit the tile size. Probes are streamed.
    """
    member_columns, probe_columns = (
        [name for name in df.columns if name not in ("tile", "vector")]
        for df in (members, probes)
    )

    def match_tile(
        member_batch: pa.RecordBatch, probe_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        match = matcher(to_matrix(member_batch["vector"]))
        payload = member_batch.select(member_columns)
        for probe_batch in probe_batches:
            for chunk in iter_slices(
                probe_batch, MAX_MATRIX_ENTRIES // member_batch.num_rows
            ):
                probe_indices, member_indices, scores = match(chunk)
                columns = [
                    *chunk.select(probe_columns).take(probe_indices).columns,
                    *payload.take(member_indices).columns,
                ]
                yield pa.record_batch(
                    [*columns, pa.array(scores)],
                    [*probe_columns, *member_columns, score_col],
                )

    schema = (
        _union_members_and_probes(members, probes)
        .select(*probe_columns, *member_columns, lit(0.0).alias(score_col))
        .schema
    )
    return map_tiles(members, probes, member_columns[0], match_tile, schema)


def map_tiles(
    members: DataFrame,
    probes: DataFrame,
    sort_col: str,
    func: TileFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each tile's members (held in memory, sorted by ``sort_col``) and its streamed probes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tile = None
        for (tile, is_probe), group in itertools.groupby(
            _split_batches_by_tile_and_side(batches), key=_get_tile_and_side
        ):
            if not is_probe:
                current_tile = tile
                member_batch = pa.concat_batches(list(group))
            elif tile == current_tile:
                yield from func(member_batch, group)

    sorted_df = (
        _union_members_and_probes(members, probes)
        .repartition("tile")
        .sortWithinPartitions("tile", "is_probe", sort_col)
    )
    return sorted_df.mapInArrow(process_partition, schema)


def split_skewed_tiles(
    members: DataFrame,
    probes: DataFrame,
    probe_id_col: str,
    max_probes: int,
    probe_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed tiles so that each gets at most about ``max_probes`` probes, replicating members for every salt.

    If one row represents several probes, pass ``probe_counts`` with the number of ``points`` sent to each ``tile``.
    """
    probe_counts = (
        probes.select("tile", lit(1).alias("points"))
        if probe_counts is None
        else probe_counts
    )
    salt_counts = probe_counts.groupBy("tile").agg(
        ceil(F.sum("points") / max_probes).alias("_copies")
    )
    skewed_tiles = broadcast_if_small(materialize(salt_counts.where("_copies > 1")))
    n_salts = coalesce("_copies", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_tiles, "tile", "left").withColumn("_copy", salt)
        return salted.withColumn("tile", col("tile") + shiftleft("_copy", 40)).select(
            df.columns
        )

    all_salts = explode(sequence(lit(0), n_salts - 1))
    random_salt = random_index(n_salts, probe_id_col, "copy")
    return add_salt(members, all_salts), add_salt(probes, random_salt)


def select_lowest_cost_k(
    approx_costs: np.ndarray,
    tolerance: np.ndarray | float,
    exact_cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    k: int,
    max_cost: np.ndarray | float = np.inf,
) -> Matches:
    """Select the ``k`` lowest-cost columns in each row, up to ``max_cost``. Ties go to the lower column index.

    Rounding error in a matrix product varies by position, so ``approx_costs``, which is accurate to within
    ``tolerance``, is only used to shortlist candidates. ``exact_cost_fn`` then rescores each (row, column) pair.
    """
    margin = np.broadcast_to(2 * tolerance, len(approx_costs))
    is_candidate = approx_costs <= (max_cost + margin)[:, None]
    rows_to_prune = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 2 * k)
    if len(rows_to_prune):
        row_costs = approx_costs[rows_to_prune]
        is_candidate[rows_to_prune] = (
            row_costs
            <= (
                np.partition(row_costs, k - 1, axis=1)[:, k - 1] + margin[rows_to_prune]
            )[:, None]
        )
    rows, columns = np.divmod(np.flatnonzero(is_candidate), approx_costs.shape[1])
    exact_costs = np.empty(len(rows))
    for start in range(0, len(rows), _MAX_PAIRS_PER_BATCH):
        batch = slice(start, start + _MAX_PAIRS_PER_BATCH)
        exact_costs[batch] = exact_cost_fn(rows[batch], columns[batch])
    top_k = np.lexsort((columns, exact_costs, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return rows[top_k], columns[top_k], exact_costs[top_k]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to rows of a float64 matrix, or binary values to rows of a uint8 matrix."""
    if pa.types.is_nested(vectors.type):
        values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    else:
        values = np.frombuffer(b"".join(vectors.to_pylist()), np.uint8)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow binary array, which Spark can transfer without per-element processing."""
    return pa.array(list(map(bytes, matrix)), pa.binary())


def iter_slices(
    rows: pa.RecordBatch | np.ndarray, size: int
) -> Iterator[pa.RecordBatch | np.ndarray]:
    """Iterate over consecutive slices of at most ``size`` rows. A ``size`` below 1 is treated as 1."""
    size = max(size, 1)
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _union_members_and_probes(members: DataFrame, probes: DataFrame) -> DataFrame:
    members = members.withColumn("is_probe", lit(False))
    probes = probes.withColumn("is_probe", lit(True))
    return members.unionByName(probes, allowMissingColumns=True)


def _split_batches_by_tile_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever ``tile`` or ``is_probe`` changes."""
    for batch in batches:
        boundaries = {
            end
            for name in ("tile", "is_probe")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        yield from (
            batch[start:end]
            for start, end in itertools.pairwise([0, *sorted(boundaries)])
        )


def _get_tile_and_side(piece: pa.RecordBatch) -> tuple[object, bool]:
    return piece["tile"][0].as_py(), piece["is_probe"][0].as_py()
