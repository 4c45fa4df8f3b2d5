"""Cluster buckets of candidate sets by exact Jaccard similarity, without materializing candidate pairs as rows.

A bucket's smallest node is its hub. Buckets with the same hub form a hub group, so every candidate pair falls within
one hub group. Each group is processed as a tile: a single task compares its full shingle sets by matrix
multiplication and emits a spanning forest.

A group too large for one task is first split into slices that each include the hub, which resolves a million
near-duplicates in linear time. Only groups that still span several components are processed further, and an upper
bound on overlap prunes most of their members. The rest are compared in tiles, so no edge is missed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    mode,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tablewright.llm.arrays import concat_bytes, owners
from tablewright.llm.cells import (
    PACKED_SHARD_SCHEMA,
    SHARD_BYTES,
    pack_by_shard,
    coalesce_arrays,
)
from tablewright.llm.components import connected_components
from tablewright.operators.joins import broadcast_if_small
from tablewright.runtime import (
    materialize,
    materialize_as_parquet,
    get_compute_partition_count,
)

# A set's weight is its shingle count plus a fixed overhead, so the tile weight also bounds the number of members.
TILE_WEIGHT = 4_000_000
_SET_OVERHEAD = 10_000

_KEY_ROW_DTYPE = np.dtype([("key", np.int64), ("node", np.int64), ("settled", bool)])
_MAX_MATRIX_CELLS = 2**22
_TILES_PER_BATCH = 2_000


def drop_singleton_keys(
    keyed_df: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Keep only the ``key``, ``node`` rows with a duplicate key. The input must be materialized and keyed by hashes.

    Rows are packed and shuffled to shards of about ``shard_bytes``. A key that repeats within a chunk of rows is marked
    ``settled`` before the shuffle. Only one of its rows goes to the key's shard and the rest are spread evenly, so a
    hot key does not cause skew.
    """
    num_partitions = get_compute_partition_count(keyed_df.sparkSession)
    num_shards = max(
        num_partitions,
        math.ceil(keyed_df.count() * _KEY_ROW_DTYPE.itemsize / shard_bytes),
    )

    def to_records(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.zeros(len(batch), _KEY_ROW_DTYPE)
        rows["key"], rows["node"] = batch["key"].to_numpy(), batch["node"].to_numpy()
        return rows

    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_arrays(map(to_records, batches), shard_bytes):
            chunk = chunk[np.argsort(chunk["key"])]
            keys, chunk["settled"] = chunk["key"], _has_equal_neighbor(chunk["key"])
            is_repeat = np.append(False, keys[1:] == keys[:-1])
            yield pack_by_shard(
                chunk, keys + is_repeat * np.arange(len(chunk)), num_shards
            )

    def keep_duplicate_keys(shard: pa.Table) -> pa.Table:
        rows = concat_bytes(shard["rows"].combine_chunks()).view(_KEY_ROW_DTYPE)
        order = np.argsort(rows["key"])
        duplicate_indices = order[
            rows["settled"][order] | _has_equal_neighbor(rows["key"][order])
        ]
        return pa.table(
            {
                "key": rows["key"][duplicate_indices],
                "node": rows["node"][duplicate_indices],
            }
        )

    sharded_df = keyed_df.mapInArrow(shard_keys, PACKED_SHARD_SCHEMA).repartitionById(
        num_partitions, "shard"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        keep_duplicate_keys, "key long, node long"
    )


def _has_equal_neighbor(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.concatenate(
        [[False], sorted_values[1:] == sorted_values[:-1], [False]]
    )
    return equals_previous[:-1] | equals_previous[1:]


def link_buckets(
    keyed_df: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    threshold_pct: int,
    scratch_dir: str,
) -> DataFrame:
    """Link nodes with at least ``threshold_pct`` similarity and return each ``node``'s ``root``, as in `connected_components`.

    ``keyed_df`` holds distinct ``key``, ``node`` rows. ``add_shingles`` adds the ``shingles`` column to a DataFrame of
    ``node`` and ``hubs``, which contains only the nodes that share a key.
    """
    # Joining two materialized tables lets adaptive query execution split the skewed partition of a hot key.
    keyed_df = materialize_as_parquet(keyed_df, scratch_dir)
    buckets_df = keyed_df.groupBy("key").agg(
        F.min("node").alias("hub"), count("*").alias("members")
    )
    node_hubs_df = keyed_df.join(
        materialize_as_parquet(
            buckets_df.where("members > 1").drop("members"), scratch_dir
        ),
        "key",
    )
    sets_df = add_shingles(
        materialize(node_hubs_df.groupBy("node").agg(collect_set("hub").alias("hubs")))
    )
    sets_df = materialize_as_parquet(
        sets_df.withColumn("size", size("shingles").cast("long")), scratch_dir
    )

    # A hub group is redundant if all its members also belong to the same smaller hub.
    members_df = sets_df.selectExpr(
        "node", "size", "shingles", "array_min(hubs) AS home", "explode(hubs) AS hub"
    )
    is_redundant = expr("min(home) = max(home) AND min(home) < hub")
    slice_counts_df = members_df.groupBy("hub").agg(
        when(is_redundant, 0).otherwise(_count_tiles(lit(True))).alias("slices")
    )
    slice_overrides_df = materialize(slice_counts_df.where("slices != 1"))
    members_df = members_df.join(
        broadcast_if_small(slice_overrides_df), "hub", "left"
    ).fillna({"slices": 1})
    slice_ids = expr(
        "if(node = hub, sequence(0, slices - 1), array(pmod(xxhash64(node), slices)))"
    )
    sliced_df = members_df.where("slices > 0").withColumn("slice", explode(slice_ids))
    roots_df = connected_components(
        _link_within_tiles(sliced_df, ["hub", "slice"], threshold_pct), scratch_dir
    )
    if slice_overrides_df.where("slices > 1").isEmpty():
        return roots_df

    oversized_df = (
        members_df.where("slices > 1")
        .select("hub", "node")
        .join(roots_df, "node", "left")
    )
    unresolved_df = materialize_as_parquet(
        _filter_cross_component(
            oversized_df.withColumn("root", coalesce("root", "node")),
            "hub",
            scratch_dir,
        ),
        scratch_dir,
    )
    tiled_df = _build_candidate_tiles(
        unresolved_df.join(
            _overlap_bounds(unresolved_df, sets_df, scratch_dir), "node"
        ),
        threshold_pct,
        scratch_dir,
    )
    return connected_components(
        roots_df.union(
            _link_within_tiles(
                tiled_df.join(sets_df, "node"), ["hub", "tile"], threshold_pct
            )
        ),
        scratch_dir,
    )


def _meets_threshold(
    threshold_pct: int, overlap: Column | np.ndarray, size_sum: Column | np.ndarray
) -> Column | np.ndarray:
    """Check the Jaccard threshold from two sets' overlap and summed sizes, using integer arithmetic."""
    return (100 + threshold_pct) * overlap >= threshold_pct * size_sum


def _count_tiles(condition: Column, fill_ratio: float = 1) -> Column:
    """Count the blocks needed for the members matching ``condition``, if each block fills ``fill_ratio`` of a tile."""
    return ceil(
        F.sum(when(condition, col("size") + _SET_OVERHEAD)) / (fill_ratio * TILE_WEIGHT)
    )


def _filter_cross_component(
    rows: DataFrame, column: str, scratch_dir: str
) -> DataFrame:
    """Keep the rows whose value in ``column`` occurs under more than one ``root``."""
    shared_values_df = (
        rows.groupBy(column)
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .where("mixed")
        .select(column)
    )
    return rows.join(
        broadcast_if_small(materialize_as_parquet(shared_values_df, scratch_dir)),
        column,
        "left_semi",
    )


def _overlap_bounds(
    unresolved_df: DataFrame, sets_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return each node's ``size`` and ``reach``, the number of its shingles found in unresolved nodes of other components."""
    sets_with_roots_df = materialize_as_parquet(
        sets_df.drop("hubs").join(
            unresolved_df.select("node", "root").distinct(), "node"
        ),
        scratch_dir,
    )
    shingles_df = sets_with_roots_df.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    return (
        _filter_cross_component(shingles_df, "shingle", scratch_dir)
        .groupBy("node", "size")
        .agg(count("*").alias("reach"))
    )


def _build_candidate_tiles(
    members_df: DataFrame, threshold_pct: int, scratch_dir: str
) -> DataFrame:
    """Assign tiles that pair each member outside its hub group's largest component with every member the bounds allow."""

    def with_hub_stats(rows: DataFrame, *aggregates: Column) -> DataFrame:
        return rows.join(
            broadcast_if_small(materialize(rows.groupBy("hub").agg(*aggregates))), "hub"
        )

    members_df = with_hub_stats(
        materialize_as_parquet(members_df, scratch_dir),
        mode("root", True).alias("largest"),
        F.min("size").alias("least"),
    )
    members_df = members_df.where(
        _meets_threshold(
            threshold_pct, col("reach"), col("size") + greatest("least", "reach")
        )
    )
    is_outside_largest = col("root") != col("largest")
    members_df = with_hub_stats(
        members_df,
        _count_tiles(is_outside_largest, 0.5).alias("rows"),
        _count_tiles(lit(True), 0.5).alias("columns"),
    )
    row, column = (
        pmod(xxhash64("node"), count_col) for count_col in ("rows", "columns")
    )
    row_tiles = sequence(row * col("columns"), (row + 1) * col("columns") - 1)
    column_tiles = sequence(column, expr("rows * columns - 1"), "columns")
    tiles = when(is_outside_largest, array_union(row_tiles, column_tiles)).otherwise(
        column_tiles
    )
    return members_df.where("rows > 0").select(
        "hub", "node", explode(tiles).alias("tile")
    )


def _link_within_tiles(
    members_df: DataFrame, tile_cols: list[str], threshold_pct: int
) -> DataFrame:
    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        tiles = itertools.groupby(
            itertools.chain.from_iterable(itertools.starmap(zip, columns)),
            itemgetter(0),
        )
        forests = (
            _spanning_forest(
                {node: shingles for _, node, shingles in rows}, threshold_pct
            )
            for _, rows in tiles
        )
        for forest_batch in itertools.batched(forests, _TILES_PER_BATCH):
            yield pa.record_batch(list(np.hstack(forest_batch)), ["node", "root"])

    tiled_df = members_df.select(xxhash64(*tile_cols).alias("tile"), "node", "shingles")
    sorted_df = tiled_df.repartition(
        get_compute_partition_count(members_df.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return sorted_df.mapInArrow(link_tiles, "node long, root long")


def _spanning_forest(
    shingles_by_node: dict[int, np.ndarray], threshold_pct: int
) -> np.ndarray:
    """Return a two-row array of non-root nodes and their roots, where a root is the first node of its component."""
    nodes = np.array(list(shingles_by_node))
    sizes = np.array([len(shingles) for shingles in shingles_by_node.values()])
    overlaps = _pairwise_intersection_sizes(
        np.concatenate(list(shingles_by_node.values())), sizes
    )
    roots = np.arange(len(nodes))
    unvisited = roots.copy()
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            if not len(unvisited):
                break
            is_similar = _meets_threshold(
                threshold_pct,
                overlaps[member, unvisited],
                sizes[member] + sizes[unvisited],
            )
            component.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
        roots[component] = component[0]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of sets. Only shared shingles get an incidence matrix column."""
    _, shingle_ids, set_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (set_counts > 1)[shingle_ids]
    rows = owners(sizes)[is_shared]
    columns = np.cumsum(set_counts > 1)[shingle_ids[is_shared]] - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    width = np.count_nonzero(set_counts > 1)
    step = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, width, step):
        block = np.zeros((len(sizes), min(step, width - start)), np.float32)
        in_block = columns // step == start // step
        block[rows[in_block], columns[in_block] - start] = 1
        np.add(overlaps, block @ block.T, out=overlaps, casting="unsafe")
    return overlaps
