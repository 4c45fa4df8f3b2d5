"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from tablewright.runtime import materialize_as_parquet

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, scratch_dir: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest id in its component.

    Roots themselves are omitted. In each iteration, every task contracts its edges into stars, then each edge's root
    is replaced by that root's own root (pointer jumping). Edges are partitioned by their larger endpoint, so the center
    of a star does not cause skew. Every iteration is materialized in ``scratch_dir``.
    """
    endpoints = [
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    ]
    edges_df = materialize_as_parquet(edges_df.select(endpoints), scratch_dir)
    while True:
        num_partitions = math.ceil(edges_df.count() / links_per_task)
        partitioned_df = (
            edges_df.repartition(num_partitions, "node")
            if num_partitions > 1
            else edges_df.coalesce(1)
        )
        stars_df = materialize_as_parquet(
            partitioned_df.mapInArrow(_contract_to_stars, "node long, root long"),
            scratch_dir,
        )
        if num_partitions <= 1 or _are_disjoint_stars(stars_df):
            return stars_df
        next_roots_df = materialize_as_parquet(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "onward"),
            scratch_dir,
        )
        relinked_df = stars_df.join(next_roots_df, "root", "left").select(
            "node", coalesce("onward", "root").alias("root")
        )
        edges_df = materialize_as_parquet(relinked_df.distinct(), scratch_dir)


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Check that no leaf node has multiple roots or is also a root."""
    endpoints_df = stars_df.selectExpr("node", "true AS leaf").union(
        stars_df.selectExpr("root", "false")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("bool_or(leaf) AND count(*) > 1 AS joint"))
        .where("joint")
        .isEmpty()
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *([batch["node"], batch["root"]] for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})
