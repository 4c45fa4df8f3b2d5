"""Pearson correlation of every pair of numeric columns, over the rows where both are non-null.

Each task reduces its partition to one set of pairwise moments with a few matrix products, which is far
cheaper than one aggregate per pair. Spark then merges the per-partition moments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tablewright.functions.missing import as_number

# Below this fraction of its raw sum of squares, a pair's variance is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


class _Moments(NamedTuple):
    """Pairwise moments. Entry ``[a, b]`` of each matrix describes column ``a`` over rows where ``b`` is also non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, with its ``correlation`` over the ``n`` rows where both are non-null.

    The correlation is null if either column is constant.
    """
    num_columns = len(columns)
    partial_moments_df = df.selectExpr(
        *(f"{as_number(name)} AS c{i}" for i, name in enumerate(columns))
    ).mapInArrow(
        lambda batches: _compute_partition_moments(batches, num_columns),
        "pair bigint, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double",
    )
    all_pairs_df = df.sparkSession.range(
        num_columns * num_columns, numPartitions=1
    ).selectExpr("id AS pair", "0L AS n")
    # Shift the means by their minimum so that a constant column sums to exactly zero.
    shifted_means = {
        f"mean_{s}": col(f"mean_{s}")
        - F.min(f"mean_{s}").over(Window.partitionBy("pair"))
        for s in "ab"
    }

    def merge_moment_sql(moment: str, left: str, right: str) -> str:
        between_partitions = f"sum(n * {left} * {right}) - try_divide(sum(n * {left}) * sum(n * {right}), sum(n))"
        return f"sum({moment}) + {between_partitions} AS {moment}"

    feature_names = lit(list(columns)).cast("array<string>")
    return (
        partial_moments_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .withColumns(shifted_means)
        .groupBy("pair")
        .agg(
            expr(merge_moment_sql("squares_a", "mean_a", "mean_a")),
            expr(merge_moment_sql("squares_b", "mean_b", "mean_b")),
            expr(merge_moment_sql("products", "mean_a", "mean_b")),
            expr("sum(n) AS n"),
        )
        .selectExpr(
            "*",
            f"int(pair DIV {num_columns}) AS a",
            f"int(pair - pair DIV {num_columns} * {num_columns}) AS b",
        )
        .select(
            feature_names[col("a")].alias("feature_a"),
            feature_names[col("b")].alias("feature_b"),
            "n",
            expr("""CASE WHEN squares_a > 0 AND squares_b > 0 THEN
                    if(a = b, 1D, greatest(-1D, least(1D, products / (sqrt(squares_a) * sqrt(squares_b)))))
                END AS correlation"""),
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    matrices = (
        batch.to_pandas().to_numpy(np.float64) for batch in batches if batch.num_rows
    )
    moments = reduce(
        _merge_moments,
        map(_compute_batch_moments, matrices),
        _Moments(*np.zeros((4, num_columns, num_columns))),
    )
    pair_ids = np.flatnonzero(moments.n)
    columns = {
        "n": moments.n.astype(np.int64),
        "mean_a": moments.mean,
        "mean_b": moments.mean.T,
        "squares_a": moments.squares,
        "squares_b": moments.squares.T,
        "products": moments.products,
    }
    yield pa.record_batch(
        {"pair": pair_ids}
        | {name: matrix.ravel()[pair_ids] for name, matrix in columns.items()}
    )


def _compute_batch_moments(values: np.ndarray) -> _Moments:
    valid_mask = ~np.isnan(values)
    origin = np.nan_to_num(
        values[valid_mask.argmax(axis=0), np.arange(values.shape[1])]
    )
    shifted = np.where(valid_mask, values - origin, 0.0)
    weights = valid_mask.astype(np.float64)
    n = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = (shifted * shifted).T @ weights
    offset = sums / np.maximum(n, 1)
    moments = _Moments(
        n,
        origin[:, None] + offset,
        raw_squares - sums * offset,
        shifted.T @ shifted - sums * offset.T,
    )

    unstable_mask = moments.squares < _CANCELLATION_TOLERANCE * raw_squares
    for a, b in zip(*np.nonzero(unstable_mask | unstable_mask.T)):
        complete_rows = values[:, [a, b]][valid_mask[:, a] & valid_mask[:, b]]
        means = complete_rows[0] + (complete_rows - complete_rows[0]).mean(axis=0)
        left, right = (complete_rows - means).T
        moments.mean[a, b], moments.squares[a, b], moments.products[a, b] = (
            means[0],
            left @ left,
            left @ right,
        )
    return moments


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    n = first.n + second.n
    weight = second.n / np.maximum(n, 1)
    delta = second.mean - first.mean
    weighted_delta = first.n * weight * delta
    return _Moments(
        n,
        first.mean + weight * delta,
        first.squares + second.squares + weighted_delta * delta,
        first.products + second.products + weighted_delta * delta.T,
    )
