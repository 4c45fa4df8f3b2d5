"""Partial dependence (Friedman, 2001): a tree model's mean score as one feature is varied over its range."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tablewright.functions.missing import as_number
from tablewright.models.trees import (
    Columns,
    Tree,
    TreeEnsemble,
    batch_to_columns,
    deserialize_trees,
    serialize_trees,
    predict_tree,
)
from tablewright.runtime import create_small_df, repartition_if_small

DEFAULT_GRID_POINTS = 20

Grid = Mapping[str, Sequence[float | None]]


def partial_dependence(
    ensemble: TreeEnsemble,
    df: DataFrame,
    features: Sequence[str],
    num_points: int = DEFAULT_GRID_POINTS,
) -> DataFrame:
    """Compute the mean and sample standard deviation of the scores with each ``feature`` set to each grid ``value``.

    ``point`` 0 represents a missing value, and the other points are evenly spaced over the feature's range. An all-null
    feature has only point 0. A single scan covers all features and points, and each batch emits only its moments.
    """
    spark = df.sparkSession
    model_features = ensemble.features
    ranges = df.selectExpr(
        *(f"struct(min({as_number(n)}), max({as_number(n)}))" for n in features)
    ).first()
    grid = {
        name: _build_feature_grid(low, high, num_points)
        for name, (low, high) in zip(features, ranges)
    }
    broadcast_trees = spark.sparkContext.broadcast(serialize_trees(ensemble.trees))

    def score_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            moments = _compute_score_moments(
                deserialize_trees(broadcast_trees.value),
                batch_to_columns(batch["inputs"], model_features),
                len(batch),
                grid,
            )
            yield pa.RecordBatch.from_pylist(list(moments))

    inputs_df = repartition_if_small(df.select(ensemble.inputs().alias("inputs")))
    moments_df = inputs_df.mapInArrow(
        score_grid, "feature string, point long, n long, mean double, squares double"
    )
    # Add the within- and between-batch sums of squares. Force the latter to zero for equal means to avoid rounding error.
    between_batch_ss = "if(min(mean) < max(mean), greatest(sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), 0D), 0D)"
    stats_df = moments_df.groupBy("feature", "point").agg(
        expr("sum(n * mean) / sum(n) AS mean_p1"),
        expr(
            f"sqrt(try_divide(sum(squares) + {between_batch_ss}, sum(n) - 1)) AS std_p1"
        ),
    )
    grid_rows = [
        (name, point, value)
        for name, values in grid.items()
        for point, value in enumerate(values)
    ]
    grid_df = create_small_df(
        spark, grid_rows, "feature string, point int, value double"
    )
    return grid_df.join(broadcast(stats_df), ["feature", "point"], "left")


def _build_feature_grid(
    low: float | None, high: float | None, num_points: int
) -> list[float | None]:
    if low is None:
        return [None]
    return [
        None,
        *(
            low + (high - low) * step / (num_points - 1)
            for step in range(num_points - 1)
        ),
        high,
    ]


def _compute_score_moments(
    trees: Sequence[Tree], columns: Columns, num_rows: int, grid: Grid
) -> Iterator[dict]:
    """Yield score moments per grid point, re-evaluating a tree only when its split decisions on the feature change."""
    baseline_preds = [predict_tree(tree, columns, num_rows) for tree in trees]
    for name, values in grid.items():
        splits = [[node for node in tree if node.feature == name] for tree in trees]
        fixed_margins = sum(
            (
                preds
                for preds, tree_splits in zip(baseline_preds, splits)
                if not tree_splits
            ),
            np.zeros(num_rows),
        )
        cache = {i: (None, None) for i, tree_splits in enumerate(splits) if tree_splits}
        for point, value in enumerate(np.array(values, float)):
            for i, (cached_decisions, _) in cache.items():
                if (
                    decisions := [node.goes_left(value) for node in splits[i]]
                ) != cached_decisions:
                    cache[i] = decisions, predict_tree(
                        trees[i], columns | {name: np.full(num_rows, value)}, num_rows
                    )
            scores = 1 / (
                1 + np.exp(-sum((preds for _, preds in cache.values()), fixed_margins))
            )
            yield {
                "feature": name,
                "point": point,
                "n": num_rows,
                "mean": scores.mean(),
                "squares": num_rows * scores.var(),
            }
