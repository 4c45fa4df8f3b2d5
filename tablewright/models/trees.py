"""Additive tree ensembles stored as a table of nodes, with scoring and exact SHAP values.

The trees are broadcast and evaluated on whole Arrow batches. If compiled to SQL instead, even a few dozen
trees would generate a method too large for the JVM to optimise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, size

from tablewright.functions.missing import as_number
from tablewright.functions.sql import with_pushdown_barrier
from tablewright.operators.tiles import to_matrix
from tablewright.roles import InputError
from tablewright.runtime import create_small_df

MAX_NODES = 2_000_000
TREE_TABLE_SCHEMA = """tree_id bigint, nodes array<struct<feature: string, threshold: double, missing_left: boolean,
    left_child: int, right_child: int, leaf_value: double, cover: bigint>>"""


class Node(NamedTuple):
    """A split node, or a leaf if ``feature`` is None. ``cover`` is the number of training rows that reached it.

    A row goes to the node at index ``left_child`` if its value is below ``threshold``, or if the value is
    missing and ``missing_left`` is set.
    """

    feature: str | None
    threshold: float | None
    missing_left: bool | None
    left_child: int | None
    right_child: int | None
    leaf_value: float | None
    cover: float

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        return (
            ~(values >= self.threshold)
            if self.missing_left
            else values < self.threshold
        )


Tree = Sequence[Node]
Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble of trees, each stored root first. A row's margin is the sum of the leaf values it reaches."""

    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, trees: DataFrame) -> TreeEnsemble:
        """Load a model of at most `MAX_NODES` nodes from rows of ``tree_id`` and an array of ``nodes``."""
        num_nodes = trees.agg(F.sum(size("nodes"))).first()[0] or 0
        if num_nodes > MAX_NODES:
            raise InputError(
                f"The model has {num_nodes} nodes; at most {MAX_NODES} can be broadcast."
            )
        rows = sorted(
            trees.select("tree_id", "nodes").collect(), key=lambda row: row.tree_id
        )
        return cls(
            [
                [Node(*(node[name] for name in Node._fields)) for node in row.nodes]
                for row in rows
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the ensemble to the format read by `from_table`, with tree ids starting at 0."""
        rows = [
            (tree_id, [node._asdict() for node in tree])
            for tree_id, tree in enumerate(self.trees)
        ]
        return create_small_df(spark, rows, TREE_TABLE_SCHEMA).coalesce(1)

    @property
    def features(self) -> list[str]:
        """The sorted names of the features used in any split."""
        return sorted({node.feature for tree in self.trees for node in tree} - {None})

    def inputs(self) -> Column:
        """A row's values of the `features` as one array, with NaN where one is missing."""
        values = ", ".join(
            f"coalesce({as_number(name)}, double('NaN'))" for name in self.features
        )
        return expr(f"CAST(array({values}) AS ARRAY<DOUBLE>)")

    def score(self, table: DataFrame) -> DataFrame:
        """Add each row's ``margin`` and its sigmoid, ``p1``. Supports streaming DataFrames."""
        margin = self.margin(table.sparkSession, self.features, self.inputs())
        return table.withColumn("margin", with_pushdown_barrier(margin)).withColumn(
            "p1", expr("1 / (1 + exp(-margin))")
        )

    def margin(
        self, spark: SparkSession, names: Sequence[str], values: Column
    ) -> Column:
        """Compute the margin from an array column of feature values ordered as in ``names``."""
        return self._per_batch(spark, _margins, "double", names, values)

    def margins(self, columns: Columns, rows: int) -> np.ndarray:
        """Compute the margins of rows already in a task's memory."""
        return _margins(self.trees, columns, rows).to_numpy()

    def base_value(self) -> float:
        """Return the expected margin with no known features, weighting each split's children by cover."""
        leaves = (
            (node, tree[0])
            for tree in self.trees
            for node in tree
            if node.feature is None
        )
        return sum(leaf.leaf_value * leaf.cover / root.cover for leaf, root in leaves)

    def contributions(
        self, spark: SparkSession, names: Sequence[str], values: Column
    ) -> Column:
        """Compute an array of SHAP values from an array column of feature values ordered as in ``names``."""
        return self._per_batch(
            spark, _compute_shap_values, "array<double>", names, values
        )

    def _per_batch(
        self,
        spark: SparkSession,
        kernel: Callable,
        datatype: str,
        names: Sequence[str],
        values: Column,
    ) -> Column:
        broadcast_trees = spark.sparkContext.broadcast(serialize_trees(self.trees))

        def evaluate(batch):
            return kernel(
                deserialize_trees(broadcast_trees.value),
                batch_to_columns(batch, names),
                len(batch),
            )

        return arrow_udf(evaluate, datatype)(values)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def serialize_trees(trees: Sequence[Tree]) -> list[list[tuple]]:
    """Convert trees to built-in types so that executors can load them without this package."""
    return [list(map(tuple, tree)) for tree in trees]


def deserialize_trees(trees: list[list[tuple]]) -> list[Tree]:
    """Rebuild trees from the output of `serialize_trees`."""
    return [[Node(*node) for node in tree] for tree in trees]


def batch_to_columns(
    batch: pa.Array | pa.ChunkedArray, names: Sequence[str]
) -> Columns:
    """Transpose a batch of feature arrays into one contiguous column per name."""
    return dict(zip(names, np.ascontiguousarray(to_matrix(batch).T)))


def predict_tree(tree: Tree, columns: Columns, rows: int) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    predictions = np.empty(rows)
    stack = [(tree[0], np.arange(rows))]
    while stack:
        node, indices = stack.pop()
        if node.feature is None:
            predictions[indices] = node.leaf_value
        elif len(indices):
            is_left = node.goes_left(columns[node.feature].take(indices))
            stack += [
                (tree[node.left_child], indices.compress(is_left)),
                (tree[node.right_child], indices.compress(~is_left)),
            ]
    return predictions


def _margins(trees: Sequence[Tree], columns: Columns, rows: int) -> pa.Array:
    return pa.array(
        sum((predict_tree(tree, columns, rows) for tree in trees), np.zeros(rows))
    )


def _compute_shap_values(
    trees: Sequence[Tree], columns: Columns, rows: int
) -> pa.Array:
    """Compute TreeSHAP values (Lundberg et al., 2020), one leaf at a time.

    A leaf contributes its value times one factor per feature on its path. If the feature is known, the factor is
    a ``mask`` of whether the row follows the path; otherwise it is the path's ``fraction`` of the cover. The
    Shapley value of feature i in this product is ``(mask_i - fraction_i)`` times the integral over t in [0, 1] of
    the other features' factors ``t * mask + (1 - t) * fraction``. The integrand is a polynomial, so
    Gauss-Legendre quadrature is exact.
    """
    feature_index = {name: i for i, name in enumerate(columns)}
    shap_values = np.zeros((len(feature_index), rows))
    quadrature_cache = {}
    for leaf_value, path in (
        leaf for tree in trees for leaf in _iter_leaf_paths(tree, columns) if leaf[1]
    ):
        if len(path) not in quadrature_cache:
            quadrature_cache[len(path)] = np.polynomial.legendre.leggauss(
                (len(path) + 1) // 2
            )
        points, weights = quadrature_cache[len(path)]
        masks, fractions = zip(*path.values())
        # Rows differ only in which path conditions they satisfy, so compute each distinct bit pattern once.
        pattern_ids, patterns = pd.factorize(
            sum(mask * (1 << bit) for bit, mask in enumerate(masks))
        )
        deltas = (patterns[:, None] >> np.arange(len(path)) & 1) - fractions
        factors = fractions + deltas * (points[:, None, None] + 1) / 2
        integrals = np.tensordot(
            weights / 2, factors.prod(axis=2, keepdims=True) / factors, axes=1
        )
        for name, shap_by_pattern in zip(path, (leaf_value * deltas * integrals).T):
            shap_values[feature_index[name]] += shap_by_pattern.take(pattern_ids)
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * len(feature_index), shap_values.T.ravel()
    )


def _iter_leaf_paths(
    tree: Tree, columns: Columns
) -> Iterator[tuple[float, dict[str, tuple[np.ndarray, float]]]]:
    """Yield each leaf's value and, per feature on its path, the mask of matching rows and the cover fraction."""
    stack = [(tree[0], {})]
    while stack:
        node, path = stack.pop()
        if node.feature is None:
            yield node.leaf_value, path
            continue
        is_left = node.goes_left(columns[node.feature])
        mask, fraction = path.get(node.feature, (True, 1.0))
        for child, branch_mask in (
            (tree[node.left_child], is_left),
            (tree[node.right_child], ~is_left),
        ):
            stack.append(
                (
                    child,
                    path
                    | {
                        node.feature: (
                            mask & branch_mask,
                            fraction * child.cover / node.cover,
                        )
                    },
                )
            )
