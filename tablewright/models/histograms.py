"""Grows a tree level by level from gradient and hessian histograms (Chen and Guestrin, 2016).

A node's score is ``G^2 / (H + l2)``, where G and H sum its rows' gradients and hessians. A split's gain is the sum of
the child scores minus the parent score. Missing values have their own bin. Each threshold is evaluated with them sent
left and right, as is the split of missing from non-missing values, so the tree learns a default direction for them.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablewright.models.binning import BINS, GAP_BIN, select_candidate_bins
from tablewright.models.blocks import Block, Fit, ScanRequest
from tablewright.models.trees import Node
from tablewright.operators.tiles import iter_slices

# Returns a block's binned features, training row mask, and per-row gradients and hessians. If the hessians are None,
# they are all treated as 1 and the gradients must be 0 or 1.
Targets = Callable[
    [Block], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]
]

_MIN_SPLIT_GAIN = 1e-6
# With at least this many rows, it is faster to skip a bin that holds at least this fraction of a feature's first rows.
_SKIP_FROM_ROWS = 8192
_SKIP_FROM_SHARE = 0.75
_FIRST_ROWS = 128
_MAX_BINS_PER_BATCH = 2**19


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for an ensemble of ``trees`` trees.

    Each level samples a ``feature_share`` fraction of the features (the square root of their count if None), and each
    tree samples a ``row_share`` fraction of the rows. The root evaluates every bin; deeper nodes evaluate
    ``candidates`` bins per feature. ``min_rows`` is the minimum leaf size, and ``step`` is the boosting learning rate.
    """

    trees: int = 20
    depth: int = 3
    step: float = 0.3
    min_rows: int = 20
    l2: float = 1.0
    feature_share: float | None = 1.0
    row_share: float = 1.0
    candidates: int = 64

    def features_per_level(self, features: int) -> int:
        return math.ceil(
            math.sqrt(features)
            if self.feature_share is None
            else self.feature_share * features
        )


class BinSplit(NamedTuple):
    """A split of ``node``: rows with a feature bin up to ``last_bin`` go to node ``left``, the rest to ``left + 1``."""

    node: int
    feature: int
    last_bin: int
    gaps_left: bool
    left: int


@dataclass
class BinTree:
    """A tree over binned features: ``splits``, their ``gains``, and per-node gradient, hessian and row count totals."""

    splits: list[BinSplit]
    gains: list[float]
    sums: np.ndarray

    def newton_steps(self, l2: float) -> np.ndarray:
        return self.sums[:, 0] / (self.sums[:, 1] + l2)

    def plain_splits(self) -> list[tuple]:
        return list(map(tuple, self.splits))

    def nodes(
        self,
        feature_names: Sequence[str],
        bin_edges: np.ndarray,
        leaf_values: np.ndarray,
    ) -> list[Node]:
        """Convert the tree to nodes with thresholds on raw feature values and the given ``leaf_values``."""
        covers = self.sums[:, 2].round().astype(int).tolist()
        nodes = [
            Node(None, None, None, None, None, value, cover)
            for value, cover in zip(leaf_values.tolist(), covers)
        ]
        for node, feature, last_bin, missing_left, left in self.splits:
            threshold = float(bin_edges[feature, last_bin])
            nodes[node] = Node(
                feature_names[feature],
                threshold,
                missing_left,
                left,
                left + 1,
                None,
                covers[node],
            )
        return nodes


def assign_rows_to_nodes(splits: Sequence[tuple], bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for node, feature, last_bin, missing_left, left in splits:
        # Adding 1 overflows the missing-value bin to 0, which sends it left.
        goes_right = bins[feature] + np.uint8(missing_left) > last_bin + missing_left
        nodes += (nodes == node) * (goes_right + nodes.dtype.type(left - node))
    return nodes


def grow(
    targets: Targets,
    scan: Callable[..., ScanRequest],
    weights: np.ndarray,
    params: TreeParams,
    rng: np.random.Generator,
    centre: float = 0.0,
) -> Fit[BinTree]:
    """Grow one tree using one scan per level, subtracting ``centre`` from every gradient.

    ``weights`` holds the latest hessian sum of each bin and is updated in place at the root level.
    """
    tree = BinTree([], [], np.zeros((1, 3)))
    frontier = [0]
    for level in range(params.depth):
        features = np.sort(
            rng.permutation(len(weights))[: params.features_per_level(len(weights))]
        )
        candidate_bins = (
            select_candidate_bins(weights[features], params.candidates)
            if level
            else None
        )
        histograms = yield scan(
            functools.partial(
                _build_histograms,
                targets,
                tree.plain_splits(),
                frontier,
                features,
                candidate_bins,
            )
        )
        histograms = histograms.astype(np.float64)
        histograms[0] -= centre * histograms[2]
        if not level:
            weights[features], tree.sums[0] = (
                np.diff(histograms[1, 0, :, :-2], prepend=0),
                histograms[:, 0, 0, -1],
            )
        first_child = len(tree.sums)
        for node, gain, feature, bin_idx, missing_left, child_sums in zip(
            frontier, *_find_best_splits(histograms, params)
        ):
            if gain > _MIN_SPLIT_GAIN:
                last_bin = int(candidate_bins[feature, bin_idx] if level else bin_idx)
                tree.splits.append(
                    BinSplit(
                        node,
                        int(features[feature]),
                        last_bin,
                        bool(missing_left),
                        len(tree.sums),
                    )
                )
                tree.gains.append(float(gain))
                tree.sums = np.concatenate([tree.sums, child_sums])
        frontier = [
            node
            for node in range(first_child, len(tree.sums))
            if tree.sums[node, 2] >= 2 * params.min_rows
        ]
        if not frontier:
            break
    return tree


def _build_histograms(
    targets: Targets,
    splits: list,
    nodes: list[int],
    features: np.ndarray,
    ends: np.ndarray | None,
    block: Block,
) -> np.ndarray:
    """Build cumulative histograms indexed by statistic (gradient, hessian, row count), node and feature.

    The last axis holds the sum up to each bin in ``ends`` (every bin if None), the missing-value sum, and the total.
    """
    bins, train_mask, gradients, hessians = targets(block)
    node_slots = np.full(2 * len(splits) + 1, len(nodes))
    node_slots[nodes] = np.arange(len(nodes))
    row_slots = node_slots.take(assign_rows_to_nodes(splits, bins))
    row_mask = train_mask & (row_slots < len(nodes))
    ends = (
        np.broadcast_to(np.arange(GAP_BIN), (len(features), GAP_BIN))
        if ends is None
        else ends
    )
    columns = bins[features]
    if hessians is None:
        return _build_label_histograms(
            columns, ends, row_mask, row_slots, len(nodes), gradients
        )
    return _build_gradient_histograms(
        columns, ends, row_mask, row_slots, len(nodes), gradients + 1j * hessians
    )


def _build_label_histograms(
    columns: np.ndarray,
    ends: np.ndarray,
    row_mask: np.ndarray,
    row_slots: np.ndarray,
    nodes: int,
    labels: np.ndarray,
) -> np.ndarray:
    """Build histograms of 0/1 labels with one bincount per feature, by node, label and bucket between two ``ends``."""
    rows = np.flatnonzero(row_mask)
    num_buckets = ends.shape[1] + 2
    offsets = (
        row_slots.take(rows) + nodes * labels.take(rows).astype(np.intp)
    ) * num_buckets
    counts = np.empty(
        (2, nodes, len(columns), num_buckets), np.min_scalar_type(len(rows))
    )
    for i, column in enumerate(columns):
        bin_to_bucket = np.append(
            np.searchsorted(ends[i], np.arange(GAP_BIN)), num_buckets - 1
        )
        flat_idx = bin_to_bucket.take(column.take(rows)) + offsets
        counts[:, :, i] = np.bincount(
            flat_idx, minlength=2 * nodes * num_buckets
        ).reshape(2, nodes, num_buckets)
    cumulative = counts.cumsum(axis=3, dtype=counts.dtype)
    cumulative[..., -2] = counts[..., -1]
    row_counts = cumulative[0] + cumulative[1]
    return np.stack([cumulative[1], row_counts, row_counts])


def _build_gradient_histograms(
    columns: np.ndarray,
    ends: np.ndarray,
    row_mask: np.ndarray,
    row_slots: np.ndarray,
    nodes: int,
    targets: np.ndarray,
) -> np.ndarray:
    """Build histograms of ``targets``, which packs gradients as real parts and hessians as imaginary parts.

    For a sparse feature, the most frequent bin (such as an indicator's zero) is derived by subtracting the other bins
    from the node total. So few rows remain that several sparse features are accumulated in one batch.
    """

    def accumulate(
        indices: np.ndarray, values: np.ndarray, features: int = 1
    ) -> np.ndarray:
        totals = np.zeros(nodes * features * BINS, np.complex128)
        np.add.at(totals, indices, values)
        sums = np.array(
            [totals.real, totals.imag, np.bincount(indices, minlength=len(totals))]
        )
        return sums.reshape(3, nodes, features, BINS)

    rows = np.flatnonzero(row_mask)
    offsets = row_slots.take(rows) * BINS
    row_targets = targets.take(rows)
    node_totals = accumulate(offsets, row_targets)[..., 0]
    histograms = np.empty((3, nodes, len(columns), BINS))
    sample_bins = columns[:, :_FIRST_ROWS] + BINS * np.arange(len(columns))[:, None]
    sample_counts = np.bincount(
        sample_bins.ravel(), minlength=len(columns) * BINS
    ).reshape(-1, BINS)
    is_sparse = (sample_counts.max(axis=1) >= _SKIP_FROM_SHARE * _FIRST_ROWS) & (
        len(rows) >= _SKIP_FROM_ROWS
    )
    for i in np.flatnonzero(~is_sparse):
        histograms[:, :, i : i + 1] = accumulate(
            offsets + columns[i].take(rows), row_targets
        )
    for batch in iter_slices(
        np.flatnonzero(is_sparse), _MAX_BINS_PER_BATCH // max(len(row_slots), 1)
    ):
        batch_columns = columns[batch]
        mode_bins = sample_counts[batch].argmax(axis=1).astype(np.uint8)
        non_mode_idx = np.flatnonzero((batch_columns != mode_bins[:, None]) & row_mask)
        feature_idx = non_mode_idx // len(row_slots)
        row_idx = non_mode_idx - feature_idx * len(row_slots)
        flat_idx = (
            row_slots.take(row_idx) * len(batch) + feature_idx
        ) * BINS + batch_columns.take(non_mode_idx)
        batch_histograms = accumulate(flat_idx, targets.take(row_idx), len(batch))
        remainder = node_totals - batch_histograms.sum(axis=3)
        batch_histograms[:, :, np.arange(len(batch)), mode_bins] = remainder * (
            remainder[2] > 0
        )
        histograms[:, :, batch] = batch_histograms
    np.maximum(histograms[1], 0, out=histograms[1])
    cumulative = histograms.cumsum(axis=3)
    left_sums = cumulative[:, :, np.arange(len(columns))[:, None], ends]
    return np.concatenate(
        [left_sums, histograms[..., GAP_BIN:], cumulative[..., GAP_BIN:]], axis=3
    )


def _find_best_splits(sums: np.ndarray, params: TreeParams) -> tuple[np.ndarray, ...]:
    """Return each node's best split: gain, feature index, bin index, whether missing values go left, and child sums.

    If a node has no missing values for the feature, they default to the larger child.
    """

    def compute_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / np.maximum(stats[1] + params.l2, 1e-12)

    cumulative = sums[..., :-2]
    missing = sums[..., -2:-1]
    total = sums[..., -1:, None]
    left = np.stack([cumulative, cumulative + missing], axis=-1)
    right = total - left
    is_valid = np.minimum(left[2], right[2]) >= max(params.min_rows, 1)
    gains = np.where(
        is_valid, compute_score(left) + compute_score(right) - compute_score(total), 0
    )
    node = np.arange(len(gains))
    feature, bin_idx, side = np.unravel_index(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[1:]
    )
    left = left[:, node, feature, bin_idx, side]
    right = right[:, node, feature, bin_idx, side]
    missing_left = np.where(
        missing[2, node, feature, 0] > 0, side == 1, left[2] >= right[2]
    )
    return (
        gains[node, feature, bin_idx, side],
        feature,
        bin_idx,
        missing_left,
        np.stack([left.T, right.T], axis=1),
    )
