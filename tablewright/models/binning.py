"""Discretize features into one-byte bins and select tree split candidates from the bin edges.

Edges and candidates are evenly spaced on an arcsine quantile scale, as in Dunning's t-digest. Resolution is therefore
highest in the tails, where even a few rows in ten thousand get their own bins.
"""

from __future__ import annotations

import functools

import numpy as np

from tablewright.models.blocks import Block, Fit, TrainingView

# Bins 0 to 254 hold non-missing values; the last bin is reserved for missing values.
GAP_BIN, BINS = 255, 256

_FLOAT64_MAX = np.finfo(np.float64).max
_QUANTILE_LEVELS = np.sin(np.arange(1, GAP_BIN) / GAP_BIN * np.pi / 2) ** 2


def compute_bin_edges(view: TrainingView) -> Fit[np.ndarray]:
    """Compute the exclusive upper edges of bins 0 to 254 for each feature, in ascending order.

    Blocks are random samples of the rows, so the mean of the per-block quantiles estimates the global quantiles.
    """
    weighted_edges, weights = yield view.scan(
        functools.partial(_compute_block_bin_edges, view), *view.parts
    )
    cuts = np.full((len(view.features), GAP_BIN), _FLOAT64_MAX)
    for feature in np.flatnonzero(weights):
        unique_edges = np.unique(
            np.nan_to_num(weighted_edges[feature] / weights[feature])
        )
        cuts[feature, : len(unique_edges)] = unique_edges
    return cuts


def binned(view: TrainingView, cuts: np.ndarray, block: Block) -> np.ndarray:
    """Return the bin index of every feature value in a block."""
    bins = np.empty((len(view.features), len(block["fold"])), np.uint8)
    for feature, column in enumerate(view.columns(block)):
        # Indicator features are mostly zero, so look up the bin for zero only once.
        thresholds = cuts[feature, :-1]
        nonzero_idx = np.flatnonzero(column != 0)
        bins[feature], values = (
            np.searchsorted(thresholds, 0, "right"),
            column[nonzero_idx],
        )
        bins[feature][nonzero_idx] = np.where(
            np.isnan(values), GAP_BIN, np.searchsorted(thresholds, values, "right")
        )
    return bins


def select_candidate_bins(weights: np.ndarray, num_candidates: int) -> np.ndarray:
    """Select ``num_candidates`` bins per feature to try splitting after, given the per-bin ``weights``.

    The last candidate marks the end of the non-missing values. With hessians as weights, candidates concentrate where
    the model is still uncertain (Chen and Guestrin, 2016). If a feature has few enough non-empty bins, all are selected.
    """
    cum_non_empty = np.cumsum(weights > 0, axis=1)
    cum_weights = np.cumsum(weights, axis=1)
    weighted_ranks = (
        np.arcsin(np.sqrt(cum_weights / np.maximum(cum_weights[:, -1:], 1e-300)))
        / (np.pi / 2)
        * num_candidates
    )
    ranks = np.where(
        cum_non_empty[:, -1:] <= num_candidates, cum_non_empty, weighted_ranks
    )
    target_ranks = np.minimum(np.arange(1, num_candidates + 1), ranks[:, -1:])
    return np.array(list(map(np.searchsorted, ranks, target_ranks)), np.uint8).reshape(
        len(weights), num_candidates
    )


def _compute_block_bin_edges(view: TrainingView, block: Block) -> list[np.ndarray]:
    """Return a block's count-weighted bin edges and value counts. Edges are midpoints between distinct values."""
    weighted_edges = np.zeros((len(view.features), len(_QUANTILE_LEVELS)))
    weights = np.zeros(len(view.features))
    train_mask = view.learning(block)
    for feature, column in enumerate(view.columns(block)):
        values, counts = np.unique(
            column.compress(train_mask & np.isfinite(column)), return_counts=True
        )
        if len(values) > 1:
            weights[feature] = counts.sum()
            lower_idx = np.minimum(
                np.searchsorted(counts.cumsum(), _QUANTILE_LEVELS * weights[feature]),
                len(values) - 2,
            )
            weighted_edges[feature] = weights[feature] * (
                values[lower_idx] / 2 + values[lower_idx + 1] / 2
            )
    return [weighted_edges, weights]
