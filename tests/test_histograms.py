"""Tests for histogram aggregation over sparse features."""

import math

import numpy as np

from tablewright.models import histograms
from tablewright.models.binning import binned, compute_bin_edges
from tablewright.models.blocks import TrainingView
from tablewright.models.ensembles import BoostingLearner
from tests.support import make_one_hot_block, run_on_block


def test_histograms_skip_one_hot_zeros_without_changing_predictions(monkeypatch):
    block = make_one_hot_block(20_000)
    view = TrainingView([f"x{i}" for i in range(104)], ["numbers"], left_out=0)
    bin_edges = run_on_block(compute_bin_edges(view), block)
    original_bincount = np.bincount
    block[view.bins] = binned(view, bin_edges, block)

    def fit():
        learner = BoostingLearner(
            view, bin_edges, histograms.TreeParams(trees=3), seed=1
        )
        input_sizes = []
        run_on_block(learner.start(), block)
        with monkeypatch.context() as patch:
            patch.setattr(
                np,
                "bincount",
                lambda indices, **kwargs: input_sizes.append(len(indices))
                or original_bincount(indices, **kwargs),
            )
            while not learner.finished:
                run_on_block(learner.advance(), block)
        return learner.model().probabilities(block["numbers"]), sum(input_sizes)

    sparse_scores, sparse_input_size = fit()
    monkeypatch.setattr(histograms, "_SKIP_FROM_ROWS", math.inf)
    dense_scores, dense_input_size = fit()
    np.testing.assert_allclose(sparse_scores, dense_scores, rtol=1e-9)
    assert sparse_input_size < dense_input_size / 5


def test_one_hot_features_are_aggregated_in_batches(monkeypatch):
    block = make_one_hot_block(20_000)
    view = TrainingView([f"x{i}" for i in range(104)], ["numbers"], left_out=0)
    bin_edges = run_on_block(compute_bin_edges(view), block)
    original_bincount = np.bincount
    calls = []
    block[view.bins] = binned(view, bin_edges, block)
    learner = BoostingLearner(view, bin_edges, histograms.TreeParams(depth=1), seed=1)
    run_on_block(learner.start(), block)
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, **kwargs: calls.append(len(indices))
        or original_bincount(indices, **kwargs),
    )
    run_on_block(learner.advance(), block)
    assert len(calls) < len(view.features) / 4
