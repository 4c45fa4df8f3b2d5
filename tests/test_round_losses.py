"""Tests for the validation loss computed after each training round."""

import numpy as np

from tablewright.models import ensembles
from tablewright.models.binning import binned, compute_bin_edges
from tablewright.models.blocks import TrainingView
from tablewright.models.histograms import TreeParams
from tablewright.models.training import (
    compute_validation_loss,
    compute_current_validation_loss,
)
from tests.support import make_one_hot_block, run_on_block


def test_boosting_validation_loss_from_bins_matches_loss_from_raw_features(monkeypatch):
    monkeypatch.setattr(ensembles, "_WALKED_TREES", 2)
    block = make_one_hot_block(2000)
    view = TrainingView([f"x{i}" for i in range(104)], ["numbers"], left_out=0)
    block["numbers"][0, ::5] = np.nan
    bin_edges = run_on_block(compute_bin_edges(view), block)
    binned_block = {
        "fold": block["fold"],
        "label": block["label"],
        view.bins: binned(view, bin_edges, block),
    }
    learner = ensembles.BoostingLearner(view, bin_edges, TreeParams(), seed=1)
    run_on_block(learner.start(), binned_block)
    for _ in range(6):
        run_on_block(learner.advance(), binned_block)
        expected = run_on_block(compute_validation_loss(view, learner.model()), block)
        np.testing.assert_allclose(
            run_on_block(compute_current_validation_loss(view, learner), binned_block),
            expected,
            rtol=1e-12,
        )
