"""Tests for feature binning."""

import numpy as np

from tablewright.models.binning import GAP_BIN, binned, compute_bin_edges
from tablewright.models.blocks import TrainingView
from tests.support import make_one_hot_block, measure_peak_memory, run_on_block


def test_binning_processes_one_feature_at_a_time():
    block = make_one_hot_block(30_000)
    view = TrainingView([f"x{i}" for i in range(104)], ["numbers"], left_out=0)
    block["numbers"][1, ::7] = np.nan
    bin_edges = run_on_block(compute_bin_edges(view), block)
    for values, thresholds, bins in zip(
        block["numbers"], bin_edges, binned(view, bin_edges, block), strict=True
    ):
        assert (
            bins
            == np.where(
                np.isnan(values),
                GAP_BIN,
                np.searchsorted(thresholds[:-1], values, "right"),
            )
        ).all()
    assert (
        measure_peak_memory(
            lambda: binned(view, run_on_block(compute_bin_edges(view), block), block)
        )
        < block["numbers"].nbytes / 3
    )
