"""Tests that training on wide tables does not keep multiple copies of the data in memory."""

import tracemalloc

import numpy as np
import pandas as pd

from tablewright.models.binning import binned, compute_bin_edges
from tablewright.models.blocks import RowBlocks, ScanRequest, TrainingView
from tablewright.models.linear import LinearParams, NewtonLearner, fit_scaler
from tests.support import (
    from_pandas,
    make_one_hot_block,
    measure_peak_memory,
    run_on_block,
)

VIEW = TrainingView([f"x{i}" for i in range(104)], ["numbers"], left_out=0)


def test_one_hot_features_are_cached_with_lossless_compression(spark):
    features = make_one_hot_block(3000)["numbers"]
    df = from_pandas(
        spark, pd.DataFrame({"id": range(3000), "numbers": list(features.T)})
    )
    with RowBlocks.pack(df, 3000, len(features)) as blocks:
        assert (
            blocks._table.selectExpr("sum(length(numbers))").first()[0]
            < features.nbytes / 4
        )
        assert np.array_equal(
            blocks.total(ScanRequest({"numbers"}, lambda block: block["numbers"])),
            features,
        )


def test_linear_fit_does_not_copy_block():
    block = make_one_hot_block(30_000)

    def start_fit():
        scaler = run_on_block(fit_scaler(VIEW, len(VIEW.features)), block)
        run_on_block(NewtonLearner(VIEW, scaler, LinearParams()).start(), block)

    assert measure_peak_memory(start_fit) < block["numbers"].nbytes / 3


def test_binning_and_holdout_reads_do_not_unpack_entire_block(spark):
    num_rows, view = 21_000, VIEW
    features_expr = f"transform(sequence(1, {len(view.features)}), place -> double(id * place % 7)) AS numbers"
    df = spark.range(num_rows).selectExpr(
        "id", "tinyint(id % 8) AS fold", "tinyint(id % 2) AS label", features_expr
    )
    edges_scan = next(compute_bin_edges(view))
    bin_edges = np.tile(np.arange(255.0), (len(view.features), 1))

    def measure_peak_and_read_holdout(block):
        tracemalloc.start()
        edges_scan.kernel(block)
        binned(view, bin_edges, block)
        holdout_values = view.values(block, view.held_out(block))
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        base_array = next(view.columns(block))
        while isinstance(base_array.base, np.ndarray):
            base_array = base_array.base
        return [peak_bytes + base_array.nbytes, holdout_values]

    with RowBlocks.pack(df.repartition(3), num_rows, len(view.features)) as blocks:
        peak_bytes, holdout_values = blocks.total(
            ScanRequest(edges_scan.reads, measure_peak_and_read_holdout)
        )
    assert np.array_equal(
        holdout_values, np.outer(np.arange(1, 105), np.arange(0, num_rows, 8)) % 7
    )
    assert peak_bytes < 8 * num_rows * len(view.features) / 3
