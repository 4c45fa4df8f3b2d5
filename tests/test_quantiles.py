"""Tests for exact quantiles computed by iterative histogram refinement."""

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.missing import as_number
from tablewright.operators import quantiles
from tablewright.operators.quantiles import summarize, summarize_columns
from tablewright.runtime import create_small_df
from tests.support import from_pandas

PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.75, 1)


@pytest.fixture(scope="module")
def columns():
    rng, n = np.random.default_rng(1), 4001
    return pd.DataFrame(
        {
            "both_signs": rng.normal(size=n),
            "narrow": 1e9 + rng.random(n) * 1e-3,
            "all_magnitudes": rng.choice([-1, 1], n)
            * 10.0 ** rng.integers(-150, 150, n),
            "mostly_zero": np.where(
                rng.random(n) < 0.6, rng.choice([0.0, -0.0], n), rng.exponential(size=n)
            ),
            "few_values": rng.integers(0, 4, n).astype(float),
            "gaps": np.where(rng.random(n) < 0.3, np.nan, rng.lognormal(size=n)),
        }
    )


@pytest.mark.parametrize("pieces", [2**20, 16])
def test_quantiles_and_moments_match_pandas(spark, columns, monkeypatch, pieces):
    monkeypatch.setattr(quantiles, "_PIECES_PER_BIN", pieces)
    for name, summary in summarize_columns(
        from_pandas(spark, columns), columns, PROBABILITIES
    ).items():
        values = columns[name].dropna()
        assert [summary.quantile(p) for p in PROBABILITIES] == pytest.approx(
            list(values.quantile(PROBABILITIES)), rel=1e-15
        )
        assert (summary.n, summary.mean) == (len(values), pytest.approx(values.mean()))
        assert summary.std == pytest.approx(
            values.std(), rel=1e-3 if name == "narrow" else 1e-12
        )


@pytest.mark.parametrize("gaps", [1, 700, 20_000])
def test_quantiles_after_mean_imputation_need_no_second_pass(spark, columns, gaps):
    summary = summarize(
        from_pandas(spark, columns),
        {"gaps": as_number("gaps")},
        PROBABILITIES,
        {"gaps": gaps},
    )["gaps"]
    imputed = np.append(columns.gaps.dropna(), [columns.gaps.mean()] * gaps)
    assert [summary.quantile(p, gaps) for p in PROBABILITIES] == pytest.approx(
        np.quantile(imputed, PROBABILITIES)
    )


def test_outlier_fences_ignore_null_and_nan_and_require_nonzero_iqr(spark):
    rows = [
        (1.0, 0.1, None),
        (2.0, 0.1, None),
        (3.0, 0.1, None),
        (100.0, 0.1, None),
        (float("nan"), 0.1, None),
    ]
    summaries = summarize_columns(
        create_small_df(spark, rows, "a double, constant double, empty double"),
        ["a", "constant", "empty"],
    )
    assert summaries["a"].fences() == (1.75, 27.25, -36.5, 65.5)
    assert (
        summaries["constant"].mean,
        summaries["constant"].std,
        summaries["constant"].limits(),
    ) == (0.1, 0, None)
    assert (
        summaries["empty"].n,
        summaries["empty"].fences(),
        summaries["empty"].quantile(0.25),
    ) == (0, None, None)
