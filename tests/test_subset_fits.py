"""Tests for fitting multiple models on overlapping subsets of one cached DataFrame."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tablewright.models.candidates import LINEAR_MODEL, make_boosted_candidate
from tablewright.models.training import fit_classifier, fit_on_subsets
from tablewright.roles import ColumnRoles
from tests.support import from_pandas


@pytest.mark.parametrize(
    "candidate",
    [LINEAR_MODEL, make_boosted_candidate("stumps", trees=2, depth=1, step=0.5)],
)
def test_subset_fit_matches_standalone_fit_on_filtered_rows(spark, candidate):
    values = np.random.default_rng(9).normal(size=(3, 400))
    pdf = pd.DataFrame(
        {
            "row_id": range(400),
            "a": values[0],
            "b": values[1],
            "target": 1 * (values.sum(axis=0) > 0),
        }
    )
    df = from_pandas(spark, pdf)
    subset_filter = expr("a < 0.5")
    _, actual = fit_on_subsets(
        df, ColumnRoles.of(df), candidate, [lit(True), subset_filter]
    )
    expected = fit_classifier(df.where(subset_filter), ColumnRoles.of(df), candidate)
    np.testing.assert_allclose(
        actual.model.probabilities(values[:2]),
        expected.model.probabilities(values[:2]),
        rtol=1e-9,
    )
