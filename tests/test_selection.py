"""Tests for univariate feature statistics, p-values and feature selection."""

import math

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tablewright.functions.datatypes import infer_type_from_name
from tablewright.runtime import create_small_df

TEST_STATISTIC_STRATEGY = st.floats(1e-9, 1200)
DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)


def test_infers_type_from_column_name(spark):
    expected = {
        "FLAG_X_TYPE": "boolean_like_categorical",
        "AMT_TYPE": "numerical",
        "X_CATEGORY": "categorical",
        "SK_ID_CURR": "unknown",
        "amt_loan": "unknown",
    }
    names_df = create_small_df(spark, zip(expected), "name string")
    assert (
        dict(names_df.select("name", infer_type_from_name(names_df.name)).collect())
        == expected
    )
