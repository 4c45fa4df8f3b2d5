"""Tests for column profiles and exploratory statistics on synthetic and edge-case data."""

import datetime
import decimal

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import exploration, profiling
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.group_profiles import profile_by_group
from tablewright.plans import exploration as report
from tablewright.queries import profiling as queries
from tablewright.runtime import create_small_df
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    from_pandas,
    collect_sorted_rows,
)

NAN = float("nan")


def test_null_and_nan_count_as_duplicates_of_each_other(spark):
    profile = profiling.profile_table(
        create_small_df(spark, [(1.0,), (1.0,), (None,), (NAN,), (2.0,)], "a double")
    ).first()
    assert (
        profile.null_count,
        profile.null_pct,
        profile.distinct_count,
        profile.duplicate_count,
    ) == (2, 40, 2, 2)


@pytest.mark.parametrize(
    ("values", "typeofdata"),
    [
        (["a", "b", "c"] * 20, "text"),
        (["a", "b", "c"] * 20 + ["a"], "categorical"),
        (["a", "A", "a "], "identifier"),
        (["a", "b", "c", None], "text"),
        ([None, None], "boolean_like_categorical"),
        ([], "unknown"),
    ],
)
def test_infers_semantic_type_of_string_column(spark, values, typeofdata):
    assert (
        profiling.semantic_types(create_small_df(spark, zip(values), "a string"))
        .first()
        .typeofdata
        == typeofdata
    )


def test_profiles_mixed_data_types_and_special_column_names(spark):
    day = datetime.date(2025, 1, 1)
    price = decimal.Decimal("1.50")
    df = create_small_df(
        spark,
        [(2**60, price, True, day, [1], 0.0), (2**60 + 1, price, None, day, [1], -0.0)],
        "`a.b` long, `c``d` decimal(5, 2), feature boolean, value date, `it's` array<int>, zero float",
    )
    actual = collect_sorted_rows(
        profiling.profile_table(df).select(
            "column_name", "datatype", "typeofdata", "distinct_count"
        )
    )
    assert actual == [
        ("a.b", "integer", "identifier", 2),
        ("c`d", "float", "numerical", 1),
        ("feature", "boolean", "boolean", 1),
        ("it's", "array<int>", "other", 1),
        ("value", "datetime", "datetime", 1),
        ("zero", "float", "numerical", 1),
    ]


def test_empty_table_profile_has_one_row_per_column(spark):
    df = create_small_df(spark, [], "a double, b string")
    assert collect_sorted_rows(
        profiling.profile_table(df).select("typeofdata", "null_count")
    ) == [
        ("identifier", 0),
        ("unknown", 0),
    ]
    assert collect_sorted_rows(profiling.approx_distinct_counts(df)) == [
        ("a", 0, 0, 0, 0),
        ("b", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(profiling.outlier_fences(df, ["a"])) == [
        ("a", None, None, None, None, 0, 0)
    ]
    assert collect_sorted_rows(correlation_matrix(df, ["a"])) == [("a", "a", 0, None)]
    assert collect_sorted_rows(exploration.numeric_histograms(df, ["a"])) == []


def test_group_profiles_are_independent_of_small_group_threshold(
    spark, many_partitions
):
    rng, n = np.random.default_rng(3), 2000
    pdf = pd.DataFrame(
        {
            "sender": rng.choice(
                np.array(["big", "mid", "one", "few", None]),
                n,
                p=[0.6, 0.3, 0.0005, 0.01, 0.0895],
            ),
            "amount": np.where(rng.random(n) < 0.2, NAN, rng.lognormal(size=n)),
            "count": rng.poisson(1, n),
            "empty": NAN,
        }
    )
    df = from_pandas(spark, pdf)
    columns = ["amount", "count", "empty"]
    in_memory_profiles = profile_by_group(df, "sender", columns).toArrow()
    for threshold in (0, 100 * len(columns)):
        assert_tables_equal(
            profile_by_group(df, "sender", columns, small_group_values=threshold),
            in_memory_profiles,
        )


def test_correlation_is_pairwise_and_numerically_stable_with_large_offsets(spark):
    rng, n = np.random.default_rng(4), 25_000
    base = rng.normal(size=n)
    mask = rng.random(n) < 0.5
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e9 + base + rng.normal(size=n),
            "half": np.where(mask, base + rng.normal(size=n), NAN),
            "constant_on_half": np.where(mask, 0.1, base),
            "far_on_half": np.where(mask, 1e8 + base, 0.0),
        }
    )
    expected = pdf.corr()
    for num_partitions in (1, 5):
        correlation_df = correlation_matrix(
            from_pandas(spark, pdf, num_partitions), list(pdf)
        )
        for (a, b), row in collect_by_key(
            correlation_df, "feature_a", "feature_b"
        ).items():
            assert row.n == len(pdf[[a, b]].dropna())
            assert row.correlation == (
                None
                if np.isnan(expected[a][b])
                else pytest.approx(expected[a][b], abs=1e-6)
            )


def test_sketch_estimates_are_within_error_bounds(spark, data_dir):
    pdf = pd.read_parquet(f"{data_dir}/application_train.parquet")
    for name, row in collect_by_key(
        queries.approx_distinct_counts(spark, data_dir), "column_name"
    ).items():
        assert (row.n_rows, row.null_count) == (len(pdf), pdf[name].isna().sum())
        assert row.distinct_estimate == pytest.approx(pdf[name].nunique(), rel=0.03)
        assert row.duplicate_estimate >= 0
    for name, row in collect_by_key(
        queries.approx_outlier_fences(spark, data_dir), "feature"
    ).items():
        values = pdf[name].dropna()
        assert row.n == len(values)
        if row.n:
            for estimate, p in ((row.q1, 0.25), (row.q3, 0.75)):
                assert (
                    values.quantile(p - 0.001, "lower")
                    <= estimate
                    <= values.quantile(p + 0.001, "higher")
                )
            assert (
                row.outlier_count
                == (row.q3 > row.q1)
                * (~values.between(row.lower_fence, row.upper_fence)).sum()
            )


def test_failing_section_does_not_abort_report(spark, tmp_path, monkeypatch):
    (tmp_path / "t.csv").write_text("a,b\n1,x\n2,y\n")
    monkeypatch.setitem(
        report.REPORT_SECTIONS,
        "bars",
        lambda df, roles: df.selectExpr("b", "b", "raise_error('no ink')"),
    )
    result = report.explore_table(spark, str(tmp_path / "t.csv"))
    assert list(result.failures) == ["bars"] and "no ink" in result.failures["bars"]
    assert {row.section for row in result.answers.collect()} == set(
        report.REPORT_SECTIONS
    ) - {"bars"}
