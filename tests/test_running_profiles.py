"""Tests for profiles that are updated incrementally from persisted summaries."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.running_profiles import (
    backfill_by_quarter,
    merge_batch,
    read_current_profiles,
    read_profile_history,
)
from tablewright.queries import profiling as queries
from tablewright.roles import InputError
from tablewright.runtime import create_small_df
from tests.support import collect_by_key, collect_sorted_rows


def assert_within_error_bounds(profile, column):
    values = np.sort(column.dropna())
    non_null_count = len(values)
    distinct_count = column.nunique()
    assert (profile.n_rows, profile.null_count) == (
        len(column),
        len(column) - non_null_count,
    )
    assert abs(profile.distinct_estimate - distinct_count) <= max(
        0.04 * distinct_count, 1
    )
    if not non_null_count or column.dtype.kind not in "if":
        assert (profile.q1, profile.q3, profile.outlier_estimate) == (None, None, 0)
        return
    for p, estimate in ((0.25, profile.q1), (0.75, profile.q3)):
        min_rank = math.floor((p - 0.005) * (non_null_count - 1)) - 1
        max_rank = math.ceil((p + 0.005) * (non_null_count - 1)) + 1
        assert (
            values[max(min_rank, 0)]
            <= estimate
            <= values[min(max_rank, non_null_count - 1)]
        )
    fence_offset = 1.5 * (profile.q3 - profile.q1)
    outlier_count = (
        (
            (values < profile.q1 - fence_offset) | (values > profile.q3 + fence_offset)
        ).sum()
        if fence_offset
        else 0
    )
    assert abs(profile.outlier_estimate - outlier_count) <= (
        0.01 * non_null_count + 1
    ) * bool(fence_offset)


def test_quarterly_profiles_are_within_error_bounds(spark, large_data_dir):
    pdf = pd.read_parquet(f"{large_data_dir}/application_train.parquet")
    batch_ids = pdf.applied_at.dt.to_period("Q").dt.strftime("%Y-Q%q").fillna("undated")
    profiles = collect_by_key(
        queries.incremental_profile_job(spark, large_data_dir),
        "delivery",
        "column_name",
    )
    assert set(profiles) == {
        (batch_id, column) for batch_id in set(batch_ids) for column in pdf
    }
    cumulative_rows = {
        batch_id: pdf[batch_ids <= batch_id] for batch_id in set(batch_ids)
    }
    for (batch_id, column), profile in profiles.items():
        assert_within_error_bounds(profile, cumulative_rows[batch_id][column])


def test_merge_batch_is_incremental_atomic_and_idempotent(spark, tmp_path):
    profiles_dir = f"{tmp_path}/profiles"
    failing_df = spark.range(1).selectExpr("bigint(raise_error('was read')) AS id")
    with pytest.raises(InputError, match="No delivery"):
        read_current_profiles(spark, profiles_dir)
    spark.range(1_000_000).write.parquet(f"{tmp_path}/first")
    merge_batch(spark.read.parquet(f"{tmp_path}/first"), "first", profiles_dir)
    (tmp_path / "first").rename(tmp_path / "archived")
    with pytest.raises(Exception, match="was read"):
        merge_batch(failing_df, "second", profiles_dir)
    (profile,) = merge_batch(
        spark.range(500_000, 2_000_000), "second", profiles_dir
    ).collect()
    assert_within_error_bounds(profile, pd.Series(np.r_[:1_000_000, 500_000:2_000_000]))
    assert merge_batch(failing_df, "first", profiles_dir).collect() == [profile]
    assert read_profile_history(spark, profiles_dir).count() == 2
    assert all(
        path.stat().st_size < 200_000
        for path in (tmp_path / "profiles").rglob("part-*")
    )


def test_merge_batch_supports_schema_evolution_and_recommends_cleaning_actions(
    spark, tmp_path
):
    first_batch_rows = [
        (n, float("nan") if n < 20 else n, ["", " ", "a", None][n % 4])
        for n in range(99)
    ] + [(10**6, -0.0, "A")]
    merge_batch(create_small_df(spark, [], "amount int"), "empty", str(tmp_path))
    merge_batch(
        create_small_df(
            spark, first_batch_rows, "amount int, `a.rate` double, kind string"
        ),
        "first",
        str(tmp_path),
    )
    second_batch_df = create_small_df(
        spark,
        [(5, 0.0, True), (None, 0.0, None)],
        "amount long, `a.rate` double, flag boolean",
    )
    profiles_df = merge_batch(second_batch_df, "second", str(tmp_path))
    assert collect_sorted_rows(
        profiles_df.select(
            "column_name", "n_rows", "null_count", "distinct_estimate", "actions"
        )
    ) == [
        ("a.rate", 102, 20, 80, ["impute_mean"]),
        ("amount", 102, 1, 100, ["drop_nulls", "handle_outliers_iqr_capping"]),
        ("flag", 102, 101, 1, []),
        ("kind", 102, 26, 4, ["impute_mode_or_category", "one_hot_encode"]),
    ]
    assert (
        backfill_by_quarter(
            create_small_df(spark, [], "at timestamp"), "at", f"{tmp_path}/none"
        ).count()
        == 0
    )
