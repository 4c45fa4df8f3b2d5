"""Tests for rule-based cleaning, its audit trail and categorical encoding."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import joins
from tablewright.operators.cleaning import steps
from tablewright.operators.cleaning.fitting import clean_table, build_cleaning_plan
from tablewright.operators.cleaning.model import CleaningModel
from tablewright.operators.label_codes import LabelEncoder, label_encode
from tablewright.operators.one_hot import OneHotEncoding
from tablewright.roles import KeyColumns, ColumnRoles
from tablewright.runtime import create_small_df
from tablewright.sources.files import write_parquet
from tests import brute_force
from tests.support import collect_by_key, from_pandas, collect_sorted_rows


def make_df_with_row_ids(spark, schema, *columns):
    return create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(zip(*columns), start=1)],
        f"row_id long, {schema}",
    )


def make_dirty_rows(seed):
    """Generate data with shuffled columns and null rates near the threshold between dropping and imputing."""
    rng, n = np.random.default_rng(seed), 200

    def with_nulls(values, null_rate):
        return pd.Series(values).mask(rng.random(n) < null_rate)

    columns = {
        f"n{i}": with_nulls(
            rng.lognormal(0, i / 2, n).round(1), rng.uniform(0.03, 0.07)
        )
        for i in range(7)
    }
    columns |= {
        "sparse": with_nulls(rng.lognormal(size=n), 0.6),
        "empty": with_nulls(np.ones(n), 1),
        "key": with_nulls(rng.integers(0, 600, n), rng.uniform(0.02, 0.08)),
        "other_key": with_nulls(rng.integers(0, 900, n).astype(str), 0.1),
        "target": with_nulls(rng.integers(0, 2, n), 0.1),
        "colour": with_nulls(rng.choice(["red", "green", "it's", ""], n), 0.2),
        "pair": with_nulls(rng.choice(["y", "n"], n), 0.1),
    }
    return pd.DataFrame(
        {"row_id": range(n)}
        | {name: columns[name] for name in rng.permutation(list(columns))}
    )


@pytest.mark.parametrize("seed", range(5))
def test_cleaning_matches_column_by_column_reference(spark, seed):
    pdf = make_dirty_rows(seed)
    df = from_pandas(spark, pdf.sample(frac=1, random_state=seed))
    result = clean_table(
        df, ColumnRoles.of(df, KeyColumns(identifiers=("key", "other_key")))
    )
    expected, expected_history = brute_force.clean(
        pdf, {plan.name: plan.kind for plan in result.model.plans}
    )

    assert {
        plan.name: (plan.actions, plan.rows_left) for plan in result.model.plans
    } == expected_history
    actual = result.table().toPandas().sort_values("row_id", ignore_index=True)
    pd.testing.assert_frame_equal(
        actual.fillna(np.nan), expected.reset_index(drop=True), check_dtype=False
    )


@pytest.mark.parametrize(("rows", "action"), [(20, "impute_mean"), (21, "drop_nulls")])
def test_nulls_are_imputed_at_five_percent_and_dropped_below(spark, rows, action):
    df = make_df_with_row_ids(spark, "a double", [None, *map(float, range(1, rows))])
    assert build_cleaning_plan(df, ColumnRoles.of(df)).first().actions == [action]


def test_plan_flags_stale_stored_null_counts(spark):
    df = make_df_with_row_ids(spark, "a int, b int, c int", [1, None], [1, 2], [1, 2])
    profiles_df = create_small_df(
        spark, [("a", 0), ("b", 0)], "column_name string, null_count long"
    )
    plan_df = build_cleaning_plan(df, ColumnRoles.of(df), stored_profiles=profiles_df)
    assert dict(plan_df.select("column_name", "nulls_stale").collect()) == {
        "a": True,
        "b": False,
        "c": True,
    }


def test_iqr_bounds_are_recomputed_after_imputation(spark):
    df = make_df_with_row_ids(spark, "a int", [1, 2, 3, 100, None])
    result = clean_table(df, ColumnRoles.of(df))
    assert [a for _, a in collect_sorted_rows(result.table())] == [1, 2, 3, 63.25, 26.5]
    assert collect_sorted_rows(result.audit()) == [
        (1, "a", "impute_mean", 1, 5, 26.5, None, None, None, None),
        (2, "a", "handle_outliers_iqr_capping", 1, 5, None, None, -34.75, 63.25, None),
    ]


def test_dropped_rows_do_not_count_as_clipped_when_mean_is_outlier(spark):
    df = make_df_with_row_ids(spark, "a int", [*range(30), 10**6, None])
    audit_df = clean_table(df, ColumnRoles.of(df)).audit()
    assert collect_sorted_rows(
        audit_df.select("step", "rows_affected", "rows_left")
    ) == [(1, 1, 31), (2, 1, 31)]


def test_saved_model_cleans_new_rows_with_same_output_columns(spark, tmp_path):
    train_df = make_df_with_row_ids(
        spark, "a double, b string", [1.0, 2.0, 3.0, 100.0], ["x", "y", "z", "z"]
    )
    result = clean_table(train_df, ColumnRoles.of(train_df))
    result.model.save(spark, f"{tmp_path}/model.json")
    cleaned_df = CleaningModel.load(spark, f"{tmp_path}/model.json").apply(
        make_df_with_row_ids(
            spark, "a double, b string", [float("nan"), 500.0], [None, "new"]
        )
    )
    assert cleaned_df.columns == result.table().columns
    assert collect_sorted_rows(cleaned_df) == [
        (1, 26.5, False, False, True),
        (2, 65.5, False, False, False),
    ]
    numeric_only_df = make_df_with_row_ids(spark, "a int, b double", [2], [None])
    assert collect_sorted_rows(result.model.apply(numeric_only_df)) == [
        (1, 2.0, False, False, True)
    ]


def test_individual_cleaning_steps(spark):
    assert collect_sorted_rows(
        steps.impute_mode(
            make_df_with_row_ids(spark, "a string", ["b", "a", "b", "a", None]), ["a"]
        )
    )[-1] == (5, "a")
    assert collect_sorted_rows(
        steps.dedup_by_key(
            make_df_with_row_ids(spark, "k int", [7, 7, None, None]), ["k"]
        )
    ) == [(1, 7), (3, None)]
    normalized_df = steps.normalize_nulls(
        make_df_with_row_ids(
            spark, "a string", ["", " ", "  ", "None", "none", "#N/A N/A"]
        )
    )
    assert [a for _, a in collect_sorted_rows(normalized_df)] == [
        None,
        None,
        "  ",
        None,
        "none",
        None,
    ]


@pytest.mark.parametrize(
    ("levels", "encoded"), [(2, False), (3, True), (50, True), (51, False)]
)
def test_one_hot_encoding_respects_cardinality_limits(spark, levels, encoded):
    df = make_df_with_row_ids(spark, "a string", [None, *map(str, range(levels))])
    assert bool(OneHotEncoding.fit(df, ["a"]).levels) == encoded


def test_one_hot_encoding_handles_special_characters_and_case_collisions(
    spark, tmp_path
):
    levels = ["${x}", "CARD", "a.b `c`", "back\\slash'", "card", "💳"]
    df = make_df_with_row_ids(spark, "m string", [*levels, None])
    encoding = OneHotEncoding.fit(df, ["m"])
    written_df = write_parquet(encoding.apply(df), f"{tmp_path}/t")
    assert written_df.columns == [
        "row_id",
        "m_$_{x}",
        "m_CARD",
        "m_a.b `c`",
        "m_back\\slash'",
        "m_card__2",
        "m_💳",
    ]
    assert np.array_equal(
        [row[1:] for row in collect_sorted_rows(written_df)], np.eye(7, 6)
    )
    labels = [
        row_labels
        for _, row_labels in collect_sorted_rows(
            df.select("row_id", encoding.true_labels())
        )
    ]
    assert labels == [*([f"m_{level}"] for level in levels), []]


def test_label_encoding_treats_null_as_nan_string(spark):
    encoded_df = label_encode(
        make_df_with_row_ids(spark, "a string", ["Y", "N", None, "nan", "ｚ", "💳"]),
        ["a"],
    )
    assert [code for _, code in collect_sorted_rows(encoded_df)] == [1, 0, 2, 2, 3, 4]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_saved_label_encoder_encodes_high_cardinality_columns_via_join(
    spark, tmp_path, monkeypatch, many_partitions, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    notes = [None] * 300 + [f"note {i}" for i in range(200)]
    codes = [f"c{i // 5}" for i in range(500)]
    df = make_df_with_row_ids(spark, "note string, code string", notes, codes)
    LabelEncoder.fit(df.where("row_id < 500"), ["note", "code"]).save(str(tmp_path))
    encoded_rows = collect_by_key(
        LabelEncoder.load(spark, str(tmp_path)).apply(df), "row_id"
    )
    for name, values in (("note", [note or "nan" for note in notes]), ("code", codes)):
        level_to_index = {
            level: index for index, level in enumerate(sorted(set(values[:-1])))
        }
        assert [encoded_rows[i][name] for i in range(1, 501)] == [
            level_to_index.get(value) for value in values
        ]
