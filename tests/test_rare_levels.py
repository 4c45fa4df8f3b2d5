"""Tests that encoding features with a long tail of rare levels does not shuffle wide rows."""

import pytest

from tablewright.models import features
from tablewright.models.blocks import ScanRequest
from tablewright.models.features import VALUES, FoldEncodings
from tablewright.models.splits import SplitConfig
from tablewright.operators import joins
from tablewright.roles import KeyColumns, ColumnRoles
from tests.support import collect_sorted_rows


def make_applications_df(spark, start, end):
    """Return applications and their column roles. Half the rows share three employers; the rest have unique ones."""
    employer_expr = "concat('e', if(id % 2 = 0, id % 3, id + 3)) AS employer"
    df = spark.range(start, end, numPartitions=2).selectExpr(
        "id AS row_id", employer_expr, "int(id % 5 = 0) AS target"
    )
    return df, ColumnRoles.of(df, KeyColumns("row_id", "target"))


def test_rare_level_encoding_avoids_row_shuffle_and_preserves_weights(
    spark, monkeypatch
):
    (train_df, roles), (new_df, _) = make_applications_df(
        spark, 0, 600
    ), make_applications_df(spark, 590, 900)
    encodings = FoldEncodings(train_df, roles, SplitConfig(), [0, None])
    all_levels_df = encodings._texts.attach(encodings._rows).selectExpr(
        "row_id", "_weights[0][_fold]"
    )
    expected_weights = collect_sorted_rows(all_levels_df)
    expected_encoded = collect_sorted_rows(
        encodings.encoder(None).encode(new_df).select("row_id", VALUES)
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(
        joins, "salted_join", lambda *args: pytest.fail("the rows were shuffled")
    )
    with encodings.blocks() as blocks:
        (weights,) = blocks.total(
            ScanRequest({"weights_0"}, lambda block: block["weights_0"])
        )
    assert list(enumerate(weights.tolist())) == expected_weights and weights.any()
    assert (
        collect_sorted_rows(
            encodings.encoder(None).encode(new_df).select("row_id", VALUES)
        )
        == expected_encoded
    )


def test_keeps_numeric_feature_that_is_constant_only_in_initial_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(features, "_FIRST_ROWS", 10)
    numeric_exprs = (
        "id / 2 AS early",
        "double(id = 99) AS late",
        "if(id = 99, NULL, 1D) AS late_gap",
        "1D AS constant",
    )
    df = spark.range(100).selectExpr(
        "id AS row_id", *numeric_exprs, "int(id % 2) AS target"
    )
    encodings = FoldEncodings(
        df, ColumnRoles.of(df, KeyColumns("row_id", "target")), SplitConfig(), [None]
    )
    assert encodings.numbers == ["early", "late", "late_gap"]
