"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from tablewright.queries import catalog, cleaning, metrics, modelling, profiling
from tests.support import get_physical_plan


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.normalize_nulls,
        cleaning.drop_null_rows,
        cleaning.impute_mode,
        cleaning.cap_outliers,
        cleaning.apply_fitted_cleaning,
        modelling.train_test_split,
    ],
)
def test_fitted_transforms_need_no_shuffle_or_python_udf(spark, tiny_data_dir, query):
    plan = get_physical_plan(query(spark, tiny_data_dir))
    assert "Exchange" not in plan and "Python" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_data_dir):
    loss_plan = get_physical_plan(metrics.loss_metrics(spark, tiny_data_dir))
    assert get_scanned_columns(loss_plan) == {"model_id", "split_name", "label", "p1"}
    assert re.search(r"PushedFilters: \[.*In\(label", loss_plan)
    assert "amt_income" not in get_scanned_columns(
        get_physical_plan(profiling.value_counts(spark, tiny_data_dir))
    )
    assert get_scanned_columns(
        get_physical_plan(catalog.lookup_by_id(spark, tiny_data_dir))
    ) == {
        "lookup_id",
        "table_name",
        "column_name",
    }


@pytest.mark.parametrize(
    "query",
    [
        catalog.approx_catalog_search,
        metrics.score_curves,
        profiling.correlation_matrix,
        profiling.profile_table,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(
    spark, tiny_data_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Arguments: SinglePartition",
        get_physical_plan(query(spark, tiny_data_dir)),
    )
