"""Tests that each deterministic analysis matches its reference query in DuckDB SQL."""

import pytest

from tablewright.queries import (
    catalog,
    cleaning,
    cleaning_sql,
    metrics,
)
from tests.support import assert_tables_equal, run_sql


def test_cleaning_plan_matches_sql_and_gives_reasons_when_no_action_is_planned(
    spark, data_dir
):
    plan_df = cleaning.cleaning_plan(spark, data_dir)
    assert_tables_equal(
        plan_df.drop("reasons"), run_sql(cleaning_sql.PLANNED_ACTIONS, data_dir)
    )
    assert all(row.actions or row.reasons for row in plan_df.collect())
