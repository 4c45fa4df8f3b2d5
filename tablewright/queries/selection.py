"""Feature selection queries that test application features for association with loan default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import selection
from tablewright.plans import selection as jobs
from tablewright.runtime import new_work_dir
from tablewright.sources.lender import (
    APPLICATION_KEYS,
    LABELLED,
    load_labelled_applications,
    get_table_path,
)


def anova_f_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each numeric feature's mean differs between target classes."""
    df, roles = load_labelled_applications(spark, data_dir)
    return selection.anova_f_test(df, roles, roles.numbers)


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected class counts for every value of each string feature."""
    df, roles = load_labelled_applications(spark, data_dir)
    return selection.contingency_table(df, roles, roles.texts)


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each string feature is independent of the target."""
    df, roles = load_labelled_applications(spark, data_dir)
    return selection.chi_square_test(df, roles, roles.texts)


def feature_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applications with only the selected features, and return every feature's test result."""
    output_dir = new_work_dir(spark, "selected")
    return jobs.select_table_features(
        spark, get_table_path(data_dir, LABELLED), output_dir, APPLICATION_KEYS
    )


def clean_then_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the applications, write the selected columns, and return every column's test result."""
    return jobs.clean_then_select(
        *load_labelled_applications(spark, data_dir), new_work_dir(spark, "selected")
    )
