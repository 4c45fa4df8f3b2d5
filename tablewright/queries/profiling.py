"""Data profiling and exploratory statistics for loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import correlation, exploration, group_profiles, profiling
from tablewright.plans import running_profiles
from tablewright.plans.exploration import explore_table
from tablewright.runtime import create_small_df
from tablewright.runtime import new_work_dir
from tablewright.sources.lender import (
    APPLICATION_KEYS,
    LABELLED,
    NEW,
    load_labelled_applications,
    load_new_applications,
    read_table,
    get_table_path,
)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column's type and its null, distinct, duplicate and outlier counts."""
    return profiling.profile_table(read_table(spark, data_dir, LABELLED))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column. This is the cheapest initial check on a table."""
    return profiling.null_counts(read_table(spark, data_dir, LABELLED))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct and duplicate counts for every column."""
    return profiling.distinct_counts(read_table(spark, data_dir, LABELLED))


def semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's semantic type in the new applications, such as identifier, numerical, categorical or text."""
    return profiling.semantic_types(read_table(spark, data_dir, NEW))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct and duplicate counts for every column, using a single scan."""
    return profiling.approx_distinct_counts(read_table(spark, data_dir, LABELLED))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, IQR fences and outlier counts for each numeric feature."""
    df, roles = load_labelled_applications(spark, data_dir)
    return profiling.outlier_fences(df, roles.numbers)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles, IQR fences and outlier counts for each numeric feature."""
    df, roles = load_labelled_applications(spark, data_dir)
    return profiling.approx_outlier_fences(df, roles.numbers)


def profile_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, quartiles and outliers per partner to trace data quality issues to their source."""
    df, roles = load_labelled_applications(spark, data_dir)
    return group_profiles.profile_by_group(df, "partner_code", roles.numbers)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the labelled applications."""
    return exploration.table_shape(read_table(spark, data_dir, LABELLED))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of each numeric feature."""
    df, roles = load_labelled_applications(spark, data_dir)
    return exploration.numeric_summary(df, roles.numbers)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins per numeric feature, for distribution plots."""
    df, roles = load_labelled_applications(spark, data_dir)
    return exploration.numeric_histograms(df, roles.numbers)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric features, for a heatmap."""
    df, roles = load_labelled_applications(spark, data_dir)
    return correlation.correlation_matrix(df, roles.numbers)


def unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each string feature in the new applications."""
    df, roles = load_new_applications(spark, data_dir)
    return exploration.unique_values(df, roles.texts)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of every value of each string feature."""
    df, roles = load_labelled_applications(spark, data_dir)
    return exploration.value_counts(df, roles.texts)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string feature with their proportions, for bar charts."""
    df, roles = load_labelled_applications(spark, data_dir)
    return exploration.top_categories(df, roles.texts)


def train_test_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates, means and categories between the labelled and new applications."""
    df, roles = load_labelled_applications(spark, data_dir)
    return exploration.compare_tables(
        df, read_table(spark, data_dir, NEW), roles.numbers, roles.texts
    )


def eda_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard eight-section EDA report for the new applications; a failed section gets a ``failed`` row."""
    report = explore_table(spark, get_table_path(data_dir, NEW), APPLICATION_KEYS)
    failure_rows = [
        ("failed", section, error, None) for section, error in report.failures.items()
    ]
    return report.answers.union(
        create_small_df(spark, failure_rows, report.answers.schema.toNullable().toDDL())
    )


def incremental_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column profiles as of each quarter, updated incrementally from saved summaries and that quarter's rows."""
    df, _ = load_labelled_applications(spark, data_dir)
    history_df = running_profiles.backfill_by_quarter(
        df, "applied_at", new_work_dir(spark, "profiles")
    )
    estimate_cols = ("distinct_estimate", "q1", "q3", "outlier_estimate")
    return history_df.select(
        "delivery", "column_name", "n_rows", "null_count", *estimate_cols
    )
