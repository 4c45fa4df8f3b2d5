"""Queries that clean and encode loan applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import ident, string_array_literal
from tablewright.operators import label_codes
from tablewright.operators.cleaning import fitting, steps
from tablewright.operators.cleaning.model import CleaningModel
from tablewright.operators.one_hot import OneHotEncoding
from tablewright.plans.cleaning import CLEANING_MODEL, save_audit, save_cleaning
from tablewright.runtime import new_work_dir, repartition_if_small
from tablewright.sources.files import write_parquet
from tablewright.sources.lender import (
    APPLICATION_ID_COLUMN,
    LABELLED,
    NEW,
    load_labelled_applications,
    read_table,
)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all missing-value markers in the applications with null."""
    return steps.normalize_nulls(read_table(spark, data_dir, LABELLED))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop applications with a null in any numeric feature that has a low null rate."""
    df, roles = load_labelled_applications(spark, data_dir)
    return steps.drop_null_rows(df, roles.numbers)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric features with the mean."""
    df, roles = load_labelled_applications(spark, data_dir)
    return steps.impute_mean(df.selectExpr(roles.row_id, *roles.numbers), roles.numbers)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the string features with the mode."""
    df, roles = load_labelled_applications(spark, data_dir)
    return steps.impute_mode(df.selectExpr(roles.row_id, *roles.texts), roles.texts)


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric features with the mode, so that counts remain whole numbers."""
    df, roles = load_labelled_applications(spark, data_dir)
    return steps.impute_most_frequent(
        df.selectExpr(roles.row_id, *roles.numbers), roles.numbers
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the numeric features to their IQR outlier bounds."""
    df, roles = load_labelled_applications(spark, data_dir)
    return steps.cap_outliers(
        df.selectExpr(roles.row_id, *roles.numbers), roles.numbers
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by application ID, keeping the first row."""
    return steps.dedup_by_key(
        read_table(spark, data_dir, LABELLED), [APPLICATION_ID_COLUMN]
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-hot encoded applications; return each row's ``bits`` string and active indicator names."""
    df, roles = load_labelled_applications(spark, data_dir)
    encoding = OneHotEncoding.fit(df, roles.texts)
    encoded_df = write_parquet(
        encoding.apply(repartition_if_small(df)), new_work_dir(spark, "one-hot")
    )
    indicators = encoding.indicators(df.columns)
    flags_expr = f"CAST(array({', '.join(ident(i.column) for i in indicators)}) AS ARRAY<INT>) AS flags"
    return encoded_df.selectExpr(roles.row_id, flags_expr).selectExpr(
        roles.row_id,
        "array_join(CAST(flags AS ARRAY<STRING>), '') AS bits",
        f"filter({string_array_literal(i.label for i in indicators)}, (label, place) -> flags[place] = 1) AS indicators",
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string features, assigning integer codes in sorted order."""
    df, roles = load_labelled_applications(spark, data_dir)
    return label_codes.label_encode(
        df.selectExpr(roles.row_id, *roles.texts), roles.texts
    )


def cleaning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which columns need cleaning and the planned actions for each."""
    return fitting.build_cleaning_plan(*load_labelled_applications(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned applications and the fitted parameters; return the rows with their ``indicators``."""
    result = fitting.clean_table(*load_labelled_applications(spark, data_dir))
    save_cleaning(result, new_work_dir(spark, "cleaned"))
    return result.model.apply_compact(result.survivors())


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log of all cleaning actions applied to the applications."""
    result = fitting.clean_table(*load_labelled_applications(spark, data_dir))
    return save_audit(result, new_work_dir(spark, "audit"))


def apply_fitted_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cleaning model on the labelled applications, save and reload it, then apply it to the new ones."""
    work_dir = new_work_dir(spark, "fitted-cleaning")
    fitting.clean_table(*load_labelled_applications(spark, data_dir)).model.save(
        spark, f"{work_dir}/{CLEANING_MODEL}"
    )
    model = CleaningModel.load(spark, f"{work_dir}/{CLEANING_MODEL}")
    new_df = read_table(spark, data_dir, NEW)
    write_parquet(model.apply(new_df), f"{work_dir}/table")
    return model.apply_compact(new_df)
