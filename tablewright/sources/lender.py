"""Loaders for the lender's Parquet tables and their column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.roles import KeyColumns, ColumnRoles

APPLICATION_ID_COLUMN = "sk_id_curr"
APPLICATION_KEYS = KeyColumns(identifiers=(APPLICATION_ID_COLUMN,))
LABELLED = "application_train"
NEW = "application_test"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def load_labelled_applications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnRoles]:
    """Load historical loan applications, with their outcome in ``target``."""
    return _with_column_roles(read_table(spark, data_dir, LABELLED))


def load_new_applications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnRoles]:
    """Load the loan applications to be scored."""
    return _with_column_roles(read_table(spark, data_dir, NEW))


def _with_column_roles(df: DataFrame) -> tuple[DataFrame, ColumnRoles]:
    return df, ColumnRoles.of(df, APPLICATION_KEYS)
