"""Read job inputs and write job outputs as CSV or Parquet."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.missing import nullify_missing_markers
from tablewright.functions.sql import make_unique_names, rewrite
from tablewright.roles import InputError, KeyColumns, ColumnRoles, require_columns
from tablewright.sources.csv_lines import CSV_SUFFIX
from tablewright.sources.csv_tables import read_csv, read_csv_unchecked, write_csv
from tablewright.sources.files import escape_glob, exists, write_parquet
from tablewright.sources.row_numbers import (
    SOURCE_POSITION_EXPRS,
    add_row_numbers,
    validate_row_ids,
)

DICTIONARY_COLUMNS = ("entry_id", "table_name", "column_name", "description", "special")

# Maps the lowercased headers of a manually maintained data dictionary to the column names used here.
_DICTIONARY_HEADER_MAP = {"table": "table_name", "row": "column_name"}


def load_table(
    spark: SparkSession, path: str, row_id: str = "row_id", ids_may_repeat: bool = False
) -> DataFrame:
    """Load a table as CSV with schema inference if ``path`` ends in ``.csv``, otherwise as Parquet.

    If the ``row_id`` column is absent, rows are numbered in file order. Otherwise null or duplicate IDs raise an
    `InputError`, unless ``ids_may_repeat`` is set.
    """
    _require_location(spark, path)
    if _is_csv(path):
        return (
            read_csv_unchecked(spark, path, row_id)[0]
            if ids_may_repeat
            else read_csv(spark, path, row_id)
        )
    df = spark.read.parquet(escape_glob(path))
    if row_id in df.columns:
        if not ids_may_repeat:
            validate_row_ids(df, row_id, path)
        return df
    return add_row_numbers(
        df.selectExpr(*SOURCE_POSITION_EXPRS, "*"), row_id, has_header=False
    )


def load_table_without_row_ids(spark: SparkSession, path: str) -> DataFrame:
    """Load a table like `load_table`, without validating or adding row IDs."""
    _require_location(spark, path)
    if _is_csv(path):
        return read_csv_unchecked(spark, path, "_line")[0].drop("_line")
    return spark.read.parquet(escape_glob(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame in the format `load_table` expects for ``path``, and return it read back from storage."""
    return write_csv(df, path) if _is_csv(path) else write_parquet(df, path)


def load_labelled_table(
    spark: SparkSession, path: str, keys: KeyColumns
) -> tuple[DataFrame, ColumnRoles]:
    """Load a table with `load_table` and return it with its column roles. The target column is required."""
    df = load_table(spark, path, keys.row_id)
    require_columns(df, keys.target)
    return df, ColumnRoles.of(df, keys)


def read_data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read the data dictionary, returning `DICTIONARY_COLUMNS` and any additional columns.

    CSV input has the headers ``Table``, ``Row`` (the column name), ``Description`` and ``Special``,
    and ``entry_id`` is assigned in file order.
    """
    _require_location(spark, path)
    if _is_csv(path):
        dictionary_df, _ = read_csv_unchecked(spark, path, "entry_id", as_text=True)
        column_names = make_unique_names(
            _DICTIONARY_HEADER_MAP.get(name.lower(), name.lower())
            for name in dictionary_df.columns
        )
        column_exprs = {"entry_id": "bigint(entry_id)"} | {
            name: nullify_missing_markers(name) for name in ("description", "special")
        }
        dictionary_df = rewrite(dictionary_df.toDF(*column_names), column_exprs)
    else:
        dictionary_df = spark.read.parquet(escape_glob(path))
    require_columns(dictionary_df, *DICTIONARY_COLUMNS)
    return dictionary_df


def table_name(path: str) -> str:
    """Return the table name from ``path``, without the directory or extension."""
    return PurePosixPath(path).stem


def _is_csv(path: str) -> bool:
    return PurePosixPath(path).suffix == CSV_SUFFIX


def _require_location(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise InputError(f"The input {path} does not exist.")
