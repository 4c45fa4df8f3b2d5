"""Assign row numbers in file order without shuffling the rows, and validate existing row IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace
from pyspark.sql.types import IntegralType

from tablewright.functions.sql import ident
from tablewright.operators.joins import broadcast_if_small
from tablewright.roles import InputError
from tablewright.runtime import materialize, materialize_as_parquet

# A row's source position: its part file, the byte offset of its file split, and its order within the read task.
SOURCE_POSITION_EXPRS = (
    "_metadata.file_path AS _part",
    "_metadata.file_block_start AS _split",
    "monotonically_increasing_id() AS _place",
)
SOURCE_POSITION_COLUMNS = ("_part", "_split", "_place", "_first_place", "_shift")


def add_row_numbers(
    records_df: DataFrame, output_col: str, has_header: bool
) -> DataFrame:
    """Prepend ``output_col``, a 1-based row number, after dropping each part file's header if ``has_header``.

    ``records_df`` must have been read with `SOURCE_POSITION_EXPRS`. It is materialized first, because the positions
    would change if the files were split differently on a later scan. Part files are ordered by natural sort. The
    running total covers only one row count per file split and is joined back as an offset.
    """
    materialized_df = materialize_as_parquet(records_df)
    num_header_rows = (lit(has_header) & (col("_split") == 0)).cast("int")
    splits_df = materialized_df.groupBy("_part", "_split").agg(
        (F.min("_place") + num_header_rows).alias("_first_place"),
        (count("*") - num_header_rows).alias("rows"),
    )
    natural_sort_key = regexp_replace(
        regexp_replace("_part", r"\d+", "0" * 12 + "$0"), r"0*(\d{12,})", "$1"
    )
    num_preceding_rows = F.sum("rows").over(
        Window.orderBy(natural_sort_key, "_part", "_split")
    ) - col("rows")
    offsets_df = materialize(
        splits_df.withColumn(
            "_shift", num_preceding_rows + 1 - col("_first_place")
        ).drop("rows")
    )
    return (
        materialized_df.join(broadcast_if_small(offsets_df), ["_part", "_split"])
        .where("_place >= _first_place")
        .selectExpr(
            f"_place + _shift AS {ident(output_col)}",
            *(
                ident(column)
                for column in records_df.columns
                if column not in SOURCE_POSITION_COLUMNS
            ),
        )
    )


def validate_row_ids(df: DataFrame, row_id: str, path: str) -> None:
    """Raise an `InputError` unless every ``row_id`` value is a unique, non-null integer."""
    id_counts_df = df.groupBy(col(ident(row_id)).alias("id")).count()
    is_integer = isinstance(df.schema[row_id].dataType, IntegralType)
    invalid_df = (
        id_counts_df.where("id IS NULL OR count > 1") if is_integer else id_counts_df
    )
    if invalid_row := invalid_df.first():
        reason = (
            "missing"
            if invalid_row.id is None
            else "repeated" if invalid_row["count"] > 1 else "no integer"
        )
        raise InputError(
            f"Every row of {path} needs its own integer {row_id}, but one is {reason}: {invalid_row.id!r}."
        )
