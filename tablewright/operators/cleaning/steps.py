"""Standalone operators for each cleaning step. Unlisted columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tablewright.functions.datatypes import simple_types
from tablewright.functions.missing import (
    as_number,
    nullify_missing_markers,
    nan_to_null_exprs,
)
from tablewright.functions.sql import ident, rewrite
from tablewright.operators.cleaning.model import clip_sql, fill_null_sql
from tablewright.operators.cleaning.rules import CleaningConfig, ColumnKind
from tablewright.operators.cleaning.turns import take_turns
from tablewright.operators.exploration import compute_modes
from tablewright.operators.joins import lookup_join
from tablewright.operators.quantiles import WHISKER, summarize_columns
from tablewright.operators.reshape import unpivot_numeric, unpivot_text


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaNs and missing-value marker strings with null."""
    string_exprs = {
        name: nullify_missing_markers(ident(name))
        for name, datatype in simple_types(df).items()
        if datatype == "string"
    }
    return rewrite(df, nan_to_null_exprs(df) | string_exprs)


def drop_null_rows(
    df: DataFrame, columns: Sequence[str], config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Drop rows with a missing value in a numeric column that has a low null rate.

    Columns are evaluated sequentially, each on the rows that remain. Remaining NaNs become null.
    """
    filtered_df = take_turns(
        df, dict.fromkeys(columns, ColumnKind.NUMBER), None, config
    ).survivors()
    return rewrite(filtered_df, nan_to_null_exprs(filtered_df))


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double and impute missing values with the column mean."""
    means = df.selectExpr(
        "count(*)", *(f"avg({as_number(name)})" for name in columns)
    ).first()[1:]
    return rewrite(
        df,
        {
            name: fill_null_sql(as_number(name), mean)
            for name, mean in zip(columns, means)
        },
    )


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in string columns with the column mode, breaking ties by smallest value."""
    modes = compute_modes(unpivot_text(df, find_imputable_columns(df, columns)))
    return rewrite(
        df, {name: fill_null_sql(ident(name), mode) for name, mode in modes.items()}
    )


def impute_most_frequent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double and impute missing values with the column mode."""
    modes = compute_modes(unpivot_numeric(df, find_imputable_columns(df, columns)))
    return rewrite(
        df, {name: fill_null_sql(as_number(name), modes.get(name)) for name in columns}
    )


def cap_outliers(
    df: DataFrame, columns: Sequence[str], whisker: float = WHISKER
) -> DataFrame:
    """Cast numeric columns to double and clip them to their exact IQR bounds. Missing values become null."""
    summaries = summarize_columns(df, columns)
    return rewrite(
        df,
        {
            name: clip_sql(as_number(name), summaries[name].limits(whisker))
            for name in columns
        },
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``row_id``. Null keys form one group.

    Duplicates are detected from the keys and ids alone, so full rows are shuffled only if very many keys are duplicated.
    """
    keyed_df = df.withColumn("_key", struct(*map(ident, keys)))
    key_counts_df = keyed_df.groupBy("_key").agg(
        F.min(ident(row_id)).alias("_first"), F.count("*").alias("_copies")
    )
    joined_df = lookup_join(
        keyed_df, key_counts_df.where("_copies > 1").drop("_copies"), ["_key"]
    )
    return joined_df.where(f"_first IS NULL OR _first = {ident(row_id)}").drop(
        "_key", "_first"
    )


def lowest_id_precedence(row_id: str) -> str:
    """Return a SQL precedence expression that favors the lowest id. Unlike negation, bitwise NOT cannot overflow."""
    return f"~{ident(row_id)}"


def find_imputable_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns with both missing and non-missing values. This scan avoids a mode shuffle for the rest."""
    value_exprs = nan_to_null_exprs(df)
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({value_exprs[name]})" for name in columns)
    ).first()
    return [
        name for name, count in zip(columns, non_null_counts) if 0 < count < row_count
    ]
