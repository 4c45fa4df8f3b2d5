"""Label encoding for string columns of any cardinality.

The mapping is kept in a DataFrame because a free-text column can have as many levels as the table has rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array

from tablewright.functions.sql import (
    cast_to_string,
    ident,
    literal,
    rewrite,
    string_array_literal,
)
from tablewright.operators.joins import lookup_join, estimate_row_bytes
from tablewright.operators.ordering import with_row_number
from tablewright.operators.reshape import cells
from tablewright.sources.files import escape_glob, read_json, write_json, write_parquet

# Nulls get the same code as this string.
NULL_LEVEL = "nan"

# Columns whose levels fit within both limits are encoded with an inline expression instead of a join.
_MAX_INLINE_LEVELS = 64
_MAX_INLINE_BYTES = 2**14


@dataclass(frozen=True)
class ColumnCodes:
    """A column's start offset and size in the levels table, plus its levels if they are small enough to inline."""

    start: int
    size_bytes: int
    inline: list[str] | None


@dataclass(frozen=True)
class LabelEncoder:
    """Maps the k levels of each column, sorted by code point, to the integers 0 through k-1."""

    levels: DataFrame
    columns: Mapping[str, ColumnCodes]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> LabelEncoder:
        """Rank the levels of all columns in one distributed sort."""
        distinct_df = cells(
            df, {name: _level(name) for name in columns}, "STRING"
        ).distinct()
        levels_df = with_row_number(distinct_df, ["feature", "value"], "place")
        level_stats = (
            levels_df.groupBy("feature")
            .agg(F.min("place"), F.count("*"), F.sum(estimate_row_bytes(levels_df)))
            .collect()
        )
        inline_cols = [
            name
            for name, _, count, size in level_stats
            if count <= _MAX_INLINE_LEVELS and size <= _MAX_INLINE_BYTES
        ]
        inline_df = (
            levels_df.where(col("feature").isin(inline_cols))
            .groupBy("feature")
            .agg(sort_array(collect_list("value")))
        )
        inline_levels = dict(inline_df.collect())
        column_codes = {
            name: ColumnCodes(start, size, inline_levels.get(name))
            for name, start, _, size in level_stats
        }
        return cls(
            levels_df,
            {name: column_codes.get(name, ColumnCodes(0, 0, [])) for name in columns},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the string columns with their codes. Levels not seen during `fit` become null."""
        encoded_df, code_exprs = df, {}
        for index, (name, codes) in enumerate(self.columns.items()):
            if codes.inline is not None:
                code_exprs[name] = (
                    f"nullif(array_position({string_array_literal(codes.inline)}, {_level(name)}), 0) - 1"
                )
                continue
            code_exprs[name] = f"_code{index}"
            lookup_df = self.levels.where(f"feature = {literal(name)}").selectExpr(
                "value AS _level", f"place - {codes.start} AS {code_exprs[name]}"
            )
            keyed_df = encoded_df.withColumn("_level", expr(_level(name)))
            encoded_df = lookup_join(keyed_df, lookup_df, ["_level"], codes.size_bytes)
        return rewrite(encoded_df, code_exprs).selectExpr(*map(ident, df.columns))

    def save(self, path: str) -> None:
        """Save the encoder to a directory."""
        write_parquet(self.levels, f"{path}/levels")
        columns = {name: vars(codes) for name, codes in self.columns.items()}
        write_json(self.levels.sparkSession, f"{path}/columns.json", columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelEncoder:
        """Load an encoder written by `save`."""
        columns = {
            name: ColumnCodes(**fields)
            for name, fields in read_json(spark, f"{path}/columns.json").items()
        }
        return cls(spark.read.parquet(escape_glob(f"{path}/levels")), columns)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode string columns as integer codes that are independent of row order and value frequency."""
    return LabelEncoder.fit(df, columns).apply(df)


def _level(name: str) -> str:
    return f"coalesce({cast_to_string(name)}, '{NULL_LEVEL}')"
