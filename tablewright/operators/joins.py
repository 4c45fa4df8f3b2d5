"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tablewright.functions.draws import random_index
from tablewright.functions.sql import ident
from tablewright.runtime import (
    materialize,
    materialize_as_parquet,
    get_compute_partition_count,
)

BROADCAST_BYTES = 32 * 2**20
MAX_HOT_KEYS = 1000
STREAM_SALT_BUCKETS = 8

_ROW_OVERHEAD_BYTES = 32


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate each row's size in a hash table, in bytes, accounting for strings, scalars, structs and arrays."""
    size_exprs = (
        _value_bytes_sql(ident(field.name), field.dataType) for field in table.schema
    )
    return expr(" + ".join([f"{_ROW_OVERHEAD_BYTES}L", *size_exprs]))


def _value_bytes_sql(value: str, datatype: DataType) -> str:
    if isinstance(datatype, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(datatype, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value}.{ident(field.name)}", field.dataType)
                    for field in datatype
                ),
            ]
        )
    if not isinstance(datatype, ArrayType):
        return "8"
    item_sql = _value_bytes_sql("item", datatype.elementType)
    total_sql = (
        f"aggregate({value}, 0L, (n, item) -> n + {item_sql})"
        if "item" in item_sql
        else f"({item_sql}L) * array_size({value})"
    )
    return f"8 + coalesce({total_sql}, 0)"


def materialize_with_size(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the table and return it with its estimated size in bytes, which is 0 if and only if it is empty."""
    lookup = materialize(lookup)
    return lookup, lookup.agg(F.sum(estimate_row_bytes(lookup))).first()[0] or 0


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Estimate a materialized table's size and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return with_join_hint(
        materialized_df,
        materialized_df.agg(F.sum(estimate_row_bytes(materialized_df))).first()[0] or 0,
    )


def with_join_hint(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add the same join hint as `broadcast_if_small` to a table whose size is already known."""
    return table.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table with one row per join key.

    The lookup table's size is estimated unless ``lookup_bytes`` is given, and the table is broadcast only if it is
    small. Otherwise this falls back to `salted_join`, or to `salted_stream_join` for streaming input.
    """
    if lookup_bytes is None:
        lookup, lookup_bytes = materialize_with_size(lookup)
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), "left")
    if rows.isStreaming:
        return salted_stream_join(rows, lookup, keys)
    return salted_join(rows, lookup, keys)


def salted_stream_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_salts: int = STREAM_SALT_BUCKETS,
) -> DataFrame:
    """Run a shuffle-based `lookup_join` on streaming input, where hot keys cannot be detected in advance.

    Every key is spread over ``num_salts`` buckets by row hash, at the cost of replicating the lookup table that many
    times per batch. Rows that are identical, or differ only in columns containing maps or variants, get the same salt.
    """
    hashable_cols = [
        ident(name)
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    salted_df = rows.withColumn(
        "_salt", random_index(num_salts, struct(*hashable_cols), "salt")
    )
    replicated_df = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1).cast("long")))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def salted_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a shuffle-based `lookup_join`, salting hot keys so that even identical rows spread over several tasks."""
    # Materializing to Parquet computes the rows once and lets hot key detection read only the key columns.
    # It also freezes the row IDs, so a retried task assigns the same salts as the failed attempt.
    rows = materialize_as_parquet(
        rows.withColumn("_dealt", monotonically_increasing_id())
    )
    key_hash = xxhash64(*map(ident, keys))
    rows_per_salt = max(
        rows.count() / get_compute_partition_count(rows.sparkSession) / 4, 1
    )
    hot_keys_df = (
        rows.groupBy(key_hash)
        .count()
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"))
    )
    salts_by_hash = {
        digest: math.ceil(count / rows_per_salt)
        for digest, count in hot_keys_df.head(MAX_HOT_KEYS)
    }
    hot_hashes, salt_counts = (
        from_json(lit(str(values)), "array<bigint>")
        for values in ([*salts_by_hash], [1, *salts_by_hash.values()])
    )
    num_salts = salt_counts[array_position(hot_hashes, key_hash).cast("int")]
    salted_df = rows.withColumn(
        "_salt", random_index(num_salts, "_dealt", "salt")
    ).drop("_dealt")
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )
