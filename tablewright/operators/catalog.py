"""The two column catalogs: descriptive (data dictionary metadata) and statistical (column profiles)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, lit, when

from tablewright.functions.catalog_fields import (
    DESCRIPTIVE,
    WRITE_ORDER_COLUMNS,
    RECORD_KEY,
    STATISTICAL,
    TARGET_NAME,
    format_descriptive_sentence,
    is_valid_embedding,
    record_id,
    format_statistical_sentence,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import dedup_by_precedence

DESCRIPTIVE_FIELDS = ("description", "special", "datatype", "is_target")
STATISTICAL_FIELDS = (
    "typeofdata",
    "null_count",
    "is_null",
    "duplicate_count",
    "is_duplicate",
    "outlier_count",
    "is_outlier",
)

# Defaults for a column that is in the data dictionary but missing from its table.
MISSING_COLUMN_DATATYPE = "column_not_found_in_df"
MISSING_COLUMN_PROFILE = dict(
    zip(STATISTICAL_FIELDS, ("unknown", 0, False, 0, False, 0, False))
)

_COLUMN_KEY = ["table_name", "column_name"]


def build_descriptive_records(
    entries_df: DataFrame, datatypes_df: DataFrame
) -> DataFrame:
    """Build one record per id from data dictionary entries, joining ``datatype`` on table and column name."""
    return (
        _get_latest_entries(entries_df, DESCRIPTIVE)
        .join(datatypes_df.select(*_COLUMN_KEY, "datatype"), _COLUMN_KEY, "left")
        .fillna({"datatype": MISSING_COLUMN_DATATYPE})
        .withColumn("is_target", col("column_name").rlike(rf"(?i)\A{TARGET_NAME}\z"))
        .withColumn("sentence", format_descriptive_sentence())
    )


def build_statistical_records(
    entries_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Build one record per id from data dictionary entries, joining profiles on table and column name."""
    return (
        _get_latest_entries(entries_df.select("entry_id", *_COLUMN_KEY), STATISTICAL)
        .join(
            profiles_df.select(*_COLUMN_KEY, *STATISTICAL_FIELDS), _COLUMN_KEY, "left"
        )
        .fillna(MISSING_COLUMN_PROFILE)
        .withColumn("sentence", format_statistical_sentence())
    )


def get_latest_records(writes_df: DataFrame, *fields: str) -> DataFrame:
    """Return the latest write with a valid embedding per catalog and id, optionally projected to ``fields``."""
    valid_df = writes_df.where(is_valid_embedding())
    if fields:
        valid_df = valid_df.select(*RECORD_KEY, *WRITE_ORDER_COLUMNS, *fields)
    return dedup_by_precedence(valid_df, RECORD_KEY, WRITE_ORDER_COLUMNS)


def catalog_stats(writes_df: DataFrame) -> DataFrame:
    """Return each catalog's total, skipped and replaced writes, record and table counts, and vector dimension."""
    latest_expr = f"max_by(struct(table_name, dimension), struct({', '.join(WRITE_ORDER_COLUMNS)})) FILTER (WHERE usable)"
    record_stats_df = (
        writes_df.withColumns(
            {"usable": is_valid_embedding(), "dimension": array_size("embedding")}
        )
        .groupBy(*RECORD_KEY)
        .agg(
            expr("count(*) AS writes"),
            expr("count_if(NOT usable) AS skipped"),
            expr(f"{latest_expr} AS record"),
        )
    )
    return record_stats_df.groupBy("index_kind").agg(
        expr("sum(writes) AS writes"),
        expr("sum(skipped) AS skipped"),
        expr("sum(writes - skipped) - count(record) AS replaced"),
        expr("count(record) AS record_count"),
        expr("count(DISTINCT record.table_name) AS table_count"),
        expr("max(record.dimension) AS dimension"),
    )


def validate_record_ids(records_df: DataFrame) -> DataFrame:
    """Add the ``expected_id`` derived from each record's names and flag mismatches as ``misfiled``.

    Lookups by id never find a mismatched record.
    """
    expected_id = when(
        records_df.index_kind == STATISTICAL, record_id(STATISTICAL)
    ).otherwise(record_id(DESCRIPTIVE))
    return records_df.withColumns(
        {
            "expected_id": expected_id,
            "misfiled": ~expected_id.eqNullSafe(records_df.record_id),
        }
    )


def with_embedding_text(records_df: DataFrame) -> DataFrame:
    """Add the ``sentence`` to embed for records of either catalog; null if a required field is null."""

    def has_required_fields(*fields: str) -> Column:
        return expr(
            " AND ".join(f"{name} IS NOT NULL" for name in (*_COLUMN_KEY, *fields))
        )

    statistical = when(
        has_required_fields(*STATISTICAL_FIELDS), format_statistical_sentence()
    )
    descriptive = when(
        has_required_fields("datatype", "is_target"), format_descriptive_sentence()
    )
    return records_df.withColumn(
        "sentence",
        when(records_df.index_kind == STATISTICAL, statistical).otherwise(descriptive),
    )


def catalog_size(records_df: DataFrame) -> DataFrame:
    """Return one row with the ``record_count`` and vector ``dimension`` of a stored catalog."""
    return records_df.selectExpr(
        "count(*) AS record_count", "max(array_size(embedding)) AS dimension"
    )


def lookup_by_id(lookups_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Look up each column in the statistical catalog, adding ``record_id``, a ``found`` flag and ``typeofdata``."""
    types_df = records_df.where(f"index_kind = '{STATISTICAL}'").selectExpr(
        "record_id", "true AS found", "typeofdata"
    )
    keyed_df = lookups_df.withColumn("record_id", record_id(STATISTICAL))
    return lookup_join(keyed_df, types_df, ["record_id"]).fillna({"found": False})


def _get_latest_entries(entries_df: DataFrame, index_kind: str) -> DataFrame:
    keyed_df = entries_df.select(record_id(index_kind).alias("record_id"), "*").where(
        "record_id IS NOT NULL"
    )
    return dedup_by_precedence(keyed_df, ["record_id"], ["entry_id"]).withColumn(
        "index_kind", lit(index_kind)
    )
