"""Expressions for catalog record ids, embedding input text and embedding validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string

DESCRIPTIVE = "descriptive"
STATISTICAL = "statistical"

# Required dimension of every embedding.
EMBEDDING_DIM = 768

RECORD_KEY = ("index_kind", "record_id")
WRITE_ORDER_COLUMNS = ("written_at", "write_id")

# Name of the target column in source files.
TARGET_NAME = "TARGET"

# Templates for the text embedded for each record, one per catalog kind.
DESCRIPTIVE_TEMPLATE = "Table: %s. Column: %s. Description: %s. Special Notes: %s. Datatype: %s. Is Target Column: %s"
STATISTICAL_TEMPLATE = (
    "Statistics for Table: %s, Column: %s. Type of Data: %s. "
    "Nulls: %s (Presence: %s). Duplicates: %s (Presence: %s). Outliers: %s (Presence: %s)."
)

# Record id suffix for each catalog kind.
_ID_SUFFIXES = {DESCRIPTIVE: "", STATISTICAL: "-stats"}


def record_id(kind: str) -> Column:
    """Build the record id for a catalog kind from ``table_name`` and ``column_name``; null if either is null."""
    raw_id = f"concat(table_name, '-', column_name, '{_ID_SUFFIXES[kind]}')"
    return expr(f"translate(replace({raw_id}, '.csv', ''), './', '__')")


def format_descriptive_sentence() -> Column:
    """Format the fields of a descriptive record as the text to embed."""
    text_cols = (expr("coalesce(description, 'nan')"), expr("coalesce(special, '')"))
    return format_string(
        DESCRIPTIVE_TEMPLATE,
        "table_name",
        "column_name",
        *text_cols,
        "datatype",
        _format_boolean("is_target"),
    )


def format_statistical_sentence() -> Column:
    """Format the fields of a statistical record as the text to embed."""
    issues = ("null", "duplicate", "outlier")
    issue_cols = [
        col
        for issue in issues
        for col in (f"{issue}_count", _format_boolean(f"is_{issue}"))
    ]
    return format_string(
        STATISTICAL_TEMPLATE, "table_name", "column_name", "typeofdata", *issue_cols
    )


def is_valid_embedding(embedding_col: str = "embedding") -> Column:
    """Check that the column has exactly `EMBEDDING_DIM` finite values, not all zero. The result is never null."""
    # The NaN lookup returns null if the array has a null element, so such arrays also fail validation.
    max_abs = f"greatest(array_max({embedding_col}), -array_min({embedding_col}))"
    return expr(f"""coalesce(
            array_size({embedding_col}) = {EMBEDDING_DIM}
            AND NOT array_contains({embedding_col}, float('NaN'))
            AND abs({max_abs}) NOT IN (float(0), float('Infinity')),
            false)""")


def _format_boolean(flag_col: str) -> Column:
    return expr(f"if({flag_col}, 'True', 'False')")
