"""Document keys, and helpers for joining per-document results back to the input rows."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, translate, xxhash64

from tablewright.operators.joins import broadcast_if_small

DOC_KEY = ("doc", "text_hash")
NULL_ID_SENTINEL = 2**63 - 1


def _doc_key_columns() -> tuple[Column, Column]:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)), xxhash64(
        coalesce("text", lit(""))
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc``, ``text_hash`` and ``text``. The first two form a non-null key to identify and sort documents."""
    return docs.select(*_doc_key_columns(), "text").toDF(*DOC_KEY, "text")


def join_doc_attributes(
    docs: DataFrame,
    attributes_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a materialized table with one row per `DOC_KEY` and add columns derived from it.

    ``build_columns`` receives the matched row as a struct, or null if there is no match. The texts are shuffled only
    if the table is too large to broadcast.
    """
    temp_name = temp_column_name()
    doc, text_hash = _doc_key_columns()
    struct_df = broadcast_if_small(attributes_df).select(F.struct("*").alias(temp_name))
    row = col(temp_name)
    joined_df = docs.join(
        struct_df, (doc == row["doc"]) & (text_hash == row["text_hash"]), "left"
    )
    return joined_df.withColumns(build_columns(row)).drop(temp_name)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = temp_column_name()
    df = docs.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"
