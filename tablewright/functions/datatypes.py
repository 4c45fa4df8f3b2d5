"""Physical and semantic types of columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_divide, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

NUMBER_TYPES = ("integer", "float")
CATEGORICAL_TYPES = ("categorical", "boolean_like_categorical", "boolean")

# String columns whose ratio of distinct values to rows is below this threshold are categorical.
CATEGORICAL_RATIO_THRESHOLD = 0.05

# Column naming conventions used to infer the semantic type.
FLAG_PREFIXES = ("FLAG_",)
NUMERICAL_PREFIXES = ("AMT_", "CNT_", "DAYS_", "HOUR_", "RATE_", "SCORE_", "INDEX_")
CATEGORICAL_SUBSTRINGS = ("_TYPE", "_STATUS", "_MODE", "_CAT")

_SIMPLE_TYPES = (
    (StringType, "string"),
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (BooleanType, "boolean"),
    ((TimestampType, TimestampNTZType, DateType), "datetime"),
)


def simple_type(datatype: DataType) -> str:
    """Map a Spark type to ``string``, ``integer``, ``float``, ``boolean`` or ``datetime``, or else its Spark name."""
    return next(
        (
            name
            for type_class, name in _SIMPLE_TYPES
            if isinstance(datatype, type_class)
        ),
        datatype.simpleString(),
    )


def simple_types(df: DataFrame) -> dict[str, str]:
    """Return the `simple_type` of every column, in schema order."""
    return {field.name: simple_type(field.dataType) for field in df.schema}


def infer_semantic_type(
    datatype: Column, row_count: Column, null_count: Column, distinct_count: Column
) -> Column:
    """Infer a column's semantic type from its physical type and its row, null and distinct counts."""
    type_if_numeric = when(
        distinct_count == row_count - null_count, "identifier"
    ).otherwise("numerical")
    type_if_string = (
        when(row_count == 0, "unknown")
        .when(distinct_count == row_count, "identifier")
        .when((distinct_count <= 2) & (row_count > 1), "boolean_like_categorical")
        .when(
            (try_divide(distinct_count, row_count) < CATEGORICAL_RATIO_THRESHOLD)
            & (distinct_count > 1),
            "categorical",
        )
        .otherwise("text")
    )
    return (
        when(datatype.isin(*NUMBER_TYPES), type_if_numeric)
        .when(datatype == "string", type_if_string)
        .when(datatype.isin("datetime", "boolean"), datatype)
        .otherwise("other")
    )


def infer_type_from_name(name: Column) -> Column:
    """Infer a column's semantic type from its name (case-sensitive), defaulting to ``unknown``."""
    return (
        when(name.rlike(f"^({'|'.join(FLAG_PREFIXES)})"), "boolean_like_categorical")
        .when(name.rlike(f"^({'|'.join(NUMERICAL_PREFIXES)})"), "numerical")
        .when(name.rlike("|".join(CATEGORICAL_SUBSTRINGS)), "categorical")
        .otherwise("unknown")
    )
