"""SQL expressions that normalize missing values to null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from tablewright.functions.sql import ident, literal

# Strings that represent a missing value in text files. Matched against the whole cell, case-sensitively.
MISSING_MARKERS = (
    "",
    " ",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def nullify_missing_markers(expr: str) -> str:
    """Replace missing-value markers in a string expression with null."""
    return f"CASE WHEN {expr} NOT IN ({', '.join(map(literal, MISSING_MARKERS))}) THEN {expr} END"


def as_number(name: str) -> str:
    """Cast the column to double and replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl(double({ident(name)}), NULL)"


def nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    """Return an expression for each column that preserves its type and replaces any NaN with null."""
    return {
        field.name: (
            f"nanvl({ident(field.name)}, NULL)"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else ident(field.name)
        )
        for field in df.schema
    }
