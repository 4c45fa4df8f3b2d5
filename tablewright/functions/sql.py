"""Helpers for building safely quoted Spark SQL expressions.

Projections over every column of a wide table are written as SQL strings, which take one JVM
call per column instead of one per expression node.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer

_PLAIN_TEXT = re.compile(r"[\w .,/#<>-]*", re.ASCII)


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def cast_to_string(name: str) -> str:
    """Cast the column to string, since CSV schema inference may pick another type, e.g. for an all-empty column."""
    return f"string({ident(name)})"


def literal(value: str | float | None) -> str:
    """Format a string or double as a SQL literal that round-trips exactly under any parser configuration."""
    if value is None:
        return "NULL"
    if not isinstance(value, str):
        return f"double('{float(value)!r}')"
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as an ``ARRAY<STRING>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def rewrite(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {ident(name)}"
                if name in expressions
                else ident(name)
            )
            for name in df.columns
        )
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown moves a filter below a projection by inlining the expression once per reference. Spark
    does not do this for the output of a generator.
    """
    return explode_outer(array(value))


def make_unique_names(
    requested_names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Make column names unique, ignoring case, by appending ``__2``, ``__3``... to names already in use.

    An empty name becomes ``unnamed``, and ``${``, which would trigger SQL variable substitution, becomes ``$_{``.
    """
    used = set(map(_fold_case, taken))
    unique_names = []
    for name in requested_names:
        base_name = name.replace("${", "$_{") or "unnamed"
        candidate, suffix = base_name, 1
        while _fold_case(candidate) in used:
            suffix += 1
            candidate = f"{base_name}__{suffix}"
        used.add(_fold_case(candidate))
        unique_names.append(candidate)
    return unique_names


def _fold_case(name: str) -> str:
    """Case-fold a name to cover the JVM's case-insensitive comparison, which treats a dotted capital I as i."""
    return name.replace("İ", "i").upper().casefold()
