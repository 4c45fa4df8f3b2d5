"""Unpivot wide tables to long format so that a single aggregation can cover any number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType

from tablewright.functions.missing import as_number, nan_to_null_exprs
from tablewright.functions.sql import ident, literal, string_array_literal
from tablewright.runtime import create_small_df


def unpivot_indexed(
    table: DataFrame, expressions: Iterable[str], value_type: str, **keep: str
) -> DataFrame:
    """Unpivot to one ``(index, value)`` row per input row and SQL expression, preceded by the ``keep`` columns.

    Exploding an array compiles to a short loop. On wide tables, the built-in ``unpivot`` generates a single
    method that is too large for the JVM to optimise, and takes more than twice as long.
    """
    values_sql = ", ".join(
        f"CAST({expression} AS {value_type})" for expression in expressions
    )
    if not values_sql:
        return unpivot_indexed(table, ["NULL"], value_type, **keep).where("false")
    passthrough_exprs = (f"{expression} AS {name}" for name, expression in keep.items())
    array_df = table.selectExpr(*passthrough_exprs, f"array({values_sql}) AS _row")
    return array_df.selectExpr(*keep, "posexplode_outer(_row) AS (index, value)")


def at_index(numbers: Iterable[float | None]) -> str:
    """Build SQL that looks up a number by the ``index`` of an `unpivot_indexed` row. Much cheaper than a join."""
    return f"CAST(array({', '.join(map(literal, numbers))}) AS ARRAY<DOUBLE>)[index]"


def cells(
    table: DataFrame, expressions: Mapping[str, str], value_type: str, **keep: str
) -> DataFrame:
    """Unpivot like `unpivot_indexed`, replacing ``index`` with a ``feature`` column of expression names."""
    indexed = unpivot_indexed(table, expressions.values(), value_type, **keep)
    return indexed.selectExpr(
        *keep, f"{string_array_literal(expressions)}[index] AS feature", "value"
    )


def unpivot_by_type(
    table: DataFrame, columns: Iterable[str], **keep: str
) -> list[DataFrame]:
    """Unpivot the columns into one `cells` DataFrame per Spark type, converting NaN to null."""
    return [
        cells(table, exprs, value_type, **keep)
        for value_type, exprs in _group_columns_by_type(table, columns).items()
    ]


def aggregate_by_type(
    table: DataFrame,
    columns: Iterable[str],
    aggregations: Sequence[Column],
    **keep: str,
) -> list[DataFrame]:
    """Aggregate the rows of `unpivot_by_type` per feature and value.

    Groups by index rather than by feature name, which is cheaper.
    """

    def aggregate(value_type: str, exprs: Mapping[str, str]) -> DataFrame:
        aggregated = (
            unpivot_indexed(table, exprs.values(), value_type, **keep)
            .groupBy("index", "value")
            .agg(*aggregations)
        )
        return aggregated.selectExpr(
            f"{string_array_literal(exprs)}[index] AS feature", "* EXCEPT (index)"
        )

    return [
        aggregate(value_type, exprs)
        for value_type, exprs in _group_columns_by_type(table, columns).items()
    ]


def unpivot_numeric(table: DataFrame, columns: Iterable[str], **keep: str) -> DataFrame:
    """Unpivot numeric columns with `cells`, casting values to double and converting NaN to null."""
    return cells(table, {name: as_number(name) for name in columns}, "DOUBLE", **keep)


def unpivot_text(table: DataFrame, columns: Iterable[str], **keep: str) -> DataFrame:
    """Unpivot columns with `cells`, casting values to string."""
    return cells(table, {name: ident(name) for name in columns}, "STRING", **keep)


def add_missing_features(results: DataFrame, features: Iterable[str]) -> DataFrame:
    """Add a row of nulls for each feature missing from ``results``, which must have at most one row per feature."""
    features_df = create_small_df(
        results.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(broadcast(results), "feature", "left")


def _group_columns_by_type(
    table: DataFrame, columns: Iterable[str]
) -> dict[str, dict[str, str]]:
    exprs = nan_to_null_exprs(table)
    types = {field.name: field.dataType for field in table.schema}
    exprs_by_type = {}
    for name in columns:
        value_type = (
            types[name].simpleString()
            if isinstance(types[name], AtomicType)
            else "string"
        )
        exprs_by_type.setdefault(value_type, {})[name] = exprs[name]
    return exprs_by_type or {"string": {}}
