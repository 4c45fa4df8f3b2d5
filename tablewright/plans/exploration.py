"""Job that builds an exploratory data analysis (EDA) report with eight standard sections for a table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cache, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import exploration, profiling
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.reshape import add_missing_features
from tablewright.roles import KeyColumns, ColumnRoles
from tablewright.runtime import map_concurrently, materialize, create_small_df
from tablewright.sources.tables import load_table

_SCHEMA = "section string, column_name string, item string, value double"

log = logging.getLogger(__name__)


def _shape(table: DataFrame, roles: ColumnRoles) -> DataFrame:
    return exploration.table_shape(table).selectExpr(
        "''", "stack(2, 'rows', n_rows, 'columns', bigint(n_columns))"
    )


def _build_types_section(table: DataFrame, roles: ColumnRoles) -> DataFrame:
    return profiling.column_types(table).selectExpr("column_name", "datatype", "NULL")


def _build_missing_section(table: DataFrame, roles: ColumnRoles) -> DataFrame:
    return profiling.null_counts(table).selectExpr(
        "column_name", "'count'", "null_count"
    )


def _build_summary_section(table: DataFrame, roles: ColumnRoles) -> DataFrame:
    return exploration.numeric_summary(table, roles.numbers).unpivot(
        "feature", None, "item", "value"
    )


def _correlation_section(table: DataFrame, roles: ColumnRoles) -> DataFrame:
    return correlation_matrix(table, roles.numbers).drop("n")


def _unique_values_section(counts: DataFrame, roles: ColumnRoles) -> DataFrame:
    distinct_counts = add_missing_features(
        counts.groupBy("feature").count(), roles.texts
    )
    return distinct_counts.selectExpr(
        "feature", "'count' AS item", "coalesce(count, 0)"
    )


def _value_counts_section(counts: DataFrame, roles: ColumnRoles) -> DataFrame:
    return counts


def _top_categories_section(counts: DataFrame, roles: ColumnRoles) -> DataFrame:
    return exploration.top_categories_from_counts(counts).select(
        "feature", "value", "share"
    )


# Each section builder returns three columns, in order: column name, item and value.
REPORT_SECTIONS = {
    "shape": _shape,
    "types": _build_types_section,
    "missing": _build_missing_section,
    "summary": _build_summary_section,
    "correlation": _correlation_section,
    "unique": _unique_values_section,
    "value_counts": _value_counts_section,
    "bars": _top_categories_section,
}
# These builders take the string columns' value counts, which are computed once, instead of the source table.
_VALUE_COUNT_SECTIONS = (
    _unique_values_section,
    _value_counts_section,
    _top_categories_section,
)


@dataclass(frozen=True)
class ExploratoryReport:
    """The result of `explore_table`.

    ``answers`` has one row per ``section``, ``column_name`` and ``item``. ``failures`` maps each failed section to its
    error message.
    """

    answers: DataFrame
    failures: dict[str, str]


def explore_table(
    spark: SparkSession, location: str, keys: KeyColumns = KeyColumns()
) -> ExploratoryReport:
    """Compute all `REPORT_SECTIONS` concurrently. A failed section is reported and does not stop the others."""
    table = load_table(spark, location, keys.row_id)
    roles, failures = ColumnRoles.of(table, keys), {}
    cached_value_counts = cache(
        lambda: materialize(exploration.value_counts(table, roles.texts))
    )
    counts_lock = Lock()

    def get_value_counts() -> DataFrame:
        with counts_lock:
            return cached_value_counts()

    def compute_section(section: str) -> DataFrame:
        try:
            builder = REPORT_SECTIONS[section]
            result = builder(
                get_value_counts() if builder in _VALUE_COUNT_SECTIONS else table, roles
            )
            result = result.toDF("column_name", "item", "value")
            section_df = result.selectExpr(
                f"'{section}' AS section",
                "column_name",
                "item",
                "double(value) AS value",
            )
            return materialize(section_df)
        except Exception as error:
            log.exception("The question %r failed", section)
            failures[section] = str(error)
            return create_small_df(spark, [], _SCHEMA)

    return ExploratoryReport(
        reduce(
            DataFrame.union, map_concurrently(spark, compute_section, REPORT_SECTIONS)
        ),
        failures,
    )
