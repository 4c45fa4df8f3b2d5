"""DuckDB SQL equivalents of the feature selection tests. P-values come from numerically integrating the densities."""

from __future__ import annotations

from tablewright.queries.cleaning_sql import CLEANED_ROWS, FITTED_CLEANING_CTES
from tablewright.queries.profiling_sql import PROFILE_TABLE
from tablewright.queries.shared_sql import (
    FEATURES,
    LABELLED_ROWS,
    MEAN_EXPR,
    modes_sql,
    unpivot_numeric_sql,
    unpivot_string_sql,
)

_LOG_F_DENSITY = """lgamma((df1 + df2) / 2) - lgamma(df1 / 2) - lgamma(df2 / 2) + df1 / 2 * ln(df1 / df2)
    + (df1 / 2 - 1) * ln(x) - (df1 + df2) / 2 * ln(1 + df1 * x / df2)"""
_LOG_CHI_SQUARE_DENSITY = (
    "(dof / 2 - 1) * ln(x) - x / 2 - dof / 2 * ln(2) - lgamma(dof / 2)"
)
_CATEGORICAL_TYPES = "('categorical', 'boolean_like_categorical')"


def _p_value_sql(statistics_sql: str, log_density: str) -> str:
    """Build a query that adds ``p_value`` by integrating the density's upper tail.

    Uses the trapezoid rule over ``x = statistic + exp(t)``, which converges quickly and preserves very small p-values.
    """
    return f"""
        WITH tests AS MATERIALIZED ({statistics_sql}),
        grid AS (SELECT *, exp(unnest(range(-8000, 16000)) / 200) AS step FROM tests WHERE statistic IS NOT NULL),
        tails AS (
            SELECT feature, sum(exp({log_density}) * step) / 200 AS tail
            FROM (SELECT *, statistic + step AS x FROM grid) GROUP BY feature)
        SELECT tests.*, if(tail < 1e-300, 0, tail) AS p_value FROM tests LEFT JOIN tails USING (feature)"""


def _anova_sql(table: str) -> str:
    statistics_sql = f"""
        SELECT feature,
            CASE WHEN bool_or(varies) AND count(DISTINCT target) > 1 THEN
                sum(pow(class_mean - mean, 2)) / (count(DISTINCT target) - 1)
                / (sum(pow(x - class_mean, 2)) / (count(*) - count(DISTINCT target))) END AS statistic,
            count(DISTINCT target) - 1 AS df1, count(*) - count(DISTINCT target) AS df2
        FROM (
            SELECT *, avg(x) OVER class AS class_mean, x > min(x) OVER class AS varies
            FROM (
                SELECT feature, target, mean, coalesce(value, mean) AS x FROM {unpivot_numeric_sql(table, "target")}
                JOIN (SELECT feature, {MEAN_EXPR} AS mean FROM {unpivot_numeric_sql(table)} GROUP BY feature) USING (feature))
            WINDOW class AS (PARTITION BY feature, target))
        GROUP BY feature"""
    return _p_value_sql(statistics_sql, _LOG_F_DENSITY)


def _contingency_sql(unpivoted_sql: str) -> str:
    return f"""
        WITH observed AS (
            SELECT feature, coalesce(value, mode) AS value, target AS label, count(*) AS n
            FROM {unpivoted_sql} JOIN {modes_sql(unpivoted_sql)} USING (feature) GROUP BY ALL),
        by_value AS (SELECT feature, value, sum(n) AS value_rows FROM observed GROUP BY ALL),
        by_class AS (
            SELECT feature, label, sum(n) / sum(sum(n)) OVER (PARTITION BY feature) AS share
            FROM observed GROUP BY feature, label)
        SELECT feature, value, label, coalesce(n, 0) AS n, value_rows * share AS expected
        FROM by_value JOIN by_class USING (feature) LEFT JOIN observed USING (feature, value, label)"""


def _chi_square_sql(unpivoted_sql: str) -> str:
    statistics_sql = f"""
        SELECT feature, CASE WHEN dof = 1 THEN corrected WHEN dof > 1 THEN plain END AS statistic, dof
        FROM (SELECT DISTINCT feature FROM {unpivoted_sql}) LEFT JOIN (
            SELECT feature, nullif((count(DISTINCT value) - 1) * (count(DISTINCT label) - 1), 0) AS dof,
                sum(pow(n - expected, 2) / expected) AS plain,
                sum(pow(greatest(abs(n - expected) - 0.5, 0), 2) / expected) AS corrected
            FROM ({_contingency_sql(unpivoted_sql)}) GROUP BY feature) USING (feature)"""
    return _p_value_sql(statistics_sql, _LOG_CHI_SQUARE_DENSITY)


ANOVA_F_TEST = _anova_sql(LABELLED_ROWS)
CONTINGENCY_TABLE = _contingency_sql(unpivot_string_sql(LABELLED_ROWS, "target"))
CHI_SQUARE_TEST = _chi_square_sql(unpivot_string_sql(LABELLED_ROWS, "target"))

_TESTS_BY_TYPE = f"""
    SELECT column_name AS feature, typeofdata,
        CASE WHEN datatype != 'string' THEN 'anova' WHEN typeofdata IN {_CATEGORICAL_TYPES} THEN 'chi_square'
            ELSE 'none' END AS test
    FROM ({PROFILE_TABLE}) WHERE column_name IN {FEATURES}"""

FEATURE_SELECTION_JOB = f"""
    WITH results AS (
        SELECT feature, 'anova' AS test, statistic, p_value FROM ({ANOVA_F_TEST})
        UNION ALL SELECT feature, 'chi_square', statistic, p_value FROM ({CHI_SQUARE_TEST}))
    SELECT *, if(selected, (row_number() OVER (PARTITION BY selected ORDER BY feature))::INT, NULL) AS out_position
    FROM (
        SELECT feature, typeofdata, test, statistic, p_value, coalesce(p_value < 0.5, false) AS selected
        FROM ({_TESTS_BY_TYPE}) LEFT JOIN results USING (feature, test))"""

CLEAN_THEN_SELECT = f"""
    WITH {FITTED_CLEANING_CTES},
    cleaned AS MATERIALIZED ({CLEANED_ROWS}),
    encoded AS (SELECT feature, unnest(levels) AS level FROM texts),
    categories AS MATERIALIZED (
        SELECT target, concat_ws('_', feature, level) AS feature,
            if(level IS NULL, value, (value = level)::VARCHAR) AS value
        FROM {unpivot_string_sql("cleaned", "target")} LEFT JOIN encoded USING (feature)),
    wanted AS (
        SELECT concat_ws('_', feature, level) AS feature, if(level IS NULL, test, 'chi_square') AS test
        FROM ({_TESTS_BY_TYPE}) LEFT JOIN encoded USING (feature)),
    results AS (
        SELECT feature, 'anova' AS test, statistic, p_value FROM ({_anova_sql("cleaned")})
        UNION ALL SELECT feature, 'chi_square', statistic, p_value FROM ({_chi_square_sql("categories")}))
    SELECT feature, test, statistic, p_value, coalesce(p_value < 0.5, false) AS selected
    FROM wanted LEFT JOIN results USING (feature, test)"""
