"""DuckDB SQL equivalents of the profiling and exploratory queries."""

from __future__ import annotations

from tablewright.queries.shared_sql import (
    COLUMN_TYPES,
    NUMBER,
    STRING_FEATURES,
    fences,
    unpivot_numeric_sql,
    unpivot_string_sql,
)


def cell_profile_sql(
    columns_sql: str, unpivoted_sql: str, keys: str = "column_name"
) -> str:
    """Build a subquery that profiles ``columns_sql`` (keys, datatype) from ``unpivoted_sql`` (keys, text, number)."""
    return f"""(
        WITH counted AS (
            SELECT {keys}, count(*) AS n, count(*) - count(text) AS gaps, count(DISTINCT text) AS d,
                count(*) FILTER (q3 > q1 AND number NOT BETWEEN lower_fence AND upper_fence) AS outliers
            FROM {unpivoted_sql} JOIN {fences(unpivoted_sql, keys, "number")} USING ({keys}) GROUP BY {keys}),
        complete AS (
            SELECT {keys}, datatype, coalesce(n, 0) AS n, coalesce(gaps, 0) AS gaps, coalesce(d, 0) AS d,
                coalesce(outliers, 0) AS outliers
            FROM {columns_sql} LEFT JOIN counted USING ({keys}))
        SELECT {keys}, datatype,
            CASE WHEN datatype IN ('datetime', 'boolean') THEN datatype
                 WHEN datatype != 'string' THEN if(d = n - gaps, 'identifier', 'numerical')
                 WHEN n = 0 THEN 'unknown'
                 WHEN d = n THEN 'identifier'
                 WHEN d <= 2 AND n > 1 THEN 'boolean_like_categorical'
                 WHEN 20 * d < n AND d > 1 THEN 'categorical'
                 ELSE 'text' END AS typeofdata,
            gaps AS null_count, 100 * gaps / nullif(n, 0) AS null_pct, gaps > 0 AS is_null,
            d AS distinct_count, n - d - (gaps > 0)::INT AS duplicate_count, duplicate_count > 0 AS is_duplicate,
            outliers AS outlier_count, outliers > 0 AS is_outlier
        FROM complete)"""


def application_profile_sql(table: str, without: str = "") -> str:
    """Build a subquery that profiles a table with the labelled applications schema, excluding column ``without``."""
    types = {
        name: datatype for name, datatype in COLUMN_TYPES.items() if name != without
    }
    columns_sql = f"(SELECT unnest({list(types)}) AS column_name, unnest({list(types.values())}) AS datatype)"
    value_exprs = {
        name: f"({NUMBER.format(name)} + 0.0)" if datatype == "float" else name
        for name, datatype in types.items()
    }
    string_exprs = ", ".join(f"{expr}::VARCHAR" for expr in value_exprs.values())
    numeric_exprs = ", ".join(
        (
            f"{value_exprs[name]}::DOUBLE"
            if types[name] in ("integer", "float")
            else "NULL"
        )
        for name in types
    )
    unpivoted_sql = f"""(
        SELECT unnest({list(types)}) AS column_name, unnest([{string_exprs}]) AS text, unnest([{numeric_exprs}]) AS number
        FROM {table})"""
    return cell_profile_sql(columns_sql, unpivoted_sql)


def _numeric_summary_sql(table: str) -> str:
    return f"""
        SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
            quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
            max(value) AS max_value
        FROM {unpivot_numeric_sql(table)} GROUP BY feature"""


def _correlations_sql(table: str) -> str:
    return f"""
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
            CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
                  AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
                 THEN corr(a.value, b.value) END AS correlation
        FROM {unpivot_numeric_sql(table)} a JOIN {unpivot_numeric_sql(table)} b USING (row_id) GROUP BY 1, 2"""


def _value_counts_sql(table: str) -> str:
    return f"SELECT feature, value, count(*) AS n FROM {unpivot_string_sql(table)} WHERE value IS NOT NULL GROUP BY ALL"


def _top_categories_sql(table: str) -> str:
    return f"""
        SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY n DESC, value))::INT AS rank, value, n,
            n / sum(n) OVER (PARTITION BY feature) AS share
        FROM ({_value_counts_sql(table)}) QUALIFY rank <= 10"""


_TEST_SET_PROFILE = application_profile_sql("application_test", without="target")

PROFILE_TABLE = f"SELECT * FROM {application_profile_sql('application_train')}"
NULL_COUNTS = (
    f"SELECT column_name, null_count, null_pct, is_null FROM ({PROFILE_TABLE})"
)
DISTINCT_COUNTS = f"SELECT column_name, distinct_count, duplicate_count, is_duplicate FROM ({PROFILE_TABLE})"
SEMANTIC_TYPES = f"SELECT column_name, datatype, typeofdata FROM {_TEST_SET_PROFILE}"
TABLE_SHAPE = f"SELECT count(*) AS n_rows, {len(COLUMN_TYPES)} AS n_columns FROM application_train"
NUMERIC_SUMMARY = _numeric_summary_sql("application_train")
CORRELATION_MATRIX = _correlations_sql("application_train")
UNIQUE_VALUES = f"SELECT feature, value FROM ({_value_counts_sql('application_test')})"
VALUE_COUNTS = _value_counts_sql("application_train")
TOP_CATEGORIES = _top_categories_sql("application_train")

OUTLIER_FENCES = f"""
    SELECT feature, q1, q3, lower_fence, upper_fence,
        count(*) FILTER (q3 > q1 AND value < lower_fence) AS n_below,
        count(*) FILTER (q3 > q1 AND value > upper_fence) AS n_above
    FROM {unpivot_numeric_sql()} JOIN {fences(unpivot_numeric_sql())} USING (feature) GROUP BY ALL"""

PROFILE_BY_PARTNER = f"""
    WITH cells AS {unpivot_numeric_sql(keep="partner_code")}
    SELECT partner_code, feature, count(*) AS n_rows, count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count, q1, q3,
        count(*) FILTER (q3 > q1 AND value NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
    FROM cells JOIN {fences("cells", "partner_code, feature")} USING (partner_code, feature) GROUP BY ALL"""

NUMERIC_HISTOGRAMS = f"""
    WITH ranges AS (
        SELECT feature, min(value) AS lo, max(value) AS hi FROM {unpivot_numeric_sql()} WHERE value IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT feature, if(hi = lo, 0, least(floor((value - lo) * 10 / (hi - lo)), 9)) AS bin, count(*) AS n
        FROM {unpivot_numeric_sql()} JOIN ranges USING (feature) WHERE value IS NOT NULL GROUP BY ALL),
    bins AS (SELECT *, unnest(range(if(hi = lo, 1, 10)))::INT AS bin FROM ranges)
    SELECT feature, bins.bin, lo + bins.bin * (hi - lo) / 10 AS bin_start,
        lo + (bins.bin + 1) * (hi - lo) / 10 AS bin_end, coalesce(n, 0) AS n
    FROM bins LEFT JOIN counts USING (feature, bin)"""

TRAIN_TEST_COMPARISON = f"""
    WITH levels AS (
        SELECT feature, count(value) FILTER (old.n IS NULL) AS new_levels,
            coalesce(sum(new.n) FILTER (old.n IS NULL), 0)::BIGINT AS new_level_rows,
            count(value) FILTER (new.n IS NULL) AS lost_levels
        FROM ({VALUE_COUNTS}) old FULL JOIN ({_value_counts_sql("application_test")}) new USING (feature, value)
        RIGHT JOIN (SELECT unnest({list(STRING_FEATURES)}) AS feature) USING (feature)
        GROUP BY feature),
    train AS (
        SELECT feature, avg((value IS NULL)::INT) AS missing, avg(value) AS mean FROM {unpivot_numeric_sql()} GROUP BY ALL
        UNION ALL SELECT feature, avg((value IS NULL)::INT), NULL FROM {unpivot_string_sql()} GROUP BY feature),
    test AS (
        SELECT feature, avg((value IS NULL)::INT) AS missing, avg(value) AS mean
        FROM {unpivot_numeric_sql("application_test")} GROUP BY ALL
        UNION ALL SELECT feature, avg((value IS NULL)::INT), NULL FROM {unpivot_string_sql("application_test")}
        GROUP BY feature)
    SELECT feature, train.missing AS train_missing, test.missing AS test_missing, train.mean AS train_mean,
        test.mean AS test_mean, new_levels, new_level_rows, lost_levels
    FROM train JOIN test USING (feature) LEFT JOIN levels USING (feature)"""

EDA_REPORT_JOB = f"""
    WITH profile AS {_TEST_SET_PROFILE}
    SELECT 'shape' AS section, '' AS column_name, 'rows' AS item, count(*)::DOUBLE AS value FROM application_test
    UNION ALL SELECT 'shape', '', 'columns', count(*) FROM profile
    UNION ALL SELECT 'types', column_name, datatype, NULL FROM profile
    UNION ALL SELECT 'missing', column_name, 'count', null_count FROM profile
    UNION ALL SELECT 'summary', feature,
        unnest(['n', 'mean', 'std', 'min_value', 'q1', 'median', 'q3', 'max_value']),
        unnest([n, mean, std, min_value, q1, median, q3, max_value]) FROM ({_numeric_summary_sql("application_test")})
    UNION ALL SELECT 'correlation', feature_a, feature_b, correlation FROM ({_correlations_sql("application_test")})
    UNION ALL SELECT 'unique', column_name, 'count', distinct_count FROM profile WHERE datatype = 'string'
    UNION ALL SELECT 'value_counts', feature, value, n FROM ({_value_counts_sql("application_test")})
    UNION ALL SELECT 'bars', feature, value, share FROM ({_top_categories_sql("application_test")})"""
