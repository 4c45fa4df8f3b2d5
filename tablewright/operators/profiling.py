"""Column profiling: data types, missing values, distinct values, duplicates and outliers.

Missing means null or NaN, and strings are compared exactly. The number of scans never depends on the number
of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, percentile_approx

from tablewright.functions.datatypes import (
    NUMBER_TYPES,
    infer_semantic_type,
    simple_types,
)
from tablewright.functions.missing import as_number, nan_to_null_exprs
from tablewright.operators.quantiles import (
    QUARTILES,
    WHISKER,
    OutlierFences,
    summarize_columns,
)
from tablewright.operators.reshape import (
    at_index,
    cells,
    unpivot_by_type,
    add_missing_features,
    unpivot_indexed,
    unpivot_numeric,
)
from tablewright.runtime import create_small_df

PROFILE_SCHEMA = (
    "column_name string, datatype string, typeofdata string, null_count bigint, null_pct double, is_null boolean, "
    "distinct_count bigint, duplicate_count bigint, is_duplicate boolean, outlier_count bigint, is_outlier boolean"
)

# Every occurrence of a value after the first is a duplicate; all missing values count as the same value.
_DUPLICATE_COUNT_TEMPLATE = "n_rows - {distinct} - int(null_count > 0)"


def column_types(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` with its simplified physical ``datatype``."""
    return create_small_df(
        df.sparkSession, simple_types(df).items(), "column_name string, datatype string"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Compute each column's ``null_count``, ``null_pct`` and ``is_null`` in one scan, without shuffling values."""
    null_counts_sql = ", ".join(
        f"count(*) - count({expr})" for expr in nan_to_null_exprs(df).values()
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"array({null_counts_sql}) AS null_count")
        .withColumn("column_name", lit(df.columns))
        .selectExpr("n_rows", "inline(arrays_zip(column_name, null_count))")
        .selectExpr(
            "column_name",
            "null_count",
            "try_divide(100 * null_count, n_rows) AS null_pct",
            "null_count > 0 AS is_null",
        )
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``distinct_count`` and ``duplicate_count``, and the ``is_duplicate`` flag."""
    return _compute_column_profiles(df, {}).select(
        "column_name", "distinct_count", "duplicate_count", "is_duplicate"
    )


def semantic_types(df: DataFrame) -> DataFrame:
    """Return each column's physical ``datatype`` and inferred semantic type (``typeofdata``)."""
    return _compute_column_profiles(df, {}).select(
        "column_name", "datatype", "typeofdata"
    )


def profile_table(df: DataFrame, iqr_multiplier: float = WHISKER) -> DataFrame:
    """Return one row per column with its types and its exact null, distinct, duplicate and outlier counts."""
    numeric_cols = [
        name for name, datatype in simple_types(df).items() if datatype in NUMBER_TYPES
    ]
    summaries = summarize_columns(df, numeric_cols)
    return _compute_column_profiles(
        df,
        {name: summary.limits(iqr_multiplier) for name, summary in summaries.items()},
    )


def outlier_fences(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = WHISKER
) -> DataFrame:
    """Compute exact quartiles and IQR fences per ``feature``, and count the values strictly outside each fence."""
    fences = {
        name: summary.fences(iqr_multiplier)
        for name, summary in summarize_columns(df, columns).items()
    }
    return count_outliers(df, fences).drop("n")


def approx_outlier_fences(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = WHISKER,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute IQR fences and outlier counts in exactly two scans.

    The quartiles are approximate, with a relative rank error of at most ``rank_error``.
    """
    quartiles_expr = percentile_approx("value", list(QUARTILES), int(1 / rank_error))
    quartiles = dict(
        unpivot_numeric(df, columns)
        .dropna()
        .groupBy("feature")
        .agg(quartiles_expr)
        .collect()
    )
    fences = {
        name: (
            OutlierFences.around(*quartiles[name], iqr_multiplier)
            if name in quartiles
            else None
        )
        for name in columns
    }
    return count_outliers(df, fences).selectExpr(
        "feature",
        "n",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "n_below + n_above AS outlier_count",
    )


def count_outliers(
    df: DataFrame, fences: Mapping[str, OutlierFences | None]
) -> DataFrame:
    """Count each column's non-missing values (``n``) and those outside its fences. A zero IQR yields no outliers."""
    bounds = [
        (column_fences and column_fences.limits) or (None, None)
        for column_fences in fences.values()
    ]
    counts_df = (
        unpivot_indexed(df, map(as_number, fences), "DOUBLE")
        .groupBy("index")
        .agg(
            F.expr("count(value) AS n"),
            F.expr(
                f"count_if(value < {at_index(lower for lower, _ in bounds)}) AS n_below"
            ),
            F.expr(
                f"count_if(value > {at_index(upper for _, upper in bounds)}) AS n_above"
            ),
        )
    )
    fences_df = create_small_df(
        df.sparkSession,
        [
            (index, name, *(fences[name] or [None] * len(OutlierFences._fields)))
            for index, name in enumerate(fences)
        ],
        "index int, feature string, q1 double, q3 double, lower_fence double, upper_fence double",
    )
    return (
        fences_df.join(broadcast(counts_df), "index", "left")
        .fillna(0, counts_df.columns)
        .drop("index")
    )


def approx_distinct_counts(df: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Compute exact null counts and HyperLogLog distinct counts in one scan. 15 bits gives about 0.6% error."""
    hash_exprs = {
        name: f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        for name, expr in nan_to_null_exprs(df).items()
    }
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(value, {precision_bits:d}))"
    counts_df = (
        cells(df, hash_exprs, "BIGINT")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - count(value) AS null_count"),
            F.expr(f"least({estimate_sql}, count(value)) AS distinct_estimate"),
        )
    )
    return (
        add_missing_features(counts_df, df.columns)
        .fillna(0)
        .withColumnRenamed("feature", "column_name")
        .withColumn(
            "duplicate_estimate",
            F.expr(_DUPLICATE_COUNT_TEMPLATE.format(distinct="distinct_estimate")),
        )
    )


def _compute_column_profiles(
    df: DataFrame, bounds: Mapping[str, tuple[float, float] | None]
) -> DataFrame:
    """Profile every column, counting values outside the given bounds as outliers."""
    metadata_df = create_small_df(
        df.sparkSession,
        [
            (name, datatype, *(bounds.get(name) or (None, None)))
            for name, datatype in simple_types(df).items()
        ],
        "feature string, datatype string, lower double, upper double",
    )
    counts_df = (
        _compute_value_frequencies(df)
        .unionByName(
            metadata_df.selectExpr(
                "feature", "true AS missing", "double(NULL) AS number", "0L AS n"
            )
        )
        .join(broadcast(metadata_df), "feature")
        .groupBy(col("feature").alias("column_name"), "datatype")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(missing, n, 0)) AS null_count"),
            F.expr("count_if(NOT missing) AS distinct_count"),
            F.expr("sum(if(number < lower OR number > upper, n, 0)) AS outlier_count"),
        )
    )
    semantic_type = infer_semantic_type(
        counts_df.datatype,
        counts_df.n_rows,
        counts_df.null_count,
        counts_df.distinct_count,
    )
    duplicate_count_sql = _DUPLICATE_COUNT_TEMPLATE.format(distinct="distinct_count")
    return counts_df.withColumn("typeofdata", semantic_type).selectExpr(
        "column_name",
        "datatype",
        "typeofdata",
        "null_count",
        "try_divide(100 * null_count, n_rows) AS null_pct",
        "null_count > 0 AS is_null",
        "distinct_count",
        f"{duplicate_count_sql} AS duplicate_count",
        f"{duplicate_count_sql} > 0 AS is_duplicate",
        "outlier_count",
        "outlier_count > 0 AS is_outlier",
    )


def _compute_value_frequencies(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct value per column. Only numeric values are retained, as ``number``."""
    frequency_dfs = []
    for values_df in unpivot_by_type(df, df.columns):
        number_sql = (
            "value" if simple_types(values_df)["value"] in NUMBER_TYPES else "NULL"
        )
        counts_df = values_df.groupBy("feature", "value").agg(F.expr("count(*) AS n"))
        frequency_dfs.append(
            counts_df.selectExpr(
                "feature",
                "value IS NULL AS missing",
                f"double({number_sql}) AS number",
                "n",
            )
        )
    return reduce(DataFrame.union, frequency_dfs)
