"""Exploratory statistics: summaries, frequencies, histograms and train/test comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from tablewright.functions.missing import as_number
from tablewright.operators.ordering import top_n_per_group
from tablewright.operators.quantiles import summarize_columns
from tablewright.operators.reshape import (
    at_index,
    add_missing_features,
    unpivot_indexed,
    unpivot_numeric,
    unpivot_text,
)
from tablewright.runtime import create_small_df


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    quartiles = (0.25, 0.5, 0.75)
    rows = [
        (
            name,
            summary.n,
            summary.mean,
            summary.std,
            summary.minimum,
            *map(summary.quantile, quartiles),
            summary.maximum,
        )
        for name, summary in summarize_columns(df, columns, quartiles).items()
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "feature string, n bigint, mean double, std double, "
        "min_value double, q1 double, median double, q3 double, max_value double",
    )


def numeric_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    A constant column has one bin and an all-null column has none.
    """
    values_df = unpivot_indexed(df, map(as_number, columns), "DOUBLE").where(
        "value IS NOT NULL"
    )
    min_max_by_index = dict(
        values_df.groupBy("index").agg(expr("struct(min(value), max(value))")).collect()
    )
    range_rows = [
        (index, name, *min_max_by_index.get(index, (None, None)))
        for index, name in enumerate(columns)
    ]
    ranges_df = create_small_df(
        df.sparkSession, range_rows, "index int, feature string, lo double, hi double"
    ).dropna()

    lo = at_index(lo for _, _, lo, _ in range_rows)
    hi = at_index(hi for _, _, _, hi in range_rows)
    bin_expr = f"if(hi > lo, int(least(floor((value - lo) * {bins} / (hi - lo)), {bins - 1})), 0) AS bin"
    binned_df = values_df.selectExpr("*", f"{lo} AS lo", f"{hi} AS hi").selectExpr(
        "index", bin_expr, "1L AS n"
    )
    all_bins_df = ranges_df.selectExpr(
        "index", f"explode(sequence(0, if(hi > lo, {bins - 1}, 0))) AS bin", "0L AS n"
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy("index", "bin")
        .agg(expr("sum(n) AS n"))
        .join(broadcast(ranges_df), "index")
        .selectExpr(
            "feature",
            "bin",
            f"lo + bin * (hi - lo) / {bins} AS bin_start",
            f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_end",
            "n",
        )
    )


def unique_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string ``feature`` and distinct non-null ``value``."""
    return unpivot_text(df, columns).dropna().distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for every non-null ``value`` of each string ``feature``."""
    return (
        unpivot_text(df, columns)
        .dropna()
        .groupBy("feature", "value")
        .agg(expr("count(*) AS n"))
    )


def most_frequent(values_df: DataFrame, limit: int) -> DataFrame:
    """Return each feature's most frequent non-null values from ``(feature, value)`` rows, breaking ties by smallest value."""
    counts_df = (
        values_df.where("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(expr("count(*) AS n"))
    )
    return top_n_per_group(counts_df, ["feature"], [desc("n"), "value"], limit)


def collect_most_frequent(values_df: DataFrame, limit: int) -> dict[str, list]:
    """Collect `most_frequent` into one list per feature, most frequent first. All-null features are omitted."""
    top_values = {}
    for row in sorted(
        most_frequent(values_df, limit).collect(), key=lambda row: row.rank
    ):
        top_values.setdefault(row.feature, []).append(row.value)
    return top_values


def compute_modes(values_df: DataFrame) -> dict[str, str | float]:
    """Return the mode of each feature, breaking ties by smallest value. All-null features are omitted."""
    return {
        feature: top_values[0]
        for feature, top_values in collect_most_frequent(values_df, 1).items()
    }


def top_categories(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Rank each string column's most frequent values, with their ``share`` of its non-null rows."""
    return top_categories_from_counts(value_counts(df, columns), limit)


def top_categories_from_counts(counts_df: DataFrame, limit: int = 10) -> DataFrame:
    """Compute `top_categories` from the output of `value_counts`."""
    totals_df = counts_df.groupBy("feature").agg(expr("sum(n) AS total"))
    return (
        top_n_per_group(counts_df, ["feature"], [desc("n"), "value"], limit)
        .join(broadcast(totals_df), "feature")
        .selectExpr("feature", "rank", "value", "n", "n / total AS share")
    )


def compare_tables(
    train_df: DataFrame,
    test_df: DataFrame,
    numeric_columns: Sequence[str],
    string_columns: Sequence[str],
) -> DataFrame:
    """Report per-feature drift between train and test data: null rates, means, and new or lost category levels."""
    count_exprs = [
        expr(f"{aggregate} FILTER (WHERE side = '{side}') AS {side}_{name}")
        for side in ("train", "test")
        for name, aggregate in (("rows", "count(*)"), ("present", "count(value)"))
    ]
    numeric_drift_df = (
        unpivot_numeric(train_df, numeric_columns, side="'train'")
        .unionByName(unpivot_numeric(test_df, numeric_columns, side="'test'"))
        .groupBy("feature")
        .agg(
            *count_exprs,
            expr("avg(value) FILTER (WHERE side = 'train') AS train_mean"),
            expr("avg(value) FILTER (WHERE side = 'test') AS test_mean"),
        )
    )
    level_counts_df = (
        unpivot_text(train_df, string_columns, side="'train'")
        .unionByName(unpivot_text(test_df, string_columns, side="'test'"))
        .groupBy("feature", "value")
        .agg(*count_exprs)
    )
    categorical_drift_df = level_counts_df.groupBy("feature").agg(
        expr("count_if(train_present = 0 AND test_present > 0) AS new_levels"),
        expr("sum(if(train_present = 0, test_present, 0)) AS new_level_rows"),
        expr("count_if(train_present > 0 AND test_present = 0) AS lost_levels"),
        *(F.sum(name).alias(name) for name in level_counts_df.columns[2:]),
    )
    drift_df = numeric_drift_df.unionByName(
        categorical_drift_df, allowMissingColumns=True
    )
    return add_missing_features(
        drift_df, [*numeric_columns, *string_columns]
    ).selectExpr(
        "feature",
        "try_divide(train_rows - train_present, train_rows) AS train_missing",
        "try_divide(test_rows - test_present, test_rows) AS test_missing",
        "train_mean",
        "test_mean",
        "new_levels",
        "new_level_rows",
        "lost_levels",
    )
