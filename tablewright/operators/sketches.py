"""Mergeable, bounded-size column summaries for updating a profile incrementally without rescanning earlier rows.

Each summary has exact counts, minimum and maximum, a HyperLogLog sketch of the distinct values (Flajolet et al., 2007),
and a KLL sketch of the numeric values (Karnin, Lang and Liberty, 2016). All are built-in Spark aggregates that are
partially aggregated within each task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import AtomicType

from tablewright.functions.datatypes import NUMBER_TYPES, simple_types
from tablewright.functions.missing import as_number, nan_to_null_exprs
from tablewright.functions.sql import with_pushdown_barrier, string_array_literal
from tablewright.operators.cleaning import rules as actions
from tablewright.operators.cleaning.rules import CleaningConfig
from tablewright.operators.reshape import unpivot_indexed
from tablewright.runtime import create_small_df

_GRID_POINTS = 2000


@dataclass(frozen=True)
class SketchConfig:
    """Sketch size settings.

    The defaults give a 0.8% standard error on distinct counts and a rank error below 0.2%, using 70 kB per column.
    """

    distinct_bits: int = 14
    quantile_items: int = 2048


def summarize(df: DataFrame, config: SketchConfig = SketchConfig()) -> DataFrame:
    """Compute one summary row per column in a single scan. NaN is treated as null, and strings are compared exactly."""
    types = simple_types(df)
    value_exprs = nan_to_null_exprs(df)
    struct_exprs = []
    for field in df.schema:
        value_sql = (
            value_exprs[field.name]
            if isinstance(field.dataType, AtomicType)
            else f"string({value_exprs[field.name]})"
        )
        number_sql = (
            as_number(field.name) if types[field.name] in NUMBER_TYPES else "NULL"
        )
        # Widen numeric types so that a value hashes the same across batches that store it with different widths.
        hash_input = {"integer": f"bigint({value_sql})", "float": number_sql}.get(
            types[field.name], value_sql
        )
        struct_exprs.append(
            f"struct(if({value_sql} IS NULL, NULL, xxhash64({hash_input})), {number_sql})"
        )
    long_df = unpivot_indexed(df, struct_exprs, "STRUCT<hash: BIGINT, number: DOUBLE>")
    long_df = long_df.selectExpr("index", "value.*", "1 AS seen")
    # Zero-count placeholder rows ensure that every column gets a summary, even if the input is empty.
    placeholder_rows = [(index, None, None, 0) for index in range(len(types))]
    placeholder_df = create_small_df(
        df.sparkSession, placeholder_rows, long_df.schema.toDDL()
    )
    return (
        long_df.union(placeholder_df)
        .groupBy("index")
        .agg(
            expr(f"{string_array_literal(types)}[index] AS column_name"),
            expr(f"{string_array_literal(types.values())}[index] AS datatype"),
            F.sum("seen").alias("n_rows"),
            count("hash").alias("n_values"),
            count("number").alias("n_numbers"),
            F.sum("number").alias("total"),
            F.min("number").alias("minimum"),
            F.max("number").alias("maximum"),
            hll_sketch_agg("hash", config.distinct_bits).alias("distinct_sketch"),
            kll_sketch_agg_double("number", config.quantile_items).alias(
                "quantile_sketch"
            ),
        )
        .drop("index")
    )


def merge_summaries(
    earlier: DataFrame, later: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Merge two stored summary tables. A column missing from one side is treated as null for that side's rows."""
    total_rows = sum(df.agg(F.max("n_rows")).first()[0] or 0 for df in (earlier, later))
    combined = earlier.withColumn("turn", lit(0)).unionByName(
        later.withColumn("turn", lit(1))
    )
    return combined.groupBy("column_name").agg(
        expr("max_by(datatype, struct(n_values > 0, turn)) AS datatype"),
        lit(total_rows).cast("long").alias("n_rows"),
        *(F.sum(name).alias(name) for name in ("n_values", "n_numbers", "total")),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        hll_union_agg("distinct_sketch", True).alias("distinct_sketch"),
        kll_merge_agg_double("quantile_sketch", config.quantile_items).alias(
            "quantile_sketch"
        ),
    )


def estimate_profiles(
    summaries: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Build a profile of each column from its summary.

    Row and null counts, mean, minimum and maximum are exact; distinct counts, quartiles and outlier counts are
    estimates. ``actions`` lists the cleaning steps these statistics would trigger if the column were a feature.
    Columns without numeric values have null quartiles, and columns with a zero IQR have no outliers.
    """
    probabilities = from_json(
        lit(str([step / _GRID_POINTS for step in range(_GRID_POINTS + 1)])),
        "array<double>",
    )
    grid = when(
        col("n_numbers") > 0,
        kll_sketch_get_quantile_double("quantile_sketch", probabilities),
    )
    q1, q3 = (col("grid")[_GRID_POINTS * quartile // 4] for quartile in (1, 3))
    lower = q1 - config.whisker * (q3 - q1)
    upper = q3 + config.whisker * (q3 - q1)
    n_outlier_points = when(
        q1 < q3, size(F.filter("grid", lambda value: (value < lower) | (value > upper)))
    ).otherwise(0)
    profiles = summaries.withColumn("grid", with_pushdown_barrier(grid)).select(
        "column_name",
        "datatype",
        "n_rows",
        expr("n_rows - n_values AS null_count"),
        least(hll_sketch_estimate("distinct_sketch"), "n_values").alias(
            "distinct_estimate"
        ),
        q1.alias("q1"),
        q3.alias("q3"),
        ceil(n_outlier_points * col("n_numbers") / (_GRID_POINTS + 1)).alias(
            "outlier_estimate"
        ),
        try_divide("total", "n_numbers").alias("mean"),
        "minimum",
        "maximum",
    )
    return profiles.withColumn("actions", _plan_cleaning_actions(config))


def _plan_cleaning_actions(config: CleaningConfig) -> Column:
    is_numeric = col("datatype").isin(*NUMBER_TYPES)
    is_string = col("datatype") == "string"
    null_count = col("null_count")
    drop_or_impute = when(
        null_count < config.drop_below * col("n_rows"), actions.DROP_NULLS
    ).otherwise(actions.IMPUTE_MEAN)
    is_low_cardinality = col("distinct_estimate").between(
        config.min_levels, config.max_levels
    )
    planned_actions = array(
        when(
            null_count > 0,
            when(is_numeric, drop_or_impute).when(is_string, actions.IMPUTE_MODE),
        ),
        when(col("outlier_estimate") > 0, actions.CAP_OUTLIERS),
        when(is_string & is_low_cardinality, actions.ONE_HOT_ENCODE),
    )
    return array_compact(planned_actions)
