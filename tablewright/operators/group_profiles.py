"""Exact per-group profiles of numeric columns, robust to skewed group sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablewright.functions.missing import as_number
from tablewright.functions.sql import ident, literal
from tablewright.operators.joins import lookup_join, materialize_with_size
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.quantiles import QUARTILES, WHISKER
from tablewright.operators.reshape import cells, unpivot_numeric
from tablewright.runtime import materialize, get_compute_partition_count

SMALL_GROUP_MAX_VALUES = 2**20


def profile_by_group(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    whisker: float = WHISKER,
    small_group_values: int = SMALL_GROUP_MAX_VALUES,
) -> DataFrame:
    """Compute row, null, distinct and outlier counts and exact quartiles per non-null ``key`` and ``feature``.

    Groups with at most ``small_group_values`` values (rows times columns) are shuffled once and sorted in memory.
    Larger groups are aggregated to value counts and ranked across many tasks.
    """
    keyed_df = df.where(f"{ident(key)} IS NOT NULL").selectExpr(
        f"{ident(key)} AS _group",
        *(f"{as_number(name)} AS {ident(name)}" for name in columns),
    )
    group_sizes_df = keyed_df.groupBy("_group").agg(expr("count(*) AS _rows"))
    large_groups_df, large_groups_bytes = materialize_with_size(
        group_sizes_df.where(f"_rows * {len(columns)} > {small_group_values}")
    )
    if not large_groups_bytes:
        return _profile_small_groups(keyed_df, columns, whisker).withColumnRenamed(
            "_group", key
        )
    joined_df = lookup_join(keyed_df, large_groups_df, ["_group"], large_groups_bytes)
    return (
        _profile_small_groups(joined_df.where("_rows IS NULL"), columns, whisker)
        .unionByName(
            _profile_large_groups(
                joined_df.where("_rows IS NOT NULL"), columns, whisker
            )
        )
        .withColumnRenamed("_group", key)
    )


def _profile_small_groups(
    df: DataFrame, columns: Sequence[str], whisker: float
) -> DataFrame:
    grouped_df = (
        df.repartition(get_compute_partition_count(df.sparkSession), "_group")
        .groupBy("_group")
        .agg(
            expr("count(*) AS _rows"),
            *(
                expr(f"sort_array(collect_list({ident(name)})) AS {ident(name)}")
                for name in columns
            ),
        )
    )
    sorted_values_df = cells(
        grouped_df,
        {name: ident(name) for name in columns},
        "ARRAY<DOUBLE>",
        _group="_group",
        n_rows="_rows",
    )
    return sorted_values_df.selectExpr(
        "*", *_quartiles_sql("size(value)", lambda rank: f"get(value, int({rank}))")
    ).selectExpr(
        "_group",
        "feature",
        "n_rows",
        "n_rows - size(value) AS null_count",
        "bigint(size(filter(value, (v, i) -> i = 0 OR v != value[i - 1]))) AS distinct_count",
        "q1",
        "q3",
        f"bigint(size(filter(value, v -> {_is_outlier_sql('v', whisker)}))) AS outlier_count",
    )


def _profile_large_groups(
    df: DataFrame, columns: Sequence[str], whisker: float
) -> DataFrame:
    keys = ["_group", "feature"]
    counts_df = materialize(
        unpivot_numeric(df, columns, _group="_group")
        .groupBy(*keys, "value")
        .agg(expr("count(*) AS n_rows"), expr("count(value) AS n"))
    )
    # Collect only the few values adjacent to each quartile's rank, rather than the whole group.
    is_near_quartile = " OR ".join(
        f"{p}D * (n_total - 1) BETWEEN n_upto - n - 1 AND n_upto" for p in QUARTILES
    )
    quartiles_df = (
        with_running_totals(counts_df.where("n > 0"), keys, col("value"), ["n"])
        .where(is_near_quartile)
        .groupBy(*keys, "n_total")
        .agg(expr("sort_array(collect_list(struct(n_upto, value))) AS steps"))
        .selectExpr(
            *keys,
            *_quartiles_sql(
                "n_total",
                lambda rank: f"filter(steps, s -> s.n_upto > {rank})[0].value",
            ),
        )
    )
    return (
        lookup_join(counts_df, quartiles_df, keys)
        .groupBy(*keys, "q1", "q3")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_rows - n) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(
                f"sum(if({_is_outlier_sql('value', whisker)}, n, 0)) AS outlier_count"
            ),
        )
    )


def _quartiles_sql(count_expr: str, value_at_rank: Callable[[str], str]) -> list[str]:
    """Build SQL that interpolates ``q1`` and ``q3`` of ``count_expr`` sorted values, given SQL for the value at a rank."""
    quartile_exprs = []
    for name, probability in zip(("q1", "q3"), QUARTILES):
        rank = f"({probability}D * ({count_expr} - 1))"
        lower = value_at_rank(f"floor({rank})")
        upper = value_at_rank(f"ceil({rank})")
        quartile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank})) AS {name}"
        )
    return quartile_exprs


def _is_outlier_sql(value_expr: str, whisker: float) -> str:
    margin = f"{literal(whisker)} * (q3 - q1)"
    return f"q3 > q1 AND ({value_expr} < q1 - {margin} OR {value_expr} > q3 + {margin})"
