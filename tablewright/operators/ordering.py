"""Row numbering, running totals, top-N and deduplication for groups of any size.

A window function sends each group to a single task. Row numbers and running totals instead use range
partitions of similar size, each of which only needs the totals of the preceding ones. The partitions are
checkpointed because their boundaries are sampled and would change if recomputed.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tablewright.functions.sql import ident
from tablewright.runtime import materialize

_SLICE_COLUMN = "_slice"


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive zero-based row numbers. ``order_by`` must define a unique sort order."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy(_SLICE_COLUMN)
        .agg(F.min(output_col), count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    starts = itertools.accumulate(
        (row_count for _, _, row_count in partition_stats), initial=0
    )
    for (partition_id, first_id, _), start in zip(partition_stats, starts):
        offsets[partition_id] = start - first_id
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(_SLICE_COLUMN)]
    return partitioned_df.withColumn(output_col, col(output_col) + offset).drop(
        _SLICE_COLUMN
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_upto`` (inclusive running total in the group) and ``<name>_total`` (group total) per value column.

    ``order_by`` must be unique within a group, as it is after aggregating by it.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One offset row per group and partition holds the sums of the preceding partitions and the group totals.
    offsets_df = (
        partitioned_df.groupBy(*keys, _SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            _SLICE_COLUMN,
            lit(True).alias("_opening"),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in value_cols),
        )
    )
    num_partitions = max(
        partitioned_df.rdd.getNumPartitions(),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    running_window = (
        Window.partitionBy(*keys, _SLICE_COLUMN)
        .orderBy(desc_nulls_last("_opening"), order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .repartitionById(num_partitions, _SLICE_COLUMN)
        .withColumns(
            {f"{name}_upto": F.sum(name).over(running_window) for name in value_cols}
            | {
                f"{name}_total": F.max(f"{name}_total").over(running_window)
                for name in value_cols
            }
        )
        .where("_opening IS NULL")
        .drop(_SLICE_COLUMN, "_opening")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based ``rank`` column.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {limit:d}")


def dedup_by_precedence(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts highest by the SQL expressions in ``precedence``.

    Null is a valid key. The columns in ``summed`` are summed over all rows of the key. Partial aggregation
    keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    non_key_cols = [ident(name) for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*map(ident, keys)).agg(
        expr(
            f"max_by(struct({', '.join(non_key_cols)}), struct({', '.join(precedence)})) AS _best"
        ),
        *(F.sum(ident(name)).alias(name) for name in summed),
    )
    return deduped_df.selectExpr(
        *(
            ident(name) if name in (*keys, *summed) else f"_best.{ident(name)}"
            for name in df.columns
        )
    )
