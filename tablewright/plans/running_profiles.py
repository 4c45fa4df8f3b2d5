"""Job that incrementally updates a growing table's column profiles, reading only each new batch.

Each batch writes a subfolder with the cumulative summaries and the profiles derived from them. A batch is committed only
once a numbered version references it, so a failed batch can safely be retried. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc

from tablewright.functions.sql import ident
from tablewright.operators.sketches import (
    SketchConfig,
    estimate_profiles,
    merge_summaries,
    summarize,
)
from tablewright.roles import InputError, require_columns
from tablewright.runtime import map_concurrently, materialize
from tablewright.sources.files import (
    write_next_version,
    escape_glob,
    read_latest_version,
    write_parquet,
)

UNDATED_BATCH = "undated"

log = logging.getLogger(__name__)


def merge_batch(
    batch_df: DataFrame,
    batch_name: str,
    folder: str,
    config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Merge a batch into the stored summaries and return the current profiles. Idempotent per ``batch_name``."""
    if batch_name in _get_merged_batches(batch_df.sparkSession, folder):
        log.info("The delivery %s has been added before, and is not read", batch_name)
    else:
        _merge_summaries(
            materialize(summarize(batch_df, config)), batch_name, folder, config
        )
    return read_current_profiles(batch_df.sparkSession, folder)


def backfill_by_quarter(
    table: DataFrame,
    time_column: str,
    folder: str,
    config: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Backfill a table in quarterly batches such as ``2024-Q1`` and return the profile history.

    Batches are merged in chronological order, followed by `UNDATED_BATCH` for rows with a null ``time_column``.
    """
    require_columns(table, time_column)
    spark = table.sparkSession
    event_time = col(ident(time_column))
    batch_filters = {}
    for (start,) in (
        table.select(trunc(event_time.cast("date"), "quarter")).distinct().collect()
    ):
        name = f"{start.year:04d}-Q{(start.month + 2) // 3}" if start else UNDATED_BATCH
        batch_filters[name] = (
            (event_time >= start) & (event_time < add_months(lit(start), 3))
            if start
            else event_time.isNull()
        )
    if not batch_filters and not _get_merged_batches(spark, folder):
        return _build_batch_profiles(summarize(table, config), UNDATED_BATCH).limit(0)
    pending_batches = sorted(
        batch_filters.keys() - _get_merged_batches(spark, folder).keys()
    )
    summaries = map_concurrently(
        spark,
        lambda name: materialize(summarize(table.where(batch_filters[name]), config)),
        pending_batches,
    )
    for name, batch_summaries in zip(pending_batches, summaries):
        _merge_summaries(batch_summaries, name, folder, config)
    return read_profile_history(spark, folder)


def read_current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `estimate_profiles` output for all rows merged so far, with the last batch's name in ``delivery``."""
    return spark.read.parquet(_get_profile_paths(spark, folder)[-1])


def read_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the profile snapshot taken after each batch, identified by the ``delivery`` column."""
    return spark.read.parquet(*_get_profile_paths(spark, folder))


def _merge_summaries(
    summaries: DataFrame, batch_name: str, folder: str, config: SketchConfig
) -> None:
    spark = summaries.sparkSession
    merged_batches = _get_merged_batches(summaries.sparkSession, folder)
    subdir = uuid.uuid4().hex
    if merged_batches:
        previous_summaries = spark.read.schema(summaries.schema).parquet(
            escape_glob(f"{folder}/{[*merged_batches.values()][-1]}/summaries")
        )
        summaries = merge_summaries(previous_summaries, summaries, config)
    summaries = write_parquet(summaries, f"{folder}/{subdir}/summaries")
    write_parquet(
        _build_batch_profiles(summaries, batch_name), f"{folder}/{subdir}/profiles"
    )
    write_next_version(
        spark,
        f"{folder}/versions",
        {"deliveries": merged_batches | {batch_name: subdir}},
    )


def _build_batch_profiles(summaries: DataFrame, batch_name: str) -> DataFrame:
    return estimate_profiles(summaries).select(lit(batch_name).alias("delivery"), "*")


def _get_merged_batches(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping from each committed batch's name to its subfolder, in commit order."""
    return (read_latest_version(spark, f"{folder}/versions") or {}).get(
        "deliveries", {}
    )


def _get_profile_paths(spark: SparkSession, folder: str) -> list[str]:
    paths = [
        escape_glob(f"{folder}/{subdir}/profiles")
        for subdir in _get_merged_batches(spark, folder).values()
    ]
    if not paths:
        raise InputError(f"No delivery has been added to {folder}.")
    return paths
