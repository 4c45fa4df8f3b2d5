"""Spark session helpers for shared temporary storage, reliable checkpoints and concurrent jobs."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import InheritableThread, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.sources.files import escape_glob, resolve_hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_SCAN_PARALLELISM = 8
_CANCEL_INTERVAL_SECONDS = 0.1

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under the shared location named by ``spark.checkpoint.dir``.

    Only a single-process session may go without the setting. It uses Spark's own folder for the
    application, which goes when the session stops.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/checkpoints")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path in shared storage."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is smaller than a checkpoint and supports column pruning.

    The files are deleted with ``scratch_dir`` (see `scratch_folder`), or on application exit if none is given.
    """
    spark = df.sparkSession
    path = (
        f"{scratch_dir}/table-{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_dir(spark, "table")
    )
    df.write.parquet(path)
    if not scratch_dir:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory that is deleted on exit. Use `materialize` for results needed afterwards.

    Shuffle file cleanup is enabled within the block, so each query frees its shuffle files as soon as it completes.
    """
    scratch_dir = new_work_dir(spark, purpose)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield scratch_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override Spark SQL configs, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise `TimeoutError` if they run past the timeout.

    Jobs are cancelled by a tag that only this thread and its child threads carry, so other jobs are unaffected.
    """
    sc = spark.sparkContext
    job_tag = f"limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = min(seconds, threading.TIMEOUT_MAX)
        # Cancel repeatedly to catch jobs that were still being planned during the previous attempt.
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    sc.addJobTag(job_tag)
    InheritableThread(cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set() and "cancel" in str(error).lower():
            raise TimeoutError(
                f"The limit of {seconds:g} seconds has passed."
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan to use idle cores before expensive per-row work. Large scans are left unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, _MAX_SCAN_PARALLELISM * num_partitions))
        if 0 < 2 * num_partitions <= num_cores
        else df
    )


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-bound stage, which must not be coalesced based on data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted parameters or a report, via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool to run independent Spark jobs concurrently, preserving order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the given callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
