"""Helpers for directory listings, small JSON documents, logs and Parquet output on Hadoop-compatible file systems."""

from __future__ import annotations

import json
import re
from contextlib import suppress
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from tablewright.roles import InputError


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """The entries of a folder, sorted by name; none if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        FileEntry(
            status.getPath().getName(),
            status.getPath().toString(),
            status.isDirectory(),
            status.getLen(),
        )
        for status in fs.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Return a hash that changes when any file under the path is added, removed or modified. Only metadata is read."""
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document, such as fitted parameters or a marker, to a single JSON file."""
    write_text(spark, path, json.dumps(document, indent=1))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by `write_json`."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the full contents of a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_next_version(spark: SparkSession, folder: str, document: dict) -> None:
    """Write a document as the next numbered JSON file, adding that number as its ``version``.

    The directory must contain only these versioned files.
    """
    version = (
        max(
            (int(entry.name.split(".")[0]) for entry in list_folder(spark, folder)),
            default=0,
        )
        + 1
    )
    write_json(spark, f"{folder}/{version:012d}.json", document | {"version": version})


def read_latest_version(spark: SparkSession, folder: str) -> dict | None:
    """Return the latest document written by `write_next_version`, if any, skipping partially written files."""
    for entry in reversed(list_folder(spark, folder)):
        with suppress(json.JSONDecodeError):
            return read_json(spark, entry.path)
    return None


def write_report(report_df: DataFrame, path: str) -> None:
    """Collect a small report (one row per model, feature or class) and write it to a single JSON file."""
    write_json(
        report_df.sparkSession, path, [row.asDict() for row in report_df.collect()]
    )


def write_log(entries_df: DataFrame, folder: str, name: str) -> str:
    """Write entries as JSON Lines, with a ``logged_at`` timestamp, to a new ``<name>_<UTC time>`` directory."""
    now = datetime.now(UTC)
    path = f"{folder}/{name}_{now:%Y%m%d_%H%M%S_%f}"
    timestamped_df = entries_df.select(
        lit(now.isoformat(timespec="seconds")).alias("logged_at"), "*"
    )
    timestamped_df.hint("rebalance").write.json(path)
    return path


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode, raising an `InputError` if the path contains anything but Spark output."""
    for entry in list_folder(df.sparkSession, path):
        if not entry.name.startswith(("part-", "_", ".")):
            raise InputError(
                f"The output {path} is not replaced, because {entry.name} is not part of a table."
            )
    return df.write.mode("overwrite")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting previous output, and return it read back from storage."""
    get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
