"""An incremental suffix index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each level is a Parquet table of suffixes, bucketed and sorted by prefix. A new batch is written as its own level and
merge-joined with each existing level. Levels of similar size are then compacted, which keeps their number
logarithmic. All levels use the same bucketing, so each suffix is shuffled only once, on ingestion.

Only suffixes that start at a minimizer are stored (Grabowski and Raniszewski, 2015), about one in 35. A string's
minimizer depends only on its bytes, so every copy of a sufficiently long string has an indexed suffix at the same
relative offset, and no match is missed.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lead, struct

from tablewright.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    find_minimizers,
    rows_as_bytes,
    slice_by_weight,
    iter_text_chunks,
)
from tablewright.llm.documents import select_keyed_texts
from tablewright.roles import InputError
from tablewright.runtime import session_settings, get_compute_partition_count
from tablewright.sources.files import (
    write_next_version,
    escape_glob,
    get_folder_size,
    read_latest_version,
)

MIN_BYTES = 100

_MIN_KEY_BYTES = 8
_LEVEL_SIZE_RATIO = 1.5
_CHUNK_BYTES, _SALTED_BYTES = 2**16, 2**22
_SORT_KEY = ("prefix", "salt")
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": True}
_SUFFIX_SCHEMA = "prefix binary, salt int, doc long, offset int, shared boolean"


class SuffixIndex:
    """A suffix index persisted in ``folder``, which is created if needed. Concurrent writers are not supported.

    The index finds repeated strings of at least ``min_bytes``. ``buckets`` caps the parallelism per level, so size it
    for the whole corpus. An existing index keeps its stored settings. A batch is committed when its manifest is
    written, so a failed `add` is safe to retry. Levels not listed in the latest manifest are no longer needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = MIN_BYTES,
        buckets: int | None = None,
    ):
        if min_bytes < _MIN_KEY_BYTES:
            raise InputError(f"A repeat must be at least {_MIN_KEY_BYTES} bytes long.")
        self.spark, self.folder = spark, folder
        initial_manifest = {
            "min_bytes": min_bytes,
            "buckets": buckets or get_compute_partition_count(spark),
            "levels": [],
            "batches": [],
        }
        manifest = read_latest_version(spark, f"{folder}/manifests") or initial_manifest
        self.min_bytes = manifest["min_bytes"]
        self.buckets = manifest["buckets"]
        self.levels = manifest["levels"]
        self.batches = manifest["batches"]

    @property
    def key_bytes(self) -> int:
        """The length in bytes of the prefix that is stored for each suffix and used as its sort key."""
        return max(self.min_bytes // 3 // 8 * 8, _MIN_KEY_BYTES)

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its suffix matches, both within the batch and against earlier batches."""
        levels = list(self.levels)
        while len(levels) > 1 and self._bytes(
            levels[-2]
        ) < _LEVEL_SIZE_RATIO * self._bytes(levels[-1]):
            levels[-2:] = [
                self._write(self._read(levels[-2]).union(self._read(levels[-1])))
            ]
        suffixes = _sample_suffixes(
            select_keyed_texts(docs), self.min_bytes, self.key_bytes
        )
        batch_id = self._write(suffixes.repartition(self.buckets, *_SORT_KEY))

        new_level = self._read(batch_id)
        match_dfs = [new_level.where("shared").select("prefix", "doc", "offset")]
        match_dfs += [_merge_scan(new_level, self._read(level)) for level in levels]
        matches = functools.reduce(DataFrame.union, match_dfs).select(
            F.hash("prefix").alias("tag"), "doc", "offset"
        )
        with session_settings(self.spark, _SORTED_BUCKET_SCAN_CONF):
            matches.write.parquet(f"{self.folder}/matches/{batch_id}")

        levels, batches = [*levels, batch_id], [*self.batches, batch_id]
        manifest = {
            "min_bytes": self.min_bytes,
            "buckets": self.buckets,
            "levels": levels,
            "batches": batches,
        }
        write_next_version(self.spark, f"{self.folder}/manifests", manifest)
        self.levels, self.batches = levels, batches

    def matches(self, latest_only: bool = False) -> DataFrame:
        """Return the ``doc`` and ``offset`` of each suffix that shares its prefix with another.

        Suffixes with the same prefix have the same ``tag``. With ``latest_only``, return only the suffixes whose tag
        was matched in the latest batch.
        """

        def read_matches(batch_ids: list[str]) -> DataFrame:
            paths = [
                escape_glob(f"{self.folder}/matches/{batch_id}")
                for batch_id in batch_ids
            ]
            return self.spark.read.schema("tag int, doc long, offset int").parquet(
                *paths
            )

        all_matches = read_matches(self.batches)
        return (
            all_matches.join(read_matches(self.batches[-1:]), "tag", "left_semi")
            if latest_only
            else all_matches
        )

    def _bytes(self, level: str) -> int:
        return get_folder_size(self.spark, f"{self.folder}/levels/{level}")

    def _write(self, suffixes: DataFrame) -> str:
        """Write suffixes as a new sorted level and return its id.

        One suffix per prefix is flagged as the ``head``. All suffixes with a duplicated prefix are flagged ``shared``.
        """
        level = uuid.uuid4().hex
        key_window = Window.partitionBy(*_SORT_KEY).orderBy("doc")
        is_first = lag("doc").over(key_window).isNull()
        is_last = lead("doc").over(key_window).isNull()
        flags = {
            "shared": col("shared") | ~(is_first & is_last),
            "head": (col("salt") == 0) & is_first,
        }
        writer = suffixes.withColumns(flags).write.format("parquet")
        writer = writer.options(
            compression="zstd", **{"parquet.enable.dictionary#prefix": "false"}
        )
        with self._table_name() as name:
            writer = writer.bucketBy(self.buckets, *_SORT_KEY).sortBy(*_SORT_KEY)
            writer.saveAsTable(name, path=f"{self.folder}/levels/{level}")
        return level

    def _read(self, level: str) -> DataFrame:
        key = ", ".join(_SORT_KEY)
        path = f"{self.folder}/levels/{level}"
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_SUFFIX_SCHEMA}, head boolean) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets:d} BUCKETS LOCATION {{path}}",
                path=path,
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping the entry leaves files and query plans intact.
        """
        name = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_scan(new_level: DataFrame, existing_level: DataFrame) -> DataFrame:
    """Merge-join the ``head`` rows of two levels and return both sides of each match.

    All other suffixes have already been recorded as matches.
    """
    new_heads, existing_heads = (
        df.where("head").select(*_SORT_KEY, struct("doc", "offset").alias(name))
        for name, df in (("ours", new_level), ("theirs", existing_level))
    )
    return new_heads.join(existing_heads.hint("merge"), list(_SORT_KEY)).select(
        "prefix", inline(array("ours", "theirs"))
    )


def _sample_suffixes(texts: DataFrame, min_bytes: int, key_bytes: int) -> DataFrame:
    """Return the suffixes that start at a minimizer.

    Suffixes with the same prefix within a few megabytes of text are flagged as shared up front. All but the first are
    salted, which avoids skew by spreading copies of a very common line over all buckets. The input is sorted so that
    salts are deterministic across task retries.
    """

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_weight(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _SALTED_BYTES
            ):
                yield _build_salted_suffixes(batch[rows], min_bytes, key_bytes)

    return (
        texts.select("doc", "text")
        .sortWithinPartitions("doc", "text")
        .mapInArrow(sample_suffixes, _SUFFIX_SCHEMA)
    )


def _build_salted_suffixes(
    texts: pa.RecordBatch, min_bytes: int, key_bytes: int
) -> pa.RecordBatch:
    parts = (
        _sample(chunk, rows, min_bytes, key_bytes)
        for rows, chunk in iter_text_chunks(texts["text"], _CHUNK_BYTES)
    )
    prefixes, rows, offsets = (pa.concat_arrays(columns) for columns in zip(*parts))
    prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(prefix_ids), prepend=-1) > 0
    salts = np.where(is_first, 0, np.arange(len(prefix_ids), dtype=np.int32))
    columns = {
        "prefix": prefixes,
        "salt": salts,
        "doc": texts["doc"].take(rows),
        "offset": offsets,
    }
    return pa.record_batch(
        columns | {"shared": np.bincount(prefix_ids)[prefix_ids] > 1}
    )


def _sample(
    texts: list[bytes], rows: slice, min_bytes: int, key_bytes: int
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the prefix key, row index and offset of the minimizer of each ``min_bytes`` window."""
    data = b"".join([*texts, bytes(min_bytes)])
    bounds = counts_to_offsets([len(text) for text in texts])
    hashes = (
        np.ndarray(len(data) - key_bytes + 1, "<u8", data, strides=(1,))
        * GOLDEN_RATIO_64
    )
    positions = find_minimizers(hashes, min_bytes - key_bytes + 1)
    # Windows that span two texts only add a few harmless suffixes, but keys that span two texts must be dropped.
    text_idx = np.searchsorted(bounds[:-1], positions, "right") - 1
    in_bounds = positions + key_bytes <= bounds[text_idx + 1]
    positions = positions[in_bounds]
    text_idx = text_idx[in_bounds]
    prefixes = rows_as_bytes(
        sliding_window_view(np.frombuffer(data, np.uint8), key_bytes)[positions]
    )
    return (
        prefixes,
        pa.array(text_idx + rows.start),
        pa.array(positions - bounds[text_idx], pa.int32()),
    )
