"""A file source and checkpointed append and upsert sinks for restartable streams."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablewright.runtime import SHUFFLE_PARTITIONS_CONF, session_settings
from tablewright.sources.catalog_store import CatalogStore
from tablewright.sources.keyed_table import KeyedTable

_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that is ready to start. ``read`` returns the output written so far.

    The checkpoint is stored next to the output, so a restart neither loses nor duplicates rows. ``settings``
    override the session configs for this query only.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str | int] = field(default_factory=dict)

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def with_small_state(self) -> StreamJob:
        """Return a copy with one state partition per core, since every micro-batch commits all state partitions."""
        return replace(
            self,
            settings={
                SHUFFLE_PARTITIONS_CONF: self.spark.sparkContext.defaultParallelism
            },
        )

    def with_growing_state(self) -> StreamJob:
        """Return a copy that keeps state on disk in RocksDB, using the session's shuffle partition count.

        Changelog checkpointing is enabled, so each micro-batch uploads only its state changes.
        """
        return replace(self, settings=_ROCKSDB_CONF)

    def _start(self, **trigger_options: object) -> StreamingQuery:
        # A streaming query copies the session configs on start, so the overrides are only needed during this call.
        with session_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger_options).start()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def create_append_sink(
    stream_df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Create a job that appends each row exactly once to ``<folder>/table``."""
    table_options = {"path": f"{folder}/table", **_TIMESTAMP_FORMAT_OPTIONS}
    writer = (
        _get_checkpointed_writer(stream_df, folder)
        .format(file_format)
        .options(**table_options)
        .partitionBy(*partition_by)
    )
    reader = (
        stream_df.sparkSession.read.format(file_format)
        .options(**table_options)
        .schema(stream_df.schema)
    )
    return StreamJob(stream_df.sparkSession, writer, reader.load)


def create_upsert_sink(
    stream_df: DataFrame, target_table: KeyedTable | CatalogStore, folder: str
) -> StreamJob:
    """Create a job that upserts each micro-batch into a keyed table. Upserts are idempotent if a batch is replayed."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not target_table.upsert(batch_df, tag=f"{query_id}-{batch_id}"):
            # A replayed batch must still be evaluated so that stateful aggregations restore their state.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        _get_checkpointed_writer(stream_df, folder)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return StreamJob(stream_df.sparkSession, writer, target_table.read)


def _get_checkpointed_writer(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{folder}/progress")
