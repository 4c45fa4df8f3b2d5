"""Jobs that build, update and query a quantized vector index for the descriptive catalog.

The jobs share state only through the index folder. It holds the ``quantizer``, the ``codes`` scanned during search, and
the full ``records``, which are read only to rerank each query's candidates. All are plain Parquet tables.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from tablewright.functions.catalog_fields import (
    DESCRIPTIVE,
    WRITE_ORDER_COLUMNS,
    RECORD_KEY,
    is_valid_embedding,
)
from tablewright.functions.draws import uniform
from tablewright.operators.code_search import CodeSearchConfig, search_codes, with_codes
from tablewright.operators.quantizer import Quantizer, QuantizerConfig, l2_normalize
from tablewright.operators.tiles import to_matrix
from tablewright.roles import InputError, require_columns
from tablewright.runtime import create_small_df, run_concurrently
from tablewright.sources.catalog_store import CatalogStore
from tablewright.sources.files import (
    write_next_version,
    get_folder_size,
    read_latest_version,
    write_log,
)
from tablewright.sources.keyed_table import KeyedTable

_FIELDS = (*RECORD_KEY, *WRITE_ORDER_COLUMNS, "embedding")
_REPORT_SCHEMA = "records bigint, skipped_writes bigint, code_bytes int, stored_code_bytes bigint, stored_record_bytes bigint"

log = logging.getLogger(__name__)


def build_index(
    writes: DataFrame, folder: str, config: QuantizerConfig = QuantizerConfig()
) -> DataFrame:
    """Fit a quantizer on a bounded sample of the writes if the folder has none, then run `update_index`."""
    spark = writes.sparkSession
    if read_latest_version(spark, f"{folder}/versions") is None:
        valid_writes = _filter_descriptive_writes(writes).where(is_valid_embedding())
        record_count = valid_writes.count()
        randomized = valid_writes.select(
            uniform("write_id", "quantizer", config.seed).alias("draw"), "embedding"
        )
        sample = (
            randomized.where(col("draw") * record_count < config.sample_rows)
            .orderBy("draw")
            .limit(config.sample_rows)
        )
        quantizer_subdir = f"quantizer-{uuid.uuid4().hex}"
        Quantizer.fit(
            l2_normalize(to_matrix(sample.toArrow()["embedding"])), record_count, config
        ).save(spark, f"{folder}/{quantizer_subdir}")
        write_next_version(spark, f"{folder}/versions", {"quantizer": quantizer_subdir})
    return update_index(writes, folder)


def update_index(writes: DataFrame, folder: str) -> DataFrame:
    """Upsert descriptive writes into the index and report its record count and size.

    Only the incoming writes are encoded. The latest write for each record wins, regardless of arrival order. Writes
    without a valid embedding are logged and skipped. An interrupted update can be completed by rerunning it.
    """
    spark, writes = writes.sparkSession, _filter_descriptive_writes(writes)
    codes = with_codes(
        writes.where(is_valid_embedding()).drop("index_kind"),
        _load_quantizer(spark, folder),
    )
    *_, skipped_count = run_concurrently(
        spark,
        lambda: CatalogStore(spark, folder).upsert(writes),
        lambda: _open_codes_table(spark, folder).upsert(codes),
        writes.where(~is_valid_embedding()).count,
    )
    record_count, code_bytes = (
        _open_codes_table(spark, folder)
        .read()
        .agg(count("*"), F.max(length("code")))
        .first()
    )
    table_sizes = [
        get_folder_size(spark, f"{folder}/{table}") for table in ("codes", "records")
    ]
    log.info(
        "The index holds %d records in %d bytes of codes; %d writes were skipped",
        record_count,
        table_sizes[0],
        skipped_count,
    )
    report = create_small_df(
        spark, [(record_count, skipped_count, code_bytes, *table_sizes)], _REPORT_SCHEMA
    )
    write_log(report, f"{folder}/logs", "index_size")
    return report


def search_index(
    lookups: DataFrame, folder: str, config: CodeSearchConfig = CodeSearchConfig()
) -> DataFrame:
    """Run `search_codes` on the current snapshot of the index. Later updates do not affect the result."""
    spark = lookups.sparkSession
    require_columns(lookups, "lookup_id", "embedding")
    quantizer = _load_quantizer(spark, folder)
    return search_codes(
        lookups,
        _open_codes_table(spark, folder).read(),
        CatalogStore(spark, folder).read(),
        quantizer,
        config,
    )


def _filter_descriptive_writes(writes: DataFrame) -> DataFrame:
    require_columns(writes, *_FIELDS)
    return writes.where(writes.index_kind == DESCRIPTIVE).select(*_FIELDS)


def _open_codes_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/codes", ["record_id"], WRITE_ORDER_COLUMNS)


def _load_quantizer(spark: SparkSession, folder: str) -> Quantizer:
    version = read_latest_version(spark, f"{folder}/versions")
    if version is None:
        raise InputError(f"No search data has been built in {folder}.")
    return Quantizer.load(spark, f"{folder}/{version['quantizer']}")
