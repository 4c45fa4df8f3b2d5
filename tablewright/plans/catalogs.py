"""Jobs that build and update the column catalogs and refresh stored profiles."""

from __future__ import annotations

import itertools
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, size, when

from tablewright.functions.catalog_fields import DESCRIPTIVE, STATISTICAL
from tablewright.functions.sql import ident
from tablewright.operators.catalog import (
    catalog_size,
    build_descriptive_records,
    build_statistical_records,
)
from tablewright.operators.embedding import Embedder, embed_text, lexical_embedder
from tablewright.operators.profiling import PROFILE_SCHEMA, profile_table
from tablewright.operators.word_vectors import (
    WordVectorConfig,
    WordVectors,
    distinct_words,
)
from tablewright.roles import require_columns
from tablewright.runtime import map_concurrently, materialize, create_small_df
from tablewright.sources.catalog_store import CatalogStore
from tablewright.sources.csv_folder import CsvFolder
from tablewright.sources.files import write_log, write_parquet
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.tables import read_data_dictionary

_COMPARED_FIELDS = {
    "type": "typeofdata",
    "nulls": "null_count",
    "duplicates": "duplicate_count",
    "outliers": "outlier_count",
}

log = logging.getLogger(__name__)


def build_descriptive_catalog(
    spark: SparkSession,
    dictionary: str,
    input_folder: str,
    catalog_folder: str,
    embedder: Embedder = lexical_embedder,
    line_breaks: bool = False,
) -> DataFrame:
    """Upsert a searchable description of each documented column in a folder of CSV files.

    Returns the stored descriptive catalog. Unchanged records are not rewritten.
    """
    csv_folder = CsvFolder(spark, input_folder, line_breaks)
    store = CatalogStore(spark, catalog_folder)
    entries = _filter_loaded_entries(
        read_data_dictionary(spark, dictionary), csv_folder, store
    )
    return _embed_and_upsert(
        build_descriptive_records(entries, _read_file_schemas(csv_folder)),
        DESCRIPTIVE,
        store,
        embedder,
    )


def build_statistical_catalog(
    spark: SparkSession,
    dictionary: str,
    input_folder: str,
    catalog_folder: str,
    embedder: Embedder = lexical_embedder,
    line_breaks: bool = False,
) -> DataFrame:
    """Upsert a searchable profile of each documented column in a folder of CSV files.

    Returns the stored statistical catalog. Unchanged records are not rewritten.
    """
    csv_folder = CsvFolder(spark, input_folder, line_breaks)
    store = CatalogStore(spark, catalog_folder)
    entries = _filter_loaded_entries(
        read_data_dictionary(spark, dictionary), csv_folder, store
    )
    documented_headers = csv_folder.headers_in(entries)

    def profile_file(file_name: str) -> DataFrame:
        columns = [
            c
            for c in csv_folder.first_of_each_header(file_name)
            if (file_name, c.header) in documented_headers
        ]
        return profile_table(csv_folder.unordered(file_name, columns)).withColumn(
            "table_name", lit(file_name)
        )

    empty_df = create_small_df(spark, [], f"{PROFILE_SCHEMA}, table_name string")
    profiles = reduce(
        DataFrame.union,
        map_concurrently(
            spark, profile_file, sorted({name for name, _ in documented_headers})
        ),
        empty_df,
    )
    profiles_by_header = profiles.withColumnRenamed("column_name", "name").join(
        _read_file_schemas(csv_folder), ["table_name", "name"]
    )
    return _embed_and_upsert(
        build_statistical_records(entries, profiles_by_header),
        STATISTICAL,
        store,
        embedder,
    )


def upsert_catalog(
    writes: DataFrame, catalog_folder: str, num_batches: int = 3
) -> DataFrame:
    """Upsert a write log into the stored catalogs in batches of ascending ``write_id``, and return the catalogs.

    Each batch is committed separately. The result does not depend on the batch boundaries.
    """
    store = CatalogStore(writes.sparkSession, catalog_folder)
    min_id, max_id = (
        bound or 0 for bound in writes.agg(F.min("write_id"), F.max("write_id")).first()
    )
    boundaries = (
        min_id + (max_id + 1 - min_id) * batch // num_batches
        for batch in range(num_batches + 1)
    )
    for start, end in itertools.pairwise(boundaries):
        store.upsert(writes.where(writes.write_id.between(start, end - 1)))
    return store.read()


def train_text_model(
    writes: DataFrame, output_folder: str, config: WordVectorConfig = WordVectorConfig()
) -> tuple[WordVectors, DataFrame]:
    """Train word vectors on the column names and descriptions of all descriptive writes, then embed those texts.

    Writes the ``model`` and the ``embeddings`` (with each write's distinct word count) to the output folder and returns
    both, read back from storage. The model's ``embed`` method can be passed to the other catalog jobs as their embedder.
    Writes with no in-vocabulary words are logged and skipped.
    """
    require_columns(writes, "write_id", "index_kind", "column_name", "description")
    text = concat_ws(" ", "column_name", "description").alias("text")
    texts = writes.where(writes.index_kind == DESCRIPTIVE).select("write_id", text)
    model = WordVectors.fit(texts, "text", config).save(f"{output_folder}/model")
    n_words = size(distinct_words("text")).cast("long").alias("n_words")
    embedded = materialize(
        embed_text(texts, "text", model.embed).select(
            "write_id", n_words, "embedding", "skipped"
        )
    )
    write_log(
        embedded.where("skipped IS NOT NULL").drop("embedding"),
        f"{output_folder}/logs",
        "skipped_texts",
    )
    return model, write_parquet(
        embedded.where("skipped IS NULL").drop("skipped"), f"{output_folder}/embeddings"
    )


def refresh_profiles(table: DataFrame, profile_folder: str) -> DataFrame:
    """Profile a table, upsert the result into its stored profiles, and compare the old and new profiles.

    Returns one row per column with its type and its null, duplicate and outlier counts before (``old_``, null if it
    had no profile) and after (``new_``) the refresh. ``nulls_stale`` and ``changed`` flag the differences.
    """
    spark = table.sparkSession
    store = KeyedTable(spark, profile_folder, ["column_name"])
    old_profiles = (
        store.read() if store.exists() else create_small_df(spark, [], PROFILE_SCHEMA)
    )
    store.upsert(profile_table(table))
    return (
        store.read()
        .alias("new")
        .join(old_profiles.alias("old"), "column_name", "left")
        .selectExpr(
            "column_name",
            *(
                f"{state}.{field} AS {state}_{name}"
                for name, field in _COMPARED_FIELDS.items()
                for state in ("old", "new")
            ),
            "old.null_count IS DISTINCT FROM new.null_count AS nulls_stale",
            " OR ".join(
                f"old.{field} IS DISTINCT FROM new.{field}"
                for field in _COMPARED_FIELDS.values()
            )
            + " AS changed",
        )
    )


def _read_file_schemas(csv_folder: CsvFolder) -> DataFrame:
    rows = [
        (file, c.header, c.name, c.datatype)
        for file in csv_folder.loaded
        for c in csv_folder.first_of_each_header(file)
    ]
    return create_small_df(
        csv_folder.spark,
        rows,
        "table_name string, column_name string, name string, datatype string",
    )


def _filter_loaded_entries(
    dictionary: DataFrame, csv_folder: CsvFolder, store: CatalogStore
) -> DataFrame:
    """Return the dictionary entries that have a column name and a loaded file. Log the rest with a skip reason."""
    skip_reason = (
        when(
            dictionary.table_name.isin(csv_folder.loaded),
            when(dictionary.column_name.isNull(), "no_column_name"),
        )
        .when(dictionary.table_name.isin(list(csv_folder.files)), "unreadable_file")
        .otherwise("absent_file")
    )
    flagged_entries = dictionary.select(
        "entry_id", "table_name", "column_name", skip_reason.alias("reason")
    )
    write_log(
        flagged_entries.where("reason IS NOT NULL"), store.log_folder, "skipped_entries"
    )
    return dictionary.where(skip_reason.isNull())


def _embed_and_upsert(
    records: DataFrame, index_kind: str, store: CatalogStore, embedder: Embedder
) -> DataFrame:
    """Embed each record's sentence, upsert new or changed records, and return the catalog after logging its size."""
    embedded = embed_text(records, "sentence", embedder).drop("skipped")
    writes = materialize(embedded.withColumnRenamed("entry_id", "write_id"))
    is_initial_load = not store.exists()
    if not is_initial_load:
        existing_records = store.read().unionByName(
            writes.limit(0), allowMissingColumns=True
        )
        writes = materialize(
            writes.subtract(existing_records.selectExpr(*map(ident, writes.columns)))
        )
    if is_initial_load or not writes.isEmpty():
        store.upsert(
            writes.withColumn(
                "written_at", expr("convert_timezone('UTC', localtimestamp())")
            )
        )
    catalog = store.read().where(f"index_kind = '{index_kind}'")
    log.info(
        "The %s catalog holds %d records of dimension %s",
        index_kind,
        *catalog_size(catalog).first(),
    )
    return catalog
