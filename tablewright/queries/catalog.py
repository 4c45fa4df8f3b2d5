"""Queries that maintain and search the warehouse's column catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions import datatypes
from tablewright.functions.catalog_fields import RECORD_KEY
from tablewright.operators import catalog, catalog_search, embedding
from tablewright.operators.catalog import DESCRIPTIVE_FIELDS, STATISTICAL_FIELDS
from tablewright.operators.catalog_search import SEARCH_FIELDS
from tablewright.plans import catalog_index, catalogs
from tablewright.runtime import materialize, new_work_dir, repartition_if_small
from tablewright.sources.files import write_log
from tablewright.sources.lender import read_table

WRITES = "catalog_writes"
LOOKUPS = "column_lookups"
INDEX_BUILD_DATE = "2025-07-01"

_METADATA_COLUMNS = (
    "table_name",
    "column_name",
    *DESCRIPTIVE_FIELDS,
    *STATISTICAL_FIELDS,
)


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a new embedding for each write's description and log the writes that are skipped."""
    descriptions = repartition_if_small(
        read_table(spark, data_dir, WRITES).select("write_id", "description")
    )
    embedded = materialize(
        embedding.embed_text(descriptions, "description").drop("description")
    )
    write_log(
        embedded.where("skipped IS NOT NULL").drop("embedding"),
        new_work_dir(spark, "logs"),
        "skipped_texts",
    )
    valid_df = embedded.where("skipped IS NULL")
    return valid_df.selectExpr(
        "write_id", "embedding AS vector", "size(embedding) AS dimension"
    )


def learn_text_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a text model on the descriptive writes, and return the word and text embeddings."""
    model, text_embeddings = catalogs.train_text_model(
        read_table(spark, data_dir, WRITES), new_work_dir(spark, "text-model")
    )
    word_embeddings = model.words().selectExpr(
        "'word' AS kind", "word AS item", "n", "embedding AS vector"
    )
    return word_embeddings.union(
        text_embeddings.selectExpr("'text'", "string(write_id)", "n_words", "embedding")
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all writes into the catalogs in batches and return the stored records."""
    catalog_df = catalogs.upsert_catalog(
        read_table(spark, data_dir, WRITES), new_work_dir(spark, "catalogs")
    )
    return catalog_df.selectExpr(
        *RECORD_KEY, "write_id", *_METADATA_COLUMNS, "written_at"
    )


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog's size, embedding dimension and write counts by outcome."""
    return catalog.catalog_stats(read_table(spark, data_dir, WRITES))


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected ID of each current record and flag those stored under a legacy ID format."""
    records = catalog.get_latest_records(
        read_table(spark, data_dir, WRITES), "table_name", "column_name"
    )
    return catalog.validate_record_ids(records).select(
        *RECORD_KEY, "expected_id", "misfiled"
    )


def catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding input text for each current record."""
    records = catalog.get_latest_records(
        read_table(spark, data_dir, WRITES), *_METADATA_COLUMNS
    )
    return catalog.with_embedding_text(records).select(*RECORD_KEY, "sentence")


def type_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each lookup column's semantic type from its name, without querying the catalogs."""
    lookups = read_table(spark, data_dir, LOOKUPS)
    return lookups.select(
        "lookup_id",
        datatypes.infer_type_from_name(lookups.column_name).alias("name_type"),
    )


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup column's catalog ID and the semantic type stored under it."""
    results = catalog.lookup_by_id(
        *_load_lookups_and_records(spark, data_dir, "typeofdata")
    )
    return results.select("lookup_id", "record_id", "found", "typeofdata")


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar descriptive records within each lookup's table."""
    matches = catalog_search.similarity_search(
        *_load_lookups_and_records(spark, data_dir, *SEARCH_FIELDS)
    )
    return matches.selectExpr(
        "lookup_id", "rank", "record_id", "column_name AS matched_column", "score"
    )


def approx_catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's five approximate nearest neighbours among the descriptive records of all tables."""
    matches = catalog_search.approx_catalog_search(
        *_load_lookups_and_records(spark, data_dir, "embedding")
    )
    return matches.select("lookup_id", "rank", "record_id", "score")


def catalog_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup's top five matches from the index ``built`` at mid-year, then ``updated`` with later writes."""
    writes, lookups = (read_table(spark, data_dir, name) for name in (WRITES, LOOKUPS))
    index_dir = new_work_dir(spark, "index")
    before_build_date = f"written_at < TIMESTAMP_NTZ '{INDEX_BUILD_DATE}'"
    catalog_index.build_index(writes.where(before_build_date), index_dir)
    initial_matches = catalog_index.search_index(lookups, index_dir).selectExpr(
        "'built' AS stage", "*"
    )
    catalog_index.update_index(writes.where(f"NOT {before_build_date}"), index_dir)
    return initial_matches.union(
        catalog_index.search_index(lookups, index_dir).selectExpr("'updated'", "*")
    )


def search_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search both catalogs and combine the matches into one ranking per lookup."""
    matches = catalog_search.search_catalogs(
        *_load_lookups_and_records(spark, data_dir, *SEARCH_FIELDS)
    )
    return matches.selectExpr(
        "lookup_id", "rank", *RECORD_KEY, "column_name AS matched_column", "score"
    )


def merge_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog metadata for each lookup's best match into one record."""
    matches = catalog_search.search_catalogs(
        *_load_lookups_and_records(spark, data_dir, *_METADATA_COLUMNS, "embedding")
    )
    return catalog_search.merge_metadata(matches)


def match_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each lookup column is eligible for cleaning, and log skipped columns with the reason."""
    match_results = materialize(
        catalog_search.match_columns(
            *_load_lookups_and_records(spark, data_dir, *SEARCH_FIELDS)
        )
    )
    write_log(
        match_results.where("status != 'admitted'"),
        new_work_dir(spark, "logs"),
        "skipped_columns",
    )
    return match_results.select("lookup_id", "status", "in_catalog")


def resolve_feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup column's semantic type by ID, falling back to the nearest record and then its name."""
    return catalog_search.resolve_feature_types(
        *_load_lookups_and_records(spark, data_dir, *SEARCH_FIELDS, "typeofdata")
    )


def _load_lookups_and_records(
    spark: SparkSession, data_dir: str, *fields: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, LOOKUPS), catalog.get_latest_records(
        read_table(spark, data_dir, WRITES), *fields
    )
