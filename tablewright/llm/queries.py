"""Built-in corpus reports with the signature ``f(spark, data_dir)``. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from tablewright.llm import packing, piece_coding, quality, sharding
from tablewright.llm.collocations import mine_collocations
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.fingerprints import estimate_containment, fingerprint, sketch
from tablewright.llm.html_extraction import extract_main_text, fit_block_classifier
from tablewright.llm.near_dedup import near_duplicate_groups
from tablewright.llm.paragraph_dedup import remove_repeated_paragraphs
from tablewright.llm.similarity import SimilarityConfig
from tablewright.llm.spans import total_span_bytes
from tablewright.llm.suffix_dedup import remove_repeats
from tablewright.llm.token_ids import load_tokenizer
from tablewright.runtime import (
    get_checkpoint_dir,
    materialize,
    new_work_dir,
    repartition_if_small,
    run_concurrently,
)
from tablewright.sources.lender import read_table

NUM_SHARDS = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and text of every document."""
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_models(
    spark: SparkSession, data_dir: str
) -> list[quality.QualityModel]:
    """Train models for the ``quality`` and ``toxic`` labels, excluding held-out rows."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    get_checkpoint_dir(spark)
    return run_concurrently(
        spark,
        lambda: quality.fit_quality_model(docs, labels),
        lambda: quality.fit_quality_model(docs, labels, "toxic", by_cues=True),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size; ``slot`` is its position within the shard."""
    manifest = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            sharding.text_size().alias("size"),
            crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
            xxhash64("text").alias("text_hash"),
        )
    )
    shard_map_dir = new_work_dir(spark, "shard-maps")
    shard_map = sharding.plan_shards(
        manifest, shard_map_dir, NUM_SHARDS, group="text_hash", size=col("size")
    )
    return sharding.number_within_shards(
        sharding.assign_shards(manifest, shard_map)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(shard_map.version).alias("map_version"),
    )


def fingerprint_report(versions: DataFrame) -> DataFrame:
    """Estimate the containment of ``text`` in ``edited`` and in ``next_text`` for each ``doc_id`` row.

    Both estimates use only the fingerprints. Null text is treated as empty, and an empty input returns no rows.
    """
    text_columns = ("text", "edited", "next_text")
    sketches = {f"{name}_sketch": sketch(name) for name in text_columns}
    sketched = versions.select("doc_id", *text_columns).fillna("").withColumns(sketches)
    return sketched.select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text_sketch").alias("fingerprint"),
        fingerprint("edited_sketch").alias("edited_fingerprint"),
        estimate_containment("text_sketch", "edited_sketch").alias("near_edited"),
        estimate_containment("text_sketch", "next_text_sketch").alias("near_next"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    model = piece_coding.load_model(spark)
    return piece_coding.encode_documents(
        read_documents(spark, data_dir), model, verify=True
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in an n-gram shared with a benchmark item, and which items match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard similarity threshold on word bigrams."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity scores and predictions, and whether its labels were held out."""
    return quality.score_quality(
        read_documents(spark, data_dir), *train_quality_models(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.QUALITY_THRESHOLD).cast("int").alias("predicted"),
        col("veto_score").alias("toxic_score"),
        (col("veto_score") > quality.VETO_THRESHOLD).alias("vetoed"),
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs from each document and list the documents holding the originals."""
    return remove_repeated_paragraphs(read_documents(spark, data_dir)).select(
        "doc_id",
        size("removed").cast("long").alias("n_removed"),
        total_span_bytes("removed").alias("removed_bytes"),
        sort_array(array_distinct("removed.kept_in")).alias("source_doc_ids"),
        "text",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, with a digest of the remainder."""
    removed_bytes = total_span_bytes("spans")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        repartition_if_small(pages), fit_block_classifier(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(
        read_documents(spark, data_dir), load_tokenizer(spark)
    )
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, ranked by association score."""
    return mine_collocations(
        repartition_if_small(
            read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
        )
    )
