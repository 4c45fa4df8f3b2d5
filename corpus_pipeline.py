"""Corpus preprocessing pipeline: quality filtering, near and substring deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages but the last preserve the input columns. Null text is treated as empty, rows with a null id sort
last, other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.piece_coding import encode_documents, load_model
from tablewright.llm.quality import drop_low_quality
from tablewright.llm.queries import train_quality_models
from tablewright.llm.suffix_dedup import remove_repeats
from tablewright.runtime import new_work_dir, session_settings, repartition_if_small
from tablewright.sources.files import write_parquet
from tablewright.sources.lender import read_table

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * 2**20


def _repartition_for_small_batches(docs: DataFrame) -> DataFrame:
    """Repartition a small input across all cores and limit the session's Arrow batches to a few megabytes.

    Each task holds its batch both off-heap and in its Python worker, so Spark's 64 MB default causes memory pressure
    on small executors. A batch size already configured on the session is not overridden.
    """
    if docs.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return repartition_if_small(docs)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents using classifiers trained on the labelled documents in ``sf_dir``."""
    quality_model, toxicity_model = train_quality_models(spark, sf_dir)
    return drop_low_quality(
        _repartition_for_small_batches(docs), quality_model, veto=toxicity_model
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row of each near-duplicate cluster, linking documents at 80% five-word shingle similarity."""
    return drop_near_duplicates(_repartition_for_small_batches(docs))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of 100+ bytes, update ``n_chars`` and drop documents reduced to whitespace."""
    deduped_df = remove_repeats(
        _repartition_for_small_batches(docs).select(
            "doc_id", "text", struct("*").alias("row")
        )
    )
    is_unchanged = size("spans") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        _repartition_for_small_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids`` and ``n_tokens`` columns, replacing any existing columns with those names."""
    return encode_documents(_repartition_for_small_batches(docs), load_model(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage for the next to read.

    The session configuration is restored afterwards.
    """
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    with session_settings(
        spark,
        {
            ARROW_BATCH_SETTING: spark.conf.get(
                ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES)
            )
        },
    ):
        for name, stage in STAGES:
            docs = write_parquet(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
