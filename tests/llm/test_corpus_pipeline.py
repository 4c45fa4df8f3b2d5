"""End-to-end and per-stage edge case tests for the corpus pipeline."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tablewright.llm import queries
from tablewright.llm.piece_coding import DEFAULT_MODEL
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    load_document_texts,
)


def test_pipeline_matches_brute_force(spark, data_dir):
    raw_texts = load_document_texts(data_dir)
    quality_rows = queries.quality_scores(spark, data_dir).collect()
    filtered = {
        row.doc_id: raw_texts[row.doc_id]
        for row in quality_rows
        if row.predicted and not row.vetoed
    }
    roots = brute_force.cluster_by_jaccard(
        {doc_id: brute_force.shingle_set(text, 5) for doc_id, text in filtered.items()}
    )
    deduped = {
        doc_id: text for doc_id, text in filtered.items() if roots[doc_id] == doc_id
    }
    span_deduped = {
        doc_id: remaining.decode(errors="ignore")
        for doc_id, (_, remaining) in brute_force.find_duplicate_spans(
            deduped, 100
        ).items()
    }
    benchmark_items = [
        tuple(item.values())
        for item in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    hits = brute_force.contamination(span_deduped, benchmark_items)
    decontaminated = {
        doc_id: text
        for doc_id, text in span_deduped.items()
        if text.strip() and not hits[doc_id][1]
    }
    assert (
        len(raw_texts) > len(filtered) > len(deduped) > len(decontaminated)
        and span_deduped != deduped
    )

    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_SETTING)
    rows = corpus_pipeline.run(spark, data_dir).toArrow().to_pylist()
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None
    actual = {
        row["doc_id"]: (row["text"], row["n_chars"], row["token_ids"]) for row in rows
    }
    assert len(rows) == len(actual) and actual == {
        doc_id: (t, len(t), tokenizer.encode(t)) for doc_id, t in decontaminated.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, tiny_data_dir, name, stage
):
    # Synthetic test sentence.
    text = "The thing is in the shed, and it was there for the rest of the year."
    docs_df = make_documents_df(
        spark,
        [(1, text), (1, text), (None, f"So it is. {text[::-1]}"), (2, None), (3, "")],
    )
    docs_df = docs_df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(None).cast("long")}
    )
    result_df = stage(spark, docs_df, tiny_data_dir)
    assert result_df.columns == docs_df.columns
    assert_extra_columns_preserved(
        result_df,
        *(("token_ids", "n_tokens") if name == "sentencepiece_encoding" else ()),
    )
    assert [row.text for row in result_df.collect() if row.doc_id == 1] == [text] * (
        1 if "near" in name else 2
    )
    assert stage(spark, docs_df.limit(0), tiny_data_dir).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_very_long_clean_text(spark, tiny_data_dir, name, stage):
    labels = pq.read_table(f"{tiny_data_dir}/labels.parquet").to_pylist()
    texts = load_document_texts(tiny_data_dir)
    words = " ".join(
        texts[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    ).split()
    long_text = " ".join(random.Random(1).choices(words, k=300_000))
    docs_df = make_documents_df(spark, [(1, long_text)]).withColumn(
        "n_chars", length("text")
    )
    assert [
        (row.text, row.n_chars)
        for row in stage(spark, docs_df, tiny_data_dir).collect()
    ] == [(long_text, len(long_text))]


def test_stage_sets_arrow_batch_size_unless_already_configured(spark, tiny_data_dir):
    conf_key = corpus_pipeline.ARROW_BATCH_SETTING
    docs_df = make_documents_df(spark, [])
    spark.conf.set(conf_key, "1m")
    corpus_pipeline.keep_uncontaminated(spark, docs_df, tiny_data_dir)
    assert spark.conf.get(conf_key) == "1m"
    spark.conf.unset(conf_key)
    corpus_pipeline.keep_uncontaminated(spark, docs_df, tiny_data_dir)
    assert spark.conf.get(conf_key) == str(corpus_pipeline.ARROW_BATCH_BYTES)
    spark.conf.unset(conf_key)
