"""Tests for document fingerprints based on scaled MinHash (FracMinHash) sketches."""

import re

import pytest
from pyspark.sql.functions import lit

from tablewright.llm.fingerprints import (
    SKETCH_SCALE,
    estimate_containment,
    estimate_corpus_containment,
    fingerprint_documents,
    merge_sketches,
    sketch,
)
from tablewright.llm.queries import fingerprint_report
from tablewright.runtime import create_small_df
from tests.llm.brute_force import shingle_hash, shingle_set
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_random_text,
    load_document_texts,
)
from tests.support import collect_sorted_rows


def test_sketch_contains_all_hashes_below_threshold(spark):
    text = make_random_text(1, 3000)
    full_sketch, scaled_sketch = (
        make_documents_df(spark, [(1, text)])
        .select(sketch("text", scale=1), sketch("text", scale=8))
        .first()
    )
    assert len(full_sketch) == len(shingle_set(text, 5))
    assert scaled_sketch == sorted(value for value in full_sketch if 0 <= value < 2**61)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    long_text = make_random_text(1, 100_000)
    short_text = make_random_text(2, 2000)
    first_half = " ".join(short_text.split()[:1000])
    pairs = [
        (short_text, f"{long_text} {short_text}"),
        (short_text, f"{first_half} {long_text}"),
        (f"{long_text} {short_text}", short_text),
        (short_text, long_text),
    ]
    pairs += [("", None), (None, short_text)]
    pairs_df = create_small_df(spark, pairs, "part string, whole string")
    actual = [
        containment
        for (containment,) in pairs_df.select(
            estimate_containment(sketch("part"), sketch("whole"))
        ).collect()
    ]
    assert actual == [
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.02, abs=0.005),
        0,
        1,
        0,
    ]


def test_short_texts_match_only_exact_duplicates(spark):
    texts = [make_random_text(seed, 7) for seed in range(40)]
    pairs_df = create_small_df(
        spark, [*zip(texts, texts), *zip(texts, texts[1:])], "part string, whole string"
    )
    actual = [
        containment
        for (containment,) in pairs_df.select(
            estimate_containment(sketch("part"), sketch("whole"))
        ).collect()
    ]
    assert actual == [1] * 40 + [0] * 39
    fingerprints_df = fingerprint_documents(make_documents_df(spark, enumerate(texts)))
    rows = fingerprints_df.collect()
    assert len({row.fingerprint for row in rows}) == len(texts)
    containments = collect_sorted_rows(
        estimate_corpus_containment(
            fingerprints_df, merge_sketches(fingerprints_df.where("doc_id < 20"))
        )
    )
    assert dict(containments) == {
        row.doc_id: 1 if row.doc_id < 20 else None if row.sketch[0] < 0 else 0
        for row in rows
    }


def test_sketch_hashes_match_reference_implementation(spark):
    texts = [
        make_random_text(1, 300),
        f"{'Long' * 9} words OF ünequal length, {make_random_text(2, 40)}",
        "one two",
    ]
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select(sketch("text", scale=1), sketch("text"))
        .collect()
    )
    for text, (full_sketch, scaled_sketch) in zip(texts, rows):
        hashes = sorted(shingle_hash(shingle, 5) for shingle in shingle_set(text, 5))
        expected_scaled = [
            value for value in hashes if value < 2**64 // SKETCH_SCALE
        ] or [sum(hashes) % 2**64 | 2**63]
        assert [value % 2**64 for value in full_sketch] == hashes and [
            value % 2**64 for value in scaled_sketch
        ] == expected_scaled


def test_report_similarities_are_consistent_with_fingerprints(spark, data_dir):
    texts = [
        *load_document_texts(data_dir).values(),
        *(make_random_text(seed, 7) for seed in range(40)),
        None,
        "",
        "",
        "alone",
    ]
    next_texts = [*texts[1:], texts[0]]
    rows = [
        (n, text, text and text[: len(text) * 5 // 6], next_texts[n])
        for n, text in enumerate(texts)
    ]
    docs_df = create_small_df(
        spark, rows, "doc_id long, text string, edited string, next_text string"
    )
    report = sorted(fingerprint_report(docs_df).collect())

    def compute_containment(*fingerprints):
        query_hashes, target_hashes = (
            set(re.findall(".{16}", fingerprint)) for fingerprint in fingerprints
        )
        return (
            len(query_hashes & target_hashes) / len(query_hashes)
            if query_hashes
            else not target_hashes
        )

    for row, next_row in zip(report, [*report[1:], report[0]], strict=True):
        assert row.near_edited == compute_containment(
            row.fingerprint, row.edited_fingerprint
        )
        assert row.near_next == compute_containment(
            row.fingerprint, next_row.fingerprint
        )
    assert (
        len(report) == len(texts)
        and fingerprint_report(docs_df.limit(0)).collect() == []
    )


def test_merged_sketch_represents_union_of_documents(spark):
    corpus_df = fingerprint_documents(
        make_documents_df(
            spark,
            [
                (1, make_random_text(1, 900)),
                (2, make_random_text(2, 900)),
                (3, make_random_text(2, 900)),
            ],
        )
    )
    merged_df = merge_sketches(corpus_df)
    assert collect_sorted_rows(merged_df) == sorted(
        {(value,) for row in corpus_df.collect() for value in row.sketch}
    )
    new_docs_df = make_documents_df(
        spark,
        [
            (1, make_random_text(2, 300)),
            (2, f"{make_random_text(1, 900)} {make_random_text(3, 900)}"),
            (3, make_random_text(4, 99)),
            (4, None),
        ],
    )
    containments = collect_sorted_rows(
        estimate_corpus_containment(fingerprint_documents(new_docs_df), merged_df)
    )
    assert containments == [(1, 1), (2, pytest.approx(0.5, abs=0.1)), (3, 0), (4, None)]


def test_fingerprints_of_edge_case_rows_depend_only_on_normalized_words(spark):
    text = make_random_text(1, 200).replace("é", "e")
    rows = [
        (1, text),
        (1, text),
        (None, text.upper().replace(" ", "\n ")),
        (2, None),
        (3, ""),
        (4, " \n"),
    ]
    result_df = fingerprint_documents(make_documents_df(spark, rows))
    assert_extra_columns_preserved(result_df, "sketch")
    actual = result_df.collect()
    assert [row.fingerprint for row in actual] == [
        "".join(f"{value:016x}" for value in actual[0].sketch)
    ] * 3 + [""] * 3
    assert (
        actual[0].sketch
        and fingerprint_documents(result_df.where(lit(False))).collect() == []
    )
