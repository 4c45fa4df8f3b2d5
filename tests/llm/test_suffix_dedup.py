"""Tests for exact byte-level substring deduplication."""

import hashlib
import random

import pytest

from tablewright.llm import queries, suffix_dedup, suffix_index
from tablewright.llm.suffix_dedup import remove_repeats, remove_repeats_from_batch
from tablewright.llm.suffix_index import SuffixIndex
from tests.llm.brute_force import find_duplicate_spans
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_random_text,
    load_document_texts,
)
from tests.support import get_physical_plan, collect_sorted_rows


def collect_dedup_results(result_df):
    return {
        row.doc_id: (list(map(tuple, row.spans)), row.kept_bytes)
        for row in result_df.collect()
    }


def make_repetitive_texts(count):
    """Generate texts with many short, overlapping and periodic repeats, null bytes and two-byte characters."""
    rng = random.Random(9)
    fragments = [
        "".join(rng.choices("ab\0é", k=rng.randint(1, 30))) for _ in range(25)
    ] + ["a" * 70, "ab" * 30]
    return {
        doc_id: "".join(rng.choices(fragments, k=rng.randint(0, 7)))
        for doc_id in rng.sample(range(-500, 500), count)
    }


@pytest.fixture
def small_batches(spark):
    """Shrink Arrow batches so groups of matching suffixes span many batches, as very frequent lines do in a large corpus."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_corpus_dedup_matches_brute_force(spark, data_dir):
    texts = load_document_texts(data_dir)
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in find_duplicate_spans(texts, 100).items()
    ]
    assert collect_sorted_rows(queries.repeated_strings(spark, data_dir)) == expected


def test_overlapping_repeats_match_brute_force_across_batches(spark, small_batches):
    texts = make_repetitive_texts(120)
    assert collect_dedup_results(
        remove_repeats(make_documents_df(spark, texts.items()), 24, batches=3)
    ) == find_duplicate_spans(texts, 24)


def test_range_sort_is_used_only_for_seeds_of_very_frequent_lines(
    spark, small_batches, monkeypatch
):
    frequent_line = make_random_text(1, 40)
    texts = {doc_id: f"{doc_id}<{frequent_line}>{doc_id}" for doc_id in range(300)}
    texts |= {
        1000
        + i: f"{make_random_text(2 + i % 5, 60)} {i} {make_random_text(10 + i % 3, 60)}"
        for i in range(15)
    }
    original_spans_by_range = suffix_dedup._spans_by_range
    range_sorted_docs = set()

    def spy_spans_by_range(seeds_df, *args):
        range_sorted_docs.update(row.doc for row in seeds_df.select("doc").collect())
        return original_spans_by_range(seeds_df, *args)

    monkeypatch.setattr(suffix_dedup, "_CROWD", 100)
    monkeypatch.setattr(suffix_dedup, "_spans_by_range", spy_spans_by_range)
    assert collect_dedup_results(
        remove_repeats(make_documents_df(spark, texts.items()), batches=2)
    ) == find_duplicate_spans(texts, 100)
    assert range_sorted_docs == set(range(300))


def test_short_texts_sharing_id_with_deduplicated_text_are_unchanged(spark):
    long_text = make_random_text(3, 2000)
    short_rows = [(2, "x" * size) for size in range(9)]
    result_df = remove_repeats(
        make_documents_df(spark, [(1, long_text), (2, long_text), *short_rows]),
        batches=1,
    )
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == [
        (1, long_text),
        (2, ""),
        *short_rows,
    ]


def test_persistent_index_compacts_levels_and_deduplicates_new_batch(spark, tmp_path):
    texts = sorted(make_repetitive_texts(100).items())
    level_counts = []
    for start in range(0, 80, 20):
        index = SuffixIndex(spark, str(tmp_path), min_bytes=24, buckets=2)
        index.add(
            make_documents_df(
                spark,
                texts[start : start + 20]
                + [(1000 + start, make_random_text(start, 3000))],
            )
        )
        level_counts.append(len(index.levels))
    assert level_counts == [1, 2, 2, 3]

    index = SuffixIndex(spark, str(tmp_path))
    assert "Exchange" not in get_physical_plan(
        suffix_index._merge_scan(*map(index._read, index.levels[:2]))
    )
    deduped_df = remove_repeats_from_batch(
        make_documents_df(spark, texts[80:]),
        make_documents_df(spark, texts[:80]),
        index,
    )
    assert collect_dedup_results(deduped_df) == dict(
        list(find_duplicate_spans(dict(texts), 24).items())[80:]
    )
    assert len(index.levels) == 2 and not spark.catalog.listTables(
        pattern="suffix_level*"
    )


def test_handles_edge_case_rows(spark):
    a = make_random_text(1, 40)
    b = make_random_text(2, 40).replace("é", "e")
    long_text = make_random_text(3, 40_000)
    cases = [
        *[(1, f"{a}é", f"{a}é")] * 2,
        (2, f"{a}è!", "!"),
        (None, f"<{a}>", "<>"),
        (3, b, b),
        (3, long_text, long_text),
        (4, f"{b[:99]}|{b[-100:]}", f"{b[:99]}|"),
        (5, f"[{long_text}]", "[]"),
        (6, "z" * 5000, "z"),
        (7, None, None),
        (8, "", ""),
    ]
    result_df = remove_repeats(
        make_documents_df(spark, [case[:2] for case in cases]), batches=2
    )
    assert_extra_columns_preserved(result_df, "spans", "kept_bytes")
    assert sorted((row[:2] for row in result_df.collect()), key=repr) == sorted(
        (case[::2] for case in cases), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
