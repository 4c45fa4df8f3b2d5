"""Tests for paragraph-level deduplication."""

import re
import textwrap

import numpy as np
import pytest

from tablewright.llm import paragraph_dedup, queries
from tablewright.llm.paragraph_dedup import MinHashBands, remove_repeated_paragraphs
from tablewright.operators import joins
from tablewright.roles import InputError
from tests.llm.brute_force import find_duplicate_paragraphs, find_duplicate_ngrams
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_words,
    make_random_text,
    load_document_texts,
)


def build_span_mask(texts, spans):
    masks = {
        doc_id: np.zeros(len(text.encode()), bool) for doc_id, text in texts.items()
    }
    for doc_id, start, end in spans:
        masks[doc_id][start:end] = True
    return masks


def test_removes_all_and_only_duplicate_paragraphs_and_passages_from_corpus(
    spark, data_dir
):
    texts = load_document_texts(data_dir)
    rows = remove_repeated_paragraphs(queries.read_documents(spark, data_dir)).collect()
    removed_mask = build_span_mask(
        texts,
        [(row.doc_id, span.start, span.end) for row in rows for span in row.removed],
    )
    paragraph_mask = build_span_mask(texts, find_duplicate_paragraphs(texts))
    ngram_mask = build_span_mask(texts, find_duplicate_ngrams(texts, 8))
    for doc_id, text, spans in rows:
        # Apart from whole paragraphs, removed spans must have at least 25 words, with at most two words per edit.
        text_bytes, edit_mask = (
            texts[doc_id].encode(),
            removed_mask[doc_id] & ~paragraph_mask[doc_id] & ~ngram_mask[doc_id],
        )
        assert all(
            paragraph_mask[doc_id][start:end].all()
            or len(text_bytes[start:end].split()) >= 25
            for start, end, _ in spans
        )
        assert all(
            len(text_bytes[slice(*edit.span())].split()) <= 2
            for edit in re.finditer(b"\1+", edit_mask.tobytes())
        )
        assert (paragraph_mask[doc_id] <= removed_mask[doc_id]).all() and all(
            edit_mask[start:end].mean() < 0.1 for start, end, _ in spans
        )
        assert (
            text.encode()
            == np.frombuffer(texts[doc_id].encode(), np.uint8)[
                ~removed_mask[doc_id]
            ].tobytes()
        )
    passages = find_duplicate_ngrams(texts, 50)
    # A few words may remain when a later copy of a passage extends beyond the first occurrence.
    assert all(
        removed_mask[doc_id][start:end].mean() > 0.75 for doc_id, start, end in passages
    )
    passage_mask = build_span_mask(
        texts, [(doc_id, start, end - 1) for doc_id, start, end in passages]
    )
    assert (
        np.concatenate(
            [removed_mask[doc_id][passage_mask[doc_id]] for doc_id in texts]
        ).mean()
        > 0.999
    )
    assert any(
        not paragraph_mask[doc_id][start:end].any() for doc_id, start, end in passages
    )


def test_report_accounts_for_all_removed_bytes(spark, tiny_data_dir):
    texts = load_document_texts(tiny_data_dir)
    rows = queries.repeated_paragraphs(spark, tiny_data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_removed for row in rows)
    assert all(
        row.removed_bytes == len(texts[row.doc_id].encode()) - len(row.text.encode())
        for row in rows
    )
    assert all(
        source_id <= row.doc_id for row in rows for source_id in row.source_doc_ids
    )


def test_tuning_selects_widest_bands_that_meet_recall_target():
    assert MinHashBands.tuned(80) == MinHashBands(14, 4) and MinHashBands(14, 4).recall(
        0.8
    ) >= 0.999 > MinHashBands(12, 5).recall(0.8)
    with pytest.raises(InputError, match="cannot reach"):
        MinHashBands.tuned(5)


def test_keeps_first_occurrence_of_near_transitive_and_edge_case_duplicates(spark):
    shared_text = make_random_text(1, 60)
    other_text = make_random_text(2, 30)
    long_text = make_random_text(3, 50_000)
    one_edit = replace_words(shared_text, 10)
    two_edits = replace_words(shared_text, 10, 40)
    cases = [
        (
            2,
            f"Hello there\n{shared_text}\n{other_text}\n{other_text}",
            f"Hello there\n{shared_text}\n{other_text}\n",
            [2],
        ),
        (3, f"Hello there\n{two_edits}\nSee you", "Hello there\nSee you", [2]),
        (4, one_edit, "", [2]),
        (None, f"{shared_text}\n\nBye", "\nBye", [2]),
        *[(5, long_text, long_text, [])] * 2,
        (5, f"{other_text}\nSame id", "Same id", [2]),
        (6, replace_words(long_text, 7), "", [5]),
        (7, None, None, []),
        (8, "", "", []),
    ]
    result_df = remove_repeated_paragraphs(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert_extra_columns_preserved(result_df, "removed")
    actual = [
        (row.doc_id, row.text, [span.kept_in for span in row.removed])
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *expected) for doc_id, _, *expected in cases), key=repr
    )


def test_treats_hard_wrapped_passage_as_one_paragraph(spark):
    passage = make_random_text(1, 60)
    short_text = make_random_text(2, 24)
    unique_text = make_random_text(3, 30)
    first_doc = f"Heading\n{passage}\n{textwrap.fill(short_text, 50)}"
    cases = [
        (1, first_doc, first_doc),
        (
            2,
            f"Heading\n\n{textwrap.fill(replace_words(passage, 30), 70)}\n\nBye",
            "Heading\n\n\nBye",
        ),
        (3, f"{unique_text}\n{textwrap.fill(short_text, 30)}", f"{unique_text}\n"),
        *[
            (doc_id, "Too short\neven together", "Too short\neven together")
            for doc_id in (4, 5)
        ],
    ]
    result_df = remove_repeated_paragraphs(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert sorted(row[:2] for row in result_df.collect()) == [
        (doc_id, expected) for doc_id, _, expected in cases
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_removes_inline_duplicate_passage_at_exact_word_boundaries(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    passage = make_random_text(1, 50)
    contexts = {
        n: (
            f"{make_random_text(10 + n, 60)} left{n} " * (n % 4 > 0),
            f"right{n} {make_random_text(50 + n, 60)}",
        )
        for n in range(1, 9)
    }
    rows = [(n, f"{left}{passage} {right}") for n, (left, right) in contexts.items()]
    result_df = remove_repeated_paragraphs(
        make_documents_df(
            spark, [*rows, rows[-1], (9, f"{make_random_text(2, 60)} last {passage}")]
        )
    )
    deduped_rows = [(n, left + right) for n, (left, right) in contexts.items() if n > 1]
    assert sorted(row[:2] for row in result_df.collect()) == [
        rows[0],
        *deduped_rows,
        deduped_rows[-1],
        (9, f"{make_random_text(2, 60)} last "),
    ]


def test_removes_whole_inline_near_duplicate_above_similarity_threshold(spark):
    passage = make_random_text(1, 60)
    shortened = " ".join(word for i, word in enumerate(passage.split()) if i != 40)
    variants = [
        passage,
        replace_words(passage, 30),
        replace_words(passage, 12),
        shortened,
        replace_words(passage, *range(9, 60, 10)),
    ]
    rows = [
        (n, f"{make_random_text(10 + n, 60)} {text} {make_random_text(20 + n, 60)}")
        for n, text in enumerate(variants)
    ]
    deduped_rows = [
        (n, f"{make_random_text(10 + n, 60)} {make_random_text(20 + n, 60)}")
        for n in (1, 2, 3)
    ]
    actual = sorted(
        row[:2]
        for row in remove_repeated_paragraphs(make_documents_df(spark, rows)).collect()
    )
    assert actual == [rows[0], *deduped_rows, rows[4]]


def test_removes_nothing_unless_grouped_by_lsh_banding(spark, monkeypatch):
    original_group_passages = paragraph_dedup.group_passages
    monkeypatch.setattr(
        paragraph_dedup,
        "group_passages",
        lambda *args: original_group_passages(*args).where("place = leader"),
    )
    rows = [
        (
            n,
            f"{make_random_text(10 + n, 60)} {make_random_text(1, 90)} {make_random_text(20 + n, 60)}",
        )
        for n in range(3)
    ]
    assert (
        sorted(
            row[:2]
            for row in remove_repeated_paragraphs(
                make_documents_df(spark, rows)
            ).collect()
        )
        == rows
    )


def test_treats_short_document_as_one_paragraph(spark):
    short_text = make_random_text(1, 9)
    rows = [
        (1, short_text),
        (2, short_text.upper().replace("É", "é")),
        (3, f"{short_text}\n{make_random_text(2, 30)}"),
    ]
    actual = sorted(
        row[:2]
        for row in remove_repeated_paragraphs(make_documents_df(spark, rows)).collect()
    )
    assert actual == [rows[0], (2, ""), rows[2]]


@pytest.mark.parametrize("rows", [[], [(1, "Too short"), (2, "Too short")]])
def test_input_without_paragraphs_is_unchanged(spark, rows):
    assert (
        sorted(
            row[:2]
            for row in remove_repeated_paragraphs(
                make_documents_df(spark, rows)
            ).collect()
        )
        == rows
    )
