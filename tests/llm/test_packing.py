"""Tests for tokenization, document splitting and sum-of-squares sequence packing."""

import json
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import queries, token_ids
from tablewright.llm.packing import (
    split_into_pieces,
    pack_documents,
    assign_sequences,
    place_pieces,
    pack_sum_of_squares,
)
from tablewright.llm.token_ids import WordEncoder, load_tokenizer
from tablewright.roles import InputError
from tests.llm.corpus import make_documents_df, make_random_text, load_document_texts
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "a",
    "the",
    "é",
    "字",
    "😀",
]
EDGE_CASE_FRAGMENTS += ["\xa0", "\u2003", "\u3000", "12", "!", "<", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition(spark):
    return load_tokenizer(spark)


def reference_token_ids(tokenizer_json, texts):
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def assert_contiguous(placements, capacity):
    placements = placements.sort_values(["sequence_id", "offset"])
    ends = placements.groupby("sequence_id").length.cumsum()
    assert (
        placements.offset == ends - placements.length
    ).all() and ends.max() <= capacity


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoder_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 2000)
    definition = load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = WordEncoder(definition, 7)
    reference = Tokenizer.from_str(definition)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check_matches_reference(texts):
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        ids, counts = encoder.encode([text.encode() for text in texts])
        assert [
            text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
        ] == expected

    check_matches_reference()


def test_encoder_ignores_tokenizer_truncation(definition):
    truncation = {
        "direction": "Right",
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    ids, _ = WordEncoder(
        json.dumps(json.loads(definition) | {"truncation": truncation}), 0
    ).encode([make_random_text(1, 50).encode()])
    assert [ids.tolist()] == reference_token_ids(definition, [make_random_text(1, 50)])


@pytest.mark.parametrize("keep_stock", [True, False])
def test_each_assignment_minimizes_sum_of_squares(keep_stock):
    lengths = np.random.default_rng(1).integers(1, 21, 400)
    gaps = {}

    def placement_cost(sequence, length):
        new_gaps = gaps | {sequence: gaps.get(sequence, 20) - length}
        return (
            sum(n * n for gap, n in Counter(new_gaps.values()).items() if gap),
            new_gaps[sequence],
        )

    for piece, (length, assigned) in enumerate(
        zip(lengths, assign_sequences(lengths, 20, keep_stock))
    ):
        candidates = [sequence for sequence, gap in gaps.items() if gap >= length]
        candidates += [piece] if keep_stock or not candidates else []
        assert assigned in candidates and placement_cost(assigned, length) == min(
            placement_cost(candidate, length) for candidate in candidates
        )
        gaps[assigned] = gaps.get(assigned, 20) - length


def test_sum_of_squares_beats_best_fit_on_adversarial_lengths():
    sequence_ids, _ = pack_sum_of_squares(np.repeat([3, 2], [600, 1200]), 7)
    assert sequence_ids.max() + 1 < 700


def test_packs_every_token_exactly_once_for_edge_case_rows(spark, definition):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "same"),
        (3, "same"),
        (4, make_random_text(1, 3000)),
        (5, "-" * 100_000),
    ]
    rows += [(6, " a" * 63), (7, " a" * 64)]
    actual = Counter()
    for sequence in pack_documents(
        make_documents_df(spark, rows), definition, capacity=64
    ).collect():
        assert (
            len(sequence.token_ids)
            == sum(piece.length for piece in sequence.pieces)
            <= 64
        )
        for p in sequence.pieces:
            actual[
                p.doc_id,
                p.piece,
                p.start,
                tuple(sequence.token_ids[p.offset : p.offset + p.length]),
            ] += 1
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(definition, [text for _, text in rows])
    ):
        for piece, end in enumerate(sorted(range(len(ids), 0, -64))):
            expected[
                doc_id, piece, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end])
            ] += 1
    assert actual == expected
    assert pack_documents(make_documents_df(spark, []), definition).collect() == []


def test_grouped_packing_is_tight_and_independent_of_partitioning_with_skewed_lengths(
    spark,
):
    length_expr = "if(id % 3 = 0, 30, 1 + pmod(hash(id), 90)) AS length"
    pieces_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, "'mine' AS offset", "7 AS number"
    )
    baseline_df, repartitioned_df = (
        place_pieces(df, 128, group_pieces=2000)
        for df in (pieces_df, pieces_df.repartition(5))
    )
    placements = baseline_df.toPandas()
    assert (
        collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
        and sorted(placements.doc_id) == list(range(9000))
        and (placements.number == 7).all()
    )
    assert_contiguous(placements, 128)
    assert placements.sequence_id.nunique() < 1.01 * placements.length.sum() / 128


def test_rejects_invalid_lengths_and_capacity(spark, definition):
    with pytest.raises(InputError, match="2 pieces"):
        place_pieces(
            spark.sql("SELECT explode(array(1, 9, NULL)) AS length"), 8, order=()
        )
    with pytest.raises(InputError, match="one token"):
        split_into_pieces(make_documents_df(spark, []), definition, capacity=0)


def test_corpus_packs_into_near_minimal_sequence_count(spark, data_dir, definition):
    placements = queries.packed_pieces(spark, data_dir).toPandas()
    texts = load_document_texts(data_dir)
    ids_by_doc = dict(zip(texts, reference_token_ids(definition, texts.values())))
    assert placements.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for row in placements.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    assert_contiguous(placements, 2048)
    assert (
        placements.sequence_id.nunique()
        <= math.ceil(placements.length.sum() / 2048) + 2
    )
