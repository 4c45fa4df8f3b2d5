"""Tests comparing the SentencePiece transducer with the reference SentencePiece library."""

import os
import random
import time
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewright.llm import queries
from tablewright.llm.piece_coding import (
    DEFAULT_MODEL,
    decode,
    encode_documents,
    load_model,
)
from tablewright.llm.piece_model import compile_model
from tablewright.roles import InputError
from tablewright.runtime import create_small_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_random_text,
    load_document_texts,
)
from tests.support import get_physical_plan

RNG = random.Random(3)
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  two  spaces ",
        " " * 37 + "x",
        "a\tb\r\n\0",
        "<s> </s> <unk> <0x41>",
        "-" * 500,
        "▁marked▁",
    ),
    *(
        "日本語のテキスト𝔘𝔘 😀",
        "Привет, мир! ½ é",
        "def f(x):\n    return x**2  # 12345",
        make_random_text(1, 30_000),
    ),
    *(
        "ﬁne Ｗｉｄｅ ㍿ ｶﾞ",
        "e\u0301 a\u0323\u0302 \u1112\u1161\u11ab",
        "e",
        "\u0301",
        "\x01",
        "\u3000 ¨\u200b\xa0",
    ),
    *("".join(RNG.choices("aeinrst  .-=é𝔘", k=60)) for _ in range(200)),
    *("=" * 3000, "".join(RNG.choices("acgt", k=20_000)), "𝔘" * 600),
]


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def as_unigram(model):
    """Convert the model to unigram with synthetic scores, in multiples of 1/8 so float32 and float64 sums match."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -RNG.randint(8, 160) / 8


def squeezing_without_prefix(model):
    (
        model.normalizer_spec.remove_extra_whitespaces,
        model.normalizer_spec.add_dummy_prefix,
    ) = (True, False)


def with_compatibility_forms(model):
    nfkc_proto = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        nfkc_proto.normalizer_spec.precompiled_charsmap
    )


def as_squeezing_unigram_with_compatibility_forms(model):
    as_unigram(model)
    with_compatibility_forms(model)
    model.normalizer_spec.remove_extra_whitespaces = True


def without_byte_fallback(model):
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]


def test_corpus_token_ids_match_reference_and_round_trip(spark, data_dir, serialized):
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = load_document_texts(data_dir)
    result_df = queries.document_tokens(spark, data_dir)
    assert get_physical_plan(result_df).count("encode_pieces(") == 1
    rows = result_df.toArrow().to_pylist()
    assert {row["doc_id"]: row["token_ids"] for row in rows} == {
        doc_id: reference.encode(texts[doc_id]) for doc_id in texts
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


@pytest.mark.parametrize(
    "change",
    [
        None,
        as_unigram,
        squeezing_without_prefix,
        without_byte_fallback,
        with_compatibility_forms,
        as_squeezing_unigram_with_compatibility_forms,
    ],
)
def test_encode_and_decode_match_reference_on_edge_case_texts(
    spark, serialized, change
):
    proto = ModelProto.FromString(serialized)
    if change:
        change(proto)
    model_bytes = proto.SerializeToString()
    model = compile_model(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    encoded_df = encode_documents(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model
    )
    for text, ids, decoded in encoded_df.select(
        "text", "token_ids", decode("token_ids", model)
    ).collect():
        assert ids == reference.encode(text)
        assert decoded == reference.decode(ids)


def test_encodes_megabyte_without_whitespace_within_time_limit(spark, serialized):
    texts = ["-" * 2**20, "".join(RNG.choices("aeinrst", k=2**20))]
    encoded_df = encode_documents(
        make_documents_df(spark, enumerate(texts)), load_model(spark)
    )
    start_time = time.monotonic()
    actual = encoded_df.select("token_ids").toArrow()["token_ids"].to_pylist()
    assert time.monotonic() - start_time < 25 and actual == SentencePieceProcessor(
        model_proto=serialized
    ).encode(texts)


def test_handles_edge_case_rows_and_token_ids(spark):
    model = load_model(spark)
    encoded_df = encode_documents(
        make_documents_df(spark, [(None, "a"), (1, "a"), (1, "a"), (2, None)]), model
    )
    assert_extra_columns_preserved(encoded_df, "token_ids", "n_tokens")
    assert [row.n_tokens for row in encoded_df.collect()] == [1, 1, 1, 0]
    assert encode_documents(make_documents_df(spark, []), model).collect() == []
    ids = [None, [], [1, 264, 2], [258], [264, -1], [264, None], [264, 10**6]]
    ids_df = create_small_df(spark, zip(ids), "ids array<int>")
    assert [text for (text,) in ids_df.select(decode("ids", model)).collect()] == [
        None,
        "",
        "a",
        "�",
        *["a ⁇ "] * 3,
    ]


def test_rejects_model_with_user_defined_pieces(serialized):
    proto = ModelProto.FromString(serialized)
    proto.pieces[1000].type = ModelProto.SentencePiece.USER_DEFINED
    with pytest.raises(InputError, match="user-defined"):
        compile_model(proto.SerializeToString())
