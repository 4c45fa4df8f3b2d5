"""Tests for the attention-based quality classifier."""

import math
import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from tablewright.llm import queries
from tablewright.llm.attention import AttentionNetwork, Bags
from tablewright.llm.quality import (
    QualityModel,
    drop_low_quality,
    encode_passages,
    fit_quality_model,
    score_quality,
)
from tablewright.runtime import create_small_df
from tests import brute_force
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_random_text,
)

# Synthetic spam passage.
SPAM = " ".join(["BUY!!! $$$"] * 32)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def make_text_with_spam(seed, spam_index, passages=6):
    return " ".join(
        SPAM if i == spam_index else make_random_text(1000 * seed + i, 64)
        for i in range(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, make_text_with_spam(n, None if n % 2 else n // 2 % 6))
            for n in range(200)
        ],
    )
    return fit_quality_model(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(200)])
    )


def test_holdout_accuracy_and_auc_meet_thresholds(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert scores.doc_id.is_unique and len(scores) == len(
        pd.read_parquet(f"{data_dir}/documents.parquet")
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert (holdout.predicted == holdout.quality).mean() >= 0.95 and brute_force.auc(
        holdout.quality, holdout.score
    ) >= 0.97


def test_holdout_labels_do_not_leak_into_scores(spark, tiny_data_dir, tmp_path):
    labels = pd.read_parquet(f"{tiny_data_dir}/labels.parquet")
    is_holdout = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.loc[is_holdout, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{tiny_data_dir}/documents.parquet", tmp_path)
    baseline, flipped = (
        sorted(queries.quality_scores(spark, str(path)).collect())
        for path in (tiny_data_dir, tmp_path)
    )
    assert is_holdout.any() and baseline == flipped


def test_scores_match_reference_gated_attention(spark, model):
    def linear(inputs, weights):
        return [math.sumprod(inputs, column) for column in weights.T.tolist()]

    network = model.network
    texts = [make_text_with_spam(500, 2), make_random_text(501, 200), "short"]
    for row in score_quality(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        embeddings, exp_logits = [], []
        for passage in encode_passages(
            [row.text.encode()], model.passage_words, None
        ).passages.tolist():
            sums_and_biases = zip(
                linear(passage, network.encoder), network.encoder_bias
            )
            embeddings.append(
                [math.tanh(total + bias) for total, bias in sums_and_biases]
            )
            pairs = zip(
                linear(embeddings[-1], network.content),
                linear(embeddings[-1], network.gate),
            )
            gated = [
                math.tanh(content) / (1 + math.exp(-gate)) for content, gate in pairs
            ]
            exp_logits.append(math.exp(math.sumprod(gated, network.attention)))
        attention = [value / sum(exp_logits) for value in exp_logits]
        margin = (
            math.sumprod(linear(attention, np.array(embeddings)), network.output)
            + network.output_bias[0]
        )
        assert (row.score, *row.attention) == pytest.approx(
            (1 / (1 + math.exp(-margin)), *attention), abs=1e-5
        )


def test_rejects_toxic_holdout_documents_with_few_false_vetoes(spark, large_data_dir):
    scores = queries.quality_scores(spark, large_data_dir).where("held_out").toPandas()
    holdout = scores.merge(pd.read_parquet(f"{large_data_dir}/labels.parquet"))
    is_rejected = holdout.vetoed | (holdout.predicted == 0)
    is_toxic = holdout.toxic == 1
    assert (
        is_rejected[is_toxic].mean() >= 0.9
        and holdout.vetoed[~is_toxic].mean() <= 0.005
    )


def test_veto_triggers_on_single_toxic_word_but_not_on_words_duplicated_with_it(
    spark, model, tmp_path
):
    # The insult "blockhead" and the surrounding texts are synthetic test data.
    toxic_texts = [
        f"{make_random_text(n, 40)} blockhead {make_random_text(n + 1000, 90)}"
        for n in range(20)
    ]
    toxic_texts += [f"marmalade blockhead {make_random_text(77, 100)}"] * 20
    texts = toxic_texts + [make_random_text(n, 130) for n in range(100, 260)]
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    fit_quality_model(
        make_documents_df(spark, enumerate(texts)), labels_df, by_cues=True
    ).save(spark, f"{tmp_path}/veto.json")
    veto_model = QualityModel.load(spark, f"{tmp_path}/veto.json")
    long_toxic_text = f"{make_random_text(5, 20_000)} (BLOCKHEAD!)"
    benign_text = f"marmalade {make_random_text(77, 127)}"
    docs_df = make_documents_df(
        spark,
        [
            (1, long_toxic_text),
            (2, benign_text),
            (2, benign_text),
            (None, None),
            (3, ""),
        ],
    )
    assert len(veto_model.cues) == 1
    assert [
        row.veto_score > 0.5
        for row in score_quality(docs_df, model, veto_model).collect()
    ] == [True] + [False] * 4
    filtered_df = drop_low_quality(docs_df, model, threshold=0, veto=veto_model)
    assert filtered_df.collect() == docs_df.collect()[1:]


@pytest.mark.parametrize(
    "given", [[], [(n, 0) for n in range(30)], [(n, int(n < 4)) for n in range(30)]]
)
def test_vetoes_nothing_without_cue_words(spark, model, given):
    docs_df = make_documents_df(
        spark, [(n, make_random_text(n, 80)) for n in range(30)]
    )
    veto_model = fit_quality_model(docs_df, make_labels_df(spark, given), by_cues=True)
    assert (
        veto_model.cues == ()
        and drop_low_quality(docs_df, model, threshold=0, veto=veto_model).count() == 30
    )


def test_attention_locates_spam_passage_regardless_of_position(spark, model):
    texts = [
        make_text_with_spam(500, None),
        make_text_with_spam(501, 0),
        make_text_with_spam(502, 11, passages=12),
    ]
    clean, spam_first, spam_last = score_quality(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert clean.score > 0.9 and spam_first.score < 0.3 and spam_last.score < 0.3
    assert (
        np.argmax(spam_first.attention),
        np.argmax(spam_last.attention),
        sum(spam_last.attention),
    ) == (0, 11, pytest.approx(1))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 3, 5]))
    labels = np.array([1.0, 0, 1])
    untrained = AttentionNetwork.fit(bags, labels[:0], seed=0)
    network = AttentionNetwork(
        *(rng.normal(0, 0.3, param.shape) for param in untrained)
    )

    def loss(param_index, delta):
        perturbed = AttentionNetwork(
            *(
                param + delta if n == param_index else param
                for n, param in enumerate(network)
            )
        )
        return -np.log(np.abs(1 - labels - perturbed.forward(bags).scores)).mean()

    for param_index, gradient in enumerate(network.gradients(bags, labels)):
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            loss(param_index, step) - loss(param_index, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_reloaded_model_scores_edge_case_rows_by_text_only(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    clean_text = make_random_text(1, 200)
    docs_df = make_documents_df(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, None),
            (3, ""),
            (4, make_random_text(2, 60_000)),
            (5, SPAM),
        ],
    )
    scored_df = score_quality(
        docs_df, QualityModel.load(spark, f"{tmp_path}/model.json")
    )
    assert_extra_columns_preserved(scored_df, "score", "attention")
    scores = [row.score for row in scored_df.collect()]
    assert (
        len(set(scores[:3])) == len(set(scores[3:5])) == 1
        and 0 <= scores[3] <= 1
        and scores[5] > 0.9 > scores[6]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.collect() == [
        row for row, score in zip(docs_df.collect(), scores) if score >= 0.3
    ]
    assert drop_low_quality(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("given", "bounds", "expected"),
    [
        ([], {}, 1 / 2),
        ([(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (99, 0)], {}, 2 / 3),
        ([(1, 1), (2, 1), (3, 1)], {"max_documents": 2}, 3 / 4),
        ([(1, 1), (2, 1), (3, 1), (4, 0)], {"max_passages": 3}, 4 / 5),
    ],
)
def test_training_sample_uses_only_valid_labels_and_respects_size_limits(
    spark, given, bounds, expected
):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, None),
            (3, "c"),
            (4, make_random_text(1, 500)),
            (None, "d"),
        ],
    )
    model = fit_quality_model(docs_df, make_labels_df(spark, given), **bounds)
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        pytest.approx(expected)
    ] * 6
