"""Tests for classifier metrics on worked examples and edge cases."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import metrics
from tablewright.operators.metrics import ScoreCurves
from tablewright.runtime import create_small_df
from tests import brute_force
from tests.support import collect_by_key, from_pandas, collect_sorted_rows

MODEL_KEYS = ["model_id"]
EXAMPLE_SCORES = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]
INVALID_SCORES = [
    (None, 0.5),
    (2, 0.5),
    (1, None),
    (1, float("nan")),
    (0, -1.0),
    (0, 1.5),
]


def make_scores_df(spark, **scores_by_model):
    rows = [
        (model_id, *row)
        for model_id, model_rows in scores_by_model.items()
        for row in model_rows
    ]
    return create_small_df(spark, rows, "model_id string, label int, p1 double")


def test_metrics_match_worked_example_and_ignore_invalid_rows(spark):
    curves = ScoreCurves.exact(
        make_scores_df(spark, m=EXAMPLE_SCORES + INVALID_SCORES), MODEL_KEYS
    )
    summary = (
        curves.summary()
        .select("n", "auc", "aucpr", "logloss", "mse", "f1", "threshold")
        .first()
    )
    assert tuple(summary) == pytest.approx(
        (4, 0.75, 5 / 6, 0.472288, 0.158125, 0.8, 0.35), abs=1e-6
    )
    confusion_df = curves.confusion_matrix().select(
        "label", "predict", "n", "class_error"
    )
    assert collect_sorted_rows(confusion_df) == [
        (0, 0, 1, 0.5),
        (0, 1, 1, 0.5),
        (1, 0, 0, 0.0),
        (1, 1, 2, 0.0),
    ]


def test_negative_zero_scores_from_parquet_are_counted(spark, tmp_path):
    pd.DataFrame({"model_id": "m", "label": 0, "p1": [-0.0] * 5}).to_parquet(
        tmp_path / "scores.parquet"
    )
    assert (
        metrics.loss_metrics(
            spark.read.parquet(f"{tmp_path}/scores.parquet"), MODEL_KEYS
        )
        .first()
        .n
        == 5
    )


def test_ties_are_broken_by_highest_threshold(spark):
    scores_df = make_scores_df(
        spark,
        m=[(1, 0.9), (0, 0.7), (0, 0.5), (1, 0.3)],
        inverted=[(0, 0.9), (0, 0.8), (0, 0.7), (1, 0.1)],
    )
    best_metrics = collect_by_key(
        ScoreCurves.exact(scores_df, MODEL_KEYS).threshold_metrics(),
        "model_id",
        "metric",
    )
    assert best_metrics["m", "f1"][2:4] == (0.9, 2 / 3)
    assert best_metrics["m", "recall"][2:] == (0.3, 1.0, 0.5)
    assert best_metrics["inverted", "accuracy"][2:4] == (0.9, 0.5)


def test_ratios_are_compared_exactly_beyond_float_precision(spark):
    n = 3 * 10**11
    counts_df = create_small_df(
        spark,
        [("m", 0.9, n, 1), ("m", 0.5, 1, 0)],
        "model_id string, threshold double, hits long, misses long",
    )
    assert n / (n + 1) == (n + 1) / (n + 2)
    assert (
        collect_by_key(
            ScoreCurves(counts_df, MODEL_KEYS).threshold_metrics(), "metric"
        )["precision"].best_threshold
        == 0.5
    )


def test_single_class_has_loss_metrics_but_no_ranking_metrics(spark):
    scores_df = make_scores_df(spark, m=[(0, 1.0), (0, 0.0)])
    assert metrics.loss_metrics(scores_df, MODEL_KEYS).first().logloss == pytest.approx(
        -np.log(1e-15) / 2
    )
    assert collect_sorted_rows(ScoreCurves.exact(scores_df, MODEL_KEYS).areas()) == [
        ("m", 2, 0, None, None)
    ]
    assert (
        metrics.leaderboard(scores_df).count()
        == metrics.approx_ranking_metrics(scores_df, MODEL_KEYS).count()
        == 0
    )


def test_leaderboard_breaks_ties_by_model_id(spark):
    leaderboard_df = metrics.leaderboard(
        make_scores_df(spark, b=EXAMPLE_SCORES, a=EXAMPLE_SCORES[::-1])
    )
    assert collect_sorted_rows(
        leaderboard_df.select("rank", "model_id").distinct()
    ) == [(1, "a"), (2, "b")]
    assert (
        metrics.resolve_sort_metric("recall"),
        metrics.resolve_sort_metric("Recall"),
    ) == ("recall", "AUC")


def test_approx_metrics_are_close_to_exact_across_score_distributions(
    spark, many_partitions
):
    rng, n = np.random.default_rng(8), 30_000
    signal = rng.random(n)
    distributions = {
        "even": signal,
        "narrow": 0.08 + 1e-9 * signal,
        "tied": np.where(signal < 0.7, 0.5, signal),
        "tiny": signal**60,
    }
    labels = (rng.random(n) < signal**3).astype(int)
    scores_pdf = pd.concat(
        pd.DataFrame({"model_id": name, "label": labels, "p1": p1})
        for name, p1 in distributions.items()
    )
    scores_df = from_pandas(spark, scores_pdf)

    exact = collect_by_key(
        ScoreCurves.exact(scores_df, MODEL_KEYS).summary(), "model_id"
    )
    for name, estimate in collect_by_key(
        metrics.approx_ranking_metrics(scores_df, MODEL_KEYS), "model_id"
    ).items():
        assert exact[name].auc == pytest.approx(
            brute_force.auc(pd.Series(labels), pd.Series(distributions[name]))
        )
        assert (estimate.n, estimate.positives) == (n, labels.sum())
        assert estimate.auc == pytest.approx(exact[name].auc, abs=0.001)
        assert (estimate.aucpr, estimate.f1) == pytest.approx(
            (exact[name].aucpr, exact[name].f1), abs=0.01
        )
        predicted_positive = distributions[name] >= estimate.threshold
        assert estimate.f1 == pytest.approx(
            2
            * labels[predicted_positive].sum()
            / (predicted_positive.sum() + labels.sum())
        )
