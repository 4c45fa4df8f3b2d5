"""Tests for time-budgeted training and regularisation tuning of linear models."""

import json
import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tablewright.models.budget import TrainingBudget, Trial
from tablewright.models.candidates import BOOSTED, FOREST_MODEL, LINEAR_MODEL, Candidate
from tablewright.models.classifier import Classifier
from tablewright.models.splits import train_test_split
from tablewright.plans.tuning import train_on_budget, tune_linear_penalty
from tablewright.queries import modelling as queries
from tablewright.roles import InputError, KeyColumns
from tablewright.runtime import time_limit, run_concurrently
from tests.support import collect_by_key, from_pandas

NO_EARLY_STOPPING_TRIAL = Trial(
    Candidate("endless", BOOSTED, {"step": 0.01}), patience=None
)


@pytest.fixture(scope="module")
def loans(spark, tmp_path_factory):
    rng = np.random.default_rng(2)
    path = str(tmp_path_factory.mktemp("loans") / "loans")
    pdf = pd.DataFrame(
        rng.normal(size=(1500, 3)), columns=["signal", "noise", "more_noise"]
    )
    pdf = pdf.assign(
        row_id=range(-700, 800),
        target=(rng.logistic(size=1500) < 2 * pdf.signal).astype(int),
    )
    from_pandas(spark, pdf).write.parquet(path)
    return path


def compute_log_losses(labels, margins):
    return np.logaddexp(0, margins) - labels * margins


def fit_reference_elastic_net(x, labels, penalty, weights):
    """Fit elastic-net logistic regression by accelerated proximal gradient descent, independently of the library's solver."""
    penalty_mask = np.arange(x.shape[1]) > 0
    lookahead = weights
    step_size = 1 / (np.linalg.norm(x, 2) ** 2 / len(x) / 4 + penalty)
    for _ in range(900):
        gradient = (1 / (1 + np.exp(-(x @ lookahead))) - labels) @ x / len(
            x
        ) + penalty / 2 * lookahead * penalty_mask
        new_weights = lookahead - step_size * gradient
        new_weights = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - step_size * penalty / 2 * penalty_mask, 0
        )
        weights, lookahead = new_weights, new_weights + 0.96 * (new_weights - weights)
    return weights


def test_time_limit_cancels_only_its_own_job(spark):
    def run_sleep_job(seconds):
        df = spark.range(10 * seconds, numPartitions=1)
        return df.selectExpr("reflect('java.lang.Thread', 'sleep', 100L)").collect()

    def run_with_timeout():
        start_time = time.monotonic()
        with pytest.raises(TimeoutError), time_limit(spark, 0.5):
            run_sleep_job(120)
        return time.monotonic() - start_time

    elapsed_seconds, other_job_rows = run_concurrently(
        spark, run_with_timeout, lambda: run_sleep_job(2)
    )
    assert (
        elapsed_seconds < 20
        and len(other_job_rows) == 20
        and not spark.sparkContext.statusTracker().getActiveJobsIds()
    )
    with time_limit(spark, 60):
        assert spark.range(3).count() == 3
    assert not spark.sparkContext.getJobTags()


def test_trials_stop_early_at_first_plateau_and_slow_trial_is_cancelled(
    spark, data_dir
):
    trials = collect_by_key(queries.budgeted_training_job(spark, data_dir), "model_id")
    assert tuple(trials.pop("slow")) == ("slow", "cancelled", None, None, False, None)
    for row in trials.values():
        plateaued = [
            min(row.losses[n - 3 : n]) >= 0.999 * min(row.losses[: n - 3])
            for n in range(4, len(row.losses) + 1)
        ]
        assert row.status == "finished" and plateaued[-1] and not any(plateaued[:-1])
        assert (
            row.best_round == np.argmin(row.losses) + 1
            and (row.test_auc is not None) == row.chosen
        )
    (best_trial,) = (row for row in trials.values() if row.chosen)
    assert (
        min(best_trial.losses) == min(min(row.losses) for row in trials.values())
        and best_trial.test_auc >= 0.65
    )


@pytest.mark.parametrize(
    "candidate", [Candidate("hasty", BOOSTED, {"step": 0.9}), FOREST_MODEL]
)
def test_saves_model_from_best_round(spark, loans, tmp_path, candidate):
    budget = TrainingBudget(
        [
            Trial(candidate, patience=2, least_gain=0.01),
            replace(NO_EARLY_STOPPING_TRIAL, max_seconds=1),
        ]
    )
    best_trial = (
        train_on_budget(spark, loans, str(tmp_path), budget=budget)
        .where("chosen")
        .first()
    )
    df = spark.read.parquet(loans)
    validation_df = df.join(
        train_test_split(df, KeyColumns()).where("fold = 0"), "row_id", "semi"
    )
    scored_pdf = (
        Classifier.load(spark, f"{tmp_path}/model").score(validation_df).toPandas()
    )
    assert -np.log(
        np.where(scored_pdf.target, scored_pdf.p1, 1 - scored_pdf.p1)
    ).mean() == pytest.approx(min(best_trial.losses))
    trial_log = json.loads((tmp_path / "trials.json").read_text())
    assert [entry["ended"] for entry in trial_log] == [
        "no_improvement",
        "own_time_limit",
    ] and 1 <= trial_log[1]["seconds"] < 10


@pytest.mark.parametrize(
    "budget",
    [
        TrainingBudget([NO_EARLY_STOPPING_TRIAL], max_seconds=3),
        TrainingBudget([Trial(LINEAR_MODEL)], max_seconds=0),
    ],
)
def test_raises_when_no_trial_finishes_within_budget(spark, loans, tmp_path, budget):
    with pytest.raises(InputError, match="No candidate finished"):
        train_on_budget(spark, loans, str(tmp_path), budget=budget)
    assert (
        json.loads((tmp_path / "trials.json").read_text())[0]["ended"]
        == "overall_time_limit"
    )
    assert not (tmp_path / "model").exists()


def test_regularisation_path_matches_reference_solver(spark, data_dir):
    train_pdf = pd.read_parquet(f"{data_dir}/application_train.parquet").dropna(
        subset="target"
    )
    features = train_pdf.select_dtypes("number").iloc[:, 3:]
    labels = train_pdf.target.to_numpy()
    fold = train_pdf.row_id.to_numpy() % 4
    features = features.fillna(features.mean()).loc[:, features.std() > 0]
    x = np.column_stack(
        [np.ones(len(train_pdf)), (features - features.mean()) / features.std()]
    )
    path_pdf, weights = queries.linear_penalty_path(
        spark, data_dir
    ).toPandas(), np.zeros((5, x.shape[1]))
    for (_, penalty), step_pdf in path_pdf.groupby(["step", "penalty"]):
        weights = np.array(
            [
                fit_reference_elastic_net(
                    x[fold != k], labels[fold != k], penalty, weights[k]
                )
                for k in range(5)
            ]
        )
        assert list(step_pdf.term) == ["intercept", *features] and list(
            step_pdf.odds_ratio == 1
        ) == list(weights[4] == 0)
        np.testing.assert_allclose(step_pdf.odds_ratio, np.exp(weights[4]), rtol=1e-4)
        np.testing.assert_allclose(
            step_pdf.cv_logloss,
            compute_log_losses(labels, (x * weights[fold]).sum(axis=1)).mean(),
            rtol=1e-4,
        )
    assert (
        path_pdf.step.nunique() == 7
        and (
            path_pdf.chosen == (path_pdf.cv_logloss == path_pdf.cv_logloss.min())
        ).all()
    )


def test_best_linear_model_is_saved_with_feature_scaling(spark, loans, tmp_path):
    terms = collect_by_key(
        tune_linear_penalty(spark, loans, str(tmp_path), penalties=(10, 0.05)).where(
            "chosen"
        ),
        "term",
    )
    assert (
        terms["signal"].step == 2
        and terms["noise"].odds_ratio == terms["more_noise"].odds_ratio == 1
    )
    scored_pdf = (
        Classifier.load(spark, f"{tmp_path}/model")
        .score(spark.read.parquet(loans))
        .toPandas()
    )
    standardised_signal = (
        scored_pdf.signal - scored_pdf.signal.mean()
    ) / scored_pdf.signal.std()
    expected_odds = (
        terms["intercept"].odds_ratio
        * terms["signal"].odds_ratio ** standardised_signal
    )
    np.testing.assert_allclose(scored_pdf.p1 / (1 - scored_pdf.p1), expected_odds)


def test_too_few_positives_yield_empty_path_or_null_cv_losses(spark, tmp_path):
    for num_positives in (0, 1):
        spark.range(20).selectExpr(
            "id AS row_id", "id % 7 AS x", f"int(id < {num_positives}) AS target"
        ).write.parquet(f"{tmp_path}/{num_positives}")
    assert tune_linear_penalty(spark, f"{tmp_path}/0", f"{tmp_path}/none").count() == 0
    path_pdf = tune_linear_penalty(
        spark, f"{tmp_path}/1", f"{tmp_path}/one", penalties=(0.1, 0.01)
    ).toPandas()
    assert (
        path_pdf.cv_logloss.isna().all()
        and (path_pdf.chosen == (path_pdf.step == 1)).all()
    )
