"""Tests for data splitting and classifier training, selection, persistence and explainability."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import when

from tablewright.models import candidates
from tablewright.models.candidates import FOREST, FOREST_MODEL, LINEAR_MODEL, Candidate
from tablewright.models.splits import SplitConfig, to_binary_examples, train_test_split
from tablewright.models.training import cross_validate, fit_classifier, odds_ratios
from tablewright.operators import joins
from tablewright.queries import modelling as queries
from tablewright.roles import InputError, KeyColumns, ColumnRoles
from tests import brute_force
from tests.support import collect_by_key, from_pandas, collect_sorted_rows

SMALL_MODELS = [
    LINEAR_MODEL,
    Candidate("forest", FOREST, {"trees": 4, "depth": 4}),
    candidates.make_boosted_candidate("boosted", trees=4, depth=3, step=0.3),
]


@pytest.fixture(scope="module")
def examples(spark):
    rng, n = np.random.default_rng(10), 1500
    signal = rng.integers(-3, 4, n)
    kind = rng.choice(np.array(["safe", "it's risky", None]), n)
    pdf = pd.DataFrame(
        {
            "row_id": range(n),
            "signal.a": np.where(rng.random(n) < 0.1, np.nan, signal),
            "label": rng.normal(size=n),
            "empty": np.nan,
            "flag": rng.random(n) < 0.5,
            "kind": kind,
            "note": [f"note {i}" for i in range(n)],
            "target": (
                rng.logistic(size=n) < signal + 2 * (kind == "it's risky") - 1
            ).astype(int),
        }
    )
    df = from_pandas(spark, pdf)
    return df, ColumnRoles.of(df)


@pytest.fixture(scope="module")
def applications(data_dir):
    return pd.read_parquet(f"{data_dir}/application_train.parquet").dropna(
        subset="target"
    )


def test_split_is_balanced_and_depends_only_on_row_id(spark):
    df = spark.range(40_000).selectExpr("id AS row_id", "int(id & 1) AS target")
    split = train_test_split(df, KeyColumns()).toPandas().set_index("row_id")
    assert (split.fold.isna() == (split.split_name == "test")).all()
    for subset in (split, split[split.label == 1], split[split.index < 20_000]):
        np.testing.assert_allclose(
            subset.fold.value_counts(normalize=True, dropna=False),
            [0.2] * 5,
            atol=2 / len(subset) ** 0.5,
        )
    resplit = (
        train_test_split(df.where("row_id > 39000").repartition(5), KeyColumns())
        .toPandas()
        .set_index("row_id")
    )
    assert resplit.equals(split.loc[resplit.index])


def test_targets_are_binary_encoded_or_rejected(spark):
    df = spark.range(3).selectExpr(
        "id AS row_id", "array('good', 'bad', 'other')[id] AS target"
    )
    assert collect_sorted_rows(
        to_binary_examples(df.where("row_id < 2"), KeyColumns())
    ) == [(0, 1), (1, 0)]
    with pytest.raises(InputError, match="two classes"):
        to_binary_examples(df, KeyColumns())
    with pytest.raises(InputError, match="no rows"):
        to_binary_examples(df.limit(0), KeyColumns())


def test_out_of_fold_scores_are_independent_of_fold_labels_and_row_order(examples):
    df, roles = examples
    flipped_df = df.withColumn(
        "target",
        when(SplitConfig().fold(roles) == 0, 1 - df.target).otherwise(df.target),
    )
    baseline_scores, flipped_scores = (
        collect_sorted_rows(
            cross_validate(input_df, roles, SMALL_MODELS[1:2])
            .where("fold = 0")
            .select("row_id", "p1")
        )
        for input_df in (df, flipped_df.repartition(7))
    )
    assert baseline_scores == flipped_scores


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_learns_signal_in_rare_levels_of_high_cardinality_feature(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(13)
    level = rng.permutation(
        np.repeat(np.arange(400), np.where(np.arange(400) < 128, 45, 18))
    )
    target = (
        rng.random(len(level)) < np.where(level < 128, 0.5, 0.05 + 0.9 * (level % 2))
    ).astype(int)
    data = {"row_id": range(len(level)), "partner": level.astype(str), "target": target}
    df = from_pandas(spark, pd.DataFrame(data))
    classifier = fit_classifier(
        df.where("row_id % 4 > 0"), ColumnRoles.of(df), LINEAR_MODEL
    )
    holdout = classifier.score(df.where("row_id % 4 = 0")).toPandas()
    assert (
        classifier.encoder.texts.counts == {"partner": 400}
        and brute_force.auc(holdout.target, holdout.p1) > 0.75
    )


def test_random_forest_detects_small_high_risk_tail(spark):
    rng = np.random.default_rng(14)
    is_rare = np.arange(20_000) < 80
    data = {
        "row_id": range(len(is_rare)),
        "late_payments": rng.integers(0, 10, len(is_rare)) + 10 * is_rare,
        "target": (rng.random(len(is_rare)) < np.where(is_rare, 0.93, 0.05)).astype(
            int
        ),
    }
    df = from_pandas(spark, pd.DataFrame(data))
    scores = fit_classifier(df, ColumnRoles.of(df), FOREST_MODEL).score(df).toPandas()
    assert (
        scores.p1[scores.row_id < 80].mean() > 0.8
        and scores.p1[scores.row_id >= 80].max() < 0.1
    )


@pytest.mark.parametrize(
    "candidate",
    [FOREST_MODEL, candidates.BOOSTED_MODEL],
    ids=lambda candidate: candidate.family,
)
def test_tree_models_detect_small_high_risk_tail_of_continuous_feature(
    spark, candidate
):
    rng = np.random.default_rng(14)
    is_rare = np.arange(20_000) < 80
    data = {
        "row_id": range(len(is_rare)),
        "arrears": rng.integers(0, 10, len(is_rare))
        + 10 * is_rare
        + rng.random(len(is_rare)),
        "target": (rng.random(len(is_rare)) < np.where(is_rare, 0.93, 0.05)).astype(
            int
        ),
    }
    df = from_pandas(spark, pd.DataFrame(data))
    scores = fit_classifier(df, ColumnRoles.of(df), candidate).score(df).toPandas()
    assert (
        scores.p1[scores.row_id < 80].mean() > 0.8
        and (scores.p1[scores.row_id >= 80] > 0.2).mean() < 0.002
    )


def test_odds_ratios_match_newtons_method_solution(spark, data_dir, applications):
    terms = collect_by_key(queries.train_logistic_model(spark, data_dir), "term")
    intercept = terms.pop("intercept")
    features = applications.select_dtypes("number").iloc[:, 3:]
    features = features.fillna(features.mean()).loc[:, features.std() > 0]
    assert list(terms) == list(features)
    np.testing.assert_allclose(
        [(term.mean, term.std) for term in terms.values()],
        features.agg(["mean", "std"]).T,
    )

    x = np.column_stack(
        [np.ones(len(features)), (features - features.mean()) / features.std()]
    )
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0] + [0.01] * len(terms)) * len(x)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + ridge,
            x.T @ (p - applications.target) + ridge @ weights,
        )
    np.testing.assert_allclose(
        [term.odds_ratio for term in (intercept, *terms.values())],
        np.exp(weights),
        rtol=1e-4,
    )


@pytest.mark.parametrize(
    "query", [queries.train_random_forest, queries.train_boosted_trees]
)
def test_tree_models_predict_loan_defaults(spark, data_dir, applications, query):
    scores = query(spark, data_dir).toPandas()
    holdout = scores[scores.split_name == "test"]
    assert sorted(scores.row_id) == sorted(applications.row_id)
    assert brute_force.auc(holdout.label, holdout.p1) >= 0.65
    assert scores.p1.mean() == pytest.approx(scores.label.mean(), abs=0.03)


@pytest.mark.parametrize(
    "query", [queries.train_random_forest, queries.train_boosted_trees]
)
def test_tree_models_reach_higher_auc_on_large_dataset(spark, large_data_dir, query):
    holdout = query(spark, large_data_dir).where("split_name = 'test'").toPandas()
    assert brute_force.auc(holdout.label, holdout.p1) >= 0.7


def test_every_model_family_scores_every_application_out_of_fold(
    spark, data_dir, applications
):
    scores = queries.cross_validated_scores(spark, data_dir).toPandas()
    assert (scores.groupby("row_id").fold.nunique() == 1).all()
    assert scores.family.value_counts().to_dict() == dict.fromkeys(
        ("linear", "forest", "boosted"), len(applications)
    )
    assert all(
        brute_force.auc(group.label, group.p1) >= 0.65
        for _, group in scores.groupby("family")
    )


def test_best_boosting_hyperparameters_beat_base_rate(spark, data_dir, applications):
    leaderboard = queries.hyperparameter_search(spark, data_dir).toPandas()
    base_rate = applications.target.mean()
    assert (
        leaderboard.settings.nunique() == 5
        and leaderboard.cv_logloss.is_monotonic_increasing
    )
    assert leaderboard.cv_auc[0] >= 0.65 and leaderboard.cv_logloss[
        0
    ] < -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(1 - base_rate)


def test_learning_curve_uses_increasing_training_sizes(spark, data_dir, applications):
    curve = queries.learning_curve(spark, data_dir).toPandas().set_index("percent")
    assert (
        curve.train_rows[100] + curve.test_rows[100]
        == curve.labelled_rows[100]
        == len(applications)
    )
    np.testing.assert_allclose(
        curve.train_rows / curve.train_rows[100], curve.index / 100, atol=0.03
    )
    assert curve.test_auc[100] >= 0.65


def test_model_search_reports_holdout_auc_for_best_model_only(
    spark, data_dir, applications
):
    leaderboard = queries.model_search_job(spark, data_dir).toPandas()
    assert (
        leaderboard.family.nunique() == 3 and leaderboard.cv_auc.is_monotonic_decreasing
    )
    assert leaderboard.test_auc[0] >= 0.65 and leaderboard.test_auc[1:].isna().all()
    assert leaderboard.labelled_rows[0] == len(applications)


def test_bureau_scores_rank_high_in_feature_importance(spark, data_dir):
    ranking = queries.feature_importance(spark, data_dir).toPandas()
    assert len(ranking) == 36 and (
        ranking.percentage.sum(),
        ranking.scaled[0],
    ) == pytest.approx((1, 1))
    assert ranking.feature[:12].str.startswith("score_bureau").sum() >= 2


def test_new_applications_get_plausible_scores(spark, data_dir, applications):
    new_applications = pd.read_parquet(f"{data_dir}/application_test.parquet")
    scores = (
        queries.score_applications_job(spark, data_dir)
        .toPandas()
        .merge(new_applications, on="row_id")
    )
    assert (
        len(scores) == len(new_applications)
        and (scores.predict == (scores.p1 >= scores.threshold)).all()
    )
    assert scores.p1.mean() == pytest.approx(applications.target.mean(), abs=0.05)
    assert scores.p1.corr(scores.score_bureau_b) < -0.2
