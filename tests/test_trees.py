"""Tests for scoring and explaining saved tree models."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tablewright.models import trees
from tablewright.models.trees import Node, TreeEnsemble
from tablewright.queries import modelling as queries
from tablewright.roles import InputError
from tablewright.sources.lender import read_table
from tests.support import collect_by_key


def make_leaf(value, cover):
    return Node(None, None, None, None, None, value, cover)


def compute_conditional_expectation(tree, row, known_features, node_index=0):
    """Return the tree's expected output given the known features, weighting other splits by cover."""
    node = tree[node_index]
    if node.feature is None:
        return node.leaf_value
    if node.feature in known_features:
        go_left = (
            node.missing_left
            if pd.isna(row[node.feature])
            else row[node.feature] < node.threshold
        )
        return compute_conditional_expectation(
            tree, row, known_features, node.left_child if go_left else node.right_child
        )
    children = (node.left_child, node.right_child)
    return (
        sum(
            tree[child].cover
            * compute_conditional_expectation(tree, row, known_features, child)
            for child in children
        )
        / node.cover
    )


def compute_exact_shapley_value(tree, row, feature):
    """Return the feature's weighted mean marginal contribution over all subsets of the other features."""
    other_features = {node.feature for node in tree} - {None, feature}
    return sum(
        (
            compute_conditional_expectation(tree, row, {*subset, feature})
            - compute_conditional_expectation(tree, row, subset)
        )
        / math.comb(len(other_features), size)
        for size in range(len(other_features) + 1)
        for subset in itertools.combinations(other_features, size)
    ) / (len(other_features) + 1)


@pytest.fixture(scope="module")
def ensemble(spark, tiny_data_dir):
    return TreeEnsemble.from_table(read_table(spark, tiny_data_dir, "model_trees"))


def test_shap_values_sum_to_margin_and_match_summary(spark, tiny_data_dir, ensemble):
    test_pdf = pd.read_parquet(f"{tiny_data_dir}/application_test.parquet").set_index(
        "row_id"
    )
    shap_pdf = (
        queries.shap_values(spark, tiny_data_dir)
        .toPandas()
        .set_index("row_id")
        .loc[test_pdf.index]
    )
    margins = [
        sum(
            compute_conditional_expectation(tree, row, test_pdf.columns)
            for tree in ensemble.trees
        )
        for row in test_pdf.to_dict("records")
    ]
    np.testing.assert_allclose(shap_pdf.margin, margins)
    np.testing.assert_allclose(shap_pdf.drop(columns="margin").sum(axis=1), margins)

    summary = queries.shap_summary(spark, tiny_data_dir).orderBy("rank").collect()
    assert summary == sorted(summary, key=lambda row: (-row.mean_abs, row.feature))
    for row in summary:
        shap_values = shap_pdf[row.feature]
        feature_values = test_pdf[row.feature]
        assert row[2:5] == pytest.approx(
            (shap_values.abs().mean(), shap_values.min(), shap_values.max())
        )
        assert row.direction == (
            pytest.approx(shap_values.corr(feature_values))
            if row.feature in ensemble.features
            else None
        )


def test_model_too_large_to_broadcast_is_rejected(spark, tiny_data_dir, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    with pytest.raises(InputError, match="nodes"):
        TreeEnsemble.from_table(read_table(spark, tiny_data_dir, "model_trees"))


def test_permutation_importance_approximates_mean_over_repeated_permutations(
    spark, data_dir, ensemble
):
    train_pdf = pd.read_parquet(f"{data_dir}/application_train.parquet").dropna(
        subset="target"
    )
    columns = {name: train_pdf[name].to_numpy(float) for name in ensemble.features}
    rng = np.random.default_rng(9)

    def log_loss(columns):
        p1 = 1 / (
            1
            + np.exp(
                -sum(
                    trees.predict_tree(tree, columns, len(train_pdf))
                    for tree in ensemble.trees
                )
            )
        )
        return -np.log(np.where(train_pdf.target == 1, p1, 1 - p1)).mean()

    for name, row in collect_by_key(
        queries.permutation_importance(spark, data_dir), "feature"
    ).items():
        assert (row.used, row.base_logloss) == (
            name in columns,
            pytest.approx(log_loss(columns)),
        )
        if row.used:
            permuted_loss = np.mean(
                [
                    log_loss(columns | {name: rng.permutation(columns[name])})
                    for _ in range(12)
                ]
            )
            assert row.base_logloss + row.importance == pytest.approx(
                permuted_loss, abs=0.4 / math.sqrt(len(train_pdf))
            )
        else:
            assert row.importance == 0


def test_partial_dependence_matches_brute_force_scoring(spark, tiny_data_dir, ensemble):
    test_pdf = pd.read_parquet(f"{tiny_data_dir}/application_test.parquet")
    results = collect_by_key(
        queries.partial_dependence(spark, tiny_data_dir), "feature", "point"
    )
    assert len(results) == 23 * 21 + 1 and ("amt_legacy_fee", 0) in results
    for feature, point in itertools.product(
        ("score_bureau_b", "days_in_job", "flag_consent"), (0, 1, 7, 20)
    ):
        low = test_pdf[feature].min()
        high = test_pdf[feature].max()
        value = low + (high - low) * (point - 1) / 19 if point else None
        modified_rows = test_pdf.assign(**{feature: value}).to_dict("records")
        margins = np.array(
            [
                sum(
                    compute_conditional_expectation(tree, row, row)
                    for tree in ensemble.trees
                )
                for row in modified_rows
            ]
        )
        scores = 1 / (1 + np.exp(-margins))
        assert results[feature, point][2:] == pytest.approx(
            (value, scores.mean(), scores.std(ddof=1))
        )
