"""Queries that train, score and explain loan default models."""

from __future__ import annotations

import json
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import literal
from tablewright.models import candidates, dependence, explain, training
from tablewright.models.budget import DEFAULT_TRIALS, TrainingBudget, Trial
from tablewright.models.classifier import decide
from tablewright.models.scoring import best_f1_threshold
from tablewright.models.search import SearchRules, search_models
from tablewright.models.splits import to_binary_examples
from tablewright.models.splits import train_test_split as split_rows
from tablewright.models.trees import TreeEnsemble
from tablewright.plans import modelling, tuning
from tablewright.roles import KeyColumns, ColumnRoles
from tablewright.runtime import new_work_dir, repartition_if_small
from tablewright.sources.lender import (
    APPLICATION_KEYS,
    LABELLED,
    NEW,
    load_labelled_applications,
    load_new_applications,
    read_table,
    get_table_path,
)

MODEL_TREES_TABLE = "model_trees"

_ONE_PER_FAMILY_CONFIG = SearchRules(
    candidates.BASELINE_CANDIDATES, max_seconds=math.inf
)
_TIMEOUT_TRIAL = Trial(
    candidates.Candidate("slow", candidates.BOOSTED, {"depth": 6, "step": 0.01}),
    5,
    patience=None,
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled application to the holdout set or a cross-validation fold."""
    return split_rows(*load_labelled_applications(spark, data_dir))


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for loan default and return each numeric feature's odds ratio."""
    return training.odds_ratios(*load_labelled_applications(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest, and score the training and holdout rows."""
    output_dir = new_work_dir(spark, "forest")
    return modelling.train_candidate(
        *load_labelled_applications(spark, data_dir),
        candidates.FOREST_MODEL,
        output_dir,
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save gradient-boosted trees, and score the training and holdout rows."""
    output_dir = new_work_dir(spark, "boosted")
    return modelling.train_candidate(
        *load_labelled_applications(spark, data_dir),
        candidates.BOOSTED_MODEL,
        output_dir,
    )


def fit_gap_routing_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees that learn a default split direction for missing values, and return their nodes."""
    output_dir = new_work_dir(spark, "trees")
    trees_df = tuning.export_boosted_trees(
        spark, get_table_path(data_dir, LABELLED), output_dir, APPLICATION_KEYS
    )
    return trees_df.selectExpr("tree_id", "posexplode(nodes) AS (node, fields)").select(
        "tree_id", "node", "fields.*"
    )


def linear_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's regularization path over seven penalties, marking the cross-validated best."""
    output_dir = new_work_dir(spark, "penalty-path")
    return tuning.tune_linear_penalty(
        spark, get_table_path(data_dir, LABELLED), output_dir, APPLICATION_KEYS
    )


def budgeted_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three candidates with early stopping, plus a slow one that times out after five seconds."""
    output_dir = new_work_dir(spark, "budgeted")
    budget = TrainingBudget((*DEFAULT_TRIALS, _TIMEOUT_TRIAL))
    return tuning.train_on_budget(
        spark, get_table_path(data_dir, LABELLED), output_dir, APPLICATION_KEYS, budget
    )


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model family's out-of-fold score for every labelled application."""
    examples_df, roles = _load_training_examples(spark, data_dir)
    baselines = [
        replace(candidate, model_id=candidate.family)
        for candidate in candidates.BASELINE_CANDIDATES
    ]
    scores_df = training.cross_validate(examples_df, roles, baselines)
    return scores_df.withColumnRenamed("model_id", "family")


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five boosted tree configurations by cross-validated log loss, then refit and save the best."""
    grid = [
        replace(candidate, model_id=json.dumps(candidate.settings))
        for candidate in candidates.BOOSTED_GRID
    ]
    config = SearchRules(grid, sort_metric="logloss", max_seconds=math.inf)
    result = modelling.train_and_save(
        *_load_training_examples(spark, data_dir), new_work_dir(spark, "tuned"), config
    )
    return result.leaderboard.selectExpr(
        "rank", "settings", "cv_logloss", "cv_auc", "cv_rows AS labelled_rows"
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's training and holdout AUC at increasing training set sizes."""
    return training.learning_curve(*_load_training_examples(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the best of the three model families."""
    examples_df, roles = _load_training_examples(spark, data_dir)
    best_model = search_models(examples_df, roles, _ONE_PER_FAMILY_CONFIG).best
    return explain.importance_table(spark, best_model.importances(), roles.features)


def model_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and save a full model search, and return the leaderboard with the best model's holdout metrics."""
    output_dir = new_work_dir(spark, "model-search")
    report = modelling.find_best_model(
        spark, get_table_path(data_dir, LABELLED), output_dir, APPLICATION_KEYS
    )
    holdout = report.evaluation.overall
    metrics = {name: holdout.get(name) for name in ("auc", "aucpr", "logloss", "f1")}
    return report.search.leaderboard.selectExpr(
        "rank",
        "model_id",
        "family",
        "cv_auc",
        "cv_logloss",
        *(
            f"double(if(rank = 1, {literal(value)}, NULL)) AS test_{name}"
            for name, value in metrics.items()
        ),
        f"cv_rows + {holdout.get('n', 0)} AS labelled_rows",
        f"bigint({holdout.get('n', 0)}) AS test_rows",
    )


def score_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the best model, then write its predictions for the new applications."""
    output_dir = new_work_dir(spark, "scoring")
    modelling.train_and_save(
        *_load_training_examples(spark, data_dir), output_dir, _ONE_PER_FAMILY_CONFIG
    )
    return modelling.score_table(
        read_table(spark, data_dir, NEW), APPLICATION_KEYS, output_dir, output_dir
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved tree model's predictions for new applications, using its best-F1 threshold on labelled data."""
    ensemble = _load_tree_ensemble(spark, data_dir)
    threshold = best_f1_threshold(
        ensemble, *load_labelled_applications(spark, data_dir)
    )
    predictions_df = decide(ensemble.score(read_table(spark, data_dir, NEW)), threshold)
    return modelling.write_predictions(
        predictions_df, KeyColumns(), new_work_dir(spark, "scoring")
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the saved tree model's margin for each new application into per-feature SHAP values."""
    contributions, roles = _compute_contributions(spark, data_dir)
    shap_df = contributions.by_row(roles.numbers, roles.row_id, "margin")
    return shap_df.selectExpr(roles.row_id, "base_value", "margin", *roles.numbers)


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude and direction of each feature's SHAP values for the saved tree model."""
    contributions, roles = _compute_contributions(spark, data_dir)
    return contributions.summary(roles.numbers)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the saved tree model's loss when each feature is permuted."""
    return explain.permutation_importance(
        _load_tree_ensemble(spark, data_dir),
        *load_labelled_applications(spark, data_dir),
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree model's partial dependence on each numeric feature over the new applications."""
    df, roles = load_new_applications(spark, data_dir)
    return dependence.partial_dependence(
        _load_tree_ensemble(spark, data_dir), df, roles.numbers
    )


def _load_training_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnRoles]:
    df, roles = load_labelled_applications(spark, data_dir)
    return to_binary_examples(df, roles), roles


def _load_tree_ensemble(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    return TreeEnsemble.from_table(read_table(spark, data_dir, MODEL_TREES_TABLE))


def _compute_contributions(
    spark: SparkSession, data_dir: str
) -> tuple[explain.Contributions, ColumnRoles]:
    df, roles = load_new_applications(spark, data_dir)
    ensemble = _load_tree_ensemble(spark, data_dir)
    numeric_df = repartition_if_small(df.selectExpr(roles.row_id, *roles.numbers))
    return explain.Contributions.of_trees(ensemble, ensemble.score(numeric_df)), roles
