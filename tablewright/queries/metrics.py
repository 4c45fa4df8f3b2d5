"""Queries that evaluate earlier candidate models from their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import metrics
from tablewright.operators.metrics import ScoreCurves
from tablewright.sources.lender import read_table

SCORES_TABLE = "model_scores"
MODEL_SPLIT_KEYS = ("model_id", "split_name")


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return _load_score_curves(spark, data_dir).points()


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and PR AUC."""
    return _load_score_curves(spark, data_dir).areas()


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC, PR AUC and maximum F1 from a bounded-size summary."""
    return metrics.approx_ranking_metrics(
        read_table(spark, data_dir, SCORES_TABLE), MODEL_SPLIT_KEYS
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's optimal decision threshold for each of five metrics."""
    return _load_score_curves(spark, data_dir).threshold_metrics()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its max-F1 threshold."""
    return _load_score_curves(spark, data_dir).confusion_matrix()


def gains_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains and lift for bad loans, and the bad rate per score band."""
    return _load_score_curves(spark, data_dir).gains()


def loss_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss, MSE and RMSE of each model's predicted probabilities."""
    return metrics.loss_metrics(
        read_table(spark, data_dir, SCORES_TABLE), MODEL_SPLIT_KEYS
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by each sort metric, using their cross-validation scores."""
    return metrics.leaderboard(_split(spark, data_dir, "cv"))


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-fold metrics and its AUC variability across cross-validation folds."""
    return metrics.fold_metrics(_split(spark, data_dir, "cv"))


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout classification metrics by gender and by age band."""
    cv_df = _split(spark, data_dir, "cv")
    holdout_df = _split(spark, data_dir, "test")
    return metrics.subgroup_metrics(cv_df, holdout_df, ["gender_type", "age_band"])


def _load_score_curves(spark: SparkSession, data_dir: str) -> ScoreCurves:
    return ScoreCurves.exact(
        read_table(spark, data_dir, SCORES_TABLE), MODEL_SPLIT_KEYS
    )


def _split(spark: SparkSession, data_dir: str, split_name: str) -> DataFrame:
    return read_table(spark, data_dir, SCORES_TABLE).where(
        f"split_name = '{split_name}'"
    )
