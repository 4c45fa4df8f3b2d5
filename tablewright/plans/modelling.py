"""Jobs that select, evaluate, explain, save and apply a classifier."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import ident
from tablewright.models.candidates import Candidate
from tablewright.models.classifier import Classifier
from tablewright.models.explain import Contributions, importance_table
from tablewright.models.search import ModelSearch, SearchRules, search_models
from tablewright.models.splits import SplitConfig, to_binary_examples
from tablewright.models.training import fit_classifier, score_examples
from tablewright.operators.metrics import ScoreCurves, build_confusion_matrix
from tablewright.plans.steps import STEPS, Steps
from tablewright.roles import InputError, KeyColumns, ColumnRoles
from tablewright.runtime import materialize, run_concurrently
from tablewright.sources.files import (
    exists,
    read_json,
    write_json,
    write_parquet,
    write_report,
)
from tablewright.sources.tables import load_labelled_table, load_table

MODEL_SUBDIR = "model"
PREDICTION_COLUMNS = ("predict", "p0", "p1", "threshold")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A classifier's holdout metrics. The mappings are empty if the holdout set is empty.

    ``overall`` has the AUC and loss metrics, plus the other metrics at the threshold that maximises holdout F1.
    ``at_threshold`` and ``confusion_matrix`` use the classifier's actual decision threshold.
    """

    overall: Mapping[str, float | None]
    at_threshold: Mapping[str, float | None]
    confusion_matrix: DataFrame


@dataclass(frozen=True)
class ModelReport:
    """All outputs written by a model search."""

    search: ModelSearch
    predictions: DataFrame
    evaluation: Evaluation
    importance: DataFrame
    contributions: DataFrame


def find_best_model(
    spark: SparkSession,
    location: str,
    output_folder: str,
    keys: KeyColumns = KeyColumns(),
    rules: SearchRules = SearchRules(),
) -> ModelReport:
    """Run `train_and_evaluate` on the table at ``location`` and save the table's preprocessing steps with the model."""
    (table, roles), steps = load_labelled_table(spark, location, keys), Steps.behind(
        spark, location
    )
    if rules.first_synthetic_id is None:
        rules = replace(rules, first_synthetic_id=steps.first_synthetic_id)
    report = train_and_evaluate(table, roles, output_folder, rules)
    write_json(spark, f"{output_folder}/{STEPS}", asdict(steps))
    return report


def train_and_evaluate(
    table: DataFrame,
    roles: ColumnRoles,
    folder: str,
    rules: SearchRules = SearchRules(),
) -> ModelReport:
    """Search for the best model on the training split, then evaluate and explain it on the holdout split.

    Writes the model, the leaderboard, the holdout predictions, metrics and confusion matrix,
    the feature importances and a summary of the per-row contributions to ``folder``.
    """
    spark = table.sparkSession
    examples = to_binary_examples(table, roles)
    is_test = rules.split.is_test(roles)
    search = train_and_save(examples.where(~is_test), roles, folder, rules)
    holdout = examples.where(is_test)

    def evaluate() -> tuple[DataFrame, Evaluation]:
        predictions = write_predictions(search.best.predict(holdout), roles, folder)
        return predictions, evaluate_predictions(predictions, roles, folder)

    def explain() -> tuple[DataFrame, DataFrame]:
        importance = importance_table(spark, search.best.importances(), roles.features)
        contributions = Contributions.of_classifier(search.best, holdout).summary(
            roles.features
        )
        write_report(importance, f"{folder}/feature_importance.json")
        write_report(contributions, f"{folder}/contribution_summary.json")
        return importance, contributions

    evaluation_outputs, explanation_outputs = run_concurrently(spark, evaluate, explain)
    return ModelReport(search, *evaluation_outputs, *explanation_outputs)


def train_and_save(
    examples: DataFrame,
    roles: ColumnRoles,
    folder: str,
    rules: SearchRules = SearchRules(),
) -> ModelSearch:
    """Search for the best model on all examples, and save it and the leaderboard to ``folder``."""
    search = search_models(examples, roles, rules)
    search.best.save(examples.sparkSession, f"{folder}/{MODEL_SUBDIR}")
    write_report(search.leaderboard, f"{folder}/leaderboard.json")
    write_json(
        examples.sparkSession, f"{folder}/skipped_candidates.json", search.skipped
    )
    return search


def train_candidate(
    table: DataFrame,
    roles: ColumnRoles,
    candidate: Candidate,
    folder: str,
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Fit one model on the training split, save it, and score both the training and holdout splits."""
    examples = to_binary_examples(table, roles)
    classifier = fit_classifier(
        examples.where(~split.is_test(roles)), roles, candidate, split
    )
    classifier.save(table.sparkSession, f"{folder}/{MODEL_SUBDIR}")
    return score_examples(classifier, examples, roles, split.name(roles))


def score_table(
    table: DataFrame,
    keys: KeyColumns,
    model_folder: str,
    output_folder: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Load the model that a training job saved in ``model_folder`` and write its predictions for a table."""
    if not exists(table.sparkSession, f"{model_folder}/{MODEL_SUBDIR}"):
        raise InputError(f"No model is saved in {model_folder}.")
    classifier = Classifier.load(table.sparkSession, f"{model_folder}/{MODEL_SUBDIR}")
    return write_predictions(
        classifier.predict(table), keys, output_folder, passthrough_columns
    )


def score_raw_file(
    spark: SparkSession,
    location: str,
    keys: KeyColumns,
    model_folder: str,
    output_folder: str,
) -> DataFrame:
    """Apply the preprocessing steps saved by `find_best_model` to raw rows, then run `score_table`."""
    if not exists(spark, f"{model_folder}/{STEPS}"):
        raise InputError(f"No finished training is saved in {model_folder}.")
    steps = Steps(**read_json(spark, f"{model_folder}/{STEPS}"))
    return score_table(
        steps.apply(load_table(spark, location, keys.row_id)),
        keys,
        model_folder,
        output_folder,
    )


def write_predictions(
    predictions: DataFrame,
    keys: KeyColumns,
    folder: str,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Write predictions to Parquet and return them, read back from storage.

    The output has whichever key columns and ``passthrough_columns`` are present, followed by `PREDICTION_COLUMNS`.
    """
    present_columns = [
        name
        for name in (keys.row_id, *keys.identifiers, keys.target, *passthrough_columns)
        if name in predictions.columns
    ]
    return write_parquet(
        predictions.selectExpr(*map(ident, present_columns), *PREDICTION_COLUMNS),
        f"{folder}/predictions",
    )


def evaluate_predictions(
    predictions: DataFrame, keys: KeyColumns, folder: str
) -> Evaluation:
    """Evaluate predictions against their target column, and save the metrics and confusion matrix to ``folder``."""
    spark = predictions.sparkSession
    scores = predictions.selectExpr(
        "threshold AS cut_off", f"{ident(keys.target)} AS label", "p1"
    )
    curves = ScoreCurves.exact(scores, ["cut_off"])
    overall, threshold_metrics = run_concurrently(
        spark, curves.summary().first, lambda: materialize(curves.at("cut_off"))
    )
    metrics = {"overall": overall, "at_threshold": threshold_metrics.first()}
    metrics = {name: row.asDict() if row else {} for name, row in metrics.items()}
    confusion_matrix = build_confusion_matrix(threshold_metrics, [])
    write_json(spark, f"{folder}/metrics.json", metrics)
    write_report(confusion_matrix, f"{folder}/confusion_matrix.json")
    log.info("Holdout figures: %s", metrics["at_threshold"])
    return Evaluation(**metrics, confusion_matrix=confusion_matrix)
