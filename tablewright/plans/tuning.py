"""Jobs that train under a time budget, tune a linear model's regularisation penalty, and export boosted trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.sql import ident
from tablewright.models.budget import (
    VALIDATION_FOLD,
    TrainingBudget,
    TrialResult,
    train_within_budget,
)
from tablewright.models.candidates import BOOSTED, Candidate
from tablewright.models.penalty_path import (
    PATH_REPORT_SCHEMA,
    DEFAULT_PENALTIES,
    search_penalties,
)
from tablewright.models.splits import to_binary_examples
from tablewright.models.training import fit_classifier
from tablewright.models.trees import TreeEnsemble
from tablewright.operators.classes import ClassCounts
from tablewright.operators.metrics import ScoreCurves
from tablewright.plans.modelling import MODEL_SUBDIR
from tablewright.roles import InputError, KeyColumns
from tablewright.runtime import create_small_df, run_concurrently
from tablewright.sources.files import write_json, write_parquet, write_report
from tablewright.sources.tables import load_labelled_table

SPARSITY_AWARE_TREES = Candidate(
    "gap_routing", BOOSTED, {"trees": 25, "depth": 4, "step": 0.25}
)

_TRIALS_SCHEMA = "model_id string, status string, losses array<double>, best_round int, chosen boolean, test_auc double"


def train_on_budget(
    spark: SparkSession,
    location: str,
    output_folder: str,
    keys: KeyColumns = KeyColumns(),
    budget: TrainingBudget = TrainingBudget(),
) -> DataFrame:
    """Train within a `TrainingBudget`, save the best finished model at its best round, and return one row per trial.

    The decision threshold maximises F1 on the validation fold; the holdout set is used only for ``test_auc``. Also writes
    ``trials.json`` with every trial's settings, losses, duration and stop reason, even if no trial finished.
    """
    table, roles = load_labelled_table(spark, location, keys)
    examples = to_binary_examples(table, roles)
    split = budget.split
    outcomes, best_model = train_within_budget(
        examples.where(~split.is_test(roles)), roles, budget
    )
    write_json(
        spark, f"{output_folder}/trials.json", list(map(_build_log_entry, outcomes))
    )
    if best_model is None:
        raise InputError(
            f"No candidate finished within its time limit; see {output_folder}/trials.json."
        )

    scored = best_model.score(
        examples.where(split.is_test(roles) | (split.fold(roles) == VALIDATION_FOLD))
    )
    scores = scored.select(
        split.name(roles), scored[ident(roles.target)].alias("label"), "p1"
    )
    metrics_by_split = {
        row.split_name: row
        for row in ScoreCurves.exact(scores, ["split_name"]).summary().collect()
    }
    test_auc = metrics_by_split["test"].auc if "test" in metrics_by_split else None
    report_rows = []
    for outcome in outcomes:
        model_id = outcome.trial.candidate.model_id
        is_best = outcome.trial.candidate is best_model.candidate
        result = (
            ("finished", outcome.losses, outcome.best_round)
            if outcome.finished
            else ("cancelled", None, None)
        )
        report_rows.append((model_id, *result, is_best, test_auc if is_best else None))
    report, best_model = create_small_df(spark, report_rows, _TRIALS_SCHEMA), replace(
        best_model, threshold=metrics_by_split["train"].threshold
    )
    run_concurrently(
        spark,
        lambda: best_model.save(spark, f"{output_folder}/{MODEL_SUBDIR}"),
        lambda: write_report(report, f"{output_folder}/leaderboard.json"),
    )
    return report


def tune_linear_penalty(
    spark: SparkSession,
    location: str,
    output_folder: str,
    keys: KeyColumns = KeyColumns(),
    penalties: Sequence[float] = DEFAULT_PENALTIES,
) -> DataFrame:
    """Save and return the `search_penalties` report, and save the best model with its imputation values and scaling.

    If there are fewer than two classes, no model is fitted and the report is empty.
    """
    table, roles = load_labelled_table(spark, location, keys)
    if len(ClassCounts.of(table, roles).rows) < 2:
        return create_small_df(spark, [], PATH_REPORT_SCHEMA)
    penalty_path = search_penalties(to_binary_examples(table, roles), roles, penalties)
    penalty_path.best.save(spark, f"{output_folder}/{MODEL_SUBDIR}")
    write_report(penalty_path.report, f"{output_folder}/penalty_path.json")
    return penalty_path.report


def export_boosted_trees(
    spark: SparkSession,
    location: str,
    output_path: str,
    keys: KeyColumns = KeyColumns(),
    candidate: Candidate = SPARSITY_AWARE_TREES,
) -> DataFrame:
    """Fit boosted trees on the numeric features of all labelled rows, without imputation, and write them as a table.

    Returns the table read back from storage. It contains everything `TreeEnsemble` needs to score and explain raw rows,
    and is empty if there are fewer than two classes.
    """
    table, roles = load_labelled_table(spark, location, keys)
    ensemble = TreeEnsemble([])
    if len(ClassCounts.of(table, roles).rows) > 1:
        ensemble = fit_classifier(
            to_binary_examples(table, roles), roles.only(roles.numbers), candidate
        ).model.ensemble
    return write_parquet(ensemble.to_table(spark), output_path)


def _build_log_entry(outcome: TrialResult) -> dict:
    candidate = outcome.trial.candidate
    candidate_info = {
        "model_id": candidate.model_id,
        "family": candidate.family,
        "settings": candidate.settings,
    }
    return candidate_info | {
        "losses": outcome.losses,
        "seconds": outcome.seconds,
        "ended": outcome.ended,
    }
