"""Selects a linear model's penalty by cross-validation along a regularisation path of decreasing penalties."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.models.blocks import Fit, TrainingView, run_in_lockstep
from tablewright.models.candidates import LINEAR, Candidate
from tablewright.models.classifier import Classifier
from tablewright.models.linear import NewtonLearner
from tablewright.models.splits import SplitConfig
from tablewright.models.training import TrainingSet, compute_validation_loss
from tablewright.roles import ColumnRoles
from tablewright.runtime import create_small_df

DEFAULT_PENALTIES = (0.1, 0.03, 0.01, 0.003, 0.001, 0.0003, 0.0001)
PATH_REPORT_SCHEMA = "step int, term string, penalty double, odds_ratio double, cv_logloss double, chosen boolean"


@dataclass(frozen=True)
class RegularizationPath:
    """The model for the ``best`` penalty, fitted on all rows, and a ``report`` with one row per step and term."""

    best: Classifier
    report: DataFrame


def search_penalties(
    examples: DataFrame,
    roles: ColumnRoles,
    penalties: Sequence[float] = DEFAULT_PENALTIES,
    l1_share: float = 0.5,
    split: SplitConfig = SplitConfig(folds_in_turn=True),
) -> RegularizationPath:
    """Cross-validate an elastic net at each penalty, using the numeric features of rows with a 0/1 target.

    Features are mean-imputed and standardised once for all fits. Each step is warm-started from the previous one, and
    all folds share each scan. ``odds_ratio`` is a term's odds ratio per standard deviation in the fit on all rows.
    ``cv_logloss`` is null if any fold's training data lacks a class. The step with the lowest loss is ``chosen``, or
    the first step if the losses are null.
    """
    candidates = [
        Candidate(
            f"linear_{penalty:g}", LINEAR, {"penalty": penalty, "l1_share": l1_share}
        )
        for penalty in penalties
    ]
    with TrainingSet(
        examples, roles.only(roles.numbers), candidates, split=split, compress=False
    ) as training:
        full_view = training.views[None]
        fold_views = [
            TrainingView(full_view.features, full_view.parts, fold)
            for fold in range(split.folds)
        ]
        (models, _), *fold_results = training.blocks.run(
            run_in_lockstep(
                [
                    _fit_regularization_path(training, view, candidates)
                    for view in (full_view, *fold_views)
                ]
            )
        )
    cv_losses = [None] * len(candidates)
    if all(loss_sums for _, loss_sums in fold_results):
        cv_losses = [
            float(total / num_rows)
            for total, num_rows in map(
                sum, zip(*(loss_sums for _, loss_sums in fold_results))
            )
        ]
    best_step = min(range(len(candidates)), key=lambda step: cv_losses[step] or 0)

    report_rows = []
    for step, (penalty, model, loss) in enumerate(zip(penalties, models, cv_losses)):
        coefs = zip(full_view.features, model.weights, model.scaling.deviations)
        terms = [
            ("intercept", model.intercept),
            *((name, weight) for name, weight, stddev in coefs if stddev),
        ]
        report_rows += [
            (step + 1, term, float(penalty), math.exp(weight), loss, step == best_step)
            for term, weight in terms
        ]
    best_classifier = training.classifier(candidates[best_step], models[best_step])
    return RegularizationPath(
        best_classifier,
        create_small_df(examples.sparkSession, report_rows, PATH_REPORT_SCHEMA),
    )


def _fit_regularization_path(
    training: TrainingSet, view: TrainingView, candidates: Sequence[Candidate]
) -> Fit[tuple[list, list]]:
    """Fit one model per candidate on ``view``, and return the models and their `compute_validation_loss` results.

    The results are empty unless the view has a held-out fold and its training rows contain both classes.
    """
    learner = NewtonLearner(view, training.scalings[None], candidates[0].rules)
    models = []
    yield from learner.start()
    for candidate in candidates:
        learner.continue_with(candidate.rules)
        while not learner.finished:
            yield from learner.advance()
        models.append(learner.model())
    models_to_score = (
        models if learner.has_both_classes and view.left_out is not None else []
    )
    return models, (
        yield from run_in_lockstep(
            [compute_validation_loss(view, model) for model in models_to_score]
        )
    )
