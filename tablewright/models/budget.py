"""Train candidates with early stopping, under time limits that cancel running jobs."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tablewright.models.blocks import Fit, run_with_deadline
from tablewright.models.candidates import BOOSTED, LINEAR_MODEL, Candidate
from tablewright.models.classifier import Classifier, Model
from tablewright.models.splits import SplitConfig
from tablewright.models.training import TrainingSet, compute_current_validation_loss
from tablewright.roles import InputError, ColumnRoles
from tablewright.runtime import map_concurrently, time_limit

VALIDATION_FOLD = 0
NO_IMPROVEMENT = "no_improvement"
OWN_LIMIT = "own_time_limit"
OVERALL_LIMIT = "overall_time_limit"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """A candidate to train for up to ``max_seconds``, with no fixed number of rounds.

    The trial finishes once ``patience`` consecutive rounds fail to reduce the previous best validation loss by the
    fraction ``least_gain``. Without ``patience``, early stopping is disabled and the trial never finishes.
    """

    candidate: Candidate
    max_seconds: float = math.inf
    patience: int | None = 3
    least_gain: float = 0.001

    def has_stalled(self, losses: Sequence[float]) -> bool:
        if not self.patience or len(losses) <= self.patience:
            return False
        return min(losses[-self.patience :]) >= (1 - self.least_gain) * min(
            losses[: -self.patience]
        )


DEFAULT_TRIALS = (
    Trial(LINEAR_MODEL),
    Trial(Candidate("boosted_shallow", BOOSTED, {"depth": 2, "step": 0.5, "l2": 10})),
    Trial(
        Candidate(
            "boosted_deep",
            BOOSTED,
            {"depth": 4, "step": 0.3, "l2": 10, "feature_share": 0.5},
        )
    ),
)


@dataclass(frozen=True)
class TrainingBudget:
    """The ``trials`` to run concurrently and their overall time limit, which includes data preparation."""

    trials: Sequence[Trial] = DEFAULT_TRIALS
    max_seconds: float = 600
    split: SplitConfig = SplitConfig()


@dataclass
class TrialResult:
    """A trial's validation ``losses`` per round, the ``model`` from its best round, and its stop reason, ``ended``."""

    trial: Trial
    losses: list[float] = field(default_factory=list)
    model: Model | None = None
    seconds: float = 0.0
    ended: str = OVERALL_LIMIT

    @property
    def finished(self) -> bool:
        return self.ended == NO_IMPROVEMENT

    @property
    def best_round(self) -> int:
        """The 1-based round with the lowest loss. Ties go to the earliest round."""
        return self.losses.index(min(self.losses)) + 1


def train_within_budget(
    examples: DataFrame, roles: ColumnRoles, budget: TrainingBudget
) -> tuple[list[TrialResult], Classifier | None]:
    """Run all trials on rows with a 0/1 target, and return their results and the best finished model, if any.

    Losses are computed on `VALIDATION_FOLD`, and the other folds are used for training. The model with the lowest loss
    is selected, with ties broken by the smaller model id.
    """
    spark = examples.sparkSession
    deadline = time.monotonic() + budget.max_seconds
    results = [TrialResult(trial) for trial in budget.trials]
    candidates = [trial.candidate for trial in budget.trials]
    try:
        with time_limit(spark, budget.max_seconds):
            training_set = TrainingSet(
                examples, roles, candidates, [VALIDATION_FOLD], budget.split
            )
    except TimeoutError:
        return results, None

    def run_with_time_limit(result: TrialResult) -> None:
        start_time = time.monotonic()
        trial_deadline = min(start_time + result.trial.max_seconds, deadline)
        result.ended = OWN_LIMIT if trial_deadline < deadline else OVERALL_LIMIT
        with suppress(TimeoutError), time_limit(spark, trial_deadline - start_time):
            training_set.blocks.run(
                run_with_deadline(trial_deadline, _run_trial(training_set, result))
            )
        result.seconds = time.monotonic() - start_time
        model_id = result.trial.candidate.model_id
        num_rounds = len(result.losses)
        log.info(
            "%s ended after %d rounds and %.1f seconds: %s",
            model_id,
            num_rounds,
            result.seconds,
            result.ended,
        )

    with training_set:
        map_concurrently(spark, run_with_time_limit, results)
    finished = [result for result in results if result.finished]
    best = min(
        finished,
        key=lambda result: (min(result.losses), result.trial.candidate.model_id),
        default=None,
    )
    return results, best and training_set.classifier(
        best.trial.candidate, best.model, VALIDATION_FOLD
    )


def _run_trial(training_set: TrainingSet, result: TrialResult) -> Fit[None]:
    """Train until early stopping. ``result`` is updated every round because the fit may be cancelled at any scan."""
    view = training_set.views[VALIDATION_FOLD]
    learner = training_set.learner(result.trial.candidate, view)
    yield from learner.start()
    while not result.trial.has_stalled(result.losses):
        yield from learner.advance()
        total_loss, num_rows = yield from compute_current_validation_loss(view, learner)
        if not num_rows:
            raise InputError(
                "There are too few labelled rows to set any aside for validation."
            )
        result.losses.append(float(total_loss / num_rows))
        if result.best_round == len(result.losses):
            result.model = learner.model()
    result.ended = NO_IMPROVEMENT
