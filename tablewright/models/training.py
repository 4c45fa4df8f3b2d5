"""Classifier training: single fits, cross-validation and learning curves."""

from __future__ import annotations

import functools
import logging
import math
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from tablewright.functions.draws import uniform
from tablewright.functions.missing import as_number
from tablewright.functions.sql import ident, literal
from tablewright.models.binning import binned, compute_bin_edges
from tablewright.models.blocks import (
    Block,
    Fit,
    Kernel,
    ScanRequest,
    TrainingView,
    run_in_lockstep,
    run_with_deadline,
)
from tablewright.models.candidates import BOOSTED, LINEAR, LINEAR_MODEL, Candidate
from tablewright.models.classifier import Classifier, Model
from tablewright.models.ensembles import BoostingLearner, ForestLearner
from tablewright.models.features import FoldEncodings
from tablewright.models.linear import NewtonLearner, fit_scaler
from tablewright.models.splits import SplitConfig
from tablewright.models.trees import logistic
from tablewright.operators.classes import ClassCounts
from tablewright.operators.metrics import MIN_PROBABILITY, ScoreCurves
from tablewright.operators.quantiles import summarize_columns
from tablewright.roles import InputError, ColumnRoles, labelled_rows
from tablewright.runtime import (
    map_concurrently,
    materialize,
    create_small_df,
    run_concurrently,
)

# After ``start``, each ``advance`` runs one iteration. ``model`` returns the current model, final once ``finished``.
Learner = NewtonLearner | BoostingLearner | ForestLearner

log = logging.getLogger(__name__)


class TrainingSet:
    """Context manager that caches rows with a 0/1 target once for any number of fits of the ``candidates``.

    There is one view per held-out fold in ``left_out``, where None holds out no fold. Each view's category weights,
    bins and scaling are fitted without that fold. Numeric features are compressed for linear models unless
    ``compress`` is False.

    If ``subsets`` is given, there is instead one view per filter condition. Subsets may overlap.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        roles: ColumnRoles,
        candidates: Sequence[Candidate],
        left_out: Sequence[int | None] = (None,),
        split: SplitConfig = SplitConfig(),
        compress: bool = True,
        subsets: Sequence[Column] = (),
    ):
        if subsets and roles.texts:
            raise InputError(
                "Subsets share one encoding of their rows, so their texts must be coded first."
            )
        self._roles = roles
        self._candidates = candidates
        self._seed = split.seed
        self._encodings = FoldEncodings(labelled_df, roles, split, left_out)
        if not self._encodings.rows:
            raise InputError("There are too few labelled rows to train on.")
        subset_flags = {
            f"subset_{i}": condition.eqNullSafe(True)
            for i, condition in enumerate(subsets)
        }
        views = [
            replace(self._encodings.view(None), subset=name) for name in subset_flags
        ]
        self.views = {
            view.key: view for view in views or map(self._encodings.view, left_out)
        }
        families = {c.family for c in candidates}
        num_compressed = len(self._encodings.numbers) if compress else 0
        scalers = [
            fit_scaler(view, num_compressed)
            for view in self.views.values()
            if LINEAR in families
        ]
        bin_edges = [
            compute_bin_edges(view)
            for view in self.views.values()
            if families - {LINEAR}
        ]
        with self._encodings.blocks(**subset_flags) as raw_blocks:
            scalers, bin_edges = raw_blocks.run(
                run_in_lockstep([run_in_lockstep(scalers), run_in_lockstep(bin_edges)])
            )
            self.scalings, self._cuts = dict(zip(self.views, scalers)), dict(
                zip(self.views, bin_edges)
            )
            binners = {
                view.bins: functools.partial(binned, view, edges)
                for view, edges in zip(self.views.values(), bin_edges)
            }
            self.blocks = raw_blocks.with_arrays(binners)

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.release()

    def learner(self, candidate: Candidate, view: TrainingView) -> Learner:
        """Create the iterative learner that fits the candidate on a view."""
        if candidate.family == LINEAR:
            return NewtonLearner(view, self.scalings[view.key], candidate.rules)
        learner_cls = BoostingLearner if candidate.family == BOOSTED else ForestLearner
        return learner_cls(view, self._cuts[view.key], candidate.rules, self._seed)

    def fit(self, candidate: Candidate, view: TrainingView) -> Fit[Model]:
        """Return a generator that trains the candidate to completion when run by `blocks`."""
        learner = self.learner(candidate, view)
        yield from learner.start()
        while not learner.finished:
            yield from learner.advance()
        return learner.model()

    def fit_all(
        self, max_seconds: float = math.inf
    ) -> dict[str, dict[int | None, Model]]:
        """Fit every candidate on every view. All fits start together and share their scans.

        After ``max_seconds``, unfinished candidates other than the first are cancelled and logged.
        """
        deadline = time.monotonic() + max_seconds
        first, *others = (
            run_in_lockstep([self.fit(c, view) for view in self.views.values()])
            for c in self._candidates
        )
        results = self.blocks.run_all(
            [first, *(run_with_deadline(deadline, fit) for fit in others)]
        )
        fitted = {c.model_id: models for c, models in zip(self._candidates, results)}
        if skipped := [
            model_id for model_id, models in fitted.items() if models is None
        ]:
            log.warning(
                "Giving up %s: the time limit of %g seconds has passed",
                ", ".join(skipped),
                max_seconds,
            )
        return {
            model_id: dict(zip(self.views, models))
            for model_id, models in fitted.items()
            if models
        }

    def classifier(
        self, candidate: Candidate, model: Model, left_out: int | None = None
    ) -> Classifier:
        """Pair a model with the encoder fitted without fold ``left_out``, so that it can score raw rows."""
        return Classifier(candidate, self._encodings.encoder(left_out), model)

    def out_of_fold_scores(
        self, fitted_models: Mapping[str, Mapping[int | None, Model]]
    ) -> DataFrame:
        """Return out-of-fold predictions as row id, ``model_id``, ``fold``, ``label`` and ``p1``."""
        views = [view for fold, view in self.views.items() if fold is not None]
        models = [
            [
                (model_id, by_fold[view.left_out])
                for model_id, by_fold in fitted_models.items()
            ]
            for view in views
        ]

        def score_block(block: Block) -> Iterator[pa.RecordBatch]:
            for view, view_models in zip(views, models):
                rows = view.held_out(block)
                values = view.values(block, rows)
                keys = {name: block[name][rows] for name in ("id", "fold", "label")}
                for model_id, model in view_models:
                    scores = {
                        "model_id": pa.repeat(model_id, values.shape[1]),
                        "p1": model.probabilities(values),
                    }
                    yield pa.record_batch(keys | scores)

        inputs = {
            "id",
            "fold",
            "label",
            *(part for view in views for part in view.parts),
        }
        scores_df = self.blocks.rows(
            ScanRequest(inputs, score_block),
            "id long, fold byte, label byte, model_id string, p1 double",
        )
        row_id = f"id AS {ident(self._roles.row_id)}"
        return materialize(
            scores_df.selectExpr(
                row_id, "model_id", "int(fold) AS fold", "int(label) AS label", "p1"
            )
        )


def compute_validation_loss(view: TrainingView, model: Model) -> Fit[np.ndarray]:
    """Compute the model's total log loss and the row count on the view's held-out fold."""
    return (
        yield view.scan(
            functools.partial(_compute_block_validation_loss, view, model), *view.parts
        )
    )


def compute_current_validation_loss(
    view: TrainingView, learner: Learner
) -> Fit[np.ndarray]:
    """Compute the validation loss of a learner's current model. Boosting needs only the bins and its latest trees."""
    if isinstance(learner, BoostingLearner):
        return (
            yield learner.scan_margins(
                functools.partial(_compute_block_margin_loss, view)
            )
        )
    return (yield from compute_validation_loss(view, learner.model()))


def fit_classifier(
    labelled_df: DataFrame,
    roles: ColumnRoles,
    candidate: Candidate,
    split: SplitConfig = SplitConfig(),
) -> Classifier:
    """Fit one candidate, including its feature encoding, on rows with a 0/1 target."""
    with TrainingSet(labelled_df, roles, [candidate], split=split) as training_set:
        return training_set.classifier(
            candidate, training_set.fit_all()[candidate.model_id][None]
        )


def fit_on_subsets(
    labelled_df: DataFrame,
    roles: ColumnRoles,
    candidate: Candidate,
    subsets: Sequence[Column],
) -> list[Classifier]:
    """Fit one classifier per filter condition, caching the rows only once. Features must be numeric."""
    with TrainingSet(labelled_df, roles, [candidate], subsets=subsets) as training_set:
        return [
            training_set.classifier(candidate, model)
            for model in training_set.fit_all()[candidate.model_id].values()
        ]


def cross_validate(
    labelled_df: DataFrame, roles: ColumnRoles, candidates: Sequence[Candidate]
) -> DataFrame:
    """Cross-validate the candidates on rows with a 0/1 target and return `TrainingSet.out_of_fold_scores`."""
    with TrainingSet(
        labelled_df, roles, candidates, range(SplitConfig.folds)
    ) as training_set:
        return training_set.out_of_fold_scores(training_set.fit_all())


def score_examples(
    classifier: Classifier, labelled_df: DataFrame, roles: ColumnRoles, *columns: Column
) -> DataFrame:
    """Score labelled rows, returning the row id, the given columns, ``label`` and the score ``p1``."""
    label = expr(f"{ident(roles.target)} AS label")
    return classifier.score(labelled_df).select(
        ident(roles.row_id), *columns, label, "p1"
    )


def learning_curve(
    labelled_df: DataFrame,
    roles: ColumnRoles,
    candidate: Candidate = LINEAR_MODEL,
    percents: Sequence[int] = (10, 25, 50, 100),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Compute the training and holdout AUC of a candidate fitted on nested random samples of the training rows."""
    spark = labelled_df.sparkSession
    is_test = split.is_test(roles)
    random_value = uniform(ident(roles.row_id), "learning curve", split.seed)
    subsets = {
        percent: ~is_test & (random_value < percent / 100) for percent in percents
    }
    num_labelled, num_test, *sizes = labelled_df.agg(
        count("*"), *map(count_if, [is_test, *subsets.values()])
    ).first()

    def compute_auc_by_split(percent: int) -> dict[str, float]:
        classifier = fit_classifier(
            labelled_df.where(subsets[percent]), roles, candidate, split
        )
        scores_df = score_examples(
            classifier,
            labelled_df.where(subsets[percent] | is_test),
            roles,
            split.name(roles),
        )
        return {
            row.split_name: row.auc
            for row in ScoreCurves.exact(scores_df, ["split_name"]).areas().collect()
        }

    def evaluate_subset(subset: tuple[int, int]) -> tuple:
        percent, size = subset
        auc = compute_auc_by_split(percent) if size else {}
        return percent, num_labelled, size, num_test, auc.get("train"), auc.get("test")

    return create_small_df(
        spark,
        map_concurrently(spark, evaluate_subset, zip(subsets, sizes)),
        "percent int, labelled_rows bigint, train_rows bigint, test_rows bigint, train_auc double, test_auc double",
    )


def odds_ratios(df: DataFrame, roles: ColumnRoles, penalty: float = 0.005) -> DataFrame:
    """Compute the odds ratio of label 1 per standard deviation of each numeric feature, plus the intercept's odds.

    The logistic regression minimises mean log loss plus ``penalty`` times the sum of squared weights. Features
    are imputed with their ``mean`` and standardised using the imputed column's ``std``. Constant features are
    excluded, and the result is empty if there are fewer than two classes.
    """
    spark = df.sparkSession
    labelled_df = labelled_rows(df, roles)
    schema = "term string, odds_ratio double, mean double, std double"
    class_counts, summaries = run_concurrently(
        spark,
        lambda: ClassCounts.of(df, roles).rows,
        lambda: summarize_columns(labelled_df, roles.numbers, ()),
    )
    if len(class_counts) < 2:
        return create_small_df(spark, [], schema)
    scaling = {
        name: (
            summary.mean,
            summary.std * math.sqrt((summary.n - 1) / (sum(class_counts.values()) - 1)),
        )
        for name, summary in summaries.items()
        if summary.std
    }
    scaled_exprs = (
        f"coalesce(({as_number(name)} - {literal(mean)}) / {literal(std)}, 0D)"
        for name, (mean, std) in scaling.items()
    )
    vector = array_to_vector(expr(f"array({', '.join(scaled_exprs) or '0D'})"))
    train_df = labelled_df.select(
        vector.alias("features"), col(ident(roles.target)).cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-11, maxIter=500
    ).fit(train_df)
    terms = [
        (name, math.exp(weight), *scaling[name])
        for name, weight in zip(scaling, model.coefficients.toArray())
    ]
    return create_small_df(
        spark, [("intercept", math.exp(model.intercept), None, None), *terms], schema
    )


def _compute_block_validation_loss(
    view: TrainingView, model: Model, block: Block
) -> np.ndarray:
    rows = view.held_out(block)
    return _sum_log_loss(
        block["label"][rows], model.probabilities(view.values(block, rows))
    )


def _compute_block_margin_loss(
    view: TrainingView, margins: Kernel, block: Block
) -> np.ndarray:
    rows = view.held_out(block)
    return _sum_log_loss(block["label"][rows], logistic(margins(block)[rows]))


def _sum_log_loss(labels: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    true_class_probs = np.where(labels, probabilities, 1 - probabilities)
    return np.array(
        [
            -np.log(np.maximum(true_class_probs, MIN_PROBABILITY)).sum(),
            len(probabilities),
        ]
    )
