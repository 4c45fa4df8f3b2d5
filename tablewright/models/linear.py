"""Regularised logistic regression using the proximal Newton method (Friedman, Hastie and Tibshirani, 2010).

Each scan aggregates the loss, gradient and weighted Gram matrix at the current weights. The resulting quadratic
approximation has one row per feature and is minimised by coordinate descent, warm-started from those weights.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aggregate, exp, expr, lit

from tablewright.functions.sql import literal
from tablewright.models.blocks import Block, Fit, TrainingView
from tablewright.models.trees import logistic
from tablewright.sources.files import read_json, write_json

_MOST_SWEEPS, _MOST_HALVINGS = 500, 30


@dataclass(frozen=True)
class LinearParams:
    """Elastic net hyperparameters.

    The objective is the mean log loss plus ``penalty * (l1_share * sum(|w|) + (1 - l1_share) / 2 * sum(w^2))``.
    Weights apply to standardised features, and the intercept is not penalised. Fitting stops when every weight update
    is smaller than ``tolerance``, or after ``max_steps`` iterations.
    """

    penalty: float = 0.01
    l1_share: float = 0.0
    tolerance: float = 1e-5
    max_steps: int = 50

    def cost(self, weights: np.ndarray) -> float:
        coefs = weights[1:]
        return self.penalty * (
            self.l1_share * np.abs(coefs).sum()
            + (1 - self.l1_share) / 2 * coefs @ coefs
        )


@dataclass(frozen=True)
class FeatureScaler:
    """Imputes missing values with ``fills``, applies an optional signed log transform, then standardises each feature.

    Features with a non-zero unit are transformed to ``sign(x) * log(1 + |x| / unit)``. This preserves order and limits
    the influence of outliers without clipping. A constant feature has a standard deviation of 0 and is mapped to 0.
    """

    fills: Sequence[float]
    units: Sequence[float]
    means: Sequence[float]
    deviations: Sequence[float]

    def apply(self, values: np.ndarray) -> np.ndarray:
        fills, units, means, stddevs = (
            np.asarray(field, np.float64)[:, None] for field in vars(self).values()
        )
        scaled = np.array(values, np.float64, order="C")
        flat = scaled.reshape(-1)
        num_rows = scaled.shape[1]
        missing_idx = np.flatnonzero(np.isnan(flat))
        flat[missing_idx] = fills.take(missing_idx // num_rows)
        # Skip zeros: the log transform leaves them unchanged, and indicator features are mostly zero.
        nonzero_idx = np.flatnonzero((scaled != 0) & (units != 0))
        nonzero = flat.take(nonzero_idx)
        flat[nonzero_idx] = np.copysign(
            np.log1p(np.abs(nonzero) / units.take(nonzero_idx // num_rows)), nonzero
        )
        scaled -= means
        scaled /= np.where(stddevs, stddevs, 1)
        scaled[stddevs[:, 0] == 0] = 0
        return scaled

    def terms(self, values: str) -> list[str]:
        """Return one SQL expression per feature, equivalent to `apply` on the array column ``values``."""
        exprs = []
        for feature, (fill, unit, mean, stddev) in enumerate(zip(*vars(self).values())):
            imputed = f"nanvl({values}[{feature}], {literal(fill)})"
            transformed = (
                f"signum({imputed}) * log1p(abs({imputed}) / {literal(unit)})"
                if unit
                else imputed
            )
            exprs.append(
                f"({transformed} - {literal(mean)}) / {literal(stddev)}"
                if stddev
                else "0D"
            )
        return exprs


def fit_scaler(view: TrainingView, num_log_features: int = 0) -> Fit[FeatureScaler]:
    """Fit a scaler that imputes the mean and log-transforms the first ``num_log_features`` features.

    The unit of a log-transformed feature is the geometric mean of its non-zero absolute values.
    """
    counts, sums, nonzero_counts, log_sums = yield view.learning_sum(_compute_raw_sums)
    fills = sums / np.maximum(counts, 1)
    units = np.exp(log_sums / np.maximum(nonzero_counts, 1)) * (
        np.arange(len(fills)) < num_log_features
    )
    zeros = np.zeros(len(fills))
    ones = np.ones(len(fills))
    # Centre on the fill value, which is close to the mean, to avoid catastrophic cancellation in the variance.
    offsets = FeatureScaler(fills, units, zeros, ones).apply(fills[:, None])[:, 0]
    compute_moments = functools.partial(
        _compute_scaled_moments, FeatureScaler(fills, units, offsets, ones)
    )
    num_rows, sums, sum_squares = yield view.learning_sum(compute_moments)
    centred_means = sums / max(num_rows, 1)
    stddevs = np.sqrt(
        np.maximum(sum_squares - sums * centred_means, 0) / max(num_rows - 1, 1)
    )
    stddevs[stddevs <= 1e-12 * np.abs(offsets)] = 0
    return FeatureScaler(
        fills.tolist(),
        units.tolist(),
        (offsets + centred_means).tolist(),
        stddevs.tolist(),
    )


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression model: the log odds of label 1 are ``intercept`` plus ``weights`` times the scaled features."""

    scaling: FeatureScaler
    intercept: float
    weights: Sequence[float]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each example in ``values``, shaped (features, examples)."""
        terms = map(np.multiply, self.weights, self.scaling.apply(values))
        return logistic(sum(terms, np.full(values.shape[1], self.intercept)))

    def probability(self, spark: SparkSession, values: str) -> Column:
        """Return a column with the probability of label 1, computed from the feature array column ``values``."""
        shap_values, intercept = self.contributions(spark, values)
        return 1 / (
            1 + exp(-aggregate(shap_values, lit(intercept), lambda acc, x: acc + x))
        )

    def contributions(self, spark: SparkSession, values: str) -> tuple[Column, float]:
        """Return an array column of per-row Shapley values, and the base value they are added to."""
        exprs = (
            f"{literal(weight)} * {term}"
            for weight, term in zip(self.weights, self.scaling.terms(values))
        )
        return expr(f"CAST(array({', '.join(exprs)}) AS ARRAY<DOUBLE>)"), self.intercept

    def importances(self) -> Sequence[float]:
        return list(map(abs, self.weights))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights and scaler to ``folder`` as JSON."""
        write_json(spark, f"{folder}/linear.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load a model written by `save`."""
        saved = read_json(spark, f"{folder}/linear.json")
        return cls(FeatureScaler(**saved.pop("scaling")), **saved)


class _OptimizerState(NamedTuple):
    """Weights (intercept first), with the mean log loss, gradient and Hessian evaluated at those weights."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    gram: np.ndarray


class NewtonLearner:
    """Takes one Newton step per iteration, with a backtracking line search that halves it while the objective worsens."""

    def __init__(
        self, view: TrainingView, scaling: FeatureScaler, params: LinearParams
    ):
        self._view = view
        self._scaling = scaling
        self._rules = params
        self._steps = 0

    @property
    def finished(self) -> bool:
        return (
            self._steps >= self._rules.max_steps
            or np.abs(self._step).max() < self._rules.tolerance
        )

    def start(self) -> Fit[None]:
        num_rows, num_positives = yield self._view.scan(
            functools.partial(_count_labels, self._view)
        )
        weights = np.zeros(len(self._view.features) + 1)
        weights[0] = math.log(
            max(num_positives, 0.5) / max(num_rows - num_positives, 0.5)
        )
        self._rows, self.has_both_classes = (
            max(num_rows, 1),
            0 < num_positives < num_rows,
        )
        self._move_to((yield from self._evaluate(weights)))

    def continue_with(self, params: LinearParams) -> None:
        """Switch to new hyperparameters, warm-starting from the current weights without another scan."""
        self._rules, self._steps = params, 0
        self._move_to(self._point)

    def advance(self) -> Fit[None]:
        self._steps += 1
        prev_objective = self._point.loss + self._rules.cost(self._point.weights)
        for halvings in range(_MOST_HALVINGS):
            state = yield from self._evaluate(
                self._point.weights + self._step / 2**halvings
            )
            if state.loss + self._rules.cost(state.weights) <= prev_objective * (
                1 + 1e-12
            ):
                return self._move_to(state)
        self._step *= 0

    def model(self) -> LinearModel:
        intercept, *weights = self._point.weights.tolist()
        return LinearModel(self._scaling, intercept, weights)

    def _evaluate(self, weights: np.ndarray) -> Fit[_OptimizerState]:
        sums = yield self._view.learning_sum(
            functools.partial(_compute_loss_derivatives, self._scaling, weights)
        )
        return _OptimizerState(weights, *(total / self._rows for total in sums))

    def _move_to(self, state: _OptimizerState) -> None:
        next_weights = (
            _minimize_quadratic(state, self._rules)
            if self.has_both_classes
            else state.weights
        )
        self._point, self._step = state, next_weights - state.weights


def _minimize_quadratic(state: _OptimizerState, params: LinearParams) -> np.ndarray:
    """Minimise the penalised quadratic by coordinate descent, solving jointly for the active set after each sweep."""
    is_penalised = np.arange(len(state.weights)) > 0
    l1_penalty = params.penalty * params.l1_share * is_penalised
    gram = state.gram + 1e-10 * np.eye(len(is_penalised))
    hessian = gram + np.diag(params.penalty * (1 - params.l1_share) * is_penalised)
    linear_term = gram @ state.weights - state.gradient
    weights = state.weights.copy()
    for _ in range(_MOST_SWEEPS):
        prev_weights = weights.copy()
        for i, row in enumerate(hessian):
            partial_residual = linear_term[i] - row @ weights + row[i] * weights[i]
            weights[i] = (
                math.copysign(
                    max(abs(partial_residual) - l1_penalty[i], 0), partial_residual
                )
                / row[i]
            )
        if np.abs(weights - prev_weights).max() < params.tolerance / 100:
            break
        active = np.flatnonzero(weights)
        current = weights[active]
        solution = np.linalg.solve(
            hessian[np.ix_(active, active)],
            linear_term[active] - l1_penalty[active] * np.sign(current),
        )
        # The solution is valid only while no sign changes, so truncate the step where the first weight reaches zero.
        sign_flips = (solution * current < 0) & (l1_penalty[active] > 0)
        weights[active] += (current[sign_flips] / (current - solution)[sign_flips]).min(
            initial=1
        ) * (solution - current)
    return weights


def _count_labels(view: TrainingView, block: Block) -> np.ndarray:
    labels = block["label"][view.learning(block)]
    return np.array([len(labels), labels.sum()])


def _compute_raw_sums(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_present = ~np.isnan(values)
    is_nonzero = np.abs(values) > 0
    log_abs = np.log(np.where(is_nonzero, np.abs(values), 1))
    return np.array(
        [
            stat.sum(axis=1)
            for stat in (
                is_present,
                np.where(is_present, values, 0),
                is_nonzero,
                log_abs,
            )
        ]
    )


def _compute_scaled_moments(
    scaling: FeatureScaler, values: np.ndarray, labels: np.ndarray
) -> list:
    scaled = scaling.apply(values)
    return [scaled.shape[1], scaled.sum(axis=1), (scaled * scaled).sum(axis=1)]


def _compute_loss_derivatives(
    scaling: FeatureScaler, weights: np.ndarray, values: np.ndarray, labels: np.ndarray
) -> list:
    design = np.vstack([np.ones(len(labels)), scaling.apply(values)])
    margins = weights @ design
    predicted = logistic(margins)
    gradient = design @ (predicted - labels)
    design *= np.sqrt(predicted * (1 - predicted))
    return [
        (np.logaddexp(0, margins) - labels * margins).sum(),
        gradient,
        design @ design.T,
    ]
