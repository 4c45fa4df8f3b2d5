"""Binary classification metrics, computed from a ``label`` and the predicted probability ``p1`` of label 1.

Every operator groups by ``keys``, such as a model and its data split, and ignores rows whose label is
not 0 or 1 or whose score is not a probability. A row is predicted 1 if its score is at or above the threshold.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    sqrt,
    stddev_samp,
)

from tablewright.functions.sql import ident
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.reshape import cells

# The coalesce prevents predicate pushdown to Parquet, whose statistics order -0.0 below 0 and would skip such rows.
IS_SCORED = "label IN (0, 1) AND coalesce(p1 BETWEEN 0 AND 1, false)"

# Probabilities are clipped to this minimum before taking the logarithm, so that log loss stays finite.
MIN_PROBABILITY = 1e-15
_NEG_LOG_TEMPLATE = f"(0 - ln(greatest({{}}, {MIN_PROBABILITY})))"
LOG_LOSS = _NEG_LOG_TEMPLATE.format("if(label = 1, p1, 1 - p1)")

# The metrics that can rank models, and whether higher is better.
SORT_METRICS = {
    "AUC": True,
    "logloss": False,
    "mean_per_class_error": False,
    "rmse": False,
    "mse": False,
    "precision": True,
    "recall": True,
}
DEFAULT_SORT_METRIC = "AUC"

# Cumulative row percentages used as cut points in the gains table.
GAIN_PERCENTS = (1, 2, 3, 4, 5, 10, 15, 20, 30, 40, 50, 60, 70, 80, 90, 100)


def _long_division_sql(numerator: str, denominator: str) -> str:
    """Build SQL that computes a ratio to 88 bits by long division, which is far cheaper per row than decimal division."""
    digits = []
    for _ in range(4):
        digits.append(f"shiftleft({numerator}, 22) DIV ({denominator})")
        numerator = f"shiftleft({numerator}, 22) % ({denominator})"
    return f"struct({', '.join(digits)})"


# For each metric, its value at a curve point and an exact sort key where higher is better. Quotients have
# enough precision to distinguish any two values on a trillion rows, where doubles would report false ties.
_THRESHOLD_METRICS = {
    "precision": ("try_divide(tp, tp + fp)", _long_division_sql("tp", "tp + fp")),
    "recall": ("try_divide(tp, positives)", "tp"),
    "f1": (
        "try_divide(2 * tp, tp + fp + positives)",
        _long_division_sql("tp", "tp + fp + positives"),
    ),
    "accuracy": ("(tp + negatives - fp) / (positives + negatives)", "tp - fp"),
    "mean_per_class_error": (
        "try_divide(double(positives - tp) * negatives + double(fp) * positives, 2D * positives * negatives)",
        "CAST(tp AS DECIMAL(15)) * negatives - CAST(fp AS DECIMAL(15)) * positives",
    ),
}
_LABEL_COUNTS = ("count_if(label = 1) AS hits", "count_if(label = 0) AS misses")
_HAS_BOTH_LABELS = "positives > 0 AND negatives > 0"
_AUC = "try_divide(sum(misses * (tp - hits / 2)), double(positives) * negatives) AS auc"
_AUCPR = "try_divide(sum(hits * (tp / (tp + fp))), positives) AS aucpr"

log = logging.getLogger(__name__)


def resolve_sort_metric(name: str) -> str:
    """Return ``name`` if it is a supported sort metric (case-sensitive), otherwise fall back to AUC."""
    if name not in SORT_METRICS:
        log.warning("Unknown sort metric %r; ranking by %s", name, DEFAULT_SORT_METRIC)
        return DEFAULT_SORT_METRIC
    return name


def loss_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``logloss``, ``mse`` and ``rmse`` of the predicted probabilities per group."""
    return (
        scores_df.where(IS_SCORED)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS n"),
            expr(f"avg({LOG_LOSS}) AS logloss"),
            expr("avg(pow(p1 - label, 2)) AS mse"),
        )
        .withColumn("rmse", sqrt("mse"))
    )


class ScoreCurves:
    """Curves with one point per group and distinct score, used to derive all threshold and ranking metrics.

    Scores are pre-aggregated before the shuffle and running totals are distributed, so a group may be of any size.
    """

    def __init__(self, counts_df: DataFrame, keys: Sequence[str]):
        """Build curves from non-cumulative counts of label 1 (``hits``) and label 0 (``misses``) per ``threshold``."""
        self.keys = list(keys)
        steps_df = counts_df.selectExpr(
            *keys, "threshold", "hits", "misses", "1L AS step"
        )
        self._points = with_running_totals(
            steps_df, keys, desc("threshold"), ["hits", "misses", "step"]
        ).selectExpr(
            *keys,
            "step_upto AS point",
            "threshold",
            "hits",
            "misses",
            "hits_upto AS tp",
            "misses_upto AS fp",
            "hits_total AS positives",
            "misses_total AS negatives",
        )

    @classmethod
    def exact(cls, scores_df: DataFrame, keys: Sequence[str]) -> ScoreCurves:
        """Build curves that use every distinct score as a threshold."""
        by_score = scores_df.where(IS_SCORED).groupBy(
            *keys, col("p1").alias("threshold")
        )
        return cls(by_score.agg(*map(expr, _LABEL_COUNTS)), keys)

    @classmethod
    def binned(
        cls, scores_df: DataFrame, keys: Sequence[str], bin_bits: int = 10
    ) -> ScoreCurves:
        """Build curves with a bounded number of points, all of which lie on the exact curves.

        Bin edges are approximate quantiles of the positive-class scores, and each edge value gets its own bin.
        This bounds the ROC AUC error at about ``2 ** -bin_bits``, even with clustered or tied scores.
        """
        valid_df = scores_df.where(IS_SCORED).select(*keys, "label", "p1")
        num_bins = 2**bin_bits
        probabilities = expr(
            f"array({', '.join(f'{i / (num_bins - 2)}D' for i in range(num_bins - 1))})"
        )
        edges_df = (
            valid_df.where("label = 1")
            .groupBy(*keys)
            .agg(percentile_approx("p1", probabilities, 8 * num_bins).alias("cuts"))
        )
        binned_df = lookup_join(valid_df, edges_df, keys).withColumn("place", lit(-1))
        for bit in reversed(range(bin_bits)):
            binned_df = binned_df.withColumn(
                "place",
                expr(f"place + if(get(cuts, place + {2**bit}) <= p1, {2**bit}, 0)"),
            )
        by_bin = binned_df.groupBy(*keys, "place", expr("get(cuts, place) = p1"))
        return cls(
            by_bin.agg(F.min("p1").alias("threshold"), *map(expr, _LABEL_COUNTS)), keys
        )

    def points(self) -> DataFrame:
        """Return the ROC and precision-recall curves, with ``point`` 1 at the highest threshold."""
        return self._points.selectExpr(
            *self.keys,
            "point",
            "threshold",
            "tp",
            "fp",
            *_values("precision", "recall"),
            "try_divide(fp, negatives) AS fpr",
        )

    def areas(self) -> DataFrame:
        """Compute ``auc`` (ROC AUC, with ties counting half) and ``aucpr`` (average precision)."""
        metrics_df = self._per_group(_AUC, _AUCPR)
        return metrics_df.selectExpr(
            *self.keys, "positives + negatives AS n", "positives", "auc", "aucpr"
        )

    def summary(self) -> DataFrame:
        """Compute the AUCs, the losses, the max-F1 ``threshold``, and the counts and metrics at that threshold."""
        loss_sql = f"hits * {_NEG_LOG_TEMPLATE.format('threshold')} + misses * {_NEG_LOG_TEMPLATE.format('1 - threshold')}"
        metrics_df = self._per_group(
            _AUC,
            _AUCPR,
            f"sum({loss_sql}) / (positives + negatives) AS logloss",
            "sum(hits * pow(1 - threshold, 2) + misses * pow(threshold, 2)) / (positives + negatives) AS mse",
            f"{_best_threshold_sql('f1')} AS best",
        )
        return metrics_df.selectExpr(
            "*", "positives + negatives AS n", "sqrt(mse) AS rmse", "best.*"
        ).drop("best")

    def at(self, threshold_col: str) -> DataFrame:
        """Compute ROC AUC, plus the counts and metrics at the threshold in the key column ``threshold_col``."""
        is_flagged = f"threshold >= {threshold_col}"
        metrics_df = self._per_group(
            _AUC,
            f"sum(if({is_flagged}, hits, 0)) AS tp",
            f"sum(if({is_flagged}, misses, 0)) AS fp",
        )
        return metrics_df.selectExpr(
            "*", f"{threshold_col} AS threshold", *_values(*_THRESHOLD_METRICS)
        )

    def threshold_metrics(self) -> DataFrame:
        """Return each metric's best threshold, best value and value at max F1, for groups with both labels."""
        best_points_df = self._per_group(
            *(
                f"{_best_threshold_sql(name)} AS best_{name}"
                for name in _THRESHOLD_METRICS
            )
        )
        stack_args = ", ".join(
            f"'{name}', best_{name}.threshold, best_{name}.{name}, best_f1.{name}"
            for name in _THRESHOLD_METRICS
        )
        return best_points_df.where(_HAS_BOTH_LABELS).selectExpr(
            *self.keys,
            f"stack({len(_THRESHOLD_METRICS)}, {stack_args}) AS (metric, best_threshold, best_value, value_at_max_f1)",
        )

    def confusion_matrix(self) -> DataFrame:
        """Return the confusion matrix and per-class error at the max-F1 threshold, for groups with both labels."""
        return build_confusion_matrix(self.summary().where(_HAS_BOTH_LABELS), self.keys)

    def gains(self, percents: Sequence[int] = GAIN_PERCENTS) -> DataFrame:
        """Build a gains/lift table by flagging at least each ``percent`` of the rows, highest scores first.

        Tied scores are flagged together. Each band holds the rows not already flagged at a smaller percentage.
        """
        points_df = self._points.selectExpr(
            "*", "positives + negatives AS n", "hits + misses AS size"
        )
        remaining_percents = F.filter(
            lit(sorted(percents)),
            lambda pct: expr("100 * (tp + fp - size)") < pct * col("n"),
        )
        # A score belongs to the band of the first percentage not yet reached, and is the threshold for each one it reaches.
        exploded_df = points_df.select(
            "*", posexplode(remaining_percents).alias("place", "percent")
        )
        exploded_df = exploded_df.where("place = 0 OR 100 * (tp + fp) >= percent * n")
        by_band = exploded_df.groupBy(*self.keys, "n", "positives", "percent")
        agg_exprs = (
            "min(threshold) AS threshold",
            "max(tp + fp) AS flagged",
            "max(tp) AS flagged_bad",
            "sum(if(place = 0, size, 0)) AS band_rows",
            "sum(if(place = 0, hits, 0)) AS band_bad",
            "sum(if(place = 0, size * threshold, 0)) AS band_scores",
        )
        return by_band.agg(*map(expr, agg_exprs)).selectExpr(
            *self.keys,
            "percent",
            "threshold",
            "flagged",
            "flagged_bad",
            "try_divide(flagged_bad, positives) AS capture_rate",
            "try_divide(flagged_bad, positives) / (flagged / n) AS lift",
            "band_rows",
            "try_divide(band_bad, band_rows) AS band_bad_rate",
            "try_divide(band_scores, band_rows) AS band_mean_p1",
        )

    def _per_group(self, *agg_exprs: str) -> DataFrame:
        return self._points.groupBy(*self.keys, "positives", "negatives").agg(
            *map(expr, agg_exprs)
        )


def build_confusion_matrix(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one row per ``label`` and ``predict`` from ``tp``, ``fp``, ``positives``, ``negatives`` and ``threshold``."""
    fpr_sql = "try_divide(fp, negatives)"
    fnr_sql = "try_divide(positives - tp, positives)"
    return counts_df.selectExpr(
        *keys,
        f"""stack(4,
            0, 0, negatives - fp, {fpr_sql},
            0, 1, fp, {fpr_sql},
            1, 0, positives - tp, {fnr_sql},
            1, 1, tp, {fnr_sql}) AS (label, predict, n, class_error)""",
        "threshold",
    )


def approx_ranking_metrics(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate the AUCs and max F1 of each group with both labels, using `ScoreCurves.binned`."""
    summary_df = ScoreCurves.binned(scores_df, keys).summary().where(_HAS_BOTH_LABELS)
    return summary_df.select(*keys, "n", "positives", "auc", "aucpr", "threshold", "f1")


def leaderboard(scores_df: DataFrame) -> DataFrame:
    """Rank every ``model_id`` that has both labels by each of the `SORT_METRICS`.

    Precision, recall and per-class error are measured at the max-F1 threshold. Ties go to the smaller model ID.
    """
    stack_args = ", ".join(
        f"'{name}', `{name.lower()}`, {-1 if maximize else 1}"
        for name, maximize in SORT_METRICS.items()
    )
    # Round so that floating-point summation order cannot break ties between models with identical scores.
    rank_window = Window.partitionBy("sort_metric").orderBy(
        expr("direction * round(value, 13)"), "model_id"
    )
    return (
        ScoreCurves.exact(scores_df, ["model_id"])
        .summary()
        .where(_HAS_BOTH_LABELS)
        .selectExpr(
            "model_id",
            f"stack({len(SORT_METRICS)}, {stack_args}) AS (sort_metric, value, direction)",
        )
        .select(
            "sort_metric",
            row_number().over(rank_window).alias("rank"),
            "model_id",
            "value",
        )
    )


def fold_metrics(scores_df: DataFrame) -> DataFrame:
    """Compute AUC and log loss per ``model_id`` and ``fold``, plus each model's AUC mean and standard deviation."""
    model_window = Window.partitionBy("model_id")
    return (
        ScoreCurves.exact(scores_df.where("fold IS NOT NULL"), ["model_id", "fold"])
        .summary()
        .select("model_id", "fold", "n", "auc", "logloss")
        .withColumns(
            {
                "auc_mean": avg("auc").over(model_window),
                "auc_std": stddev_samp("auc").over(model_window),
            }
        )
    )


def subgroup_metrics(
    tuning_df: DataFrame, holdout_df: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute each model's holdout metrics for every value of the ``attributes``, as a fairness check.

    Predictions use the model's max-F1 threshold on ``tuning_df``.
    """
    thresholds_df = (
        ScoreCurves.exact(tuning_df, ["model_id"]).summary().where(_HAS_BOTH_LABELS)
    )
    subgroup_exprs = {
        name: f"coalesce(string({ident(name)}), 'unknown')" for name in attributes
    }
    subgroups_df = cells(
        holdout_df,
        subgroup_exprs,
        "STRING",
        model_id="model_id",
        label="label",
        p1="p1",
    ).withColumnsRenamed({"feature": "attribute", "value": "subgroup"})
    joined_df = lookup_join(
        subgroups_df,
        thresholds_df.selectExpr("model_id", "threshold AS cut_off"),
        ["model_id"],
    )
    curves = ScoreCurves.exact(
        joined_df.where("cut_off IS NOT NULL"),
        ["model_id", "attribute", "subgroup", "cut_off"],
    )
    return curves.at("cut_off").selectExpr(
        "model_id",
        "attribute",
        "subgroup",
        "positives + negatives AS n",
        "(tp + fp) / (positives + negatives) AS flagged_share",
        "recall",
        "try_divide(fp, negatives) AS fpr",
        "auc",
    )


def _values(*metrics: str) -> list[str]:
    return [f"{_THRESHOLD_METRICS[name][0]} AS `{name}`" for name in metrics]


def _best_threshold_sql(metric: str) -> str:
    """Build the SQL aggregate that selects the best curve point for a metric. Ties go to the higher threshold.

    Points that add only label 0 rows cannot improve any metric, so they are skipped, except for the first point.
    """
    point_sql = f"struct(threshold, tp, fp, {', '.join(_values(*_THRESHOLD_METRICS))})"
    return f"max_by({point_sql}, struct({_THRESHOLD_METRICS[metric][1]}, threshold)) FILTER (WHERE hits > 0 OR point = 1)"
