"""DuckDB SQL equivalents of the model evaluation queries."""

from __future__ import annotations

IS_VALID_SCORE = (
    "coalesce(label IN (0, 1) AND p1 BETWEEN 0 AND 1 AND NOT isnan(p1), false)"
)
LOG_LOSS = "-ln(greatest(if(label = 1, p1, 1 - p1), 1e-15))"

_VALID_SCORES = f"(SELECT * FROM model_scores WHERE {IS_VALID_SCORE})"
_CV_SCORES = f"(SELECT * FROM {_VALID_SCORES} WHERE split_name = 'cv')"
_GROUP_KEYS = "model_id, split_name"


def score_curve_sql(scores: str = _VALID_SCORES, keys: str = _GROUP_KEYS) -> str:
    """Build a subquery of confusion counts and metrics per group and distinct score, predicting 1 at or above it."""
    return f"""(
        SELECT *, tp / (tp + fp) AS "precision", tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS fpr,
            2 * tp / (2 * tp + fp + positives - tp) AS f1, (tp + negatives - fp) / (positives + negatives) AS accuracy,
            ((positives - tp) * negatives + fp * positives) / nullif(2 * positives * negatives, 0)
                AS mean_per_class_error
        FROM (
            SELECT *, row_number() OVER falling AS point,
                (sum(hits) OVER falling)::BIGINT AS tp, (sum(misses) OVER falling)::BIGINT AS fp,
                (sum(hits) OVER whole)::BIGINT AS positives, (sum(misses) OVER whole)::BIGINT AS negatives
            FROM (SELECT {keys}, p1 AS threshold, sum(label) AS hits, sum(1 - label) AS misses FROM {scores}
                GROUP BY ALL)
            WINDOW whole AS (PARTITION BY {keys}), falling AS (PARTITION BY {keys} ORDER BY threshold DESC)))"""


def _best_f1_sql(scores: str = _VALID_SCORES) -> str:
    return f"""(
        SELECT * FROM {score_curve_sql(scores)} WHERE positives > 0 AND negatives > 0
        QUALIFY row_number() OVER (PARTITION BY {_GROUP_KEYS} ORDER BY f1 DESC, threshold DESC) = 1)"""


def _loss_and_auc_sql(scores: str, keys: str) -> str:
    """Build a subquery of loss metrics and ROC AUC per group, using the Mann-Whitney rank-sum formula for AUC."""
    return f"""(
        SELECT {keys}, count(*) AS n, sum(label)::BIGINT AS positives,
            (sum(label * place) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auc,
            avg({LOG_LOSS}) AS logloss, avg(pow(p1 - label, 2)) AS mse, sqrt(mse) AS rmse
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY p1) + (count(*) OVER (PARTITION BY {keys}, p1) - 1) / 2
                AS place
            FROM {scores})
        GROUP BY {keys})"""


SCORE_CURVES = f'SELECT {_GROUP_KEYS}, point, threshold, tp, fp, "precision", recall, fpr FROM {score_curve_sql()}'

RANKING_METRICS = f"""
    SELECT {_GROUP_KEYS}, n, positives, auc, aucpr FROM {_loss_and_auc_sql(_VALID_SCORES, _GROUP_KEYS)}
    JOIN (SELECT {_GROUP_KEYS}, sum(hits / nullif(positives, 0) * "precision") AS aucpr FROM {score_curve_sql()} GROUP BY ALL)
        USING ({_GROUP_KEYS})"""

LOSS_METRICS = f"SELECT {_GROUP_KEYS}, n, logloss, mse, rmse FROM {_loss_and_auc_sql(_VALID_SCORES, _GROUP_KEYS)}"

_UNPIVOT_METRICS = """unnest(['precision', 'recall', 'f1', 'accuracy', 'mean_per_class_error']) AS metric,
    unnest(["precision", recall, f1, accuracy, mean_per_class_error]) AS value"""

THRESHOLD_METRICS = f"""
    SELECT {_GROUP_KEYS}, metric, threshold AS best_threshold, point.value AS best_value, at_f1.value AS value_at_max_f1
    FROM (SELECT {_GROUP_KEYS}, threshold, {_UNPIVOT_METRICS} FROM {score_curve_sql()}) point
    JOIN (SELECT {_GROUP_KEYS}, {_UNPIVOT_METRICS} FROM {_best_f1_sql()}) at_f1 USING ({_GROUP_KEYS}, metric)
    QUALIFY row_number() OVER (
        PARTITION BY {_GROUP_KEYS}, metric
        ORDER BY if(metric = 'mean_per_class_error', point.value, -point.value), threshold DESC) = 1"""

CONFUSION_MATRIX = f"""
    SELECT {_GROUP_KEYS}, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predict,
        unnest([negatives - fp, fp, positives - tp, tp]) AS n,
        unnest([fpr, fpr, 1 - recall, 1 - recall]) AS class_error,
        threshold
    FROM {_best_f1_sql()}"""

LEADERBOARD = f"""
    SELECT sort_metric,
        (row_number() OVER (
            PARTITION BY sort_metric
            ORDER BY if(sort_metric IN ('AUC', 'precision', 'recall'), -value, value), model_id))::INT AS rank,
        model_id, value
    FROM (
        SELECT model_id,
            unnest(['AUC', 'logloss', 'mse', 'rmse', 'precision', 'recall', 'mean_per_class_error']) AS sort_metric,
            unnest([auc, logloss, mse, rmse, "precision", recall, mean_per_class_error]) AS value
        FROM {_best_f1_sql(_CV_SCORES)} JOIN {_loss_and_auc_sql(_CV_SCORES, "model_id")} USING (model_id))"""

FOLD_METRICS = f"""
    SELECT model_id, fold, n, auc, logloss,
        avg(auc) OVER (PARTITION BY model_id) AS auc_mean, stddev_samp(auc) OVER (PARTITION BY model_id) AS auc_std
    FROM {_loss_and_auc_sql(_CV_SCORES, "model_id, fold")} WHERE fold IS NOT NULL"""

SUBGROUP_METRICS = f"""
    WITH decided AS (
        SELECT model_id, label, p1, (p1 >= threshold)::INT AS flagged, unnest(['gender_type', 'age_band']) AS attribute,
            coalesce(unnest([gender_type, age_band]), 'unknown') AS subgroup
        FROM {_VALID_SCORES} s JOIN {_best_f1_sql(_CV_SCORES)} USING (model_id) WHERE s.split_name = 'test')
    SELECT model_id, attribute, subgroup, n, avg(flagged) AS flagged_share,
        avg(flagged) FILTER (label = 1) AS recall, avg(flagged) FILTER (label = 0) AS fpr, auc
    FROM decided JOIN {_loss_and_auc_sql("decided", "model_id, attribute, subgroup")} USING (model_id, attribute, subgroup)
    GROUP BY ALL"""

GAINS_LIFT_TABLE = f"""
    WITH cuts AS (
        SELECT {_GROUP_KEYS}, share, max(threshold) AS threshold
        FROM {score_curve_sql()}, unnest([1, 2, 3, 4, 5, 10, 15, 20, 30, 40, 50, 60, 70, 80, 90, 100]) shares(share)
        WHERE 100 * (tp + fp) >= share * (positives + negatives) GROUP BY ALL),
    marked AS (
        SELECT *, p1 >= threshold AS is_flagged, p1 >= threshold AND p1 < above AS in_band
        FROM (SELECT *, lag(threshold, 1, 2) OVER (PARTITION BY {_GROUP_KEYS} ORDER BY share) AS above FROM cuts) c
        JOIN (SELECT model_id AS model, split_name AS part, label, p1 FROM {_VALID_SCORES})
        ON model IS NOT DISTINCT FROM c.model_id AND part IS NOT DISTINCT FROM c.split_name)
    SELECT {_GROUP_KEYS}, share AS "percent", threshold, count(*) FILTER (is_flagged) AS flagged,
        count(*) FILTER (is_flagged AND label = 1) AS flagged_bad, flagged_bad / nullif(sum(label), 0) AS capture_rate,
        capture_rate / (flagged / count(*)) AS lift, count(*) FILTER (in_band) AS band_rows,
        avg(label) FILTER (in_band) AS band_bad_rate, avg(p1) FILTER (in_band) AS band_mean_p1
    FROM marked GROUP BY {_GROUP_KEYS}, share, threshold"""
