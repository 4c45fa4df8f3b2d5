"""DuckDB SQL equivalents of the queries that parse model requests into task settings."""

from __future__ import annotations

from tablewright.queries.metrics_sql import LEADERBOARD
from tablewright.queries.shared_sql import render_per_column

_PHRASE_POSITION = "nullif(strpos(text, '{0}'), 0)"

REQUEST_SETTINGS = rf"""(
    SELECT request_id, requested_at, 'classification' AS problem_type,
        coalesce(nullif(trim(regexp_extract(text, 'predict ([^.,;?!]*)', 1), ' '), ''), 'loan approval status')
            AS target_variable,
        CASE least(wants_recall, wants_precision)
            WHEN wants_recall THEN ['recall'] WHEN wants_precision THEN ['precision'] ELSE ['accuracy', 'F1-score']
        END AS metrics
    FROM (
        SELECT DISTINCT request_id, requested_at,
            regexp_replace(lower(coalesce(request_text, '')), '[ \t\r\n]+', ' ', 'g') AS text,
            least({render_per_column(_PHRASE_POSITION, ("recall", "more loans", "as many loans", "maximize approvals"))}) AS wants_recall,
            least({render_per_column(_PHRASE_POSITION, ("precision", "false approvals", "only critical"))}) AS wants_precision
        FROM model_requests))"""

REQUEST_CONTEXT_JOB = f"SELECT * EXCLUDE (requested_at) FROM {REQUEST_SETTINGS}"

MODEL_FOR_REQUEST = f"""
    SELECT request_id, sort_metric, model_id, value
    FROM (SELECT request_id, if(metrics[1] IN ('precision', 'recall'), metrics[1], 'AUC') AS sort_metric
        FROM {REQUEST_SETTINGS})
    LEFT JOIN (SELECT * FROM ({LEADERBOARD}) WHERE rank = 1) USING (sort_metric)"""
