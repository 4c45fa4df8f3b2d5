"""DuckDB SQL equivalent of scoring with the saved tree model."""

from __future__ import annotations

from tablewright.queries.metrics_sql import score_curve_sql
from tablewright.queries.shared_sql import LABELLED_ROWS, unpivot_numeric_sql


def tree_scores_sql(table: str) -> str:
    """Build a subquery that returns ``row_id`` and ``p1`` for every row by traversing each tree from its root."""
    return f"""(
        WITH RECURSIVE tree_nodes AS (
            SELECT tree_id, unnest(range(len(nodes))) AS place, unnest(nodes, recursive := true) FROM model_trees),
        walk AS (
            SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS place FROM {table}
            UNION ALL
            SELECT row_id, tree_id, if(coalesce(value < threshold, missing_left), left_child, right_child)
            FROM walk JOIN tree_nodes USING (tree_id, place) JOIN {unpivot_numeric_sql(table)} USING (row_id, feature))
        SELECT row_id, 1 / (1 + exp(-sum(leaf_value))) AS p1
        FROM walk JOIN tree_nodes USING (tree_id, place) GROUP BY row_id)"""


_LABELLED_SCORES = f"""(
    SELECT 0 AS model, target AS label, p1 FROM {tree_scores_sql(LABELLED_ROWS)} JOIN {LABELLED_ROWS} USING (row_id))"""

SAVED_MODEL_SCORING = f"""
    WITH best AS MATERIALIZED (
        SELECT coalesce(first(threshold ORDER BY f1 DESC, threshold DESC), 0.5) AS threshold
        FROM {score_curve_sql(_LABELLED_SCORES, "model")} WHERE positives > 0)
    SELECT row_id, (p1 >= (FROM best))::INT AS predict, 1 - p1 AS p0, p1, (FROM best) AS threshold
    FROM {tree_scores_sql("application_test")}"""
