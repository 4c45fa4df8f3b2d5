"""Selects a decision threshold for a saved tree model that does not include one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.functions.sql import ident
from tablewright.models.classifier import DEFAULT_THRESHOLD
from tablewright.models.trees import TreeEnsemble
from tablewright.operators.metrics import ScoreCurves
from tablewright.roles import KeyColumns, labelled_rows


def best_f1_threshold(ensemble: TreeEnsemble, df: DataFrame, keys: KeyColumns) -> float:
    """Return the threshold that maximises F1 on the labelled rows (the higher on a tie), or 0.5 without positives."""
    scored_df = ensemble.score(labelled_rows(df, keys))
    predictions_df = scored_df.selectExpr(
        "'' AS model_id", f"{ident(keys.target)} AS label", "p1"
    )
    best_row = (
        ScoreCurves.exact(predictions_df, ["model_id"])
        .summary()
        .where("positives > 0")
        .select("threshold")
        .first()
    )
    return best_row.threshold if best_row else DEFAULT_THRESHOLD
