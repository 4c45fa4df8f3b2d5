"""Brute-force reference implementations used to verify the distributed operators."""

from __future__ import annotations

import numpy as np
import pandas as pd


def clean(
    pdf: pd.DataFrame, column_kinds: dict[str, str]
) -> tuple[pd.DataFrame, dict[str, tuple[list[str], int]]]:
    """Clean pre-sorted rows one column at a time. Also return each column's actions and remaining row count."""
    pdf, history = pdf.copy(), {}
    for column, kind in column_kinds.items():
        actions, null_mask = [], pdf[column].isna()
        had_outliers = (
            kind == "number"
            and not pdf[column].dropna().between(*fences(pdf[column])).all()
        )
        if (
            null_mask.any()
            and kind != "text"
            and (kind == "target" or 20 * null_mask.sum() < len(pdf))
        ):
            actions.append("drop_nulls")
            pdf = pdf[~null_mask].copy()
        elif null_mask.any() and kind == "number":
            actions.append("impute_mean")
            pdf[column] = pdf[column].fillna(pdf[column].mean())
        elif null_mask.any() and kind == "text":
            actions.append("impute_mode_or_category")
            pdf[column] = pdf[column].where(
                ~null_mask, min(pdf[column].mode(), default=None)
            )
        if had_outliers:
            actions.append("handle_outliers_iqr_capping")
            pdf[column] = pdf[column].astype(float).clip(*fences(pdf[column]))
        if kind == "identifier" and pdf[column].dropna().duplicated().any():
            actions.append("remove_duplicates_identifier")
            pdf = pdf[pdf[column].isna() | ~pdf[column].duplicated()].copy()
        if kind == "text" and 3 <= pdf[column].nunique() <= 50:
            actions.append("one_hot_encode")
            pdf = pd.get_dummies(pdf, columns=[column])
        history[column] = (actions, len(pdf))
    return pdf, history


def fences(values: pd.Series) -> tuple[float, float]:
    """Return the lower and upper IQR outlier bounds (Tukey's fences), which are infinite if the IQR is zero."""
    q1, q3 = values.astype(float).quantile([0.25, 0.75])
    return (
        (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) if q3 > q1 else (-np.inf, np.inf)
    )


def find_nearest_neighbors(
    ids: np.ndarray, points: np.ndarray, k: int
) -> dict[int, list[tuple[int, float]]]:
    """Return each point's ``k`` nearest neighbors and their distances, breaking ties by lowest ID."""
    neighbors = {}
    for point_id, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest_indices = np.lexsort((ids, distances))[: k + 1]
        neighbors[int(point_id)] = [
            (int(ids[i]), float(distances[i]))
            for i in nearest_indices
            if ids[i] != point_id
        ][:k]
    return neighbors


def find_tomek_links(
    ids: np.ndarray, points: np.ndarray, majority_mask: np.ndarray
) -> set[tuple[int, int]]:
    """Return the ID pairs of majority-class and non-majority rows that are mutual nearest neighbors."""
    nearest_by_id = {
        point_id: neighbors[0][0]
        for point_id, neighbors in find_nearest_neighbors(ids, points, 1).items()
    }
    majority_ids = set(ids[majority_mask].tolist())
    return {
        (a, b)
        for a, b in nearest_by_id.items()
        if a in majority_ids and b not in majority_ids and nearest_by_id[b] == a
    }


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from the rank sum of the positive examples."""
    num_positives = int(labels.sum())
    num_negatives = int((1 - labels).sum())
    return (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)
