"""Rules that select a column's cleaning actions based on its statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from enum import StrEnum

from tablewright.operators.quantiles import WHISKER, ColumnSummary

# Action names as they appear in plans and logs.
DROP_NULLS = "drop_nulls"
IMPUTE_MEAN = "impute_mean"
IMPUTE_MODE = "impute_mode_or_category"
CAP_OUTLIERS = "handle_outliers_iqr_capping"
REMOVE_DUPLICATES = "remove_duplicates_identifier"
ONE_HOT_ENCODE = "one_hot_encode"

_NO_MISSING_VALUES_REASON = "No values are missing."


class ColumnKind(StrEnum):
    """The column category that determines which cleaning rules apply."""

    IDENTIFIER = "identifier"
    TARGET = "target"
    NUMBER = "number"
    TEXT = "text"


@dataclass
class ColumnPlan:
    """A column's statistics at its cleaning step, the selected actions and their fitted parameters.

    ``fill`` is fitted even if no values are missing, since future data may contain nulls.
    """

    name: str
    kind: ColumnKind
    rows: int
    missing: int
    repeats: int = 0
    actions: list[str] = field(default_factory=list)
    reasons: list[str] = field(default_factory=list)
    fill: float | str | None = None
    limits: Sequence[float] | None = None
    levels: Sequence[str] = ()

    @property
    def rows_left(self) -> int:
        """The number of rows remaining after this column's actions."""
        return (
            self.rows
            - self.repeats
            - (self.missing if DROP_NULLS in self.actions else 0)
        )

    def decide(self, is_needed: object, action: str, skip_reason: str) -> None:
        """Record the action if it is needed, otherwise the reason for skipping it."""
        if is_needed:
            self.actions.append(action)
        else:
            self.reasons.append(skip_reason)


@dataclass(frozen=True)
class CleaningConfig:
    """Thresholds for the cleaning rules.

    Rows with a missing numeric value are dropped if the column's null fraction is below ``drop_below``. Outliers
    lie more than ``whisker`` interquartile ranges outside the quartiles. Text columns with ``min_levels`` to
    ``max_levels`` distinct values are one-hot encoded.
    """

    drop_below: float = 0.05
    whisker: float = WHISKER
    min_levels: int = 3
    max_levels: int = 50

    def drops_rows(self, kind: ColumnKind, row_count: int, null_count: int) -> bool:
        """Return whether rows with a missing value in this column should be dropped."""
        if not null_count or kind == ColumnKind.TEXT:
            return False
        return kind == ColumnKind.TARGET or null_count / row_count < self.drop_below

    def encodes(self, cardinality: int) -> bool:
        """Return whether a text column with this cardinality should be one-hot encoded."""
        return self.min_levels <= cardinality <= self.max_levels

    def plan_key(self, plan: ColumnPlan) -> None:
        """Select actions for an identifier or target column. Rows may be dropped, but values are never changed."""
        too_many_nulls_reason = (
            f"{plan.missing} values are missing, too many to drop their rows."
        )
        drop_nulls = self.drops_rows(plan.kind, plan.rows, plan.missing)
        plan.decide(
            drop_nulls,
            DROP_NULLS,
            too_many_nulls_reason if plan.missing else _NO_MISSING_VALUES_REASON,
        )
        if plan.kind == ColumnKind.IDENTIFIER:
            plan.decide(plan.repeats, REMOVE_DUPLICATES, "No identifier repeats.")

    def plan_number(self, plan: ColumnPlan, summary: ColumnSummary) -> None:
        """Select actions for a numeric column.

        Outliers are detected before imputation, but the capping bounds are computed on the imputed column.
        """
        drop_nulls = self.drops_rows(plan.kind, plan.rows, plan.missing)
        plan.decide(
            plan.missing,
            DROP_NULLS if drop_nulls else IMPUTE_MEAN,
            _NO_MISSING_VALUES_REASON,
        )
        plan.fill = summary.mean

        bounds = summary.limits(self.whisker)
        has_outliers = bounds and (
            summary.minimum < bounds[0] or summary.maximum > bounds[1]
        )
        skip_reason = (
            "No value lies beyond the fences."
            if bounds
            else "There is no spread between the quartiles."
        )
        plan.decide(has_outliers, CAP_OUTLIERS, skip_reason)
        if has_outliers:
            plan.limits = summary.limits(
                self.whisker, filled=0 if drop_nulls else plan.missing
            )

    def plan_text(
        self, plan: ColumnPlan, most_frequent: Sequence[str], is_key: bool = False
    ) -> None:
        """Select actions for a text column.

        ``most_frequent`` lists up to ``max_levels + 1`` values in descending order of frequency.
        """
        plan.decide(plan.missing, IMPUTE_MODE, _NO_MISSING_VALUES_REASON)
        plan.fill = most_frequent[0] if most_frequent else None
        if is_key:
            plan.reasons.append("It is not one-hot encoded, as it is an identifier.")
            return

        should_encode = self.encodes(len(most_frequent))
        too_few_levels = len(most_frequent) < self.min_levels
        threshold_text = (
            f"fewer than {self.min_levels}"
            if too_few_levels
            else f"more than {self.max_levels}"
        )
        plan.decide(
            should_encode,
            ONE_HOT_ENCODE,
            f"It is not one-hot encoded, as it has {threshold_text} levels.",
        )
        if should_encode:
            plan.levels = sorted(most_frequent)
