"""Class counts and class imbalance of a labelled table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tablewright.functions.sql import ident
from tablewright.roles import InputError, KeyColumns, labelled_rows

MAX_CLASSES = 1000


@dataclass(frozen=True)
class ClassCounts:
    """Row counts per class. Ties between classes of equal size resolve to the lowest label."""

    rows: Mapping[Any, int]

    @classmethod
    def of(cls, df: DataFrame, keys: KeyColumns) -> ClassCounts:
        """Count the labelled rows in each class."""
        counts = (
            labelled_rows(df, keys)
            .groupBy(ident(keys.target))
            .count()
            .head(MAX_CLASSES + 1)
        )
        if len(counts) > MAX_CLASSES:
            raise InputError(
                f"The target {keys.target!r} has more than {MAX_CLASSES} classes."
            )
        return cls(dict(sorted(counts)))

    @property
    def ratio(self) -> float:
        """The imbalance ratio (majority count / minority count), or 1 with fewer than two classes."""
        return max(self.rows.values(), default=1) / min(self.rows.values(), default=1)

    @property
    def majority(self) -> Any:
        """The majority class label, or None with fewer than two classes."""
        return max(self.rows, key=self.rows.get) if len(self.rows) > 1 else None

    @property
    def minority(self) -> Any:
        """The minority class label, or None with fewer than two classes."""
        return min(self.rows, key=self.rows.get) if len(self.rows) > 1 else None

    def shortfall(self, target_ratio: float) -> int:
        """Return the extra minority rows needed to reach ``target_ratio``. A single row cannot be oversampled."""
        if self.minority is None or self.rows[self.minority] < 2:
            return 0
        return max(
            math.floor(self.rows[self.majority] / target_ratio)
            - self.rows[self.minority],
            0,
        )
