"""Prepares labelled examples and splits them into training rows, holdout rows and cross-validation folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when

from tablewright.functions.draws import DEFAULT_SEED, random_index, uniform
from tablewright.functions.sql import ident
from tablewright.operators.classes import ClassCounts
from tablewright.roles import InputError, KeyColumns, labelled_rows, require_columns


@dataclass(frozen=True)
class SplitConfig:
    """An unstratified random split, determined only by the seed and each row's id.

    With ``folds_in_turn``, folds are assigned round-robin (row id modulo the number of folds) instead of randomly.
    """

    test_share: float = 0.2
    folds: int = 4
    seed: int = DEFAULT_SEED
    folds_in_turn: bool = False

    def is_test(self, keys: KeyColumns) -> Column:
        """Return a boolean column that is true for holdout rows."""
        return uniform(_row_id_as_bigint(keys), "holdout", self.seed) < self.test_share

    def name(self, keys: KeyColumns) -> Column:
        """Return the ``split_name`` column, which is either ``train`` or ``test``."""
        return when(self.is_test(keys), "test").otherwise("train").alias("split_name")

    def fold(self, keys: KeyColumns) -> Column:
        """Return each row's zero-based cross-validation fold."""
        if self.folds_in_turn:
            return pmod(_row_id_as_bigint(keys), lit(self.folds)).cast("int")
        return random_index(
            self.folds, _row_id_as_bigint(keys), "fold", self.seed
        ).cast("int")


def to_binary_examples(table: DataFrame, keys: KeyColumns) -> DataFrame:
    """Return the labelled rows with a 0/1 target. If the two classes are not 0 and 1, the greater is encoded as 1."""
    require_columns(table, keys.row_id, keys.target)
    classes = list(ClassCounts.of(table, keys).rows)
    if not classes:
        raise InputError(f"The input has no rows with a {keys.target!r}.")
    if len(classes) > 2:
        raise InputError(
            f"The target {keys.target!r} must have two classes, not {len(classes)}."
        )
    target = col(ident(keys.target))
    label = target if set(classes) <= {0, 1} else target != classes[0]
    return labelled_rows(table, keys).withColumn(keys.target, label.cast("int"))


def train_test_split(
    table: DataFrame, keys: KeyColumns, split: SplitConfig = SplitConfig()
) -> DataFrame:
    """Return each labelled row's id, ``label``, ``split_name`` and ``fold`` (null for test rows)."""
    return to_binary_examples(table, keys).select(
        ident(keys.row_id),
        col(ident(keys.target)).alias("label"),
        split.name(keys),
        when(~split.is_test(keys), split.fold(keys)).alias("fold"),
    )


def _row_id_as_bigint(keys: KeyColumns) -> Column:
    return expr(f"bigint({ident(keys.row_id)})")
