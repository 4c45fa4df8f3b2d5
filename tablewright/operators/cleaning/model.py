"""Fitted imputation values, outlier bounds and category levels, applicable to any batch or streaming DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.missing import as_number
from tablewright.functions.sql import cast_to_string, literal, rewrite
from tablewright.operators.cleaning.rules import DROP_NULLS, ColumnPlan, ColumnKind
from tablewright.operators.one_hot import OneHotEncoding
from tablewright.roles import require_columns
from tablewright.sources.files import read_json, write_json


def fill_null_sql(expr: str, fill_value: float | str | None) -> str:
    """Build SQL that replaces nulls in ``expr`` with ``fill_value``."""
    return expr if fill_value is None else f"coalesce({expr}, {literal(fill_value)})"


def clip_sql(expr: str, bounds: Sequence[float] | None) -> str:
    """Build SQL that clips ``expr`` to a lower and an upper bound, preserving nulls."""
    if not bounds:
        return expr
    lower, upper = map(literal, bounds)
    return f"if({expr} IS NULL, NULL, least(greatest({expr}, {lower}), {upper}))"


@dataclass(frozen=True)
class CleaningModel:
    """A fitted plan per column. Applying it is a projection that drops no rows and computes no statistics."""

    plans: list[ColumnPlan]

    @property
    def encoding(self) -> OneHotEncoding:
        """The levels of the one-hot encoded columns."""
        return OneHotEncoding(
            {plan.name: plan.levels for plan in self.plans if plan.levels}
        )

    def repair(self, df: DataFrame) -> DataFrame:
        """Impute text columns; cast numeric columns to double, then impute and clip them."""
        expressions = {}
        for plan in self.plans:
            if plan.kind == ColumnKind.NUMBER:
                expressions[plan.name] = clip_sql(
                    fill_null_sql(as_number(plan.name), plan.fill), plan.limits
                )
            elif plan.kind == ColumnKind.TEXT:
                expressions[plan.name] = fill_null_sql(
                    cast_to_string(plan.name), plan.fill
                )
        require_columns(df, *expressions)
        return rewrite(df, expressions)

    def apply(self, df: DataFrame) -> DataFrame:
        """Run `repair`, then replace each encoded column with its boolean indicator columns, appended last."""
        return self.encoding.apply(self.repair(df))

    def apply_compact(self, df: DataFrame) -> DataFrame:
        """Run `repair`, keep the text columns, and list each row's active one-hot columns in ``indicators``."""
        return self.repair(df).withColumn("indicators", self.encoding.true_labels())

    def where_needed(self) -> CleaningModel:
        """Return a model that skips columns whose values needed no change, preserving their data types."""
        return CleaningModel(
            [plan for plan in self.plans if set(plan.actions) - {DROP_NULLS}]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        write_json(spark, path, [asdict(plan) for plan in self.plans])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CleaningModel:
        """Load a model written by `save`."""
        return cls(
            [
                ColumnPlan(**plan | {"kind": ColumnKind(plan["kind"])})
                for plan in read_json(spark, path)
            ]
        )
