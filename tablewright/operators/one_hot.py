"""One-hot encoding into named boolean columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.sql import make_unique_names, ident, literal
from tablewright.operators.cleaning.rules import CleaningConfig
from tablewright.operators.exploration import collect_most_frequent
from tablewright.operators.reshape import unpivot_text


class Indicator(NamedTuple):
    """The boolean indicator column for one level of a feature.

    ``label`` is ``<feature>_<level>``. ``column`` is the same unless it would collide with an earlier column
    name in Spark, as with levels that differ only in case; it then gets a suffix such as ``__2``.
    """

    feature: str
    level: str
    label: str
    column: str


@dataclass(frozen=True)
class OneHotEncoding:
    """The sorted levels of each encoded column. Null and unknown levels make all indicators false."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        config: CleaningConfig = CleaningConfig(),
    ) -> OneHotEncoding:
        """Learn the levels of the string columns whose cardinality is within the configured limits."""
        top_levels = collect_most_frequent(
            unpivot_text(df, columns), config.max_levels + 1
        )
        levels_by_column = {name: sorted(top_levels.get(name, [])) for name in columns}
        return cls(
            {
                name: levels
                for name, levels in levels_by_column.items()
                if config.encodes(len(levels))
            }
        )

    def indicators(self, columns: Sequence[str]) -> list[Indicator]:
        """Return the indicators that `apply` appends to a DataFrame with the given columns."""
        pairs = [
            (feature, level)
            for feature, levels in self.levels.items()
            for level in levels
        ]
        labels = [f"{feature}_{level}" for feature, level in pairs]
        names = make_unique_names(labels, taken=columns)
        return [
            Indicator(*pair, label, name)
            for pair, label, name in zip(pairs, labels, names)
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the encoded columns and append their indicators."""
        indicators = self.indicators(df.columns)
        return df.selectExpr(
            *(ident(name) for name in df.columns if name not in self.levels),
            *(
                f"{ident(i.feature)} <=> {literal(i.level)} AS {ident(i.column)}"
                for i in indicators
            ),
        )

    def true_labels(self) -> Column:
        """Return an array column with the labels of each row's true indicators, computed from the unencoded columns."""
        label_exprs = []
        for name, levels in self.levels.items():
            is_known = f"{ident(name)} IN ({', '.join(map(literal, levels))})"
            label_exprs.append(
                f"if({is_known}, concat({literal(name)}, '_', {ident(name)}), NULL)"
            )
        return expr(
            f"array_compact(CAST(array({', '.join(label_exprs)}) AS ARRAY<STRING>))"
        )
