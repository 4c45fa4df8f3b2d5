"""Compute exact quantiles and moments for many columns without sorting the data.

The first scan builds a fine-grained logarithmic histogram per column, which locates the bin containing each
target rank. Later scans subdivide only those bins, until each rank is the minimum or maximum of its bin or
the bin has a single distinct value. Each scan narrows the search about a millionfold, so two scans cover
millions of rows and three cover a trillion. Only the initial histogram and one bin per rank are collected
to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.missing import as_number
from tablewright.operators.reshape import at_index, unpivot_indexed

QUARTILES = (0.25, 0.75)

# IQR multiplier: values more than this many interquartile ranges below Q1 or above Q3 are outliers.
WHISKER = 1.5

_BINS_PER_DOUBLING = 32
_PIECES_PER_BIN = 2**20
_BIN_AGGREGATES = ("count(*) AS n", "min(value) AS low", "max(value) AS high")


class OutlierFences(NamedTuple):
    """A column's quartiles and its lower and upper outlier bounds."""

    q1: float
    q3: float
    lower: float
    upper: float

    @classmethod
    def around(cls, q1: float, q3: float, whisker: float = WHISKER) -> OutlierFences:
        return cls(q1, q3, q1 - whisker * (q3 - q1), q3 + whisker * (q3 - q1))

    @property
    def limits(self) -> tuple[float, float] | None:
        """The lower and upper fences, or None if the IQR is zero, in which case nothing is an outlier."""
        return (self.lower, self.upper) if self.q3 > self.q1 else None


class Bin(NamedTuple):
    """A histogram bin of ``n`` values from ``low`` to ``high``; ``start`` is the rank of the smallest."""

    start: int
    n: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bin's minimum and maximum do not determine it."""
        if self.low == self.high or rank == self.start:
            return self.low
        return self.high if rank == self.start + self.n - 1 else None


class Histogram:
    """A column's disjoint bins, backed by a pandas DataFrame with ``n``, ``low`` and ``high`` columns."""

    def __init__(self, bins: pd.DataFrame):
        self.bins = bins.sort_values("low", ignore_index=True)
        self._ends = self.bins.n.to_numpy().cumsum()

    def bin_at(self, rank: int) -> Bin:
        """Return the bin containing the given zero-based rank."""
        bin_index = int(np.searchsorted(self._ends, rank, side="right"))
        n, low, high = (
            self.bins.at[bin_index, column].item() for column in ("n", "low", "high")
        )
        return Bin(int(self._ends[bin_index]) - n, n, low, high)


@dataclass
class ColumnSummary:
    """Moments and requested order statistics of a column's non-null values."""

    n: int = 0
    mean: float | None = None
    std: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    histogram: Histogram | None = None
    ranked: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float, filled: int = 0) -> float | None:
        """Return the linearly interpolated quantile after imputing ``filled`` missing values with the mean."""
        if not self.n:
            return None
        position = probability * (self.n + filled - 1)
        lower, upper = (
            self._value(rank, filled)
            for rank in (math.floor(position), math.ceil(position))
        )
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (position - math.floor(position))
        )

    def fences(self, whisker: float = WHISKER, filled: int = 0) -> OutlierFences | None:
        """Return the outlier fences, or None if the column has no values."""
        return (
            OutlierFences.around(
                *(self.quantile(p, filled) for p in QUARTILES), whisker
            )
            if self.n
            else None
        )

    def limits(
        self, whisker: float = WHISKER, filled: int = 0
    ) -> tuple[float, float] | None:
        """Return the lower and upper fences, or None if the column has no values or its IQR is zero."""
        return self.fences(whisker, filled).limits if self.n else None

    def ranks_behind(self, probability: float, filled: int = 0) -> set[int]:
        """Return the ranks of the order statistics that `quantile` needs."""
        position = probability * (self.n + filled - 1)
        ranks = {
            rank - shift
            for rank in (math.floor(position), math.ceil(position))
            for shift in (0, filled)
        }
        return {rank for rank in ranks if 0 <= rank < self.n}

    def _value(self, rank: int, filled: int) -> float:
        # Mean imputation leaves ranks below the mean unchanged and shifts those above it up by `filled`.
        lower_bound = self.ranked[rank - filled] if rank >= filled else -math.inf
        upper_bound = self.ranked[rank] if rank < self.n else math.inf
        return min(max(lower_bound, self.mean), upper_bound)


def summarize_columns(
    table: DataFrame, columns: Iterable[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, ColumnSummary]:
    """Run `summarize` on numeric columns, ignoring null and NaN values."""
    return summarize(table, {name: as_number(name) for name in columns}, probabilities)


def summarize(
    table: DataFrame,
    expressions: Mapping[str, str],
    probabilities: Sequence[float] = QUARTILES,
    filled: Mapping[str, int] | None = None,
) -> dict[str, ColumnSummary]:
    """Compute a `ColumnSummary` for each named SQL expression, with exact quantiles at ``probabilities``.

    For names in ``filled``, the summary also supports those quantiles after imputing that many missing values
    with the mean. If ``probabilities`` is empty, only one scan is needed.
    """
    summaries = {
        name: ColumnSummary() for name in expressions
    } | _compute_initial_summaries(table, expressions)
    bins = {
        (name, rank): summary.histogram.bin_at(rank)
        for name, summary in summaries.items()
        for probability, n_imputed in itertools.product(
            probabilities, {0, (filled or {}).get(name, 0)}
        )
        for rank in summary.ranks_behind(probability, n_imputed)
    }
    while unresolved := {
        (name, rank): bin_
        for (name, rank), bin_ in bins.items()
        if bin_.value_at(rank) is None
    }:
        bins |= _refine_bins(table, expressions, unresolved)
    for (name, rank), bin_ in bins.items():
        summaries[name].ranked[rank] = bin_.value_at(rank)
    return summaries


def _compute_initial_summaries(
    table: DataFrame, expressions: Mapping[str, str]
) -> dict[str, ColumnSummary]:
    if not expressions:
        return {}
    log_bin_sql = f"floor(ln(abs(value)) * {_BINS_PER_DOUBLING / math.log(2)}D)"
    bins = (
        unpivot_indexed(table, expressions.values(), "DOUBLE")
        .where("value IS NOT NULL")
        .groupBy("index", expr("value > 0"), expr(log_bin_sql))
        .agg(
            *map(
                expr,
                (*_BIN_AGGREGATES, "sum(value) AS total", "var_pop(value) AS variance"),
            )
        )
    )
    names = list(expressions)
    by_column = bins.toArrow().to_pandas().groupby("index")
    return {
        names[index]: _summarize_histogram(Histogram(column_bins))
        for index, column_bins in by_column
    }


def _summarize_histogram(histogram: Histogram) -> ColumnSummary:
    counts, lows, highs, totals, variances = (
        histogram.bins[column].to_numpy()
        for column in ("n", "low", "high", "total", "variance")
    )
    n = int(counts.sum())
    minimum = float(lows[0])
    maximum = float(highs[-1])
    if minimum == maximum:
        return ColumnSummary(
            n, minimum, 0.0 if n > 1 else None, minimum, maximum, histogram
        )
    mean = float(totals.sum()) / n
    sum_of_squares = float((counts * (variances + (totals / counts - mean) ** 2)).sum())
    return ColumnSummary(
        n, mean, math.sqrt(sum_of_squares / (n - 1)), minimum, maximum, histogram
    )


def _refine_bins(
    table: DataFrame,
    expressions: Mapping[str, str],
    bins: Mapping[tuple[str, int], Bin],
) -> dict[tuple[str, int], Bin]:
    """Subdivide the bin for each (column, rank) in a single scan and return the sub-bin containing that rank."""
    ranks_by_bin = defaultdict(list)
    for (name, rank), parent in bins.items():
        ranks_by_bin[name, parent].append(rank)
    names, parents = zip(*ranks_by_bin)
    start_sql, _, low_sql, high_sql = map(at_index, zip(*parents))
    ranks_sql = ", ".join(
        f"array({', '.join(f'{rank}L' for rank in ranks)})"
        for ranks in ranks_by_bin.values()
    )
    sub_bins = (
        unpivot_indexed(table, map(expressions.get, names), "DOUBLE")
        .selectExpr("*", f"{low_sql} AS first", f"{high_sql} AS last")
        .where("value >= first AND value <= last")
        .groupBy(
            "index",
            expr(f"floor((value - first) / (last - first) * {_PIECES_PER_BIN})"),
        )
        .agg(*map(expr, _BIN_AGGREGATES))
        .withColumn(
            "start",
            expr(
                f"bigint({start_sql}) + sum(n) OVER (PARTITION BY index ORDER BY low) - n"
            ),
        )
        .selectExpr(
            "index", f"explode(array({ranks_sql})[index]) AS rank", *Bin._fields
        )
        .where("rank >= start AND rank < start + n")
    )
    refined = {
        (names[index], rank): Bin(*bin_fields)
        for index, rank, *bin_fields in sub_bins.collect()
    }
    if len(refined) < len(bins):
        raise RuntimeError(
            "The table changed between two scans; checkpoint it before asking for quantiles."
        )
    return refined
