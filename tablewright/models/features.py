"""Encodes raw features as classifier inputs, with one numeric value per feature.

No value is clipped and no category level is dropped. Numeric features pass through unchanged, and the model handles
missing values. Categorical features use weight of evidence (WoE) encoding: each level's log odds ratio, smoothed with
a prior equivalent to `PRIOR_ROWS` average rows.

Training rows are encoded out of fold to prevent target leakage: a rare level would otherwise reveal the row's label.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lit, struct, xxhash64

from tablewright.functions.missing import as_number
from tablewright.functions.sql import cast_to_string, ident, literal
from tablewright.models.blocks import RowBlocks, TrainingView
from tablewright.models.splits import SplitConfig
from tablewright.operators import joins
from tablewright.operators.reshape import unpivot_indexed, unpivot_text
from tablewright.roles import ColumnRoles, require_columns
from tablewright.runtime import materialize_as_parquet, run_concurrently
from tablewright.sources.files import escape_glob, read_json, write_json, write_parquet

PRIOR_ROWS = 30

FOLD, VALUES = "_fold", "_values"
_WEIGHTS, _EXAMPLE = "_weights", "_example"
_FIRST_ROWS = 2000


@dataclass(frozen=True)
class LevelWeights:
    """Lookup table of WoE ``weights`` by ``feature`` and ``level`` (including null), with each feature's cardinality."""

    table: DataFrame
    counts: Mapping[str, int]
    width: int = 1

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add an array column with each feature's weights, which are null for unseen levels.

        The lowest-cardinality features share one broadcast; the others are joined individually. A lookup too large to
        broadcast is first semi-joined to the levels present in ``rows``, which often avoids shuffling ``rows``.
        """
        level_bytes = 56 + 8 * self.width
        names = sorted(self.counts, key=self.counts.get)
        sizes = [level_bytes * self.counts[name] for name in names]
        small_features = [
            name
            for i, name in enumerate(names)
            if sum(sizes[: i + 1]) <= joins.BROADCAST_BYTES
        ]

        def build_lookup(features: Sequence[str]) -> DataFrame:
            filtered_df = self.table.where(F.col("feature").isin(features))
            return filtered_df.selectExpr(
                "xxhash64(feature, level) AS _level", "weights AS _found"
            )

        joined_df = rows
        shared_lookup_df = build_lookup(small_features)
        for i, (name, size) in enumerate(zip(names, sizes)):
            join_key = f"_level{i}"
            level_hash = expr(f"xxhash64({literal(name)}, {cast_to_string(name)})")
            lookup_df = (
                shared_lookup_df if name in small_features else build_lookup([name])
            ).toDF(join_key, f"_found{i}")
            if size > joins.BROADCAST_BYTES and not rows.isStreaming:
                keys_df = rows.select(level_hash.alias(join_key)).distinct()
                lookup_df, size = joins.materialize_with_size(
                    lookup_df.join(keys_df.hint("merge"), join_key, "left_semi")
                )
            joined_df = joins.lookup_join(
                joined_df.select("*", level_hash.alias(join_key)),
                lookup_df,
                [join_key],
                size,
            )
        weight_cols = ", ".join(f"_found{names.index(name)}" for name in self.counts)
        weights_expr = (
            f"CAST(array({weight_cols}) AS ARRAY<ARRAY<DOUBLE>>) AS {_WEIGHTS}"
        )
        return joined_df.selectExpr(*map(ident, rows.columns), weights_expr)


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes numeric (``numbers``) and categorical (``texts``) features. Unseen levels are encoded as 0."""

    numbers: Sequence[str]
    texts: LevelWeights

    @property
    def features(self) -> list[str]:
        """Feature names in feature vector order."""
        return [*self.numbers, *self.texts.counts]

    def encode(self, table: DataFrame) -> DataFrame:
        """Add the `VALUES` column: each row's feature vector as an array, with NaN for missing values."""
        require_columns(table, *self.features)
        values = concat(_to_double_array(self.numbers), _weights("0"))
        return self.texts.attach(table).withColumn(VALUES, values).drop(_WEIGHTS)

    def save(self, folder: str) -> None:
        """Save the encoder to ``folder``, with weights as Parquet and metadata as JSON."""
        write_parquet(self.texts.table, f"{folder}/levels")
        metadata = {"numbers": self.numbers, "levels": self.texts.counts}
        write_json(self.texts.table.sparkSession, f"{folder}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        """Load an encoder written by `save`."""
        metadata = read_json(spark, f"{folder}/encoder.json")
        levels_df = spark.read.parquet(escape_glob(f"{folder}/levels"))
        return cls(metadata["numbers"], LevelWeights(levels_df, metadata["levels"]))


class FoldEncodings:
    """One encoding per held-out fold in ``left_out`` (None holds out nothing), all from one per-fold aggregation.

    Uninformative features are dropped: numeric features that are constant (counting missing as a distinct value), and
    categorical features with no level that occurs in at least two folds.
    """

    def __init__(
        self,
        examples: DataFrame,
        roles: ColumnRoles,
        split: SplitConfig,
        left_out: Sequence[int | None],
    ):
        """Fit the encodings on rows with a 0/1 target."""
        self._rows = examples.withColumn(FOLD, split.fold(roles))
        self._roles = roles
        self._split = split
        self._left_out = list(left_out)
        self.numbers, level_stats = run_concurrently(
            examples.sparkSession, self._varied, self._weigh_levels
        )
        self.rows, self._texts, self._shared_levels = level_stats

    def view(self, left_out: int | None) -> TrainingView:
        """Return the view of `blocks` for a model trained with fold ``left_out`` held out."""
        return TrainingView(
            [*self.numbers, *self._texts.counts],
            ("numbers", f"weights_{left_out}"),
            left_out,
        )

    def encoder(self, left_out: int | None) -> FeatureEncoder:
        """Return the inference-time encoder for a model trained with fold ``left_out`` held out."""
        weight_expr = f"array(weights[{self._first_weight(left_out) + self._split.folds}]) AS weights"
        levels_df = self._texts.table.selectExpr("feature", "level", weight_expr)
        return FeatureEncoder(self.numbers, LevelWeights(levels_df, self._texts.counts))

    def blocks(self, **extra_cols: Column) -> RowBlocks:
        """Pack the examples into blocks: numeric features (stored once), weights per encoding and ``extra_cols``."""
        row_id = F.col(ident(self._roles.row_id)).cast("long")
        example = struct(
            row_id.alias("id"),
            xxhash64(lit(f"{self._split.seed}:bagging"), row_id).alias("draw"),
            F.col(FOLD).cast("byte").alias("fold"),
            F.col(ident(self._roles.target)).cast("byte").alias("label"),
            *(col.alias(name) for name, col in extra_cols.items()),
            _to_double_array(self.numbers).alias("numbers"),
        )
        # Every join copies rows field by field, so pack the numeric features into a single field first.
        narrow_df = self._rows.select(
            example.alias(_EXAMPLE), FOLD, *map(ident, self._texts.counts)
        )
        encoded_df = self._shared_levels.attach(narrow_df).select(
            f"{_EXAMPLE}.*",
            *(
                _weights(f"{self._first_weight(fold)} + {FOLD}").alias(
                    f"weights_{fold}"
                )
                for fold in self._left_out
            ),
        )
        return RowBlocks.pack(
            encoded_df,
            self.rows,
            3 + len(self.numbers) + len(self._texts.counts) * len(self._left_out),
        )

    def _first_weight(self, left_out: int | None) -> int:
        """Return an encoding's offset in the weights array. Each has one weight per fold, then one for inference."""
        return self._left_out.index(left_out) * (self._split.folds + 1)

    def _varied(self) -> list[str]:
        """Return the non-constant numeric features. Most vary within a few rows; only the rest need a full scan."""
        numeric_cols = [
            name for name in self._roles.features if name not in self._roles.texts
        ]
        non_constant = _find_non_constant_columns(
            self._rows.limit(_FIRST_ROWS), numeric_cols
        )
        non_constant |= _find_non_constant_columns(
            self._rows, [name for name in numeric_cols if name not in non_constant]
        )
        return [name for name in numeric_cols if name in non_constant]

    def _weigh_levels(self) -> tuple[int, LevelWeights, LevelWeights]:
        """Return the row count, the WoE weights of all levels, and the weights of levels found in multiple folds.

        Training needs only the latter: a level found in a single fold has an out-of-fold weight of 0, like an unseen one.
        """
        target = ident(self._roles.target)
        folds = range(self._split.folds)
        fold_totals = sorted(
            self._rows.groupBy(FOLD).agg(F.count("*"), F.sum(target)).collect()
        )

        def build_woe_expr(*excluded_folds: int | None) -> str:
            included = [
                total for total in fold_totals if total[0] not in excluded_folds
            ]
            base_rate = (sum(total[2] for total in included) + 1) / (
                sum(total[1] for total in included) + 2
            )
            bad_terms, good_terms = (
                "".join(f"{prefix}{total[0]} + " for total in included)
                for prefix in ("bad", "good")
            )
            prior_bad = literal(PRIOR_ROWS * base_rate)
            prior_good = literal(PRIOR_ROWS * (1 - base_rate))
            return f"ln(({bad_terms}{prior_bad}) / {prior_bad} / (({good_terms}{prior_good}) / {prior_good}))"

        woe_exprs = [
            build_woe_expr(left_out, row_fold)
            for left_out in self._left_out
            for row_fold in (*folds, None)
        ]
        fold_labels = itertools.product(folds, enumerate(("good", "bad")))
        count_exprs = (
            f"count_if(fold = {fold} AND label = {label}) AS {prefix}{fold}"
            for fold, (label, prefix) in fold_labels
        )
        unpivoted_df = unpivot_text(
            self._rows, self._roles.texts, fold=FOLD, label=target
        )
        fold_count_expr = " + ".join(
            f"int(bad{fold} + good{fold} > 0)" for fold in folds
        )
        levels_df = unpivoted_df.groupBy("feature", F.col("value").alias("level")).agg(
            *map(expr, count_exprs)
        )
        levels_df = levels_df.selectExpr(
            "feature",
            "level",
            f"array({', '.join(woe_exprs)}) AS weights",
            f"{fold_count_expr} AS folds",
        )
        level_counts = {}
        if self._roles.texts:
            levels_df = materialize_as_parquet(levels_df)
            count_rows = (
                levels_df.groupBy("feature")
                .agg(F.count("*"), expr("count_if(folds > 1)"))
                .collect()
            )
            level_counts = {
                name: (count, shared_count)
                for name, count, shared_count in count_rows
                if shared_count
            }
        names = [name for name in self._roles.texts if name in level_counts]
        all_levels = LevelWeights(
            levels_df, {name: level_counts[name][0] for name in names}, len(woe_exprs)
        )
        shared_levels = LevelWeights(
            levels_df.where("folds > 1"),
            {name: level_counts[name][1] for name in names},
            len(woe_exprs),
        )
        return sum(total[1] for total in fold_totals), all_levels, shared_levels


def _find_non_constant_columns(rows: DataFrame, numbers: Sequence[str]) -> set[str]:
    is_non_constant = expr(
        "min(value) < max(value) OR count(value) NOT IN (0, count(*))"
    )
    results = (
        unpivot_indexed(rows, map(as_number, numbers), "DOUBLE")
        .groupBy("index")
        .agg(is_non_constant)
        .collect()
    )
    return {numbers[index] for index, varies in results if varies}


def _to_double_array(names: Collection[str]) -> Column:
    values = (f"coalesce({as_number(name)}, double('NaN'))" for name in names)
    return expr(f"CAST(array({', '.join(values)}) AS ARRAY<DOUBLE>)")


def _weights(index_expr: str) -> Column:
    return expr(
        f"transform({_WEIGHTS}, weights -> coalesce(weights[{index_expr}], 0D))"
    )
