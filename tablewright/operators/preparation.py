"""Label encoding and imputation that turn labelled rows into numeric features for distance calculations."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.missing import as_number, nan_to_null_exprs
from tablewright.functions.sql import ident, rewrite
from tablewright.operators.cleaning.model import fill_null_sql
from tablewright.operators.exploration import compute_modes
from tablewright.operators.label_codes import LabelEncoder
from tablewright.operators.reshape import unpivot_numeric
from tablewright.roles import ColumnRoles, labelled_rows, require_columns
from tablewright.runtime import repartition_if_small, run_concurrently
from tablewright.sources.files import read_json, write_json

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparationModel:
    """A label encoder for string features and the mode of each numeric feature that had missing values.

    ``empty_features`` were entirely missing: they stay null and are excluded from distance calculations.
    """

    roles: ColumnRoles
    codes: LabelEncoder
    fills: Mapping[str, float]
    empty_features: list[str]
    unlabelled_rows: int

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> PreparationModel:
        """Fit the label encoder and imputation values on the rows that have a target."""
        require_columns(df, roles.row_id, roles.target)
        labelled_df = labelled_rows(df, roles)
        encoder, (fill_values, empty_features, unlabelled_count) = run_concurrently(
            df.sparkSession,
            lambda: LabelEncoder.fit(labelled_df, roles.texts),
            lambda: _fit_numeric_imputation(df, roles),
        )
        if unlabelled_count:
            log.warning(
                "Leaving out %d rows without a %s", unlabelled_count, roles.target
            )
        if empty_features:
            log.warning(
                "Leaving out features without any value: %s", ", ".join(empty_features)
            )
        return cls(roles, encoder, fill_values, empty_features, unlabelled_count)

    @property
    def usable_roles(self) -> ColumnRoles:
        """The column roles, excluding features that are entirely missing."""
        return self.roles.only(set(self.roles.features) - set(self.empty_features))

    def apply(self, df: DataFrame) -> DataFrame:
        """Encode and impute the features as doubles. Other columns pass through unchanged."""
        feature_exprs = {
            name: fill_null_sql(as_number(name), self.fills.get(name))
            for name in self.roles.features
        }
        return rewrite(self.codes.apply(df), feature_exprs)

    def save(self, path: str) -> None:
        """Save the model to a directory."""
        self.codes.save(f"{path}/codes")
        params = {name: value for name, value in vars(self).items() if name != "codes"}
        write_json(
            self.codes.levels.sparkSession,
            f"{path}/fills.json",
            params | {"roles": asdict(self.roles)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreparationModel:
        """Load a model written by `save`."""
        params = read_json(spark, f"{path}/fills.json")
        roles = ColumnRoles.from_json(params.pop("roles"))
        return cls(roles, LabelEncoder.load(spark, f"{path}/codes"), **params)


def prepare_features(
    df: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, PreparationModel]:
    """Return the labelled rows (row ID, prepared features and target, in that order) and the fitted model."""
    model = PreparationModel.fit(df, roles)
    projected_df = labelled_rows(df, roles).selectExpr(
        *map(ident, (roles.row_id, *roles.features, roles.target))
    )
    return model.apply(repartition_if_small(projected_df)), model


def _fit_numeric_imputation(
    df: DataFrame, roles: ColumnRoles
) -> tuple[dict[str, float], list[str], int]:
    numeric_cols = [*roles.numbers, *roles.flags]
    target_sql = nan_to_null_exprs(df)[roles.target]
    count_exprs = (
        f"count(if({target_sql} IS NULL, NULL, {as_number(name)}))"
        for name in numeric_cols
    )
    row_count, labelled_count, *non_null_counts = df.selectExpr(
        "count(*)", f"count({target_sql})", *count_exprs
    ).first()
    cols_to_impute = [
        name
        for name, count in zip(numeric_cols, non_null_counts)
        if 0 < count < labelled_count
    ]
    fill_values = compute_modes(
        unpivot_numeric(labelled_rows(df, roles), cols_to_impute)
    )
    return (
        fill_values,
        [name for name, count in zip(numeric_cols, non_null_counts) if not count],
        row_count - labelled_count,
    )
