"""Column roles (keys, target and features) and input validation."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablewright.functions.datatypes import NUMBER_TYPES, simple_types
from tablewright.functions.missing import nan_to_null_exprs


class InputError(ValueError):
    """Invalid job input: a table is missing, empty or lacks a column, or an output path already exists."""


@dataclass(frozen=True)
class KeyColumns:
    """Columns that are never used as features.

    ``row_id`` is a unique, non-null integer that defines the row order. ``identifiers`` are
    business keys, which are deduplicated during cleaning.
    """

    row_id: str = "row_id"
    target: str = "target"
    identifiers: tuple[str, ...] = ()


@dataclass(frozen=True)
class ColumnRoles(KeyColumns):
    """Key columns plus feature columns grouped by type.

    ``numbers``, ``texts`` and ``flags`` hold the numeric, string and boolean features. ``features``
    holds all of them in schema order.
    """

    features: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, keys: KeyColumns = KeyColumns()) -> ColumnRoles:
        """Infer roles from the schema, treating every non-key numeric, string or boolean column as a feature."""
        types = simple_types(df)
        non_key_cols = [
            name
            for name in types
            if name not in (keys.row_id, keys.target, *keys.identifiers)
        ]

        def filter_by_type(*dtypes: str) -> tuple[str, ...]:
            return tuple(name for name in non_key_cols if types[name] in dtypes)

        return cls(
            keys.row_id,
            keys.target,
            keys.identifiers,
            features=filter_by_type(*NUMBER_TYPES, "string", "boolean"),
            numbers=filter_by_type(*NUMBER_TYPES),
            texts=filter_by_type("string"),
            flags=filter_by_type("boolean"),
        )

    @classmethod
    def from_json(cls, data: Mapping[str, str | list[str]]) -> ColumnRoles:
        """Deserialize the roles saved with a fitted model."""
        return cls(
            **{
                name: value if isinstance(value, str) else tuple(value)
                for name, value in data.items()
            }
        )

    def only(self, features: Collection[str]) -> ColumnRoles:
        """Return a copy restricted to the given features."""
        groups = ("features", "numbers", "texts", "flags")
        filtered = {
            group: tuple(name for name in getattr(self, group) if name in features)
            for group in groups
        }
        return replace(self, **filtered)


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise an `InputError` listing any required columns missing from the DataFrame."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise InputError(
            f"The input has no column {', '.join(map(repr, missing_cols))}; it has {df.columns}."
        )


def labelled_rows(df: DataFrame, keys: KeyColumns) -> DataFrame:
    """Return the rows whose target is neither null nor NaN."""
    require_columns(df, keys.target)
    return df.where(f"{nan_to_null_exprs(df)[keys.target]} IS NOT NULL")
