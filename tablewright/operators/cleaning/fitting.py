"""Rule-based cleaning of a whole table, using a number of scans that does not grow with the column count."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.missing import as_number
from tablewright.functions.sql import ident, literal
from tablewright.operators.cleaning import rules as action
from tablewright.operators.cleaning.model import CleaningModel, fill_null_sql
from tablewright.operators.cleaning.rules import CleaningConfig, ColumnPlan, ColumnKind
from tablewright.operators.cleaning.turns import Turns, take_turns, without_turns
from tablewright.operators.exploration import collect_most_frequent
from tablewright.operators.quantiles import summarize
from tablewright.operators.reshape import cells
from tablewright.roles import ColumnRoles
from tablewright.runtime import create_small_df, repartition_if_small, run_concurrently

AUDIT_SCHEMA = (
    "step int, column_name string, action string, rows_affected bigint, rows_left bigint, "
    "fill_number double, fill_text string, lower_fence double, upper_fence double, new_columns int"
)


class _AuditEntry(NamedTuple):
    column_name: str
    action: str
    rows_affected: int
    rows_left: int
    fill_number: float | None = None
    fill_text: str | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None
    new_columns: int | None = None


@dataclass(frozen=True)
class CleaningResult:
    """The result of cleaning one table: the retained rows, the fitted model and an audit trail."""

    turns: Turns

    @property
    def model(self) -> CleaningModel:
        """The fitted cleaning model, which can be applied to `survivors` or to new rows."""
        return CleaningModel(self.turns.plans)

    @property
    def rows_given(self) -> int:
        """The input row count before cleaning."""
        return (
            self.turns.plans[0].rows if self.turns.plans else self.turns.marked.count()
        )

    def survivors(self) -> DataFrame:
        """Return the retained rows with their original values."""
        return self.turns.survivors()

    def table(self) -> DataFrame:
        """Return the cleaned table."""
        return self.model.apply(self.survivors())

    def audit(self) -> DataFrame:
        """Return every action in execution order, with its affected row count and the values it used."""
        clipped_counts = self._count_clipped()
        entries = (
            entry
            for plan in self.turns.plans
            for entry in _build_audit_entries(plan, clipped_counts.get(plan.name, 0))
        )
        rows = [(step, *entry) for step, entry in enumerate(entries, start=1)]
        return create_small_df(self.turns.marked.sparkSession, rows, AUDIT_SCHEMA)

    def _count_clipped(self) -> dict[str, int]:
        count_exprs = {}
        for plan in self.turns.plans:
            if plan.limits:
                fill_value = plan.fill if action.IMPUTE_MEAN in plan.actions else None
                value_expr = self.turns.at_turn(
                    plan.name, fill_null_sql(as_number(plan.name), fill_value)
                )
                count_exprs[plan.name] = (
                    f"count_if({value_expr} NOT BETWEEN {' AND '.join(map(literal, plan.limits))})"
                )
        return (
            dict(
                zip(
                    count_exprs,
                    self.turns.marked.selectExpr(*count_exprs.values()).first(),
                )
            )
            if count_exprs
            else {}
        )


def clean_table(
    df: DataFrame, roles: ColumnRoles, config: CleaningConfig = CleaningConfig()
) -> CleaningResult:
    """Clean the identifier, target and feature columns from left to right.

    Each column is evaluated on the rows retained after cleaning earlier columns. Other columns pass through unchanged.
    """
    return clean_columns(df, _get_column_kinds(df, roles), roles.row_id, config)


def clean_columns(
    df: DataFrame,
    column_kinds: Mapping[str, ColumnKind],
    row_id: str,
    config: CleaningConfig = CleaningConfig(),
    likely_keys: Collection[str] = (),
) -> CleaningResult:
    """Clean only the columns in ``column_kinds``, in that order. Deduplication keeps the lowest ``row_id``.

    ``likely_keys`` are features that are cleaned as identifiers if they contain duplicates, and are never
    one-hot encoded.
    """
    repartitioned_df = repartition_if_small(df)
    filter_state = take_turns(
        repartitioned_df,
        column_kinds,
        row_id,
        config,
        likely_keys,
        is_small=repartitioned_df is not df,
    )
    return CleaningResult(_complete_column_plans(filter_state, config, likely_keys))


def build_cleaning_plan(
    df: DataFrame,
    roles: ColumnRoles,
    config: CleaningConfig = CleaningConfig(),
    stored_profiles: DataFrame | None = None,
) -> DataFrame:
    """Build a data quality report of the ``actions`` each uncleaned column needs and the ``reasons`` for skipping others.

    If ``stored_profiles`` is given, ``nulls_stale`` flags columns whose stored null count is missing
    or out of date. The plan itself is always computed from the data.
    """
    plans = _complete_column_plans(
        without_turns(df, _get_column_kinds(df, roles)), config
    ).plans
    report_df = create_small_df(
        df.sparkSession,
        [(plan.name, plan.missing, plan.actions, plan.reasons) for plan in plans],
        "column_name string, null_count bigint, actions array<string>, reasons array<string>",
    )
    if stored_profiles is None:
        return report_df
    stored_nulls_df = stored_profiles.selectExpr(
        "column_name", "null_count AS stored_nulls"
    )
    stale_expr = "stored_nulls IS DISTINCT FROM null_count AS nulls_stale"
    return report_df.join(stored_nulls_df, "column_name", "left").selectExpr(
        *report_df.columns, stale_expr
    )


def _get_column_kinds(df: DataFrame, roles: ColumnRoles) -> dict[str, ColumnKind]:
    column_kinds = (
        dict.fromkeys(roles.numbers, ColumnKind.NUMBER)
        | dict.fromkeys(roles.texts, ColumnKind.TEXT)
        | dict.fromkeys(roles.identifiers, ColumnKind.IDENTIFIER)
        | {roles.target: ColumnKind.TARGET}
    )
    return {name: column_kinds[name] for name in df.columns if name in column_kinds}


def _complete_column_plans(
    filter_state: Turns, config: CleaningConfig, likely_keys: Collection[str] = ()
) -> Turns:
    """Profile each feature on the rows remaining at its cleaning step and complete the plans."""
    numeric_plans = [
        plan for plan in filter_state.plans if plan.kind == ColumnKind.NUMBER
    ]
    numeric_exprs = {
        plan.name: filter_state.at_turn(plan.name, as_number(plan.name))
        for plan in numeric_plans
    }
    imputed_counts = {
        plan.name: plan.missing
        for plan in numeric_plans
        if not config.drops_rows(plan.kind, plan.rows, plan.missing)
    }
    text_exprs = {
        plan.name: filter_state.at_turn(plan.name, ident(plan.name))
        for plan in filter_state.plans
        if plan.kind == ColumnKind.TEXT
    }
    summaries, most_frequent = run_concurrently(
        filter_state.marked.sparkSession,
        lambda: summarize(filter_state.marked, numeric_exprs, filled=imputed_counts),
        lambda: collect_most_frequent(
            cells(filter_state.marked, text_exprs, "STRING"), config.max_levels + 1
        ),
    )
    for plan in filter_state.plans:
        if plan.kind == ColumnKind.NUMBER:
            config.plan_number(plan, summaries[plan.name])
        elif plan.kind == ColumnKind.TEXT:
            config.plan_text(
                plan, most_frequent.get(plan.name, []), is_key=plan.name in likely_keys
            )
        else:
            config.plan_key(plan)
    return filter_state


def _build_audit_entries(plan: ColumnPlan, clipped_count: int) -> Iterator[_AuditEntry]:
    imputed_count = 0 if plan.fill is None else plan.missing
    lower, upper = plan.limits or (None, None)
    details = {
        action.DROP_NULLS: {
            "rows_affected": plan.missing,
            "rows_left": plan.rows - plan.missing,
        },
        action.REMOVE_DUPLICATES: {"rows_affected": plan.repeats},
        action.IMPUTE_MEAN: {"rows_affected": imputed_count, "fill_number": plan.fill},
        action.IMPUTE_MODE: {"rows_affected": imputed_count, "fill_text": plan.fill},
        action.CAP_OUTLIERS: {
            "rows_affected": clipped_count,
            "lower_fence": lower,
            "upper_fence": upper,
        },
        action.ONE_HOT_ENCODE: {"new_columns": len(plan.levels)},
    }
    for action_name in plan.actions or ["none"]:
        yield _AuditEntry(plan.name, action_name, 0, plan.rows_left)._replace(
            **details.get(action_name, {})
        )
