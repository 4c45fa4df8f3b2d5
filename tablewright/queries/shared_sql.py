"""Shared DuckDB SQL fragments for queries on the lender's tables."""

from __future__ import annotations

from collections.abc import Iterable

# Schema of the labelled applications: column names and physical types, in table order.
COLUMN_TYPES = {
    "row_id": "integer",
    "sk_id_curr": "integer",
    "target": "integer",
    "applied_at": "datetime",
    "amt_income": "float",
    "amt_loan": "float",
    "amt_instalment": "float",
    "amt_purchase": "float",
    "amt_savings": "float",
    "amt_legacy_fee": "float",
    "cnt_dependants": "integer",
    "cnt_open_loans": "integer",
    "cnt_late_payments": "integer",
    "days_since_birth": "integer",
    "days_in_job": "integer",
    "days_at_address": "integer",
    "hour_applied": "integer",
    "rate_interest": "float",
    "rate_down_payment": "float",
    "score_bureau_a": "float",
    "score_bureau_b": "float",
    "score_bureau_c": "float",
    "index_area_wealth": "float",
    "index_area_density": "float",
    "index_device_trust": "float",
    "flag_has_phone": "integer",
    "flag_id_checked": "integer",
    "flag_consent": "integer",
    "product_type": "string",
    "gender_type": "string",
    "flag_has_vehicle": "string",
    "income_source_type": "string",
    "schooling_type": "string",
    "household_status": "string",
    "trade_cat": "string",
    "region_cat": "string",
    "employer_sector_type": "string",
    "payment_mode": "string",
    "partner_code": "string",
    "officer_note": "string",
}
FEATURES = tuple(COLUMN_TYPES)[4:]
NUMERIC_FEATURES = tuple(name for name in FEATURES if COLUMN_TYPES[name] != "string")
STRING_FEATURES = tuple(name for name in FEATURES if COLUMN_TYPES[name] == "string")

LABELLED_ROWS = "(SELECT * FROM application_train WHERE target IS NOT NULL)"

# Use isnan() rather than a comparison, which DuckDB can prune because Parquet statistics exclude NaN.
NUMBER = "if(isnan({0}::DOUBLE), NULL, {0}::DOUBLE)"

# Mean of ``value``. Constant columns are special-cased to avoid floating-point summation error.
MEAN_EXPR = "if(min(value) = max(value), min(value), avg(value))"


def render_per_column(
    template: str, names: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per name, substituting it for every ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def unpivot_numeric_sql(table: str = "application_train", keep: str = "row_id") -> str:
    """Build a subquery that unpivots the numeric features to long format, converting NaN to null."""
    return _cells(table, keep, NUMERIC_FEATURES, NUMBER)


def unpivot_string_sql(table: str = "application_train", keep: str = "row_id") -> str:
    """Build a subquery that unpivots the string features to long format."""
    return _cells(table, keep, STRING_FEATURES, "{0}")


def modes_sql(unpivoted_sql: str) -> str:
    """Build a subquery that returns each feature's ``mode``, breaking ties by the smallest value."""
    return f"""(
        SELECT feature, first(value ORDER BY n DESC, value) AS mode
        FROM (SELECT feature, value, count(*) AS n FROM {unpivoted_sql} WHERE value IS NOT NULL GROUP BY ALL)
        GROUP BY feature)"""


def fences(unpivoted_sql: str, keys: str = "feature", value_col: str = "value") -> str:
    """Build a subquery that returns interpolated quartiles and IQR outlier fences per key."""
    return f"""(
        SELECT {keys}, quantile_cont({value_col}, 0.25) AS q1, quantile_cont({value_col}, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {unpivoted_sql} GROUP BY {keys})"""


def _cells(table: str, keep: str, columns: Iterable[str], value_template: str) -> str:
    feature_literals = render_per_column("'{0}'", columns)
    return f"(SELECT {keep}, unnest([{feature_literals}]) AS feature, unnest([{render_per_column(value_template, columns)}]) AS value FROM {table})"
