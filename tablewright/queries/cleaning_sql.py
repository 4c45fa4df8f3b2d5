"""DuckDB SQL equivalents of the cleaning and encoding queries, processing one column at a time."""

from __future__ import annotations

import itertools

from tablewright.queries.csv_files_sql import MARKER_TO_NULL, NAN_TO_NULL_COLUMNS
from tablewright.queries.shared_sql import (
    COLUMN_TYPES,
    MEAN_EXPR,
    NUMBER,
    NUMERIC_FEATURES,
    STRING_FEATURES,
    render_per_column,
    fences,
    modes_sql,
    unpivot_numeric_sql,
    unpivot_string_sql,
)

_MODE = "(SELECT mode FROM modes WHERE feature = '{0}')"

NORMALIZE_NULLS = f"SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}, {render_per_column(MARKER_TO_NULL + ' AS {0}', STRING_FEATURES)}) FROM application_train"

IMPUTE_MEAN = f"""
    SELECT row_id, {render_per_column(f"coalesce({NUMBER}, avg({NUMBER}) OVER ()) AS {{0}}", NUMERIC_FEATURES)} FROM application_train"""

IMPUTE_MODE = f"""
    WITH modes AS {modes_sql(unpivot_string_sql())}
    SELECT row_id, {render_per_column(f"coalesce({{0}}, {_MODE}) AS {{0}}", STRING_FEATURES)} FROM application_train"""

IMPUTE_MOST_FREQUENT = f"""
    WITH modes AS {modes_sql(unpivot_numeric_sql())}
    SELECT row_id, {render_per_column(f"coalesce({NUMBER}, {_MODE}) AS {{0}}", NUMERIC_FEATURES)} FROM application_train"""

CAP_OUTLIERS = f"""
    SELECT row_id, {render_per_column("max(capped) FILTER (feature = '{0}') AS {0}", NUMERIC_FEATURES)}
    FROM (
        SELECT row_id, feature, CASE WHEN q3 > q1 AND value < lower_fence THEN lower_fence
                                     WHEN q3 > q1 AND value > upper_fence THEN upper_fence ELSE value END AS capped
        FROM {unpivot_numeric_sql()} JOIN {fences(unpivot_numeric_sql())} USING (feature))
    GROUP BY row_id"""

DEDUP_BY_KEY = "SELECT * FROM application_train QUALIFY row_id = min(row_id) OVER (PARTITION BY sk_id_curr)"

ONE_HOT_ENCODE = f"""
    WITH levels AS (
        SELECT feature, value AS level, list_position({list(STRING_FEATURES)}, feature) AS place
        FROM (SELECT DISTINCT feature, value FROM {unpivot_string_sql()} WHERE value IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY feature) BETWEEN 3 AND 50)
    SELECT row_id, string_agg(if(value = level, '1', '0'), '' ORDER BY place, level) AS bits,
        coalesce(list(feature || '_' || level ORDER BY place) FILTER (value = level), []) AS indicators
    FROM {unpivot_string_sql()} JOIN levels USING (feature) GROUP BY row_id"""

LABEL_CODE = "(dense_rank() OVER (ORDER BY coalesce({0}, 'nan')) - 1)"
LABEL_ENCODE = f"SELECT row_id, {render_per_column(LABEL_CODE + ' AS {0}', STRING_FEATURES)} FROM application_train"


def _drop_rare_nulls_sql(table: str, column: str) -> str:
    return f"SELECT * FROM {table} QUALIFY {column} IS NOT NULL OR 20 * count({column}) OVER () <= 19 * count(*) OVER ()"


_NUMERIC_COLUMN_PAIRS = list(itertools.pairwise(("target", *NUMERIC_FEATURES)))
_DROP_NULLS_CTES = ", ".join(
    f"after_{name} AS MATERIALIZED ({_drop_rare_nulls_sql(f'after_{prev}', name)})"
    for prev, name in _NUMERIC_COLUMN_PAIRS
)
_REMAINING_ROWS = f"after_{NUMERIC_FEATURES[-1]}"

DROP_NULL_ROWS = f"""
    WITH after_target AS (SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM application_train), {_DROP_NULLS_CTES}
    SELECT * FROM {_REMAINING_ROWS}"""


def _feature_stats_ctes(numeric_values_sql: str, string_values_sql: str) -> str:
    """Build CTEs that compute the per-feature statistics used by the cleaning rules from unpivoted values."""
    return f"""
    number_cells AS MATERIALIZED {numeric_values_sql},
    numbers AS MATERIALIZED (
        SELECT feature, count(*) AS n, count(*) - count(value) AS gaps, gaps > 0 AND 20 * gaps < n AS drops,
            {MEAN_EXPR} AS mean,
            count(*) FILTER (q3 > q1 AND value NOT BETWEEN lower_fence AND upper_fence) > 0 AS has_outliers
        FROM number_cells JOIN {fences("number_cells")} USING (feature) GROUP BY feature),
    texts AS MATERIALIZED (
        SELECT feature, mode, count(*) AS n, count(*) - count(value) AS gaps,
            if(count(DISTINCT value) BETWEEN 3 AND 50, list_distinct(list(value)), []) AS levels
        FROM {string_values_sql} LEFT JOIN {modes_sql(string_values_sql)} USING (feature) GROUP BY feature, mode)"""


_CELLS_BEFORE_DROP = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::DOUBLE AS value FROM after_{prev}"
    for prev, name in _NUMERIC_COLUMN_PAIRS
)

FITTED_CLEANING_CTES = f"""
    after_missing_ids AS ({_drop_rare_nulls_sql("application_train", "sk_id_curr")}),
    after_repeats AS (
        SELECT * FROM after_missing_ids QUALIFY sk_id_curr IS NULL
            OR row_id = min(row_id) OVER (PARTITION BY sk_id_curr)),
    after_target AS MATERIALIZED (SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM after_repeats WHERE target IS NOT NULL),
    {_DROP_NULLS_CTES},
    {_feature_stats_ctes(f"({_CELLS_BEFORE_DROP})", unpivot_string_sql(_REMAINING_ROWS))},
    filled AS (
        SELECT feature, if(drops, value, coalesce(value, mean)) AS value
        FROM number_cells JOIN numbers USING (feature) WHERE has_outliers),
    limits AS MATERIALIZED (SELECT * FROM {fences("filled")} WHERE q3 > q1)"""


def _apply_cleaning_sql(table: str) -> str:
    imputed = f"coalesce({NUMBER}, (SELECT mean FROM numbers WHERE feature = '{{0}}'))"
    lower, upper = (
        f"(SELECT {side}_fence FROM limits WHERE feature = '{{0}}')"
        for side in ("lower", "upper")
    )
    indicator = "if(list_contains((SELECT levels FROM texts WHERE feature = '{0}'), {0}), '{0}_' || {0}, NULL)"
    return f"""
        SELECT *, list_filter([{render_per_column(indicator, STRING_FEATURES)}], lambda name: name IS NOT NULL) AS indicators
        FROM (
            SELECT * REPLACE (
                {render_per_column(f"least(greatest({imputed}, {lower}), {upper}) AS {{0}}", NUMERIC_FEATURES)},
                {render_per_column("coalesce({0}, (SELECT mode FROM texts WHERE feature = '{0}')) AS {0}", STRING_FEATURES)})
            FROM {table})"""


CLEANED_ROWS = _apply_cleaning_sql(_REMAINING_ROWS)
CLEAN_TABLE = f"WITH {FITTED_CLEANING_CTES} {CLEANED_ROWS}"
APPLY_FITTED_CLEANING = (
    f"WITH {FITTED_CLEANING_CTES} {_apply_cleaning_sql('application_test')}"
)

CLEANING_AUDIT = f"""
    WITH {FITTED_CLEANING_CTES},
    sizes AS (
        SELECT (SELECT count(*) FROM application_train) AS given, (SELECT count(*) FROM after_missing_ids) AS with_id,
            (SELECT count(*) FROM after_repeats) AS firsts, (SELECT count(*) FROM after_target) AS labelled),
    turns AS (
        SELECT 'sk_id_curr' AS feature, firsts AS remaining FROM sizes
        UNION ALL SELECT 'target', labelled FROM sizes
        UNION ALL SELECT feature, n - if(drops, gaps, 0) FROM numbers
        UNION ALL SELECT feature, n FROM texts),
    actions AS (
        SELECT 'sk_id_curr' AS feature, 1 AS place, 'drop_nulls' AS action, given - with_id AS affected, with_id AS kept
            FROM sizes WHERE with_id < given
        UNION ALL BY NAME SELECT 'sk_id_curr' AS feature, 2 AS place, 'remove_duplicates_identifier' AS action,
            with_id - firsts AS affected FROM sizes WHERE firsts < with_id
        UNION ALL BY NAME SELECT 'target' AS feature, 1 AS place, 'drop_nulls' AS action, firsts - labelled AS affected
            FROM sizes WHERE labelled < firsts
        UNION ALL BY NAME SELECT feature, 1 AS place, if(drops, 'drop_nulls', 'impute_mean') AS action,
            if(mean IS NULL, 0, gaps) AS affected, if(drops, NULL, mean) AS fill_number FROM numbers WHERE gaps > 0
        UNION ALL BY NAME SELECT feature, 2 AS place, 'handle_outliers_iqr_capping' AS action, lower_fence, upper_fence,
            count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS affected
            FROM filled LEFT JOIN limits USING (feature) GROUP BY feature, lower_fence, upper_fence
        UNION ALL BY NAME SELECT feature, 1 AS place, 'impute_mode_or_category' AS action,
            if(mode IS NULL, 0, gaps) AS affected, mode AS fill_text FROM texts WHERE gaps > 0
        UNION ALL BY NAME SELECT feature, 2 AS place, 'one_hot_encode' AS action, len(levels)::INT AS new_columns
            FROM texts WHERE len(levels) > 0)
    SELECT (row_number() OVER (ORDER BY list_position({list(COLUMN_TYPES)}, feature), place))::INT AS step,
        feature AS column_name, coalesce(action, 'none') AS action, coalesce(affected, 0) AS rows_affected,
        coalesce(kept, remaining) AS rows_left, fill_number, fill_text, lower_fence, upper_fence, new_columns
    FROM turns LEFT JOIN actions USING (feature)"""

# The cleaning plan, excluding its free-text reasons.
PLANNED_ACTIONS = f"""
    WITH {_feature_stats_ctes(unpivot_numeric_sql(), unpivot_string_sql())},
    candidates AS (
        SELECT 'sk_id_curr' AS column_name, count(*) - count(sk_id_curr) AS null_count, [
            if(null_count > 0 AND 20 * null_count < count(*), 'drop_nulls', NULL),
            if(count(DISTINCT sk_id_curr) < count(sk_id_curr), 'remove_duplicates_identifier', NULL)] AS actions
        FROM application_train
        UNION ALL SELECT 'target', count(*) - count(target), [if(count(target) < count(*), 'drop_nulls', NULL)]
        FROM application_train
        UNION ALL SELECT feature, gaps, [
            CASE WHEN drops THEN 'drop_nulls' WHEN gaps > 0 THEN 'impute_mean' END,
            if(has_outliers, 'handle_outliers_iqr_capping', NULL)] FROM numbers
        UNION ALL SELECT feature, gaps, [
            if(gaps > 0, 'impute_mode_or_category', NULL), if(len(levels) > 0, 'one_hot_encode', NULL)] FROM texts)
    SELECT column_name, null_count, list_filter(actions, lambda action: action IS NOT NULL) AS actions
    FROM candidates"""
