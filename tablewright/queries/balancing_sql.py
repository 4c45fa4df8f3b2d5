"""DuckDB SQL reference queries for the class distribution and the prepared feature table."""

from __future__ import annotations

from tablewright.queries.cleaning_sql import LABEL_CODE
from tablewright.queries.shared_sql import (
    LABELLED_ROWS,
    NUMBER,
    NUMERIC_FEATURES,
    STRING_FEATURES,
    render_per_column,
    modes_sql,
    unpivot_numeric_sql,
)

CLASS_DISTRIBUTION = f"""
    SELECT label, n, n / sum(n) OVER () AS share, max(n) OVER () / min(n) OVER () AS ratio,
        ratio > 4 AS needs_undersampling, ratio > 1.5 AS needs_oversampling
    FROM (SELECT target AS label, count(*) AS n FROM {LABELLED_ROWS} GROUP BY target)"""

PREPARE_FEATURES = f"""
    WITH modes AS {modes_sql(unpivot_numeric_sql(LABELLED_ROWS))}
    SELECT row_id,
        {render_per_column(f"coalesce({NUMBER}, (SELECT mode FROM modes WHERE feature = '{{0}}')) AS {{0}}", NUMERIC_FEATURES)},
        {render_per_column(LABEL_CODE + "::DOUBLE AS {0}", STRING_FEATURES)},
        target
    FROM {LABELLED_ROWS}"""
