"""DuckDB SQL equivalents of the CSV validation and export queries."""

from __future__ import annotations

from tablewright.functions.missing import MISSING_MARKERS
from tablewright.queries.shared_sql import (
    COLUMN_TYPES,
    NUMBER,
    STRING_FEATURES,
    render_per_column,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def fields(line: str) -> str:
    """Build a SQL expression that splits a CSV line into unquoted fields, or is null if the quoting is malformed."""
    return f"""CASE WHEN regexp_full_match({line}, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{_FIELD_PATTERN},', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END"""


MARKER_TO_NULL = f"if({{0}} IN {MISSING_MARKERS}, NULL, {{0}})"
NAN_TO_NULL_COLUMNS = render_per_column(
    NUMBER + " AS {0}",
    (name for name, datatype in COLUMN_TYPES.items() if datatype == "float"),
)

PARSED_LINES = f"""(
    SELECT *, CASE WHEN fields IS NULL THEN 'bad_quoting' WHEN len(fields) > len(header) THEN 'too_many_fields'
                   ELSE 'ok' END AS status
    FROM (
        SELECT line_id, file_name, {fields("line_text")} AS fields, {fields("header_text")} AS header
        FROM landing_lines JOIN landing_files USING (file_name)
        WHERE ends_with(file_name, '.csv') AND header_text != '' AND line_text != '')
    WHERE header IS NOT NULL)"""

MALFORMED_LINE_REPORT = f"""
    SELECT line_id, file_name, status AS reason, len(fields)::INT AS n_fields, len(header)::INT AS header_fields
    FROM {PARSED_LINES} WHERE status != 'ok'"""

CSV_EXPORT = f"""SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}, {render_per_column("nullif({0}, '') AS {0}", STRING_FEATURES)}) FROM application_train"""

_TYPE_CODES = " || ".join(
    f"if(count({name}) = 0, 'f', '{datatype[0] if datatype in ('integer', 'float') else 's'}')"
    for name, datatype in COLUMN_TYPES.items()
)

CSV_MULTILINE_READ = f"""
    WITH cells AS (SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}, {render_per_column(MARKER_TO_NULL + " AS {0}", STRING_FEATURES)}) FROM application_train)
    SELECT *, (SELECT {_TYPE_CODES} FROM cells) AS datatypes FROM cells"""
