"""SQL expressions for validating and parsing CSV lines and inferring their field types.

Fields are comma-separated and may be enclosed in double quotes, with inner quotes escaped by doubling. Backslash
is not an escape character. The regexes use possessive quantifiers to avoid backtracking on long fields.
"""

from __future__ import annotations

from collections.abc import Collection

from tablewright.functions.missing import MISSING_MARKERS, nullify_missing_markers
from tablewright.functions.sql import literal

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?,'

# Regex for each cell type, narrowest first; a cell that matches none is a string.
_CELL_TYPE_PATTERNS = {
    "integer": r"\A[+-]?[0-9]{1,18}\z",
    "float": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "boolean": r"\A(?i:true|false)\z",
}
_SPARK_TYPES = {
    "integer": "BIGINT",
    "float": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "STRING",
}


def split_line(line: str) -> str:
    """Split a line into an array of unquoted, untrimmed fields; null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), {literal(_NEXT_FIELD)}, 1)"
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN regexp_like({line}, {literal(_LINE)}) THEN transform({raw_fields}, field -> replace(field, '""', '"'))
    END"""


def infer_cell_type(cell: str) -> str:
    """Infer a cell's type as ``integer``, ``float``, ``boolean`` or ``string``; null if the value is missing."""
    markers = ", ".join(map(literal, MISSING_MARKERS))
    when_clauses = " ".join(
        f"WHEN regexp_like({cell}, {literal(pattern)}) THEN '{cell_type}'"
        for cell_type, pattern in _CELL_TYPE_PATTERNS.items()
    )
    return f"CASE WHEN {cell} IS NULL OR {cell} IN ({markers}) THEN NULL {when_clauses} ELSE 'string' END"


def infer_column_type(cell_types: Collection[str], has_rows: bool) -> str:
    """Return the narrowest type compatible with all of a column's cell types.

    A column with only missing values is ``float``; a column with no rows is ``string``.
    """
    if not cell_types:
        return "float" if has_rows else "string"
    if len(cell_types) == 1:
        return next(iter(cell_types))
    return "float" if set(cell_types) == {"integer", "float"} else "string"


def cast_cell(cell: str, datatype: str) -> str:
    """Cast a cell to its column's type; null if the value is missing."""
    return f"try_cast({nullify_missing_markers(cell)} AS {_SPARK_TYPES[datatype]})"
