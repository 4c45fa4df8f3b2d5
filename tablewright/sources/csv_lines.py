"""Parse and validate raw CSV lines held in a batch or streaming DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.csv_text import split_line
from tablewright.functions.missing import nullify_missing_markers
from tablewright.functions.sql import with_pushdown_barrier
from tablewright.operators.joins import lookup_join

CSV_SUFFIX = ".csv"


def parse_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty line and validate it against its file's header.

    ``files_df`` has ``file_name`` and ``header_text``; ``lines_df`` has ``line_id``, ``file_name`` and
    ``line_text``. Only lines from CSV files with a valid header are returned. ``status`` is ``ok``,
    ``bad_quoting`` or ``too_many_fields``. Valid lines get ``cells``, one per header field, null if missing.
    """
    headers_df = files_df.where(
        f"endswith(file_name, '{CSV_SUFFIX}') AND header_text != ''"
    ).selectExpr(
        "file_name", f"array_size({split_line('header_text')}) AS header_fields"
    )
    cells_expr = f"transform(sequence(0, header_fields - 1), place -> {nullify_missing_markers('get(fields, place)')})"
    return (
        lookup_join(lines_df.where("line_text != ''"), headers_df, ["file_name"])
        .where("header_fields IS NOT NULL")
        .withColumn("fields", with_pushdown_barrier(expr(split_line("line_text"))))
        .selectExpr(
            "line_id",
            "file_name",
            "line_text",
            """CASE WHEN fields IS NULL THEN 'bad_quoting'
                    WHEN array_size(fields) > header_fields THEN 'too_many_fields'
                    ELSE 'ok' END AS status""",
            "array_size(fields) AS n_fields",
            "header_fields",
            f"CASE WHEN array_size(fields) <= header_fields THEN {cells_expr} END AS cells",
        )
    )


def find_malformed_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the malformed CSV lines, each with a ``reason``, so that they can be repaired."""
    return (
        parse_lines(files_df, lines_df)
        .where("status != 'ok'")
        .selectExpr(
            "line_id", "file_name", "status AS reason", "n_fields", "header_fields"
        )
    )
