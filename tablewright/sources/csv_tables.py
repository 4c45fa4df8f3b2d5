"""CSV table I/O: a lossless writer, its matching reader, and a reader with schema inference."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, min_by
from pyspark.sql.types import StructType

from tablewright.functions.csv_text import (
    infer_cell_type,
    infer_column_type,
    split_line,
    cast_cell,
)
from tablewright.functions.missing import nan_to_null_exprs
from tablewright.functions.sql import make_unique_names, ident, rewrite
from tablewright.roles import InputError
from tablewright.sources.csv_records import read_records, raise_on_invalid_rows
from tablewright.sources.files import escape_glob, get_overwrite_writer
from tablewright.sources.row_numbers import (
    SOURCE_POSITION_COLUMNS,
    add_row_numbers,
    validate_row_ids,
)

_BAD_QUOTING_MESSAGE = (
    "has a quote that is never closed, or one in the middle of a field"
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# `read_written_csv` reads each part file in a single task, so file size must be bounded.
_ROWS_PER_PART = 1_000_000


def write_csv(
    df: DataFrame, path: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Write a DataFrame as CSV part files, overwriting previous output, and return it read back from storage.

    Nulls, NaNs and empty strings are written as empty fields and read back as null; all other values round-trip
    unchanged. ``header`` may contain names that Spark columns cannot, such as two that differ only in case.
    """
    # Quote empty values in single-column output, since a blank line would be skipped on read.
    empty_value = '""' if len(df.columns) == 1 else ""
    output_df = rewrite(df, nan_to_null_exprs(df)).toDF(*(header or df.columns))
    writer = get_overwrite_writer(output_df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_PART
    )
    writer.csv(path, lineSep="\n", nullValue=empty_value, emptyValue=empty_value)
    return read_written_csv(df.sparkSession, path, df.schema)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read `write_csv` output, applying ``schema`` by position. Without a schema, all columns are strings."""
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return reader.csv(escape_glob(path), schema=schema)


def read_csv(
    spark: SparkSession, path: str, row_id: str = "row_id", line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or directory of part files, with missing values as nulls and a schema inferred from all rows.

    If the ``row_id`` column is absent, it is added as a 1-based row number in file order. Quoted fields may contain
    line breaks unless ``line_breaks`` is False; files are split across tasks in either case.

    No row or value is dropped silently. Malformed quoting, extra fields, mismatched headers across part files, and
    null or duplicate ``row_id`` values all raise an `InputError` that names the file.
    """
    df, has_row_id = read_csv_unchecked(spark, path, row_id, line_breaks)
    if has_row_id:
        validate_row_ids(df, row_id, path)
    return df


def read_csv_unchecked(
    spark: SparkSession,
    path: str,
    row_id: str,
    line_breaks: bool = True,
    as_text: bool = False,
) -> tuple[DataFrame, bool]:
    """Like `read_csv`, but skip ``row_id`` validation and also return whether the input already had that column.

    With ``as_text``, all input columns are read as strings and only empty fields become null.
    """
    records_df = read_records(spark, path, line_breaks)
    header = _read_header(records_df, path)
    records_df = records_df.withColumn("fields", F.expr(split_line("value")))
    column_types = _infer_column_types(records_df, header)
    has_row_id = row_id in header.fields
    row_number_col = (
        make_unique_names([row_id], taken=header.fields)[0] if has_row_id else row_id
    )
    cell_exprs = (f"get(fields, {index})" for index in range(len(column_types)))
    value_exprs = (
        f"nullif({cell}, '')" if as_text else cast_cell(cell, data_type)
        for cell, data_type in zip(cell_exprs, column_types)
    )
    column_names = make_unique_names(
        header.fields, taken=[row_number_col, *SOURCE_POSITION_COLUMNS]
    )
    select_exprs = (
        f"{expr} AS {ident(name)}" for expr, name in zip(value_exprs, column_names)
    )
    typed_df = records_df.selectExpr("_part", "_split", "_place", *select_exprs)
    df = add_row_numbers(typed_df, row_number_col, has_header=True)
    return df.drop(row_number_col) if has_row_id else df, has_row_id


def _read_header(records_df: DataFrame, path: str) -> Row:
    """Validate and return the header shared by all part files.

    The row holds the header ``fields``, the file count (``parts``) and each field's inferred cell type (``forms``).
    """
    first_records_df = (
        records_df.where("_split = 0")
        .groupBy("_part")
        .agg(min_by("value", "_place").alias("value"))
    )
    headers = (
        first_records_df.groupBy(F.expr(split_line("value")).alias("fields"))
        .agg(
            F.count("*").alias("parts"),
            F.min("_part").alias("file"),
            F.min("value").alias("text"),
        )
        .withColumn(
            "forms", F.expr(f"transform(fields, field -> {infer_cell_type('field')})")
        )
        .head(2)
    )
    if not headers:
        raise InputError(f"The CSV table {path} is empty.")
    for header in headers:
        if header.fields is None:
            raise InputError(f"The CSV file {header.file} {_BAD_QUOTING_MESSAGE}.")
        if "\r" in re.sub('"[^"]*"', "", header.text):
            raise InputError(
                f"The CSV file {header.file} ends its lines with carriage returns alone."
            )
    if len(headers) > 1:
        raise InputError(
            f"The CSV files {headers[0].file} and {headers[1].file} have different headers."
        )
    return headers[0]


def _infer_column_types(records_df: DataFrame, header: Row) -> list[str]:
    """Infer each column's data type and validate every record in the same scan."""
    num_columns = len(header.fields)
    cells_df = records_df.selectExpr(
        f"posexplode_outer(slice(fields, 1, {num_columns + 1})) AS (place, cell)"
    )
    type_counts: dict[int | None, Counter] = {}
    for index, cell_type, count in (
        cells_df.groupBy("place", F.expr(infer_cell_type("cell"))).count().collect()
    ):
        type_counts.setdefault(index, Counter())[cell_type] = count
    if None in type_counts:
        raise_on_invalid_rows(records_df.where("fields IS NULL"), _BAD_QUOTING_MESSAGE)
    if num_columns in type_counts:
        raise_on_invalid_rows(
            records_df.where(array_size("fields") > num_columns),
            "has lines with more fields than its header",
        )
    counts_without_header = (
        type_counts[index] - Counter({cell_type: header.parts})
        for index, cell_type in enumerate(header.forms)
    )
    return [
        infer_column_type(
            counts.keys() - {None}, has_rows=type_counts[0].total() > header.parts
        )
        for counts in counts_without_header
    ]
