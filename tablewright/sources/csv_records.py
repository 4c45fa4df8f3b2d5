"""Read records from CSV files of any size, including multiline records with quoted line breaks.

Files are always split across tasks at line boundaries. A line starts inside a quoted field if and only if an odd
number of quotes precedes it in its file, which requires only one count per file split to determine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    left,
    length,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from tablewright.operators.joins import broadcast_if_small
from tablewright.roles import InputError
from tablewright.runtime import materialize, materialize_as_parquet
from tablewright.sources.files import escape_glob
from tablewright.sources.row_numbers import SOURCE_POSITION_EXPRS

MAX_RECORD_BYTES = 2**26

_QUOTE_PARITY_EXPR = """(octet_length(value) - octet_length(replace(value, '"'))) & 1"""


def read_records(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read each non-empty record as ``value``, with the `SOURCE_POSITION_EXPRS` columns.

    With ``multiline``, line breaks inside quoted fields are preserved.
    """
    lines_df = spark.read.text(escape_glob(path), lineSep="\n")
    has_multiline_records = (
        multiline and not lines_df.where(f"{_QUOTE_PARITY_EXPR} = 1").isEmpty()
    )
    if has_multiline_records:
        records_df = _merge_multiline_records(
            materialize_as_parquet(
                lines_df.selectExpr(
                    *SOURCE_POSITION_EXPRS, "value", f"{_QUOTE_PARITY_EXPR} AS odd"
                )
            )
        )
    else:
        records_df = lines_df.where(~lines_df.value.isin("", "\r")).selectExpr(
            *SOURCE_POSITION_EXPRS, "value"
        )
    without_trailing_cr = when(
        records_df.value.endswith("\r"), left("value", length("value") - 1)
    )
    return records_df.withColumn(
        "value", without_trailing_cr.otherwise(records_df.value)
    )


def raise_on_invalid_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise an `InputError` naming the source file of one invalid row, if there are any."""
    if invalid_row := invalid_df.select("_part").first():
        raise InputError(f"The CSV file {invalid_row[0]} {message}.")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    splits_df = lines_df.groupBy("_part", "_split").agg(F.sum("odd").alias("own"))
    file_window = Window.partitionBy("_part")
    quote_count_cols = {
        "before": F.sum("own").over(file_window.orderBy("_split")) - col("own"),
        "total": F.sum("own").over(file_window),
    }
    splits_df = materialize(splits_df.withColumns(quote_count_cols))
    raise_on_invalid_rows(
        splits_df.where("total % 2 = 1"), "has a quote that is never closed"
    )

    split_window = Window.partitionBy("_part", "_split").orderBy("_place")
    tagged_df = lines_df.join(broadcast_if_small(splits_df), ["_part", "_split"])
    tagged_df = tagged_df.withColumn(
        "quotes", col("before") + F.sum("odd").over(split_window)
    )
    record_id_expr = "if(odd = 1 OR quotes % 2 = 1, (quotes + 1) DIV 2, NULL) AS record"
    tagged_df = materialize_as_parquet(
        tagged_df.selectExpr("_part", "_split", "_place", "value", record_id_expr)
    )

    lines_by_record = tagged_df.where("record IS NOT NULL").groupBy("_part", "record")
    sizes_df = lines_by_record.agg(F.sum(octet_length("value") + 1).alias("bytes"))
    raise_on_invalid_rows(
        sizes_df.where(sizes_df.bytes > MAX_RECORD_BYTES),
        f"has a quote left open for over {MAX_RECORD_BYTES} bytes",
    )
    multiline_df = lines_by_record.agg(
        sort_array(collect_list(struct("_split", "_place", "value"))).alias("lines")
    )
    first_line = multiline_df.lines[0]
    multiline_df = multiline_df.select(
        "_part",
        first_line["_split"],
        first_line["_place"],
        array_join("lines.value", "\n"),
    )
    single_line_df = tagged_df.where(
        tagged_df.record.isNull() & ~tagged_df.value.isin("", "\r")
    ).drop("record")
    return single_line_df.union(multiline_df).withColumn(
        "_place", row_number().over(split_window).cast("long")
    )
