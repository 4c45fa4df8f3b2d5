"""Queries that validate raw CSV lines in the landing zone and export CSV for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.datatypes import simple_types
from tablewright.functions.sql import ident, literal
from tablewright.runtime import new_work_dir, repartition_if_small
from tablewright.sources.csv_lines import find_malformed_lines
from tablewright.sources.csv_tables import read_csv, write_csv
from tablewright.sources.lender import LABELLED, read_table


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines that prevent a landing file from being parsed."""
    return find_malformed_lines(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "landing_lines"),
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the applications to CSV, overwrite that export, and return the rows read back."""
    df = repartition_if_small(read_table(spark, data_dir, LABELLED))
    path = new_work_dir(spark, "export")
    write_csv(df, path)
    return write_csv(df, path)


def csv_multiline_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the applications, whose notes contain line breaks, through CSV with schema inference.

    ``datatypes`` holds the first letter of each inferred type; the values are cast back to their original types.
    """
    df = repartition_if_small(read_table(spark, data_dir, LABELLED))
    path = new_work_dir(spark, "export")
    write_csv(df, path)
    inferred_df = read_csv(spark, path)
    target_types = {
        ident(name): "bigint" if datatype == "int" else datatype
        for name, datatype in df.dtypes
    }
    cast_exprs = (
        f"CAST({name} AS {datatype}) AS {name}"
        for name, datatype in target_types.items()
    )
    type_codes = "".join(datatype[0] for datatype in simple_types(inferred_df).values())
    return inferred_df.selectExpr(*cast_exprs, f"{literal(type_codes)} AS datatypes")
