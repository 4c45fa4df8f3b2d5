"""Tests for reading individual columns back from CSV output without schema inference."""

from tablewright.sources.csv_tables import read_written_csv, write_csv
from tests.support import collect_sorted_rows


def test_reads_string_columns_named_by_header_when_schema_is_omitted(spark, tmp_path):
    write_csv(
        spark.range(3, numPartitions=2).selectExpr("'a,\\nb' AS note", "id AS row_no"),
        f"{tmp_path}/notes.csv",
    )
    assert collect_sorted_rows(
        read_written_csv(spark, f"{tmp_path}/notes.csv").select("row_no")
    ) == [("0",), ("1",), ("2",)]
