"""Tests for reading, validating, cleaning and writing CSV files."""

import csv
import datetime
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.functions.csv_text import split_line
from tablewright.roles import InputError
from tablewright.runtime import create_small_df
from tablewright.sources.csv_lines import find_malformed_lines
from tablewright.sources.csv_tables import read_csv, write_csv
from tablewright.sources.tables import load_table, read_data_dictionary
from tests.support import collect_sorted_rows

# Synthetic test files; several are deliberately malformed.
FILES = {
    "good [1].csv": '\ufeffid,"",x,X,flag,none,big\r\n1,a,NA,"q,""1""",TRUE,,1234567890123456789\r\n\r\n'
    "+2,\\,2.5e1, 3,false,null,1\r\n \r\n",
    "repeats_header.csv": "a\n1\na\n",
    "header_only.csv": "a,b",
    "empty.csv": "",
    "blank_header.csv": "\n1,2\n",
    "bad_header.csv": 'a,"b\n1,2\n',
    "open_quote.csv": 'a,b\n1,"2\n',
    "surplus.csv": "a,b\n1,2,\n",
    "notes.CSV": "a\n1\n",
}
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def test_load_table_adds_missing_row_ids_to_parquet(spark, tmp_path, many_partitions):
    pq.write_table(
        pa.table({"n": range(1, 3001)}), tmp_path / "t.parquet", row_group_size=500
    )
    assert collect_sorted_rows(load_table(spark, f"{tmp_path}/t.parquet")) == [
        (n, n) for n in range(1, 3001)
    ]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text(',"\\ aé💳\u2028', max_size=5), min_size=1, max_size=4),
        min_size=60,
        max_size=80,
    )
)
def test_split_line_parses_csv_writer_output(spark, records):
    records = [*records, ['"",' * 20_000, "end"]]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = create_small_df(
        spark, zip(buffer.getvalue().split("\n")[:-1]), "line string"
    )
    assert [
        row[0] for row in lines_df.selectExpr(split_line("line")).collect()
    ] == records


def test_reports_malformed_lines(spark):
    # Synthetic test lines; all but the first two are deliberately malformed.
    lines = ["1", '"1,2",3', "1,2,", 'a"b,1', '"a"b,1', ' "a",1']
    lines_df = create_small_df(
        spark,
        [(i, "f.csv", line) for i, line in enumerate(lines)],
        "line_id long, file_name string, line_text string",
    )
    report_df = find_malformed_lines(
        create_small_df(
            spark, [("f.csv", "a,b")], "file_name string, header_text string"
        ),
        lines_df,
    )
    assert collect_sorted_rows(report_df.select("line_id", "reason", "n_fields")) == [
        (2, "too_many_fields", 3),
        *[(line_id, "bad_quoting", None) for line_id in (3, 4, 5)],
    ]


@FAST_HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.text(',"\\ \r\n\t#aé💳', max_size=6), st.floats(allow_nan=False)),
        min_size=60,
        max_size=80,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, values):
    timestamp = datetime.datetime(2025, 3, 30, 2, 30, 0, 123456)
    edge_cases = [
        "NA",
        '"',
        '""',
        "\r",
        "a\r\nb",
        "\n",
        " ",
        "\\",
        '\\"',
        "\x00",
        "a\x00,b",
        "\ufeffa",
        "x" * 50_000,
        None,
    ]
    rows = [
        (text, i, number, timestamp)
        for i, (text, number) in enumerate(
            [*values, *((text, 5e-324) for text in edge_cases)]
        )
    ]
    df = create_small_df(
        spark, rows, "text string, id int, number double, moment timestamp_ntz"
    )
    written_df = write_csv(df, str(tmp_path_factory.mktemp("export") / "t.csv"))
    assert sorted(map(tuple, written_df.collect()), key=lambda row: row[1]) == [
        (text or None, *rest) for text, *rest in rows
    ]


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "mine.csv").write_text("a\n1\n")
    for path in (tmp_path, tmp_path / "mine.csv"):
        with pytest.raises(InputError, match="not replaced"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "mine.csv").read_text() == "a\n1\n"


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    written_df = write_csv(
        create_small_df(spark, [(1.0,), (None,), (float("nan"),)], "a double"),
        f"{tmp_path}/t.csv",
    )
    assert collect_sorted_rows(written_df) == [(None,), (None,), (1.0,)]


def test_read_csv_preserves_existing_row_ids_and_line_breaks(spark, tmp_path):
    (tmp_path / "t.csv").write_text('row_id,a,b\n7,1,"x\ny"\n9,NA,z\n8, ,z\n5,2.5,\n')
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/t.csv")) == [
        (5, 2.5, None),
        (7, 1.0, "x\ny"),
        (8, None, "z"),
        (9, None, "z"),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        # Synthetic test files, each deliberately malformed.
        ("", "is empty"),
        ("a,b\n1\n1,2,3\n", "t.csv has lines with more fields"),
        ('a,b\n1,"x\n' + "2,y\n" * 1000, "t.csv has a quote that is never closed"),
        ('a,b\n1,"x\n2,y\n3,"z\n', "t.csv has a quote that is never closed"),
        ("a,b\r1,2\r", "carriage returns"),
        ("row_id,a\n1,x\n1,y\n", "one is repeated"),
        ("row_id,a\n1,x\n,y\n", "one is missing"),
    ],
    ids=lambda value: value[:20],
)
def test_read_csv_rejects_malformed_input(spark, tmp_path, text, complaint):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(InputError, match=complaint):
        read_csv(spark, f"{tmp_path}/t.csv")


def test_multiline_csv_is_read_across_partitions(spark, tmp_path, many_partitions):
    notes = ["plain", 'a\r\n"b"\r', "\n\n,", "long\n" * 1500, "end\r"] * 8
    with open(tmp_path / "t.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "the\nnote"), *enumerate(notes)])
    assert spark.read.text(f"{tmp_path}/t.csv").rdd.getNumPartitions() > 20
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/t.csv")) == [
        (n + 1, n, note) for n, note in enumerate(notes)
    ]
    with pytest.raises(InputError, match="never closed"):
        read_csv(spark, f"{tmp_path}/t.csv", line_breaks=False)


def test_part_files_are_read_in_numeric_order_and_require_matching_headers(
    spark, tmp_path
):
    for part_number in (99999, 100000):
        (tmp_path / f"part-{part_number}.csv").write_text(f"a,b\n{part_number},x\n")
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        (1, 99999, "x"),
        (2, 100000, "x"),
    ]
    (tmp_path / "part-100001.csv").write_text("b,a\nx,1\n")
    with pytest.raises(InputError, match="part-100001.csv.* different headers"):
        read_csv(spark, str(tmp_path))


def test_load_table_rejects_duplicate_row_ids_in_parquet(spark, tmp_path):
    pq.write_table(pa.table({"row_id": [1, 2, 2]}), tmp_path / "t.parquet")
    with pytest.raises(InputError, match="one is repeated: 2"):
        load_table(spark, f"{tmp_path}/t.parquet")


def test_csv_data_dictionary_preserves_extra_columns(spark, tmp_path):
    (tmp_path / "d.csv").write_text(
        "Table,Row,Description,Special,Steward\nt.csv,NA,An amount,N/A,risk\n"
    )
    assert read_data_dictionary(spark, f"{tmp_path}/d.csv").first().asDict() == {
        "entry_id": 1,
        "table_name": "t.csv",
        "column_name": "NA",
        "description": "An amount",
        "special": None,
        "steward": "risk",
    }


@pytest.fixture
def loans(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "loans.csv").write_text(
        "KIND,SK_ID_CURR,Target,AMT,OTHER\ncar,1,0,1,5\nCAR,1,1,9,\nvan,2,1,NA,7\n,3,0,3,8\nvan,4,,4,9\n"
    )
    (tmp_path / "in" / "empty.csv").write_text("")
    entries = "".join(
        f"loans.csv,{name},,\n" for name in ("KIND", "SK_ID_CURR", "Target", "AMT")
    )
    (tmp_path / "dictionary.csv").write_text(
        "Table,Row,Description,Special\n" + entries
    )
    return [f"{tmp_path}/{name}" for name in ("in", "out", "logs", "dictionary.csv")]
