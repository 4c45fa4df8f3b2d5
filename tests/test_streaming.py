"""Streaming jobs produce the same output regardless of batching, late data or batch replay."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tablewright.functions.catalog_fields import EMBEDDING_DIM
from tablewright.operators.cleaning.fitting import clean_table
from tablewright.queries.catalog_sql import UPSERT_CATALOG
from tablewright.queries.cleaning_sql import DEDUP_BY_KEY
from tablewright.queries.modelling_sql import tree_scores_sql
from tablewright.queries.requests_sql import REQUEST_SETTINGS
from tablewright.roles import ColumnRoles
from tablewright.runtime import create_small_df
from tablewright.sources.lender import read_table
from tablewright.streaming import jobs
from tablewright.streaming.sinks import read_parquet_stream
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql

EARLY = datetime(2024, 1, 1, 23, 59, 59, 999999)
LATE = datetime(2025, 6, 1)


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job once per input batch, deleting the last checkpoint commit before each restart to force a replay."""

    def run(make_job, schema, batches, *job_args):
        for rows in batches:
            create_small_df(spark, rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/inbox")
            commits_dir = tmp_path / "out" / "progress" / "commits"
            if commits_dir.exists():
                last_batch_id = max(
                    int(path.name)
                    for path in commits_dir.iterdir()
                    if path.name.isdigit()
                )
                for path in commits_dir.iterdir():
                    if path.name.strip(".").split(".")[0] == str(last_batch_id):
                        path.unlink()
            job = make_job(
                read_parquet_stream(spark, f"{tmp_path}/inbox", schema),
                f"{tmp_path}/out",
                *job_args,
            )
            job.catch_up()
        return job.read()

    return run


def test_malformed_lines_are_quarantined(spark, feed):
    headers_df = create_small_df(
        spark,
        [("a.csv", "x,y"), ("b.txt", "x")],
        "file_name string, header_text string",
    )
    # Synthetic CSV lines, two of them deliberately malformed.
    batches = [
        [(1, "a.csv", '"1,5",NA'), (2, "a.csv", '"open')],
        [(3, "a.csv", "1,2,3"), (4, "a.csv", "7"), (5, "b.txt", "7")],
    ]
    result_df = feed(
        jobs.ingest_csv_lines,
        "line_id long, file_name string, line_text string",
        batches,
        headers_df,
    )
    assert collect_sorted_rows(result_df.drop("file_name")) == [
        (1, ["1,5", None], None, "ok"),
        (2, None, '"open', "bad_quoting"),
        (3, None, "1,2,3", "too_many_fields"),
        (4, ["7", None], None, "ok"),
    ]


def test_late_rows_are_aggregated_by_event_date(feed):
    batches = [
        [(EARLY, 1.0), (LATE, None), (None, 9.0)],
        [(EARLY, 3.0), (EARLY, float("nan"))],
    ]
    assert collect_sorted_rows(
        feed(jobs.daily_profiles, "at timestamp_ntz, x double", batches, "at", ["x"])
    ) == [
        (date(2024, 1, 1), "x", 3, 1, 2.0, 1.0, 3.0),
        (date(2025, 6, 1), "x", 1, 1, None, None, None),
    ]


def test_deduplication_keeps_lowest_row_id_regardless_of_arrival_order(feed):
    batches = [
        [(5, 1, "repeat"), (6, None, "first without key")],
        [(2, 1, "first"), (9, None, "second without key")],
    ]
    result_df = feed(
        jobs.first_row_per_key, "row_id long, key long, note string", batches, ["key"]
    )
    assert collect_sorted_rows(result_df) == [
        (2, 1, "first", 2),
        (6, None, "first without key", 2),
    ]


def test_incoming_rows_are_cleaned_without_refitting(spark, feed, tmp_path):
    schema = "row_id long, x double, kind string"
    train_df = create_small_df(
        spark, [(1, 1.0, "a"), (2, 2.0, "b"), (3, 3.0, "c"), (4, 100.0, "c")], schema
    )
    clean_table(train_df, ColumnRoles.of(train_df)).model.save(
        spark, f"{tmp_path}/model.json"
    )
    result_df = feed(
        jobs.clean_arrivals,
        schema,
        [[(1, None, None)], [(2, 1e6, "new")]],
        f"{tmp_path}/model.json",
    )
    assert collect_sorted_rows(result_df) == [
        (1, 26.5, "c", ["kind_c"]),
        (2, 65.5, "new", []),
    ]


def test_upsert_ignores_stale_and_invalid_writes(spark, feed, tmp_path):
    schema = "index_kind string, record_id string, write_id long, written_at timestamp_ntz, embedding array<float>"
    current = ("descriptive", "r", 1, LATE, [1.0] * EMBEDDING_DIM)
    second_batch = [
        ("descriptive", "r", 2, EARLY, [2.0] * EMBEDDING_DIM),
        ("descriptive", "r", 3, LATE, [3.0]),
    ]
    assert collect_sorted_rows(
        feed(jobs.upsert_catalog_writes, schema, [[current], second_batch])
    ) == [current]
    assert collect_sorted_rows(
        spark.read.json(f"{tmp_path}/out/logs/*").select("write_id", "dimension")
    ) == [(3, 1)]


def test_incoming_rows_are_scored_exactly_once(spark, feed, tiny_data_dir):
    input_df, trees_df = (
        read_table(spark, tiny_data_dir, name)
        for name in ("application_test", "model_trees")
    )
    rows = input_df.collect()
    result_df = feed(
        jobs.score_arrivals,
        input_df.schema.toDDL(),
        [rows[:30], rows[30:]],
        trees_df,
        ["row_id"],
    )
    assert_tables_equal(
        result_df.drop("p0"),
        run_sql(f"FROM {tree_scores_sql('application_test')}", tiny_data_dir),
    )


def test_daily_loss_counts_rejected_rows(feed):
    schema = "model_id string, split_name string, scored_at timestamp_ntz, label int, p1 double"
    batches = [
        [("m", "cv", EARLY, 1, 0.5), ("m", "cv", LATE, 1, -1.0)],
        [("m", "cv", EARLY, 0, 0.5)],
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(feed(jobs.daily_model_loss, schema, batches))
    ] == [
        (2, 0, 0.5, 0.5, pytest.approx(0.693147)),
        (0, 1, None, None, None),
    ]


def test_duplicate_requests_are_saved_once(feed):
    request = (1, EARLY, "Predict  ARREARS, with high recall")
    result_df = feed(
        jobs.request_contexts,
        "request_id long, requested_at timestamp_ntz, request_text string",
        [[request] * 2, [request]],
    )
    assert collect_sorted_rows(result_df) == [
        (1, EARLY, "classification", "arrears", ["recall"])
    ]


@pytest.mark.parametrize(
    ("name", "make_job", "arguments", "sql"),
    [
        ("model_requests", jobs.request_contexts, (), f"FROM {REQUEST_SETTINGS}"),
        ("catalog_writes", jobs.upsert_catalog_writes, (), UPSERT_CATALOG),
        ("application_train", jobs.first_row_per_key, (["sk_id_curr"],), DEDUP_BY_KEY),
    ],
    ids=["requests", "catalog", "applications"],
)
def test_incremental_processing_matches_batch_result(
    spark, data_dir, tmp_path, name, make_job, arguments, sql
):
    df = read_table(spark, data_dir, name)
    expected = run_sql(sql, data_dir)
    for batch_index in range(2):
        df.where(f"monotonically_increasing_id() % 2 = {batch_index}").write.parquet(
            f"{tmp_path}/inbox", "append"
        )
        job = make_job(
            read_parquet_stream(spark, f"{tmp_path}/inbox", df.schema),
            f"{tmp_path}/out",
            *arguments,
        )
        job.catch_up()
    assert_tables_equal(job.read().select(expected.column_names), expected)
