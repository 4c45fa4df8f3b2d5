"""Streaming job definitions.

Each job takes a streaming DataFrame, e.g. from `read_parquet_stream`, and a directory for its table and checkpoint.

No job uses a watermark, so late data is never dropped. Aggregations keep state per day rather than per
row, and full rows are deduplicated in the target table rather than in the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.sql import ident
from tablewright.models.trees import TreeEnsemble
from tablewright.operators.cleaning.model import CleaningModel
from tablewright.operators.cleaning.steps import lowest_id_precedence
from tablewright.operators.metrics import IS_SCORED, LOG_LOSS
from tablewright.operators.requests import RequestRules, tag_requests
from tablewright.operators.reshape import unpivot_numeric
from tablewright.sources.catalog_store import CatalogStore
from tablewright.sources.csv_lines import parse_lines
from tablewright.sources.keyed_table import KeyedTable
from tablewright.streaming.sinks import (
    StreamJob,
    create_append_sink,
    create_upsert_sink,
)


def ingest_csv_lines(lines: DataFrame, folder: str, files: DataFrame) -> StreamJob:
    """Parse raw CSV lines against the headers in ``files`` and append them to a table partitioned by ``status``.

    The ``ok`` partition holds valid lines as ``cells``; the others quarantine malformed lines with their raw text.
    """
    parsed_df = parse_lines(files, lines).selectExpr(
        "line_id",
        "file_name",
        "cells",
        "if(status = 'ok', NULL, line_text) AS line_text",
        "status",
    )
    return create_append_sink(parsed_df, folder, partition_by=["status"])


def daily_profiles(
    rows: DataFrame, folder: str, time_column: str, columns: Sequence[str]
) -> StreamJob:
    """Maintain the row count, null count, mean, min and max of each numeric column per calendar day."""
    quoted_time_col = ident(time_column)
    profiles_df = (
        unpivot_numeric(
            rows.where(f"{quoted_time_col} IS NOT NULL"),
            columns,
            day=f"date({quoted_time_col})",
        )
        .groupBy("day", "feature")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(*) - count(value) AS null_count"),
            expr("avg(value) AS mean"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
        )
    )
    target_table = KeyedTable(rows.sparkSession, f"{folder}/table", ["day", "feature"])
    return create_upsert_sink(profiles_df, target_table, folder).with_small_state()


def first_row_per_key(
    rows: DataFrame, folder: str, keys: Sequence[str], row_id: str = "row_id"
) -> StreamJob:
    """Deduplicate by key, keeping the row with the lowest ``row_id`` regardless of arrival order.

    ``copies`` counts the rows received for each key.
    """
    target_table = KeyedTable(
        rows.sparkSession,
        f"{folder}/table",
        keys,
        [lowest_id_precedence(row_id)],
        summed=["copies"],
    )
    return create_upsert_sink(
        rows.selectExpr("*", "1L AS copies"), target_table, folder
    )


def clean_arrivals(rows: DataFrame, folder: str, model_path: str) -> StreamJob:
    """Impute and clip incoming rows with a saved `CleaningModel`, listing their one-hot levels in ``indicators``."""
    return create_append_sink(
        CleaningModel.load(rows.sparkSession, model_path).apply_compact(rows), folder
    )


def upsert_catalog_writes(writes: DataFrame, folder: str) -> StreamJob:
    """Upsert writes into the `CatalogStore` in ``folder``. Writes with an invalid embedding are logged."""
    return create_upsert_sink(writes, CatalogStore(writes.sparkSession, folder), folder)


def score_arrivals(
    rows: DataFrame, folder: str, trees: DataFrame, keep: Sequence[str]
) -> StreamJob:
    """Score incoming rows with the saved model ``trees`` and write the ``keep`` columns with ``p0`` and ``p1``."""
    scored_df = TreeEnsemble.from_table(trees).score(rows)
    return create_append_sink(
        scored_df.selectExpr(*map(ident, keep), "1 - p1 AS p0", "p1"), folder
    )


def daily_model_loss(scores: DataFrame, folder: str) -> StreamJob:
    """Maintain each model's daily log loss and calibration, counting invalid rows in ``rejected``."""
    group_keys = ["model_id", "split_name", "day"]
    metrics_df = (
        scores.selectExpr(
            "*", "date(scored_at) AS day", f"({IS_SCORED}) IS TRUE AS usable"
        )
        .groupBy(*group_keys)
        .agg(
            expr("count_if(usable) AS n"),
            expr("count_if(NOT usable) AS rejected"),
            expr("avg(p1) FILTER (WHERE usable) AS mean_p1"),
            expr("avg(label) FILTER (WHERE usable) AS positive_share"),
            expr(f"avg({LOG_LOSS}) FILTER (WHERE usable) AS logloss"),
        )
    )
    return create_upsert_sink(
        metrics_df,
        KeyedTable(scores.sparkSession, f"{folder}/table", group_keys),
        folder,
    ).with_small_state()


def request_contexts(
    requests: DataFrame, folder: str, rules: RequestRules = RequestRules()
) -> StreamJob:
    """Append one JSON record of task settings per request, tracking seen IDs in the off-heap RocksDB state store."""
    contexts_df = tag_requests(
        requests.select("request_id", "requested_at", "request_text"), rules
    )
    return create_append_sink(contexts_df, folder, "json").with_growing_state()
