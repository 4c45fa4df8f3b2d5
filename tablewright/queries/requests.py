"""Queries that parse teams' free-text model requests into task settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import interpretation, requests
from tablewright.operators.request_reader import RequestClassifierTrainer
from tablewright.plans.requests import train_request_parser, save_request_contexts
from tablewright.queries.metrics import leaderboard
from tablewright.runtime import new_work_dir
from tablewright.sources.lender import read_table

REQUESTS_TABLE = "model_requests"


def request_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each request's problem type, target and metrics as JSON, and return them."""
    return save_request_contexts(
        read_table(spark, data_dir, REQUESTS_TABLE), new_work_dir(spark, "contexts")
    )


def model_for_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best existing model for each request, ranked by the requested metric."""
    settings_df = requests.tag_requests(read_table(spark, data_dir, REQUESTS_TABLE))
    return requests.select_model_for_request(settings_df, leaderboard(spark, data_dir))


def requests_by_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task settings and their source, adding preferences from a classifier fit on keyword-matched requests."""
    df = read_table(spark, data_dir, REQUESTS_TABLE)
    return interpretation.interpret_requests(
        df,
        interpretation.make_example_based_parser(RequestClassifierTrainer(df).reader()),
    )


def learn_request_reader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a request classifier, and return its out-of-fold prediction for each request."""
    predictions_df = train_request_parser(
        read_table(spark, data_dir, REQUESTS_TABLE), new_work_dir(spark, "reader")
    )
    p_recall = predictions_df.probability.alias("p_recall")
    return predictions_df.select(
        "request_id", "fold", "cue_metric", p_recall, "learned_metric", "metrics"
    )
