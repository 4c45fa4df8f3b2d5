"""Jobs that save the task settings parsed from modelling requests and train a classifier to parse such requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from tablewright.operators.request_reader import (
    RequestClassifierConfig,
    RequestClassifierTrainer,
)
from tablewright.operators.requests import SETTING_COLUMNS, RequestRules, tag_requests
from tablewright.runtime import run_concurrently
from tablewright.sources.files import escape_glob, exists, write_parquet, write_report


def save_request_contexts(
    requests: DataFrame, output_folder: str, rules: RequestRules = RequestRules()
) -> DataFrame:
    """Append one JSON record for each request that is not yet saved, and return all saved records.

    Records from earlier runs are never modified.
    """
    spark = requests.sparkSession
    contexts = tag_requests(requests, rules).select("request_id", *SETTING_COLUMNS)

    def read_saved_contexts() -> DataFrame:
        return spark.read.schema(contexts.schema).json(escape_glob(output_folder))

    new_contexts = (
        contexts.join(read_saved_contexts(), "request_id", "left_anti")
        if exists(spark, output_folder)
        else contexts
    )
    new_contexts.write.mode("append").json(output_folder)
    return read_saved_contexts()


def train_request_parser(
    requests: DataFrame,
    output_folder: str,
    config: RequestClassifierConfig = RequestClassifierConfig(),
) -> DataFrame:
    """Train a classifier on requests that contain a cue phrase, and write and return predictions for all requests.

    Predictions are out-of-fold and are written to ``readings``. A request's ``metrics`` come from its cue phrase, falling
    back to the classifier and then the default; ``metrics_source`` records which was used. Also writes ``quality.json``
    and ``reader``, the classifier fitted on all requests with a cue phrase.
    """
    trainer = RequestClassifierTrainer(requests, config)
    cue_metric = col("cue_metric")
    predicted_metric = col("learned_metric")
    metric = coalesce(cue_metric, predicted_metric)
    metric_columns = {
        "metrics": when(metric.isNotNull(), array(metric)).otherwise(
            lit(list(config.phrases.default_metrics))
        ),
        "metrics_source": when(cue_metric.isNotNull(), "cue")
        .when(predicted_metric.isNotNull(), "reader")
        .otherwise("default"),
    }
    predictions = trainer.out_of_fold().withColumns(metric_columns)
    return run_concurrently(
        requests.sparkSession,
        lambda: write_parquet(predictions, f"{output_folder}/readings"),
        lambda: trainer.reader().save(f"{output_folder}/reader"),
        lambda: write_report(
            trainer.quality().orderBy("test", "cue"), f"{output_folder}/quality.json"
        ),
    )[0]
