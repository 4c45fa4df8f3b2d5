"""Tests for the request classifier. The requests built here are synthetic."""

import json
import random

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, when

from tablewright.operators.interpretation import (
    make_example_based_parser,
    interpret_requests,
)
from tablewright.operators.request_reader import (
    RequestClassifierConfig,
    RequestClassifierTrainer,
    RequestClassifier,
)
from tablewright.operators.requests import DEFAULT_METRICS, METRIC_KEYWORDS
from tablewright.plans.requests import train_request_parser
from tablewright.queries import requests as queries
from tablewright.runtime import create_small_df
from tests.support import collect_by_key, collect_sorted_rows

METRIC_INTENT_PHRASES = {
    "recall": "We want to grow the book",
    "precision": "Losses must stay small",
}
NEUTRAL_PHRASES = ["Due next week", "Thanks from the team", "The data is ready"]


def make_requests_df(spark, *texts):
    return create_small_df(
        spark, enumerate(texts), "request_id long, request_text string"
    )


@pytest.fixture(scope="module")
def cued(spark):
    rng = random.Random(1)
    intents = list(METRIC_INTENT_PHRASES.items()) * 150
    return make_requests_df(
        spark,
        *(
            f"{rng.choice(NEUTRAL_PHRASES)}. {phrase}: {rng.choice(METRIC_KEYWORDS[metric])}"
            for metric, phrase in intents
        ),
    )


def test_saved_classifier_predicts_clear_intents_and_abstains_otherwise(
    spark, cued, tmp_path
):
    train_request_parser(cued.union(cued), str(tmp_path))
    expected = {
        "A scorer, please. We  WANT to\ngrow the book!": ["recall"],
        "Small losses, please.": ["precision"],
        "Losses must stay small, but recall comes first.": ["recall"],
    }
    negated = ["We do not want to grow the book.", "Losses needn't stay small."]
    ambiguous = [
        *negated,
        ". ".join(METRIC_INTENT_PHRASES.values()),
        *NEUTRAL_PHRASES,
        None,
    ]
    parser = make_example_based_parser(
        RequestClassifier.load(spark, f"{tmp_path}/reader")
    )
    actual = sorted(
        interpret_requests(
            make_requests_df(spark, *expected, *ambiguous), parser
        ).collect()
    )
    assert [row.metrics for row in actual] == [
        *expected.values(),
        *[list(DEFAULT_METRICS)] * len(ambiguous),
    ]

    quality = {
        record["cue"]: record
        for record in json.loads((tmp_path / "quality.json").read_text())
    }
    assert (
        set(quality) == {None, *RequestClassifierConfig().cues}
        and quality[None]["requests"] == 300
    )
    assert all(
        record["coverage"] == record["precision"] == 1 for record in quality.values()
    )


def test_phrase_seen_with_one_keyword_has_no_coverage_when_keyword_is_held_out(spark):
    quality_df = RequestClassifierTrainer(
        make_requests_df(
            spark, *["High recall", "Grant more loans", "Need precision"] * 60
        )
    ).quality()
    coverage = {row.cue: row.coverage for row in quality_df.collect()}
    assert coverage == {None: 1, "recall": 0, "more loans": 0, "precision": 0}


def test_keywords_are_excluded_from_classifier_features(spark):
    keywords_df = make_requests_df(
        spark, *RequestClassifierConfig().cues * 30, *["more recall loans"] * 30
    )
    assert {
        row.run
        for row in RequestClassifierTrainer(keywords_df).reader().evidence.collect()
    } == {"more", "loans"}


def test_out_of_fold_predictions_are_independent_of_fold_keywords(spark, cued):
    baseline_df = (
        RequestClassifierTrainer(cued)
        .out_of_fold()
        .where("fold = 0")
        .select("request_id", "probability")
    )
    in_fold = cued.request_id.isin([row.request_id for row in baseline_df.collect()])
    relabelled_df = cued.withColumn(
        "request_text", concat_ws(". ", when(in_fold, "precision"), "request_text")
    )
    assert collect_sorted_rows(
        RequestClassifierTrainer(relabelled_df)
        .out_of_fold()
        .where("fold = 0")
        .select(baseline_df.columns)
    ) == collect_sorted_rows(baseline_df)


@pytest.mark.parametrize("texts", [[], ["grow: recall"] * 40 + ["grow", " ", None]])
def test_probability_is_one_half_when_training_data_lacks_a_class(
    spark, tmp_path, texts
):
    predictions_df = train_request_parser(
        make_requests_df(spark, *texts), str(tmp_path)
    )
    assert [
        (row.probability, row.learned_metric) for row in predictions_df.collect()
    ] == [(0.5, None)] * len(texts)


@pytest.mark.parametrize("tables", ["data_dir", "large_data_dir"])
def test_most_labelled_requests_are_classified_correctly_with_keywords_masked(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    predictions = queries.learn_request_reader_job(spark, input_dir).toPandas()
    tagged_df = queries.request_context_job(spark, input_dir)
    keyword_metrics = {
        key: row.metrics[0]
        for key, row in collect_by_key(tagged_df, "request_id").items()
    }
    assert dict(
        zip(predictions.request_id, predictions.cue_metric.fillna("accuracy"))
    ) == keyword_metrics and len(predictions) == len(keyword_metrics)
    thresholded_metrics = np.select(
        [predictions.p_recall >= 0.9, predictions.p_recall <= 0.1],
        ["recall", "precision"],
        "accuracy",
    )
    assert (predictions.learned_metric.fillna("accuracy") == thresholded_metrics).all()
    assert (
        predictions.metrics.str[0]
        == predictions.cue_metric.where(
            predictions.cue_metric.notna(), thresholded_metrics
        )
    ).all()
    classified = predictions.dropna()
    assert len(classified) >= 0.7 * predictions.cue_metric.count()
    assert (classified.learned_metric == classified.cue_metric).mean() >= 0.97
    # In the stored data, phrases without a keyword co-occur equally often with each metric's keywords.
    assert (
        predictions[predictions.cue_metric.isna()].learned_metric.isna().mean() > 0.95
    )
