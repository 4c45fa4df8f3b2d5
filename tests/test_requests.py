"""Tests for parsing task settings from free-text requests. All requests and LLM responses here are synthetic."""

from tablewright.operators.interpretation import interpret_requests, make_llm_parser
from tablewright.operators.requests import (
    DEFAULT_METRICS,
    DEFAULT_TARGET,
    select_model_for_request,
    tag_requests,
)
from tablewright.plans.requests import save_request_contexts
from tablewright.queries import requests as queries
from tablewright.runtime import create_small_df
from tests.support import collect_by_key, collect_sorted_rows

DEFAULT_METRIC_NAMES = list(DEFAULT_METRICS)


def create_requests_df(spark, *texts):
    return create_small_df(
        spark, enumerate(texts), "request_id long, request_text string"
    )


def test_first_keyword_and_first_target_take_precedence(spark):
    expected = {
        "Precision first, recall second.": (DEFAULT_TARGET, ["precision"]),
        "MORE\r\n\tloans, few false approvals": (DEFAULT_TARGET, ["recall"]),
        "PREDICT  Défaut de paiement ! predict x": (
            "défaut de paiement",
            DEFAULT_METRIC_NAMES,
        ),
        "Hard to predict. Predict , then predict fraud": (
            DEFAULT_TARGET,
            DEFAULT_METRIC_NAMES,
        ),
        None: (DEFAULT_TARGET, DEFAULT_METRIC_NAMES),
    }
    requests_df = create_requests_df(spark, *expected)
    assert [
        row[2:]
        for row in collect_sorted_rows(tag_requests(requests_df.union(requests_df)))
    ] == list(expected.values())


def test_saved_contexts_are_never_overwritten(spark, tmp_path):
    save_request_contexts(create_requests_df(spark, "recall"), f"{tmp_path}/out")
    saved_df = save_request_contexts(
        create_requests_df(spark, "precision", "precision"), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(saved_df.select("request_id", "metrics")) == [
        (0, ["recall"]),
        (1, ["precision"]),
    ]


def test_empty_leaderboard_selects_no_model(spark):
    leaderboard_df = create_small_df(
        spark, [], "sort_metric string, rank int, model_id string, value double"
    )
    assert collect_sorted_rows(
        select_model_for_request(
            tag_requests(create_requests_df(spark, "")), leaderboard_df
        )
    ) == [(0, "AUC", None, None)]


def test_llm_responses_are_validated_with_fallback_to_keywords_and_defaults(spark):
    valid_json = '{"problem_type": "regression", "target_variable": "repayment", "metrics": ["rmse"]}'
    responses = {
        "how much will be repaid": f"Sure!\n{valid_json}",
        "predict fraud, with recall": '{"problem_type": "poetry", "metrics": ["vibes"]}',
        "garbled": "{not json",
    }

    def load_model():
        return lambda prompt: responses[prompt.rsplit("Request: ", 1)[1]]

    requests_df = create_requests_df(
        spark, *responses, "the call fails, precision", None
    )
    assert collect_sorted_rows(
        interpret_requests(requests_df, make_llm_parser(load_model))
    ) == [
        (0, "regression", "repayment", ["rmse"], "model"),
        (1, "classification", "fraud", ["recall"], "phrase"),
        (2, "classification", DEFAULT_TARGET, DEFAULT_METRIC_NAMES, "default"),
        (3, "classification", DEFAULT_TARGET, ["precision"], "phrase"),
        (4, "classification", DEFAULT_TARGET, DEFAULT_METRIC_NAMES, "default"),
    ]


def test_example_based_parser_only_overrides_default_metrics(spark, data_dir, tmp_path):
    paraphrased_df = spark.sql(
        "SELECT -1L AS request_id, 'Bad loans cost us dearly.' AS request_text"
    )
    stored_df = spark.read.parquet(f"{data_dir}/model_requests.parquet")
    stored_df.unionByName(paraphrased_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/model_requests.parquet"
    )
    keyword_results = collect_by_key(
        queries.request_context_job(spark, str(tmp_path)), "request_id"
    )
    example_results = collect_by_key(
        queries.requests_by_example(spark, str(tmp_path)), "request_id"
    )
    changed_ids = [
        key
        for key in keyword_results
        if example_results[key][:4] != tuple(keyword_results[key])
    ]
    assert {
        (*keyword_results[key].metrics, example_results[key].metrics_source)
        for key in changed_ids
    } == {(*DEFAULT_METRIC_NAMES, "example")}
