"""Parse free-text requests into task settings, using a caller-supplied language model or a trained classifier."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    expr,
    from_json,
    lit,
    regexp_extract,
    when,
)

from tablewright.operators.joins import lookup_join
from tablewright.operators.metrics import SORT_METRICS
from tablewright.operators.request_reader import RequestClassifier
from tablewright.operators.requests import (
    DEFAULT_METRICS,
    DEFAULT_PROBLEM_TYPE,
    RequestRules,
    normalize_text,
)
from tablewright.runtime import materialize, get_compute_partition_count


class RequestParser(NamedTuple):
    """A request parsing function and the ``source`` label that identifies it.

    ``read`` maps distinct ``text`` values to rows of ``text``, ``problem_type``, ``target_variable`` and
    ``metrics``. It may omit a row, or leave a field null, when it has no result.
    """

    source: str
    read: Callable[[DataFrame], DataFrame]


LanguageModel = Callable[[str], str]

PROBLEM_TYPES = (DEFAULT_PROBLEM_TYPE, "regression")
KNOWN_METRICS = (*SORT_METRICS, *DEFAULT_METRICS)

PROMPT = f"""A colleague asks for a predictive model. Answer with one JSON object and nothing else.
"problem_type": one of {", ".join(PROBLEM_TYPES)}.
"target_variable": what is to be predicted, in the request's words, or null if it does not say.
"metrics": a list out of {", ".join(KNOWN_METRICS)}, or null if the request has no preference. A wish to
approve many applicants means recall; a wish to avoid wrong approvals means precision.
Request: """


def interpret_requests(
    requests_df: DataFrame, parser: RequestParser, rules: RequestRules = RequestRules()
) -> DataFrame:
    """Return one row of task settings per ``request_id``, parsing each distinct text only once.

    Parsed values are validated against the known problem types and metrics. Missing values fall back to the phrase
    matching in ``rules``, then to defaults. ``metrics_source`` is the parser's source, ``phrase`` or ``default``.
    """
    texts_df = materialize(
        requests_df.select("request_id", normalize_text().alias("text")).dropDuplicates(
            ["request_id"]
        )
    )
    parsed_df = parser.read(
        texts_df.select("text").where("trim(text) != ''").distinct()
    )
    joined_df = lookup_join(texts_df, parsed_df, ["text"])

    valid_metrics = array_intersect(joined_df.metrics, lit(list(KNOWN_METRICS)))
    parsed_metrics = when(array_size(valid_metrics) > 0, valid_metrics)
    phrase_metrics = rules.cued_metrics(joined_df.text)
    problem_type = when(
        joined_df.problem_type.isin(*PROBLEM_TYPES), joined_df.problem_type
    )
    target = expr("nullif(trim(target_variable), '')")
    source = when(parsed_metrics.isNotNull(), parser.source).when(
        phrase_metrics.isNotNull(), "phrase"
    )
    settings = {
        "problem_type": coalesce(problem_type, lit(DEFAULT_PROBLEM_TYPE)),
        "target_variable": coalesce(
            target, rules.named_target(joined_df.text), lit(rules.default_target)
        ),
        "metrics": coalesce(
            parsed_metrics, phrase_metrics, lit(list(rules.default_metrics))
        ),
        "metrics_source": source.otherwise("default"),
    }
    return joined_df.withColumns(settings).select("request_id", *settings)


def make_llm_parser(load_model: Callable[[], LanguageModel]) -> RequestParser:
    """Build a parser that prompts a language model, loaded once per task. Failed calls and malformed responses yield nulls."""

    def call_model(model: LanguageModel, text: str) -> str | None:
        try:
            return model(PROMPT + text)
        except Exception:
            logging.getLogger(__name__).warning(
                "The language model failed on a request", exc_info=True
            )
            return None

    def generate_responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            yield batch.assign(reply=[call_model(model, text) for text in batch.text])

    def parse(texts_df: DataFrame) -> DataFrame:
        json_text = regexp_extract("reply", r"(?s)\{.*\}", 0)
        parsed_response = from_json(
            json_text,
            "problem_type string, target_variable string, metrics array<string>",
        )
        responses_df = texts_df.repartition(
            get_compute_partition_count(texts_df.sparkSession)
        ).mapInPandas(generate_responses, "text string, reply string")
        return responses_df.select("text", parsed_response.alias("answer")).select(
            "text", "answer.*"
        )

    return RequestParser("model", parse)


def make_example_based_parser(classifier: RequestClassifier) -> RequestParser:
    """Build a parser that predicts the metric with a classifier trained on example requests.

    Only texts that match no fixed phrase are classified, and only confident predictions are kept.
    """

    def parse(texts_df: DataFrame) -> DataFrame:
        predictions_df = classifier.read(
            texts_df.where(
                classifier.rules.phrases.cued_metrics(texts_df.text).isNull()
            )
        )
        return predictions_df.where("learned_metric IS NOT NULL").selectExpr(
            "text",
            "string(NULL) AS problem_type",
            "string(NULL) AS target_variable",
            "array(learned_metric) AS metrics",
        )

    return RequestParser("example", parse)
