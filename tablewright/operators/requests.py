"""Extract task settings from free-text model requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    create_map,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from tablewright.operators.metrics import DEFAULT_SORT_METRIC, SORT_METRICS

# Defaults for settings that a request does not specify.
DEFAULT_PROBLEM_TYPE = "classification"
DEFAULT_TARGET = "loan approval status"
DEFAULT_METRICS = ("accuracy", "F1-score")

# Keywords that indicate which metric a request asks for.
METRIC_KEYWORDS = {
    "recall": ("recall", "more loans", "as many loans", "maximize approvals"),
    "precision": ("precision", "false approvals", "only critical"),
}

SETTING_COLUMNS = ("problem_type", "target_variable", "metrics")


@dataclass(frozen=True)
class RequestRules:
    """Lowercase keywords for each metric, matched as literal substrings, and the default settings."""

    cues: Mapping[str, Sequence[str]] = field(default_factory=METRIC_KEYWORDS.copy)
    default_target: str = DEFAULT_TARGET
    default_metrics: Sequence[str] = DEFAULT_METRICS

    def named_target(self, text: Column) -> Column:
        """Extract the rest of the clause after the first "predict " in normalised text, or null if there is none."""
        return nullif(trim(regexp_extract(text, "predict ([^.,;?!]*)", 1)), lit(""))

    def cued_metrics(self, text: Column) -> Column:
        """Return the metric of the first keyword in normalised text as an array, or null if there is none."""
        metric_by_keyword = {
            keyword: metric
            for metric, keywords in self.cues.items()
            for keyword in keywords
        }
        first_match = regexp_extract(
            text, "|".join(rf"\Q{keyword}\E" for keyword in metric_by_keyword), 0
        )
        metric_map = create_map(
            *(
                lit(item)
                for keyword, metric in metric_by_keyword.items()
                for item in (keyword, [metric])
            )
        )
        return try_element_at(metric_map, first_match)


def normalize_text(column: str = "request_text") -> Column:
    """Lowercase the text and collapse consecutive whitespace to one space. Null becomes an empty string."""
    return regexp_replace(
        lower(coalesce(column, lit(""))), r"[ \t\r\n]{2,}|[\t\r\n]", " "
    )


def tag_requests(
    requests: DataFrame, rules: RequestRules = RequestRules()
) -> DataFrame:
    """Replace ``request_text`` with the `SETTING_COLUMNS` parsed from it, and deduplicate by ``request_id``.

    Rows with the same ``request_id`` are assumed to be identical. The input may be a streaming DataFrame.
    """
    text = normalize_text()
    settings = {
        "problem_type": lit(DEFAULT_PROBLEM_TYPE),
        "target_variable": coalesce(
            rules.named_target(text), lit(rules.default_target)
        ),
        "metrics": coalesce(rules.cued_metrics(text), lit(list(rules.default_metrics))),
    }
    return (
        requests.withColumns(settings)
        .drop("request_text")
        .dropDuplicates(["request_id"])
    )


def select_model_for_request(settings: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Select the best model for each request's first metric, falling back to AUC if models are not ranked by it."""
    requested_metric = get("metrics", 0)
    sort_metric = when(
        requested_metric.isin(*SORT_METRICS), requested_metric
    ).otherwise(DEFAULT_SORT_METRIC)
    best_per_metric = broadcast(leaderboard.where("rank = 1"))
    return (
        settings.select("request_id", sort_metric.alias("sort_metric"))
        .join(best_per_metric, "sort_metric", "left")
        .select("request_id", "sort_metric", "model_id", "value")
    )
