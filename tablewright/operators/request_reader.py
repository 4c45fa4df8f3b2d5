"""Weakly supervised classifier that predicts which metric a request asks for, trained on keyword-labelled requests.

The keywords supply the labels, so they are masked in every text to prevent label leakage. Sentences whose own keyword
contradicts the request's label are excluded from training. The rest is split into clauses, then into n-grams of up to
three words.

An n-gram that is much more frequent for one metric than the other becomes a feature, weighted by its log-likelihood
ratio. Overlapping n-grams are redundant, so as in a decision list (Yarowsky, 1995) only the strongest for each metric
is used. Texts with no features, or with conflicting ones, score near 0.5 and the classifier abstains.

The model is count-based, so it only recognises phrasings that co-occurred with the keywords during training.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from tablewright.functions.draws import DEFAULT_SEED, random_index
from tablewright.functions.sql import literal
from tablewright.operators.joins import lookup_join
from tablewright.operators.requests import RequestRules, normalize_text
from tablewright.roles import InputError
from tablewright.runtime import materialize_as_parquet
from tablewright.sources.files import escape_glob, exists, write_parquet

OUT_OF_FOLD = "out_of_fold"
UNSEEN_WORDING = "unseen_wording"

# English negations. N-grams from a negated clause are prefixed so that they count as separate features.
_NEGATION_PATTERN = r"\b(?:not|never|hardly|cannot)\b|n['’]t\b"


@dataclass(frozen=True)
class RequestClassifierConfig:
    """Settings for the request classifier.

    ``phrases`` must define exactly two metrics. A metric is predicted only if its probability is at least
    ``confidence``. An n-gram of up to ``run_words`` words becomes a feature if it is at least ``least_ratio`` times
    as frequent for one metric as for the other, and its G statistic is at least ``significance``.
    """

    phrases: RequestRules = RequestRules()
    confidence: float = 0.9
    least_ratio: float = 9.0
    significance: float = 15.0
    run_words: int = 3
    folds: int = 4
    seed: int = DEFAULT_SEED

    @property
    def metrics(self) -> tuple[str, ...]:
        if len(self.phrases.cues) != 2:
            raise InputError("A request reader chooses between exactly two metrics.")
        return tuple(self.phrases.cues)

    @property
    def cues(self) -> list[str]:
        return [
            keyword for keywords in self.phrases.cues.values() for keyword in keywords
        ]

    def cue(self, text: Column) -> Column:
        """Return the metric of the first keyword in normalised text, or null if there is none."""
        return get(self.phrases.cued_metrics(text), 0)

    def learned_metric(self, probability: Column) -> Column:
        """Map the first metric's probability to a predicted metric, or to null if the classifier abstains."""
        first, second = self.metrics
        return when(probability >= self.confidence, first).when(
            probability <= round(1 - self.confidence, 12), second
        )

    def runs(self, text: Column) -> Column:
        """Extract the distinct word n-grams from normalised text, excluding any that contain or span a keyword."""
        masked = regexp_replace(
            text, "|".join(rf"\Q{keyword}\E" for keyword in self.cues), "."
        )

        def extract_ngrams(clause: Column) -> Column:
            words = regexp_replace(clause, r"[^\p{L}\p{N}]+", " ")
            prefix = when(clause.rlike(_NEGATION_PATTERN), "not: ")
            patterns = (
                rf"(?<![^ ])(?=([^ ]+(?: [^ ]+){{{extra_words}}}))[^ ]"
                for extra_words in range(self.run_words)
            )
            ngrams = concat(
                *(regexp_extract_all(words, lit(pattern), 1) for pattern in patterns)
            )
            return transform(ngrams, lambda ngram: concat_ws("", prefix, ngram))

        return array_distinct(
            flatten(
                transform(array_distinct(split(masked, "[.,;:?!]")), extract_ngrams)
            )
        )


@dataclass(frozen=True)
class RequestClassifier:
    """A trained request classifier.

    ``evidence`` holds each selected n-gram (``run``) and its ``weight``. Positive weights favour the first metric.
    """

    evidence: DataFrame
    rules: RequestClassifierConfig = RequestClassifierConfig()

    def save(self, path: str) -> RequestClassifier:
        """Write the n-gram weights to Parquet and return a classifier backed by the saved table."""
        return RequestClassifier(write_parquet(self.evidence, path), self.rules)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        config: RequestClassifierConfig = RequestClassifierConfig(),
    ) -> RequestClassifier:
        """Load a classifier written by `save`."""
        if not exists(spark, path):
            raise InputError(f"No request reader is saved in {path}.")
        return cls(spark.read.parquet(escape_glob(path)), config)

    def read(self, texts: DataFrame) -> DataFrame:
        """Classify ``text`` values, which must be distinct and normalised.

        Returns each text with the first metric's ``probability`` and the predicted ``learned_metric``.
        """
        keyed = texts.select("text", md5("text").alias("key"))
        ngrams = keyed.select(
            "key", explode_outer(self.rules.runs(col("text"))).alias("run")
        )
        scored = (
            lookup_join(ngrams, self.evidence, ["run"])
            .groupBy("key")
            .agg(_predict_probability())
        )
        predictions = scored.withColumn(
            "learned_metric", self.rules.learned_metric(scored.probability)
        )
        return keyed.join(predictions, "key").drop("key")


class RequestClassifierTrainer:
    """Trains a model on all keyword-labelled requests, plus one per holdout set, from a single n-gram count.

    Requests are deduplicated by ID, and a request's fold depends only on its ID and the seed.
    """

    def __init__(
        self,
        requests: DataFrame,
        config: RequestClassifierConfig = RequestClassifierConfig(),
    ):
        self._rules, text = config, col("text")
        fold = random_index(
            config.folds, col("request_id").cast("long"), "fold", config.seed
        ).cast("int")
        # Model i must not train on a request whose holdouts include i. The last model trains on all requests.
        keyword_holdouts = (
            when(text.contains(keyword), config.folds + i)
            for i, keyword in enumerate(config.cues)
        )
        deduplicated = requests.select(
            "request_id", normalize_text().alias("text")
        ).dropDuplicates(["request_id"])
        label = col("cue_metric")
        consistent_sentences = F.filter(
            split(text, "[.?!]"),
            lambda sentence: coalesce(config.cue(sentence), label) == label,
        )
        self._requests = materialize_as_parquet(
            deduplicated.withColumn("cue_metric", config.cue(text)).select(
                "request_id",
                "cue_metric",
                config.runs(array_join(consistent_sentences, ".")).alias("taught"),
                array_compact(array(fold, *keyword_holdouts)).alias("holdouts"),
                config.runs(text).alias("runs"),
            )
        )
        self._weights = materialize_as_parquet(
            self._weigh(self._requests.where("cue_metric IS NOT NULL"))
        )

    def reader(self) -> RequestClassifier:
        """Return the classifier trained on all keyword-labelled requests."""
        weights = self._weights.selectExpr("run", "element_at(weights, -1) AS weight")
        return RequestClassifier(weights.where("weight != 0"), self._rules)

    def out_of_fold(self) -> DataFrame:
        """Return each request's ``fold``, ``cue_metric`` and out-of-fold prediction."""
        return self._readings.where(
            col("holdout") < self._rules.folds
        ).withColumnRenamed("holdout", "fold")

    def quality(self) -> DataFrame:
        """Evaluate the classifier on held-out, keyword-labelled requests.

        ``coverage`` is the fraction of requests that get a prediction, and ``precision`` is the fraction of predictions
        that match the label. One ``test`` is out-of-fold. Each of the others holds out all requests containing one
        keyword (``cue``) and evaluates on those.
        """
        keyword = get(lit(self._rules.cues), col("holdout") - self._rules.folds)
        test_type = when(keyword.isNull(), OUT_OF_FOLD).otherwise(UNSEEN_WORDING)
        by_test = self._readings.where("cue_metric IS NOT NULL").groupBy(
            test_type.alias("test"), keyword.alias("cue")
        )
        return by_test.agg(
            count("*").alias("requests"),
            expr("count(learned_metric) / count(*) AS coverage"),
            expr(
                "try_divide(count_if(learned_metric = cue_metric), count(learned_metric)) AS precision"
            ),
        )

    @functools.cached_property
    def _readings(self) -> DataFrame:
        ngrams = self._requests.selectExpr(
            "request_id", "cue_metric", "holdouts", "explode_outer(runs) AS run"
        )
        held_out = lookup_join(ngrams, self._weights, ["run"]).withColumn(
            "holdout", explode("holdouts")
        )
        weighted = held_out.withColumn("weight", expr("weights[holdout]"))
        scored = weighted.groupBy("request_id", "holdout", "cue_metric").agg(
            _predict_probability()
        )
        return materialize_as_parquet(
            scored.withColumn(
                "learned_metric", self._rules.learned_metric(scored.probability)
            )
        )

    def _weigh(self, labelled: DataFrame) -> DataFrame:
        """Compute per-model weights for each n-gram, keeping n-grams with a non-zero weight in any model."""
        model_ids = range(self._rules.folds + len(self._rules.cues) + 1)
        count_exprs = [
            count_if(
                (labelled.cue_metric == metric) & ~array_contains("holdouts", model_id)
            ).alias(f"{prefix}{model_id}")
            for model_id in model_ids
            for prefix, metric in zip("ab", self._rules.metrics)
        ]
        totals = labelled.agg(*count_exprs).first()
        weights = [
            _ngram_log_ratio(f"a{i}", f"b{i}", totals[2 * i : 2 * i + 2], self._rules)
            for i in model_ids
        ]
        counts = (
            labelled.withColumn("run", explode("taught"))
            .groupBy("run")
            .agg(*count_exprs)
        )
        return counts.select("run", array(*weights).alias("weights")).where(
            "exists(weights, weight -> weight != 0)"
        )


def _ngram_log_ratio(
    first_col: str,
    second_col: str,
    totals: Sequence[int],
    config: RequestClassifierConfig,
) -> Column:
    """Return the log ratio of an n-gram's frequency in the two classes, or 0 unless it is large and significant."""
    if not all(totals):
        return lit(0.0)
    n_requests, cells, log_freqs = sum(totals), [], []
    for count_col, total in zip((first_col, second_col), totals):
        prior = literal(total / n_requests)
        cells += [(count_col, f"({first_col} + {second_col}) * {prior}")]
        cells += [
            (
                f"({total} - {count_col})",
                f"({n_requests} - {first_col} - {second_col}) * {prior}",
            )
        ]
        log_freqs.append(expr(f"ln({count_col} / {prior} + 1)"))
    g_statistic = " + ".join(
        f"if({observed} > 0, 2 * {observed} * ln({observed} / ({expected})), 0)"
        for observed, expected in cells
    )
    weight = log_freqs[0] - log_freqs[1]
    is_informative = (F.abs(weight) >= math.log(config.least_ratio)) & (
        expr(g_statistic) >= config.significance
    )
    return when(is_informative, weight).otherwise(0.0)


def _predict_probability() -> Column:
    return expr(
        "1 / (1 + exp(-greatest(max(weight), 0D) - least(min(weight), 0D))) AS probability"
    )
