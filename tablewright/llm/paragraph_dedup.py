"""Removes duplicate and near-duplicate paragraphs using MinHash LSH, verified by exact Jaccard similarity.

A passage pasted into the middle of other text is not delimited by separators. To catch these, texts are also split
into inner paragraphs, whose boundaries are content-defined. Both kinds go through the same banding, verification
and grouping, and nothing else is removed.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lag,
    lead,
    lit,
    nullif,
    struct,
)

from tablewright.llm.buckets import drop_singleton_keys
from tablewright.llm.documents import DOC_KEY, NULL_ID_SENTINEL, join_doc_attributes
from tablewright.llm.inner_paragraphs import inner_paragraphs, extend_matches
from tablewright.llm.similarity import PassageSplitter, SimilarityConfig, group_passages
from tablewright.llm.spans import merge_spans, text_outside_spans
from tablewright.llm.words import HashSets
from tablewright.roles import InputError
from tablewright.runtime import materialize, scratch_folder, materialize_as_parquet

MIN_WORDS = 20
MIN_PASTED_WORDS = 25
RECALL = 0.999
MAX_HASHES = 64
# A pasted passage contains several inner paragraphs and only one has to match, so each needs far fewer hashes.
INNER_RECALL, INNER_HASHES = 0.75, 6

_CLOSE_BYTES, _NEAR_BYTES = 64, 256


@dataclass(frozen=True)
class MinHashBands:
    """LSH banding with independent bands of MinHash values. Sets that match on a whole band share a bucket."""

    bands: int
    hashes_per_band: int

    @staticmethod
    def tuned(
        threshold_percent: int, recall: float = RECALL, max_hashes: int = MAX_HASHES
    ) -> MinHashBands:
        """Return the widest, and therefore most selective, bands that achieve ``recall`` at the threshold."""
        for band_width in range(max_hashes, 0, -1):
            for num_bands in range(1, max_hashes // band_width + 1):
                if (
                    MinHashBands(num_bands, band_width).recall(threshold_percent / 100)
                    >= recall
                ):
                    return MinHashBands(num_bands, band_width)
        raise InputError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold_percent} percent similarity."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share a bucket."""
        return 1 - (1 - similarity**self.hashes_per_band) ** self.bands

    def keys(self, shingle_sets: HashSets) -> np.ndarray:
        """Compute the band keys of each set."""
        return shingle_sets.minhash_keys(self.bands, self.hashes_per_band)

    def buckets(self, keyed_df: DataFrame) -> DataFrame:
        """Use the band keys directly as bucket keys, dropping singletons."""
        return drop_singleton_keys(keyed_df)


def remove_repeated_paragraphs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    min_words: int = MIN_WORDS,
    separator: str = "\n",
    bands: MinHashBands | None = None,
    min_pasted_words: int | None = MIN_PASTED_WORDS,
) -> DataFrame:
    """Deduplicate paragraphs within and across documents, keeping the earliest of each connected component.

    No rows are dropped. Duplicate paragraphs are removed from ``text`` along with their trailing separator.
    ``removed`` lists each removed span with its ``start`` and ``end`` as UTF-8 byte offsets into the original text,
    and ``kept_in``, the earliest document that retains a copy. A null text stays null.

    Consecutive parts with fewer than ``min_words`` words, such as wrapped lines, are merged into one paragraph that
    ends at a blank or long part. If the result is still too short, as with a heading, it is ignored. An entire text
    below ``min_words`` counts as one paragraph, provided it contains at least one full shingle.

    Inner paragraph matching ignores separators. Each duplicate is extended over the surrounding words that align with
    its earliest copy, and is removed if it then has at least ``min_pasted_words`` words. Pass None to disable inner
    paragraph matching.
    """
    spark = docs.sparkSession
    paragraph_splitter = _paragraphs(
        separator.encode(), min_words, config.shingle_words
    )
    with scratch_folder(spark, "paragraphs") as scratch_dir:

        def find_duplicates(
            splitter: PassageSplitter, banding: MinHashBands
        ) -> DataFrame:
            with scratch_folder(spark, "banding") as banding_dir:
                return materialize_as_parquet(
                    group_passages(docs, splitter, banding, config, banding_dir).where(
                        "place != leader"
                    ),
                    scratch_dir,
                )

        duplicates_df = find_duplicates(
            paragraph_splitter, bands or MinHashBands.tuned(config.percent)
        )
        if min_pasted_words:
            inner_duplicates_df = find_duplicates(
                inner_paragraphs,
                bands or MinHashBands.tuned(config.percent, INNER_RECALL, INNER_HASHES),
            )
            pasted_df = extend_matches(
                materialize_as_parquet(
                    _filter_extension_candidates(inner_duplicates_df, duplicates_df),
                    scratch_dir,
                ),
                docs,
                config,
                min_pasted_words,
                scratch_dir,
            )
            duplicates_df = duplicates_df.select(pasted_df.columns).union(pasted_df)
        kept_in = nullif(F.min("leader.doc"), lit(NULL_ID_SENTINEL)).alias("kept_in")
        removals_df = materialize(merge_spans(duplicates_df, kept_in))

    def apply_removals(attributes: Column) -> dict[str, Column]:
        return {
            "text": text_outside_spans(col("text"), attributes["spans"]),
            "removed": coalesce(attributes["spans"], array()),
        }

    return join_doc_attributes(docs, removals_df, apply_removals)


def _filter_extension_candidates(
    inner_duplicates_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Keep only the inner duplicates whose extension could cover additional text.

    Drops matches that lie inside an already removed paragraph and have other matches close by on both sides. Among
    nearby matches at the same offset from their leaders (earliest copies), only the first is kept.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start")
    start = col("start")
    end = col("end")
    removed_spans_df = merge_spans(duplicates_df).select(
        *DOC_KEY, inline("spans").alias("start", "gone_to")
    )
    combined_df = removed_spans_df.unionByName(
        inner_duplicates_df, allowMissingColumns=True
    )
    flagged_df = (
        combined_df.withColumn("goes", F.max("gone_to").over(doc_window) >= end)
        .where(end.isNotNull())
        .fillna(False)
    )
    has_close_neighbours = (start - lag(end).over(doc_window) <= _CLOSE_BYTES) & (
        lead(start).over(doc_window) - end <= _CLOSE_BYTES
    )
    candidates_df = flagged_df.withColumn(
        "needless", col("goes") & has_close_neighbours
    ).where("needless IS NOT TRUE")
    alignment_keys = (
        col("leader").withField("start", start - col("leader.start")),
        floor(start / _NEAR_BYTES),
    )
    first_matches_df = candidates_df.groupBy(*DOC_KEY, "goes", *alignment_keys).agg(
        F.min(struct("place", "leader")).alias("first")
    )
    return first_matches_df.select("first.*", "goes")


def _paragraphs(
    separator: bytes, min_words: int, shingle_words: int
) -> PassageSplitter:
    def split_text(text: bytes) -> list[tuple[int, int]]:
        if shingle_words <= len(text.split(None, min_words)) < min_words:
            return [(0, len(text))]
        parts = text.split(separator)
        starts = itertools.accumulate(
            (len(part) + len(separator) for part in parts), initial=0
        )
        paragraphs, prev_is_short = [], False
        for part, (start, end) in zip(parts, itertools.pairwise(starts)):
            word_count = len(part.split(None, min_words))
            is_short = 0 < word_count < min_words
            if is_short and prev_is_short:
                start, _, prev_word_count = paragraphs.pop()
                word_count += prev_word_count
            paragraphs.append((start, min(end, len(text)), word_count))
            prev_is_short = is_short
        return [
            (start, end)
            for start, end, word_count in paragraphs
            if word_count >= min_words
        ]

    return lambda texts: [
        (row, *span) for row, text in enumerate(texts) for span in split_text(text)
    ]
