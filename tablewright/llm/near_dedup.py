"""Near-duplicate document detection using MinHash LSH with tensored banding, verified on the full shingle sets."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    nullif,
    sort_array,
    struct,
)

from tablewright.llm.buckets import drop_singleton_keys
from tablewright.llm.documents import DOC_KEY, NULL_ID_SENTINEL, join_doc_attributes
from tablewright.llm.similarity import SimilarityConfig, group_passages
from tablewright.llm.words import HashSets
from tablewright.runtime import materialize, scratch_folder

MISS_RATE = 1e-5


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding in which each pair of half keys forms the key of one hash table (Andoni and Indyk, 2006).

    The default of 28 half keys with four hashes each gives 378 tables with eight hashes each, using 112 MinHash
    values instead of 3,024.
    """

    halves: int
    hashes_per_half: int = 4

    @staticmethod
    def tuned(threshold_percent: int, miss_rate: float) -> TensoredBands:
        """Return the banding with the fewest half keys whose miss rate at the threshold is at most ``miss_rate``."""
        candidates = map(TensoredBands, itertools.count(2))
        return next(
            bands
            for bands in candidates
            if bands.miss_rate(threshold_percent / 100) <= miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets share fewer than two half keys, and so collide in no table."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)

    def keys(self, shingle_sets: HashSets) -> np.ndarray:
        """Compute the half keys of each set."""
        return shingle_sets.minhash_keys(self.halves, self.hashes_per_half)

    def buckets(self, keyed_df: DataFrame) -> DataFrame:
        """Pair each node's half keys into bucket keys, skipping singletons because they cannot cause a collision."""
        shared_keys_df = (
            drop_singleton_keys(keyed_df)
            .groupBy("node")
            .agg(sort_array(collect_list("key")).alias("halves"))
        )
        exploded_df = shared_keys_df.selectExpr(
            "node", "halves", "posexplode(halves) AS (place, second)"
        )
        pairs_df = exploded_df.selectExpr(
            "node", "second", "explode(slice(halves, 1, place)) AS first"
        )
        return pairs_df.selectExpr("xxhash64(first, second) AS key", "node")


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, or null if the component has no ids. ``kept``
    marks the component's earliest document. A text without words matches nothing. There are no false positives. A
    pair exactly at the threshold is missed with probability ``miss_rate``, and more similar pairs far less often.
    """
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        return materialize(
            _group_documents(docs, config, miss_rate, scratch_dir).select(
                nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
                col("size").alias("n_shingles"),
                nullif("leader.doc", lit(NULL_ID_SENTINEL)).alias("component_id"),
                (col("place") == col("leader")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Keep the earliest document of each `near_duplicate_groups` component, deduplicating its repeated rows."""
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch_dir:
        grouped_docs = _group_documents(docs, config, miss_rate, scratch_dir).groupBy(
            *DOC_KEY
        )
        duplicates_df = materialize(
            grouped_docs.agg(expr("count_if(place = leader) AS leading")).where(
                "leading != 1"
            )
        )

    def get_leader_count(attributes: Column) -> dict[str, Column]:
        return {"leading": coalesce(attributes["leading"], lit(1))}

    joined_df = join_doc_attributes(
        docs.select("doc_id", "text", struct("*").alias("row")),
        duplicates_df,
        get_leader_count,
    )
    deduplicated_df = joined_df.where("leading = 1")
    if not duplicates_df.where("leading > 1").isEmpty():
        deduplicated_df = deduplicated_df.union(
            joined_df.where("leading > 1")
            .fillna({"text": ""})
            .dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.select("row.*")


def _group_documents(
    docs: DataFrame, config: SimilarityConfig, miss_rate: float, scratch_dir: str
) -> DataFrame:
    bands = TensoredBands.tuned(config.percent, miss_rate)
    return group_passages(docs, _whole_text_spans, bands, config, scratch_dir)


def _whole_text_spans(texts: list[bytes]) -> list[tuple[int, int, int]]:
    return [(row, 0, len(text)) for row, text in enumerate(texts)]
