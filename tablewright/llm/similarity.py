"""Clustering of similar passages, shared by document-level and paragraph-level deduplication."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tablewright.llm.arrays import (
    counts_to_offsets,
    concat_bytes,
    to_list_array,
    rows_as_bytes,
    iter_text_chunks,
)
from tablewright.llm.buckets import link_buckets
from tablewright.llm.cells import (
    PACKED_SHARD_SCHEMA,
    SHARD_BYTES,
    pack_by_shard,
    coalesce_arrays,
)
from tablewright.llm.documents import DOC_KEY, select_keyed_texts
from tablewright.llm.words import HashSets, WordBatch
from tablewright.operators.joins import broadcast_if_small, lookup_join
from tablewright.roles import InputError
from tablewright.runtime import (
    materialize,
    materialize_as_parquet,
    get_compute_partition_count,
)

# Splits a batch of texts into passages, returned as (text index, start byte, end byte) tuples.
PassageSplitter = Callable[[list[bytes]], list[tuple[int, int, int]]]

_SPAN_COLUMNS = (*DOC_KEY, "start", "end", "size")
_PASSAGE_FIELDS = [
    *((name, np.int64) for name in ("high", "low", *DOC_KEY)),
    *((name, np.int32) for name in ("start", "end", "size")),
    *((name, bool) for name in ("follows", "repeated")),
]
# Bytes added to each text's size estimate, roughly the space needed for its passages and their keys.
_TEXT_OVERHEAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when their word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, A to Z are lowercased, and each shingle is stored as a 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise InputError(
                "A shingle needs at least one word, and the similarity must be 1 to 100 percent."
            )


class BandingScheme(Protocol):
    """An LSH banding strategy that assigns similar sets to the same bucket."""

    def keys(self, sets: HashSets) -> np.ndarray:
        """Return one row of MinHash keys per set."""

    def buckets(self, keyed: DataFrame) -> DataFrame:
        """Map (``key``, ``node``) rows of MinHash keys to rows of bucket keys with the same columns."""


def group_passages(
    docs: DataFrame,
    cut: PassageSplitter,
    banding: BandingScheme,
    likeness: SimilarityConfig,
    folder: str,
) -> DataFrame:
    """Return one row per passage produced by ``cut``, with ``leader`` set to the earliest ``place`` in its cluster.

    ``place`` is a struct of the passage's ``doc``, ``text_hash`` and ``start``. Each row also has an ``end`` and the
    shingle set ``size``. A passage with no words is its own leader. Identical sets are deduplicated before bucketing.
    Texts are read twice: once to compute the keys, and again to build full shingle sets for the few candidates that
    need to be compared.
    """
    texts = select_keyed_texts(docs)
    signatures = _compute_signatures(texts, cut, banding, likeness.shingle_words)
    passages = materialize_as_parquet(
        signatures.withColumn("node", monotonically_increasing_id()), folder
    )
    passages = passages.withColumn("place", struct(*DOC_KEY, "start"))

    def load_shingle_sets(nodes: DataFrame) -> DataFrame:
        candidates = passages.join(broadcast_if_small(nodes), "node").groupBy(*DOC_KEY)
        candidates = materialize(
            candidates.agg(
                collect_list(struct("node", "hubs", "start", "end")).alias("passages")
            )
        )
        return _sets(
            texts.join(broadcast_if_small(candidates), list(DOC_KEY)),
            likeness.shingle_words,
        )

    bucket_keys = banding.buckets(passages.select(explode("keys").alias("key"), "node"))
    roots = link_buckets(bucket_keys, load_shingle_sets, likeness.percent, folder)
    components = broadcast_if_small(
        materialize_as_parquet(
            roots.union(roots.select("root", "root").distinct()), folder
        )
    )
    linked = materialize_as_parquet(
        passages.join(components, "node").drop("keys"), folder
    )
    linked = materialize_as_parquet(
        lookup_join(
            linked, linked.groupBy("root").agg(F.min("place").alias("leader")), ["root"]
        ),
        folder,
    )
    unlinked = (
        passages.where("NOT follows")
        .join(components, "node", "left_anti")
        .withColumn("leader", col("place"))
    )

    columns = (*_SPAN_COLUMNS, "place", "digest")
    first_occurrences = linked.select(*columns, "leader").union(
        unlinked.select(*columns, "leader")
    )
    leaders_by_digest = first_occurrences.where("digest IS NOT NULL").select(
        "digest", "leader"
    )
    duplicates = lookup_join(
        passages.where("follows").select(*columns), leaders_by_digest, ["digest"]
    )
    return first_occurrences.unionByName(duplicates).drop("digest")


def _compute_signatures(
    texts: DataFrame, cut: PassageSplitter, banding: BandingScheme, shingle_words: int
) -> DataFrame:
    """Compute the MinHash ``keys`` of every passage and flag exact duplicates.

    Passages with identical shingle sets share a ``digest``; all but the earliest have ``follows`` set and no ``keys``.
    Passages are packed and shuffled by set digest. Those already flagged as duplicates within their batch can go to
    any shard, which avoids skew from heavily duplicated sets. Sorting the texts keeps shard assignment deterministic
    when a task is retried.
    """
    num_partitions = get_compute_partition_count(texts.sparkSession)
    num_keys = banding.keys(WordBatch([]).shingles(shingle_words)).shape[1]
    estimated_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _TEXT_OVERHEAD)
        ).first()[0]
        or 0
    )
    num_shards = max(num_partitions, math.ceil(estimated_bytes / SHARD_BYTES))
    row_dtype = np.dtype([*_PASSAGE_FIELDS, ("keys", np.int64, (num_keys,))])

    def iter_signatures(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_slice, chunk in iter_text_chunks(batch["text"]):
            spans = cut(chunk)
            sets = WordBatch(
                [chunk[row][start:end] for row, start, end in spans]
            ).shingles(shingle_words)
            rows = np.zeros(len(spans), row_dtype)
            text_indices, rows["start"], rows["end"] = (
                np.array(spans, np.int64).reshape(-1, 3).T
            )
            rows["doc"], rows["text_hash"] = (
                batch[name][row_slice].to_numpy()[text_indices] for name in DOC_KEY
            )
            rows["high"], rows["low"] = (
                concat_bytes(sets.digests()).view(np.int64).reshape(-1, 2).T
            )
            rows["size"], rows["keys"] = sets.sizes, banding.keys(sets)
            yield rows

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(
            _mark_duplicates,
            coalesce_arrays(
                itertools.chain.from_iterable(map(iter_signatures, batches)),
                SHARD_BYTES,
            ),
        ):
            use_round_robin = rows["follows"] | (rows["size"] == 0)
            yield pack_by_shard(
                rows,
                np.where(
                    use_round_robin, np.arange(len(rows)) + rows["low"][-1], rows["low"]
                ),
                num_shards,
            )

    def resolve_duplicates(shard: pa.Table) -> pa.Table:
        rows = _mark_duplicates(
            concat_bytes(shard["rows"].combine_chunks()).view(row_dtype)
        )
        has_keys = ~rows["follows"] & (rows["size"] > 0)
        digests = np.column_stack([rows["high"], rows["low"]])
        return pa.table(
            {name: rows[name].astype(np.int64) for name in _SPAN_COLUMNS}
            | {
                "follows": rows["follows"],
                "digest": pc.if_else(rows["repeated"], rows_as_bytes(digests), None),
            }
            | {
                "keys": to_list_array(
                    rows["keys"][has_keys].ravel(),
                    counts_to_offsets(has_keys * num_keys),
                )
            }
        )

    partitioned = (
        texts.sortWithinPartitions(*DOC_KEY)
        .mapInArrow(pack_signatures, PACKED_SHARD_SCHEMA)
        .repartitionById(num_partitions, "shard")
    )
    schema = (
        ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
        + ", follows boolean, digest binary, keys array<long>"
    )
    return partitioned.groupBy("shard").applyInArrow(resolve_duplicates, schema)


def _mark_duplicates(rows: np.ndarray) -> np.ndarray:
    """Sort passages by set digest and position, then flag adjacent duplicates, preserving existing flags."""
    rows = rows[
        np.lexsort(
            [
                rows[name]
                for name in reversed(("high", "low", *DOC_KEY, "start", "follows"))
            ]
        )
    ]
    matches_previous = (
        (np.diff(rows["high"]) == 0)
        & (np.diff(rows["low"]) == 0)
        & (rows["size"][1:] > 0)
    )
    for flags in (rows["follows"][1:], rows["repeated"][1:], rows["repeated"][:-1]):
        flags |= matches_previous
    return rows


def _sets(candidates: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["text"]):
                texts_with_passages = zip(
                    chunk, batch["passages"][row_slice].to_pylist()
                )
                unique_passages = {
                    passage["node"]: (passage, text)
                    for text, passages in texts_with_passages
                    for passage in passages
                }.values()
                sets = WordBatch(
                    [
                        text[passage["start"] : passage["end"]]
                        for passage, text in unique_passages
                    ]
                ).shingles(shingle_words)
                nodes = pa.RecordBatch.from_pylist(
                    [passage for passage, _ in unique_passages]
                ).select(["node", "hubs"])
                yield nodes.append_column(
                    "shingles", to_list_array(sets.hashes.view(np.int64), sets.bounds)
                )

    schema = "node long, hubs array<long>, shingles array<long>"
    return candidates.select("text", "passages").mapInArrow(shingle_passages, schema)
