"""Exact substring deduplication: remove every long byte string that also starts earlier in the corpus.

The suffix index identifies seeds, the suffixes that share a prefix key with another suffix. Only seeds are fetched
with their context (the surrounding bytes) and re-sorted on the full window width. The longest common prefixes of
adjacent rows then determine which windows are equal. Comparisons always use bytes, never hashes.

Seeds with the same key are packed and shuffled to the same small shard. Hot keys, which have too many seeds for one
shard, use a range-partitioned sort instead, which spreads them over any number of tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    percentile_approx,
)

from tablewright.llm.arrays import (
    counts_to_offsets,
    combine_hashes,
    concat_bytes,
    to_list_array,
    owners,
    concat_ranges,
    rows_as_bytes,
    slice_by_weight,
    iter_text_chunks,
)
from tablewright.llm.cells import (
    PACKED_SHARD_SCHEMA,
    SHARD_BYTES,
    pack_by_shard,
    coalesce_arrays,
)
from tablewright.llm.documents import DOC_KEY, select_keyed_texts, join_doc_attributes
from tablewright.llm.spans import bytes_outside_spans, merge_spans, text_outside_spans
from tablewright.llm.suffix_index import MIN_BYTES, SuffixIndex
from tablewright.operators.joins import (
    broadcast_if_small,
    with_join_hint,
    materialize_with_size,
)
from tablewright.runtime import (
    materialize,
    scratch_folder,
    materialize_as_parquet,
    get_compute_partition_count,
)

NUM_BATCHES = 4
WINDOWS_PER_GROUP = 200_000

_ROWS_PER_BATCH = 2**15
_RUN_BYTES = 2**24
# Maximum seeds per key in a shard, and the sampled row count at which a key is treated as hot.
_CROWD, _SAMPLED_OF_CROWD = 2**15, 64
_SPAN_SCHEMA = "doc long, text_hash long, start long, end long"
_SPAN_DTYPE = np.dtype([(name, "i8") for name in (*DOC_KEY, "start", "end")])


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = NUM_BATCHES
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also starts earlier in the same or a previous text.

    Occurrences may overlap, never cross document boundaries, and are matched against the original input. All rows
    are kept, with two added columns: ``spans``, the maximal removed ranges as ``start`` and ``end`` UTF-8 byte offsets,
    and ``kept_bytes``. ``text`` is replaced by the kept bytes, minus any partially removed character; null text stays
    null. The corpus is indexed in ``batches`` id ranges. More batches lower peak shuffle usage without changing the
    result.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "repeats") as folder:
        with scratch_folder(spark, "suffix-index") as index_folder:
            index = SuffixIndex(spark, index_folder, min_bytes)
            for batch in _split_by_id_range(docs, batches):
                index.add(batch)
            seeds = _collect_seed_offsets(index.matches(), folder)
        spans = _find_repeated_spans(docs, seeds, min_bytes, index.key_bytes, folder)
    return join_doc_attributes(docs, spans, _span_removal_columns)


def remove_repeats_from_batch(
    batch: DataFrame, indexed_docs: DataFrame, index: SuffixIndex
) -> DataFrame:
    """Add a batch to a persistent index and deduplicate it as `remove_repeats` would over the whole corpus.

    ``indexed_docs`` must contain the previously indexed documents, exactly as they were when indexed.
    """
    index.add(batch)
    corpus = indexed_docs.select("doc_id", "text").union(batch.select("doc_id", "text"))
    with scratch_folder(batch.sparkSession, "repeats") as folder:
        seeds = _collect_seed_offsets(index.matches(latest_only=True), folder)
        spans = _find_repeated_spans(
            corpus, seeds, index.min_bytes, index.key_bytes, folder
        )
    return join_doc_attributes(batch, spans, _span_removal_columns)


def _split_by_id_range(docs: DataFrame, count: int) -> Iterator[DataFrame]:
    doc_id = col("doc_id")
    quantiles = (
        docs.agg(
            percentile_approx(doc_id, [step / count for step in range(count)])
        ).first()[0]
        or []
    )
    bounds = sorted(set(quantiles))
    for low, high in itertools.pairwise(bounds):
        yield docs.where((doc_id >= low) & (doc_id < high))
    yield docs.where((doc_id >= bounds[-1]) | doc_id.isNull()) if bounds else docs


def _collect_seed_offsets(
    matches: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return each document's matched ``offsets``, split into regular keys and hot keys (None if no key is hot)."""

    def group_by_doc(found: DataFrame) -> DataFrame:
        return materialize_as_parquet(
            found.repartition("doc")
            .groupBy("doc")
            .agg(collect_set("offset").alias("offsets")),
            folder,
        )

    skew_threshold = max(
        min(
            matches.count() / get_compute_partition_count(matches.sparkSession), _CROWD
        ),
        _SAMPLED_OF_CROWD,
    )
    sample_counts = (
        matches.sample(_SAMPLED_OF_CROWD / skew_threshold, seed=0)
        .groupBy("tag")
        .count()
    )
    hot_tags, size = materialize_with_size(
        sample_counts.where(col("count") >= _SAMPLED_OF_CROWD).select("tag")
    )
    if not size:
        return group_by_doc(matches), None
    hot_tags = with_join_hint(hot_tags, size)
    return group_by_doc(matches.join(hot_tags, "tag", "left_anti")), group_by_doc(
        matches.join(hot_tags, "tag", "left_semi")
    )


def _span_removal_columns(found: Column) -> dict[str, Column]:
    text, spans = col("text"), found["spans"]
    return {
        "text": text_outside_spans(text, spans),
        "kept_bytes": bytes_outside_spans(text, spans),
        "spans": coalesce(spans, array()),
    }


def _find_repeated_spans(
    docs: DataFrame,
    seeds: tuple[DataFrame, DataFrame | None],
    width: int,
    key_bytes: int,
    folder: str,
) -> DataFrame:
    """Return the merged spans to remove from each affected document."""
    texts, (regular_seeds, hot_seeds), reach = (
        select_keyed_texts(docs),
        seeds,
        width - key_bytes,
    )
    # Regular seeds grow in proportion to the corpus, so a size check for a broadcast join is never worthwhile.
    spans = materialize_as_parquet(
        _find_spans_by_shard(
            texts.join(regular_seeds, "doc"),
            _count_contexts(texts, regular_seeds),
            width,
            reach,
        ),
        folder,
    )
    if hot_seeds is not None:
        spans = spans.union(
            _spans_by_range(
                texts.join(broadcast_if_small(hot_seeds), "doc"), width, reach, folder
            )
        )
    return materialize(merge_spans(spans))


def _count_contexts(texts: DataFrame, seeds: DataFrame) -> int:
    """Count the seed offsets after the join to ``texts``, which may contain duplicate ids."""
    return (
        texts.groupBy("doc")
        .count()
        .join(seeds, "doc")
        .agg(expr("sum(count * size(offsets))"))
        .first()[0]
        or 0
    )


def _find_spans_by_shard(
    seeded: DataFrame, count: int, width: int, reach: int
) -> DataFrame:
    """Find the repeated spans around ``count`` seed offsets. All seeds with the same key must fit in one shard."""
    num_partitions = get_compute_partition_count(seeded.sparkSession)
    context_dtype = _context_dtype(width, reach)
    num_shards, num_span_shards = (
        max(count * dtype.itemsize // SHARD_BYTES, num_partitions)
        for dtype in (context_dtype, _SPAN_DTYPE)
    )

    def shard_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # NumPy copies raw bytes much faster than structured records.
        parts = (
            part.view(f"V{part.itemsize}")
            for part in _extract_contexts(batches, width, reach)
        )
        for chunk in coalesce_arrays(parts, _RUN_BYTES):
            keys = _hash_context_keys(chunk.view(context_dtype), width, reach)
            # Sort by key so that similar contexts are adjacent and compress well in the shuffle.
            order = np.argsort(keys)
            yield pack_by_shard(chunk.take(order), keys[order], num_shards)

    def find_shard_spans(packed: pa.Table) -> pa.Table:
        spans = _find_repeats_in_shard(
            _unpack_records(packed, context_dtype), width, reach
        )
        return pa.table(
            pack_by_shard(
                spans,
                combine_hashes([spans[name].view(np.uint64) for name in DOC_KEY]),
                num_span_shards,
            )
        )

    def merge_shard_spans(packed: pa.Table) -> pa.Table:
        return _merge_local_spans(_unpack_records(packed, _SPAN_DTYPE))

    contexts = seeded.mapInArrow(shard_contexts, PACKED_SHARD_SCHEMA).repartitionById(
        num_partitions, "shard"
    )
    spans = (
        contexts.groupBy("shard")
        .applyInArrow(find_shard_spans, PACKED_SHARD_SCHEMA)
        .repartitionById(num_partitions, "shard")
    )
    return spans.groupBy("shard").applyInArrow(merge_shard_spans, _SPAN_SCHEMA)


def _spans_by_range(
    seeded: DataFrame, width: int, reach: int, folder: str
) -> DataFrame:
    """Find the repeated spans around seed offsets with a range-partitioned sort, allowing any number of seeds per key.

    Sorted suffixes are compared in fixed-size batches. When suffixes with a common prefix cross a batch boundary, the
    batch emits one copy of each window that may also occur outside it, and a second pass compares those windows.
    """

    def fetch_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _extract_contexts(batches, width, reach):
            yield _contexts_to_batch(part, reach)

    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compare_sorted_suffixes(batch, width, reach)

    schema = (
        "doc long, text_hash long, offset int, after int, before binary, suffix binary"
    )
    contexts = materialize_as_parquet(seeded.mapInArrow(fetch_contexts, schema), folder)
    sorted_contexts = contexts.repartitionByRange(
        "suffix", "doc", "offset"
    ).sortWithinPartitions("suffix")
    compared = materialize_as_parquet(
        sorted_contexts.mapInArrow(
            compare_suffixes, f"{_SPAN_SCHEMA}, unsettled binary"
        ),
        folder,
    )
    cross_batch_spans = _find_duplicate_windows(
        compared.where("unsettled IS NOT NULL"), width
    )
    return (
        compared.where("unsettled IS NULL").drop("unsettled").union(cross_batch_spans)
    )


def _context_dtype(width: int, reach: int) -> np.dtype:
    position_fields = [
        ("doc", "i8"),
        ("text_hash", "i8"),
        ("offset", "i4"),
        ("after", "i4"),
    ]
    return np.dtype([*position_fields, ("around", "u1", (reach + width,))])


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], width: int, reach: int
) -> Iterator[np.ndarray]:
    """Yield arrays of context records, one record per seed offset.

    ``around`` holds the surrounding bytes, zero-padded past either end of the text. ``after`` is the number of text
    bytes from the offset onward, capped at ``width``.
    """
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            lengths = np.array([len(text) for text in texts], np.int32)
            data = np.frombuffer(bytes(width).join([b"", *texts, b""]), np.uint8)
            offset_lists = batch["offsets"][rows]
            base_offsets = counts_to_offsets(lengths + width) + width - reach
            seeds = np.array(
                [
                    owners(offset_lists.value_lengths().to_numpy()),
                    offset_lists.flatten(),
                ],
                np.int32,
            )
            # Texts with the same id share their offsets, so some offsets may be past the end of the shorter text.
            seeds = seeds[:, seeds[1] < lengths[seeds[0]]]
            for start in range(0, seeds.shape[1], _ROWS_PER_BATCH):
                text_idx, offsets = seeds[:, start : start + _ROWS_PER_BATCH]
                contexts = np.empty(len(text_idx), _context_dtype(width, reach))
                contexts["doc"], contexts["text_hash"] = (
                    batch[name][rows].to_numpy()[text_idx] for name in DOC_KEY
                )
                contexts["offset"], contexts["after"] = offsets, np.minimum(
                    lengths[text_idx] - offsets, width
                )
                contexts["around"] = sliding_window_view(data, reach + width)[
                    base_offsets[text_idx] + offsets
                ]
                yield contexts


def _contexts_to_batch(contexts: np.ndarray, reach: int) -> pa.RecordBatch:
    """Convert contexts to a record batch, splitting their bytes at the seed offset into ``before`` and ``suffix``."""
    before, suffix = map(rows_as_bytes, np.hsplit(contexts["around"], [reach]))
    position_columns = {
        name: contexts[name].copy() for name in (*DOC_KEY, "offset", "after")
    }
    return pa.record_batch(position_columns | {"before": before, "suffix": suffix})


def _unpack_records(packed: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blob.as_buffer() for blob in packed["rows"]), kind)


def _hash_context_keys(contexts: np.ndarray, width: int, reach: int) -> np.ndarray:
    """Hash each context's key, the bytes shared by all of its windows."""
    return combine_hashes(
        np.ascontiguousarray(contexts["around"][:, reach:width]).view(np.uint64).T
    )


def _find_repeats_in_shard(contexts: np.ndarray, width: int, reach: int) -> np.ndarray:
    """Find the repeated spans in a shard, which must contain every context for each of its keys.

    An exact duplicate of an earlier context is marked as repeated in full. Only the rest are compared window by window.
    """
    _, unique_idx = np.unique(
        _dense_ranks(*(contexts[name] for name in (*DOC_KEY, "offset"))),
        return_index=True,
    )
    contexts = contexts.take(unique_idx)
    offsets = contexts["offset"]
    after = contexts["after"]
    before = np.minimum(contexts["offset"], reach)
    codes = (
        rows_as_bytes(contexts["around"])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    is_duplicate = _is_later_duplicate(
        (codes * (width + 1) + after) * (reach + 1) + before, np.arange(len(contexts))
    )
    fully_repeated = is_duplicate & (before + after >= width)
    span_arrays = [
        np.column_stack(
            [*(contexts[name] for name in DOC_KEY), offsets - before, offsets + after]
        )[fully_repeated]
    ]

    distinct = contexts.compress(~is_duplicate)
    candidates = distinct.compress(
        pd.Index(_hash_context_keys(distinct, width, reach)).duplicated(keep=False)
    )
    if len(candidates):
        repeated = next(
            _compare_sorted_suffixes(
                _contexts_to_batch(candidates, reach).sort_by("suffix"), width, reach
            )
        )
        span_arrays.append(
            np.column_stack([repeated[name].to_numpy() for name in _SPAN_DTYPE.names])
        )
    return np.concatenate(span_arrays).ravel().view(_SPAN_DTYPE)


def _merge_local_spans(spans: np.ndarray) -> pa.Table:
    """Merge overlapping and adjacent spans within each document."""
    # Shift each document into its own offset range so that a single running maximum handles all of them.
    base_offsets = _dense_ranks(*(spans[name] for name in DOC_KEY)) * (
        spans["end"].max() + 1
    )
    order = np.argsort(base_offsets + spans["start"])
    spans, base_offsets = spans.take(order), base_offsets[order]
    running_max_end = np.maximum.accumulate(base_offsets + spans["end"])
    group_starts = np.flatnonzero(
        base_offsets + spans["start"] > np.append(-1, running_max_end[:-1])
    )
    columns = {name: spans[name][group_starts] for name in (*DOC_KEY, "start")}
    return pa.table(columns | {"end": np.maximum.reduceat(spans["end"], group_starts)})


def _compare_sorted_suffixes(
    batch: pa.RecordBatch, width: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans among sorted suffixes, then the spans and bytes of windows that may recur elsewhere.

    Two windows starting ``shift`` bytes before their suffixes are equal if the suffixes share a prefix of
    ``width - shift`` bytes and the reversed preceding bytes share a prefix of ``shift`` bytes. Rows that meet either
    condition are contiguous in the corresponding sort order.
    """
    num_rows = batch.num_rows
    offsets = batch["offset"].to_numpy()
    after = batch["after"].to_numpy()
    before = concat_bytes(batch["before"]).reshape(num_rows, reach)
    suffixes = concat_bytes(batch["suffix"]).reshape(num_rows, width)
    order = pc.sort_indices(rows_as_bytes(before[:, ::-1])).to_numpy().astype(np.int64)
    forward_lcp = _common_prefix_lengths(suffixes)
    backward_lcp = _common_prefix_lengths(before[order, ::-1])
    ranks = _dense_ranks(batch["doc"], batch["text_hash"], offsets)
    left_group = np.empty(num_rows, np.int64)
    repeated, unresolved = np.zeros((2, reach + 1, num_rows), bool)
    for shift in range(reach + 1):
        right_group, left_group[order] = np.cumsum(
            forward_lcp < width - shift
        ), np.cumsum(backward_lcp < shift)
        in_bounds = np.flatnonzero((offsets >= shift) & (after >= width - shift))
        is_duplicate = _is_later_duplicate(
            (right_group * (num_rows + 1) + left_group)[in_bounds], ranks[in_bounds]
        )
        repeated[reach - shift, in_bounds] = is_duplicate
        unresolved[reach - shift, in_bounds] = (
            ~is_duplicate
            & ((right_group == right_group[0]) | (right_group == right_group[-1]))[
                in_bounds
            ]
        )

    for mask, include_bytes in ((repeated, False), (unresolved, True)):
        rows, edges = np.nonzero(np.diff(mask, axis=0, prepend=False, append=False).T)
        rows, starts, ends = rows[::2], edges[::2], edges[1::2] - 1 + width
        passages = pa.nulls(len(rows), pa.binary())
        if include_bytes:
            context_bytes = np.hstack([before[rows], suffixes[rows]])
            passages = pa.array(
                [
                    row[start:end].tobytes()
                    for row, start, end in zip(context_bytes, starts, ends)
                ],
                pa.binary(),
            )
        context_starts = offsets[rows] - reach
        spans = {
            "start": context_starts + starts,
            "end": context_starts + ends,
            "unsettled": passages,
        }
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in DOC_KEY} | spans
        )


def _find_duplicate_windows(passages: DataFrame, width: int) -> DataFrame:
    """Return the span of every window in ``passages`` that duplicates an earlier one.

    Windows are hash-partitioned into groups of bounded size and shuffled as one list per batch and group.
    """
    num_windows = (
        passages.agg(F.sum(col("end") - col("start") - width + 1)).first()[0] or 0
    )
    num_groups = max(
        math.ceil(num_windows / WINDOWS_PER_GROUP),
        get_compute_partition_count(passages.sparkSession),
    )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["unsettled"]).to_numpy()
            for rows in slice_by_weight(lengths - width + 1, WINDOWS_PER_GROUP):
                yield _dealt(batch[rows], lengths[rows], width, num_groups)

    def find_duplicates(group: pa.Table) -> pa.Table:
        doc, text_hash, start, window = (
            group["windows"].combine_chunks().flatten().flatten()
        )
        is_duplicate = _is_later_duplicate(
            window.dictionary_encode().indices.to_numpy(),
            _dense_ranks(doc, text_hash, start),
        )
        return pa.table(
            {
                "doc": doc,
                "text_hash": text_hash,
                "start": start,
                "end": pc.add(start, width),
            }
        ).filter(is_duplicate)

    schema = "group long, windows array<struct<doc long, text_hash long, start long, window binary>>"
    return (
        passages.mapInArrow(partition_windows, schema)
        .groupBy("group")
        .applyInArrow(find_duplicates, _SPAN_SCHEMA)
    )


def _dealt(
    passages: pa.RecordBatch, lengths: np.ndarray, width: int, num_groups: int
) -> pa.RecordBatch:
    passage_idx = owners(lengths - width + 1)
    shift = concat_ranges(0, lengths - width + 1)
    windows = sliding_window_view(concat_bytes(passages["unsettled"]), width)[
        counts_to_offsets(lengths)[passage_idx] + shift
    ]
    group_ids = (
        combine_hashes(np.pad(windows, [(0, 0), (0, -width % 8)]).view(np.uint64).T)
        % num_groups
    ).astype(np.int64)
    columns = {name: passages[name].take(passage_idx) for name in DOC_KEY}
    columns |= {
        "start": passages["start"].to_numpy()[passage_idx] + shift,
        "window": rows_as_bytes(windows),
    }
    sorted_windows = (
        pa.record_batch(columns)
        .to_struct_array()
        .take(np.argsort(group_ids, kind="stable"))
    )
    unique_ids, counts = np.unique(group_ids, return_counts=True)
    return pa.record_batch(
        {
            "group": unique_ids,
            "windows": to_list_array(sorted_windows, counts_to_offsets(counts)),
        }
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row, or 0 for the first row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def _dense_ranks(*columns: np.ndarray | pa.Array) -> np.ndarray:
    """Return the zero-based dense rank of each row, ordered by ``columns``. Equal rows share a rank."""
    keys = np.array(columns[::-1])
    order = np.lexsort(keys)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(keys[:, order]).any(axis=0))
    return ranks


def _is_later_duplicate(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose key also occurs with a lower rank."""
    codes, uniques = pd.factorize(keys)
    min_ranks = np.full(len(uniques), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, codes, ranks)
    return ranks > min_ranks[codes]
