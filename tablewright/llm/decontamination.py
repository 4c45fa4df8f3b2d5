"""Detects benchmark contamination in documents by exact word n-gram matching."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import (
    apply_to_texts,
    counts_to_offsets,
    to_list_array,
    owners,
    concat_ranges,
    rows_as_bytes,
)
from tablewright.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    join_doc_attributes,
    with_struct_fields,
)
from tablewright.llm.words import PUNCTUATION_TRANSLATION, WordBatch
from tablewright.llm.wu_manber import PatternSet
from tablewright.roles import InputError
from tablewright.runtime import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 2**20

_CHUNK_BYTES = 2**21
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter; an item with no words
    has no windows. ``hit_words`` holds the zero-based positions of the words covered by any matching window.
    ``item_ids`` lists the distinct IDs of the matched items, sorted as strings. An item with a null ``item_id``
    contributes to ``hit_words`` but not to ``item_ids``.

    The benchmark's size is computed first, and it is then broadcast in blocks of about ``block_bytes``. Each block
    costs one scan of the documents, and a single block needs no shuffle.
    """
    if window_words < 1:
        raise InputError("A window needs at least one word.")
    search_cols = _iter_search_columns(benchmark, window_words, block_bytes)
    result_df = with_struct_fields(docs, next(search_cols))
    hit_dfs = (
        with_struct_fields(select_keyed_texts(docs), col).where("size(hit_words) > 0")
        for col in search_cols
    )
    extra_hit_dfs = [
        materialize(df.select(*DOC_KEY, *_HIT_COLUMNS).distinct()) for df in hit_dfs
    ]
    if not extra_hit_dfs:
        return result_df

    def merge_hits(extra: Column) -> dict[str, Column]:
        return {
            name: sort_array(array_union(name, coalesce(extra[name], array())))
            for name in _HIT_COLUMNS
        }

    hits_by_doc = functools.reduce(DataFrame.union, extra_hit_dfs).groupBy(*DOC_KEY)
    merged_df = hits_by_doc.agg(
        *(flatten(collect_list(name)).alias(name) for name in _HIT_COLUMNS)
    )
    return join_doc_attributes(result_df, materialize(merged_df), merge_hits)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no matching window."""
    hits_df = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, window_words
    )
    return hits_df.where("size(hit_words) = 0").select("row.*")


def _iter_search_columns(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark block that searches ``text`` for its items. Always yields at least one."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    total_bytes = items_df.agg(
        F.sum(F.length("text") + coalesce(octet_length("item_id"), lit(0)))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        block = (
            items_df.where(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        index = _WindowIndex(
            block["item_id"].combine_chunks(), block["text"].to_pylist(), window_words
        )
        return_type = "n_words long, hit_words array<long>, item_ids array<string>"
        yield apply_to_texts(index.search_texts, "text", return_type, _CHUNK_BYTES)


class _WindowIndex:
    """An inverted index from distinct windows to benchmark items, with one pattern set per window length."""

    def __init__(self, ids: pa.Array, texts: list[bytes], window_words: int):
        self._names = ids.drop_null().unique().sort()
        item_codes = pc.index_in(ids, self._names).fill_null(-1).to_numpy()
        words = WordBatch(texts, PUNCTUATION_TRANSLATION)
        encoded = words.spellings(np.arange(len(words.starts))).dictionary_encode()
        word_codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.uint64)
        hashes[word_codes] = words.hashes()
        lengths = np.minimum(words.counts, window_words)
        self._sets = []
        for length in np.unique(lengths[lengths > 0]):
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            windows = word_codes[
                concat_ranges(words.bounds[:-1], counts)[:, None] + np.arange(length)
            ]
            pattern_ids = rows_as_bytes(windows).dictionary_encode().indices.to_numpy()
            order = np.argsort(pattern_ids)
            offsets = counts_to_offsets(np.bincount(pattern_ids))
            patterns = PatternSet(
                windows[order[offsets[:-1]]], encoded.dictionary, hashes
            )
            self._sets.append((patterns, offsets, item_codes[owners(counts)[order]]))

    def search_texts(self, texts: list[bytes]) -> pa.Array:
        words = WordBatch(texts, PUNCTUATION_TRANSLATION)
        hit_mask = np.zeros(len(words.starts), bool)
        row_item_pairs = [np.empty((2, 0), np.int64)]
        for patterns, offsets, item_codes in self._sets:
            starts, pattern_ids = patterns.search(words)
            hit_mask[starts[:, None] + np.arange(patterns.length)] = True
            rows, pattern_ids = np.unique(
                [np.searchsorted(words.bounds, starts, "right") - 1, pattern_ids],
                axis=1,
            )
            counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
            row_item_pairs.append(
                [
                    np.repeat(rows, counts),
                    item_codes[concat_ranges(offsets[pattern_ids], counts)],
                ]
            )
        rows, item_codes = np.unique(np.hstack(row_item_pairs), axis=1)
        rows = rows[item_codes >= 0]
        item_codes = item_codes[item_codes >= 0]
        positions = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(positions, words.bounds)
        columns = {
            "n_words": words.counts,
            "hit_words": to_list_array(
                positions - np.repeat(words.bounds[:-1], np.diff(hit_offsets)),
                hit_offsets,
            ),
            "item_ids": to_list_array(
                self._names.take(item_codes),
                np.searchsorted(rows, np.arange(len(texts) + 1)),
            ),
        }
        return pa.record_batch(columns).to_struct_array()
