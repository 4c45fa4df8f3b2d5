"""Map rare spelling variants to a frequent word at edit distance 1.

A single edit affects only one half of a word, so two neighbors match exactly on the other half. This is used for
blocking: words in a block share a prefix (``head``) and a suffix (``tail``), and vary only in a ``middle`` of
``width`` or ``width + 1`` letters. Oversized blocks are split recursively until all are small, without dropping any
words. Within a block, a bit-sliced position index finds the neighbors, and the task emits only one summary per word.

Each pair is counted exactly once, in the block whose middle contains the first position where the two words differ.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from tablewright.llm.arrays import (
    counts_to_offsets,
    concat_bytes,
    owners,
    concat_ranges,
    slice_by_weight,
)
from tablewright.llm.bit_slices import PositionIndex
from tablewright.llm.documents import ascii_lower
from tablewright.operators.joins import lookup_join, materialize_with_size
from tablewright.roles import InputError
from tablewright.runtime import (
    materialize,
    scratch_folder,
    materialize_as_parquet,
    get_compute_partition_count,
)

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT, DOMINANCE = 7, 2, 10
BLOCK_LETTERS = 2**12

_BLOCK_KEY = ("width", "head", "tail")
_SUMMARY_SCHEMA = "word string, n long, n_near long, best string, best_n long"
_WORDS_PER_INDEX = 2**13


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z."""
    words = regexp_extract_all("text", lit(f"{letters}{{{max(min_length, 1)},}}"), 0)
    return docs.select("doc_id", explode(words).alias("word")).withColumn(
        "word", ascii_lower("word")
    )


def find_spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, **options: int
) -> DataFrame:
    """Run `group_variants` on the output of `extract_words`. Null texts yield no words; duplicate rows all count."""
    return group_variants(extract_words(docs, min_length), min_length, **options)


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: int = DOMINANCE,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` is the number of such words that differ from it by one inserted, deleted or substituted code point.
    ``form`` is the most frequent of these neighbors, with ties broken by code-point order, provided its count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the word reached by following
    ``form`` transitively.

    Null words, empty words and all other columns are ignored. There is no maximum word length, and empty input
    returns no rows. ``block_letters`` limits the block size and does not affect the result.
    """
    if dominance <= 1:
        raise InputError(
            "A form must be more frequent than its variants, so the dominance must exceed 1."
        )
    spark = occurrences.sparkSession
    min_word_length = max(min_length, 1)
    counts = (
        occurrences.where(length("word") >= min_word_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with scratch_folder(spark, "spelling") as folder:
        vocabulary = materialize_as_parquet(counts.where(col("n") >= min_count), folder)
        blocks = _assign_blocks(vocabulary, min_word_length, block_letters, folder)
        sorted_blocks = blocks.repartition(
            get_compute_partition_count(spark), *_BLOCK_KEY
        ).sortWithinPartitions(*_BLOCK_KEY, "middle")
        summaries = sorted_blocks.mapInArrow(
            _search_blocks, _SUMMARY_SCHEMA
        ).unionByName(vocabulary, allowMissingColumns=True)
        dominant = when(
            col("best_n") >= dominance * col("n"),
            struct((-col("best_n")).alias("n"), "best"),
        )
        totals = summaries.groupBy("word", "n").agg(
            F.sum("n_near").alias("n_near"), F.min(dominant).alias("top")
        )
        words = totals.selectExpr(
            "word",
            "top.best AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "-top.n AS form_n",
        )
        return materialize(
            _resolve_roots(materialize_as_parquet(words, folder), folder)
        )


def _assign_blocks(
    vocabulary: DataFrame, min_word_length: int, block_letters: int, folder: str
) -> DataFrame:
    """Assign each word to all of its blocks, as both the shorter and the longer word of a candidate pair."""
    widths = f"explode(sequence(greatest(length(word) - 1, {min_word_length:d}), length(word))) AS width"
    pending = vocabulary.selectExpr(
        widths, "'' AS head", "word AS middle", "'' AS tail", "n"
    )
    finished = []
    while True:
        sub_blocks = _split_blocks(pending)
        sizes = sub_blocks.groupBy(*_BLOCK_KEY).agg(count("*").alias("words"))
        oversized, size = materialize_with_size(
            sizes.where(
                f"width > 1 AND words > 1 AND words * width > {block_letters:d}"
            )
        )
        if not size:
            return functools.reduce(DataFrame.unionByName, finished, sub_blocks)
        flagged = lookup_join(sub_blocks, oversized, _BLOCK_KEY, size)
        finished.append(flagged.where("words IS NULL").drop("words"))
        pending = materialize_as_parquet(
            flagged.where("words IS NOT NULL").drop("words"), folder
        )


def _split_blocks(blocks: DataFrame) -> DataFrame:
    left = "int(width div 2)"
    right = "int(width - width div 2)"
    left_fields = (
        f"{left} AS width, head, left(middle, length(middle) - {right}) AS middle"
    )
    right_fields = f"{right} AS width, head || left(middle, {left}) AS head, substr(middle, {left} + 1) AS middle"
    halves = f"array(struct({left_fields}, right(middle, {right}) || tail AS tail), struct({right_fields}, tail))"
    return blocks.selectExpr(f"inline({halves})", "n")


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find neighbors in each block, indexing adjacent blocks of equal width together. Skip single-word blocks."""
    for batch in _align_batches_to_blocks(batches):
        bounds = _block_offsets(batch)
        has_pairs = np.diff(bounds) > 1
        starts = bounds[:-1][has_pairs]
        sizes = np.diff(bounds)[has_pairs]
        widths = batch["width"].to_numpy()[starts]
        for width in np.unique(widths):
            same_width = np.flatnonzero(widths == width)
            for chunk in slice_by_weight(sizes[same_width], _WORDS_PER_INDEX):
                selected = same_width[chunk]
                yield _summarize_neighbors(
                    batch.take(concat_ranges(starts[selected], sizes[selected])),
                    sizes[selected],
                    width,
                )


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        last_block_start = _block_offsets(combined)[-2]
        carryover = [combined[last_block_start:]]
        if last_block_start:
            yield combined[:last_block_start]
    yield from carryover


def _block_offsets(batch: pa.RecordBatch) -> np.ndarray:
    key_changed = functools.reduce(
        pc.or_, (pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEY)
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _summarize_neighbors(
    batch: pa.RecordBatch, block_sizes: np.ndarray, width: int
) -> pa.RecordBatch:
    """Return the neighbor count and most frequent neighbor of each word that has neighbors in its block."""
    lengths = pc.utf8_length(batch["middle"]).to_numpy()
    code_points = np.frombuffer(
        concat_bytes(batch["middle"]).tobytes().decode().encode("utf-32-le"), "<u4"
    )
    letters = np.zeros((len(batch), width + 1), np.int64)
    letters[owners(lengths), concat_ranges(0, lengths)] = (
        np.searchsorted(np.unique(code_points), code_points) + 1
    )
    starts, ends = (
        np.repeat(bounds, block_sizes)
        for bounds in (
            counts_to_offsets(block_sizes)[:-1],
            counts_to_offsets(block_sizes)[1:],
        )
    )
    at_word_end = pc.binary_length(batch["tail"]).to_numpy() == 0
    word_idx, neighbor_idx = PositionIndex(letters).one_edit_apart(
        starts, ends, at_word_end
    )

    parts = [batch[name] for name in ("head", "middle", "tail")]
    counts = batch["n"].to_numpy()
    words = pc.binary_join_element_wise(*parts, pa.scalar("", parts[0].type))
    order = np.lexsort(
        (pc.rank(words).to_numpy()[neighbor_idx], -counts[neighbor_idx], word_idx)
    )
    matched_idx, group_starts, n_near = np.unique(
        word_idx[order], return_index=True, return_counts=True
    )
    best_idx = neighbor_idx[order[group_starts]]
    columns = {
        "word": words.take(matched_idx),
        "n": counts[matched_idx],
        "n_near": n_near,
    }
    return pa.record_batch(
        columns | {"best": words.take(best_idx), "best_n": counts[best_idx]}
    )


def _resolve_roots(words: DataFrame, folder: str) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping.

    Counts grow geometrically along a chain of forms, so chains are short, and each iteration halves their length.
    """
    forms = words.where("form IS NOT NULL").selectExpr("form AS word").distinct()
    edges = materialize_as_parquet(
        words.where("form IS NOT NULL")
        .join(forms, "word", "left_semi")
        .select("word", "form"),
        folder,
    )
    while True:
        two_hop = materialize_as_parquet(
            lookup_join(edges, edges.toDF("form", "further"), ["form"]), folder
        )
        edges = two_hop.selectExpr("word", "coalesce(further, form) AS form")
        if two_hop.where("further IS NOT NULL").isEmpty():
            with_roots = lookup_join(words, edges.toDF("form", "root"), ["form"])
            return with_roots.selectExpr(
                "word",
                "form",
                "coalesce(root, form, word) AS root",
                "n",
                "n_near",
                "form_n",
            )
