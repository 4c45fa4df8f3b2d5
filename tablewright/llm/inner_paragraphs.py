"""Content-defined chunking, for detecting duplicate passages pasted into the middle of a line.

A text is split before the minimizer (the word pair with the lowest hash) of every window of words. Two copies of a
passage therefore get the same boundaries wherever they appear, and the resulting chunks ("inner paragraphs") go through
LSH banding, verification and grouping like any other paragraph. Boundaries rarely align with the ends of a passage, so
each duplicate is then extended against its leader (the canonical copy) and verified again.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, struct, when

from tablewright.functions.sql import with_pushdown_barrier
from tablewright.llm.arrays import combine_hashes, find_minimizers, owners
from tablewright.llm.documents import DOC_KEY, select_keyed_texts
from tablewright.llm.similarity import SimilarityConfig
from tablewright.llm.words import WordBatch
from tablewright.operators.joins import broadcast_if_small, salted_join
from tablewright.runtime import materialize_as_parquet, get_compute_partition_count

WINDOW_WORDS, SHORTEST_WORDS = 20, 8

# The maximum bytes a match is extended on either side, and the matching words required to continue past an edit.
_REACH_BYTES, _WORDS_AFTER_EDIT = 512, 8
# The allowed edits, as (words skipped in the duplicate, words skipped in its leader).
_EDIT_STEPS = ((1, 1), (1, 0), (0, 1), (2, 2))


class _DuplicateContext(NamedTuple):
    """The start offsets and surrounding text of a duplicate and its leader."""

    start: int
    around: bytes
    leader_start: int
    around_leader: bytes
    goes: bool
    in_one_text: bool


def inner_paragraphs(texts: list[bytes]) -> list[tuple[int, int, int]]:
    """Split texts into content-defined chunks. Implements `PassageSplitter`.

    Chunks of at least `SHORTEST_WORDS` are emitted as they are; shorter ones are merged until they reach that length.
    """
    words = WordBatch(texts)
    hashes = words.hashes()
    word_rows = owners(words.counts)
    within_one_text = (
        word_rows[: max(len(hashes) - WINDOW_WORDS, 0)] == word_rows[WINDOW_WORDS:]
    )
    minimizers = find_minimizers(
        combine_hashes([hashes[:-1], hashes[1:]]), WINDOW_WORDS, within_one_text
    )
    starts = words.starts[minimizers] - words.text_starts[word_rows[minimizers]]
    boundaries = zip(
        word_rows[minimizers].tolist(), minimizers.tolist(), starts.tolist()
    )
    chunks, chunk_start = [], None
    for (row, start_word, start), (next_row, end_word, end) in itertools.pairwise(
        boundaries
    ):
        if chunk_start is None or end_word - start_word >= SHORTEST_WORDS:
            chunk_start = start_word, start
        if row == next_row and end_word - chunk_start[0] >= SHORTEST_WORDS:
            chunks.append((row, chunk_start[1], end))
        if row != next_row or end_word - chunk_start[0] >= SHORTEST_WORDS:
            chunk_start = None
    return chunks


def extend_matches(
    duplicates_df: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    min_words: int,
    temp_dir: str,
) -> DataFrame:
    """Return the duplicates that match their ``leader`` for at least ``min_words``, with each ``start`` and ``end``.

    A match may contain small edits as long as it meets the ``similarity`` threshold overall. If a duplicate is already
    being removed with its paragraph (``goes``), the match must be exact and twice as long, so that a heading is not
    removed along with the text that follows it.
    """
    positions = duplicates_df.selectExpr("place.*", "false AS leads").union(
        duplicates_df.selectExpr("leader.*", "true")
    )
    start_aggs = (
        collect_set(when(positions.leads == is_leader, positions.start))
        for is_leader in (False, True)
    )
    offsets_df = materialize_as_parquet(
        positions.groupBy(*DOC_KEY).agg(*start_aggs).toDF(*DOC_KEY, "place", "leader"),
        temp_dir,
    )
    texts_df = select_keyed_texts(docs).join(
        broadcast_if_small(offsets_df), list(DOC_KEY)
    )
    texts_df = texts_df.withColumn(
        "data", with_pushdown_barrier(col("text").cast("binary"))
    )

    def extract_context(offsets_col: str, output_col: str) -> DataFrame:
        lookback = f"least(start, {_REACH_BYTES})"
        return texts_df.select(
            *DOC_KEY, "data", explode(offsets_col).alias("start")
        ).select(
            struct(*DOC_KEY, "start").alias(offsets_col),
            expr(
                f"substr(data, int(start - {lookback}) + 1, int({lookback}) + {_REACH_BYTES + 1})"
            ).alias(output_col),
        )

    pairs_df = salted_join(
        duplicates_df, extract_context("leader", "around_leader").distinct(), ["leader"]
    )
    pairs_df = pairs_df.repartition(
        get_compute_partition_count(docs.sparkSession), "place"
    )
    pairs_df = pairs_df.join(extract_context("place", "around").hint("merge"), "place")
    is_same_doc = col("place").dropFields("start") == col("leader").dropFields("start")
    pairs_df = pairs_df.select(
        "place.*",
        "leader",
        "around",
        "around_leader",
        "goes",
        is_same_doc.alias("in_one_text"),
    )

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch.append_column(
                "leader_start", batch["leader"].field("start")
            ).select(_DuplicateContext._fields)
            rows = map(
                _DuplicateContext,
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in fields.columns
                ),
            )
            extents = np.array(
                [_measure_match_extent(row, similarity, min_words) for row in rows]
            )
            start = batch["start"].to_numpy()
            columns = {name: batch[name] for name in (*DOC_KEY, "leader")}
            columns |= {"start": start - extents[:, 0], "end": start + extents[:, 1]}
            yield pa.record_batch(columns).filter(extents.any(axis=1))

    position_type = dict(duplicates_df.dtypes)["place"]
    return pairs_df.mapInArrow(
        extend_batches,
        f"doc long, text_hash long, leader {position_type}, start long, end long",
    )


def _split_context(context: bytes, start: int) -> tuple[bytes, bytes]:
    """Return the lowercased text before ``start`` (reversed) and after it, dropping words cut off by the byte limit."""
    split_at = min(start, _REACH_BYTES)
    lowered = context.lower()
    before = lowered[:split_at][::-1]
    after = lowered[split_at:]
    return _trim_partial_word(before) if start > split_at else before, (
        _trim_partial_word(after) if after[_REACH_BYTES:] else after
    )


def _trim_partial_word(text: bytes) -> bytes:
    return text if text[-1:].isspace() else text.removesuffix(text.rsplit(None, 1)[-1])


def _measure_match_extent(
    duplicate: _DuplicateContext, similarity: SimilarityConfig, min_words: int
) -> tuple[int, int]:
    """Return how many bytes before and after its start a duplicate matches its leader, or zeros if too short."""
    context = _split_context(duplicate.around, duplicate.start)
    sides = [
        (dup.split(), leader.split())
        for dup, leader in zip(
            context, _split_context(duplicate.around_leader, duplicate.leader_start)
        )
    ]
    candidates = [
        list(
            itertools.islice(_iter_match_lengths(*side), 1 if duplicate.goes else None)
        )
        for side in sides
    ]
    lengths = [matches[-1] for matches in candidates]
    if any(len(matches) > 1 for matches in candidates) and not _is_similar(
        sides, lengths, similarity
    ):
        lengths = [matches[0] for matches in candidates]
    (words_before, _), (words_after, _) = lengths
    if words_before + words_after < (2 if duplicate.goes else 1) * min_words:
        return 0, 0
    # The match starts at a word boundary and includes the space after its last word.
    bytes_before = _word_end_offset(context[0], words_before)
    bytes_after = _word_end_offset(context[1], words_after)
    if duplicate.in_one_text and (
        shift := duplicate.start - duplicate.leader_start
    ) <= len(context[0]):
        # If the text between the leader and the duplicate just repeats a few words, keep only their first occurrence.
        bytes_before += shift - (2 * context[0][:shift]).find(context[0][:shift], 1)
    return bytes_before, bytes_after + context[1].startswith(b" ", bytes_after)


def _iter_match_lengths(
    dup_words: list[bytes], leader_words: list[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield the match length in words, for the duplicate and its leader, up to each successive edit."""
    dup_pos, leader_pos = 0, 0
    while True:
        num_matching = operator.indexOf(
            itertools.chain(
                map(operator.eq, dup_words[dup_pos:], leader_words[leader_pos:]),
                [False],
            ),
            False,
        )
        dup_pos = dup_pos + num_matching
        leader_pos = leader_pos + num_matching
        yield dup_pos, leader_pos
        for dup_skip, leader_skip in _EDIT_STEPS:
            lookahead = dup_words[
                dup_pos + dup_skip : dup_pos + dup_skip + _WORDS_AFTER_EDIT
            ]
            if (
                len(lookahead) == _WORDS_AFTER_EDIT
                and lookahead
                == leader_words[leader_pos + leader_skip :][:_WORDS_AFTER_EDIT]
            ):
                dup_pos = dup_pos + dup_skip
                leader_pos = leader_pos + leader_skip
                break
        else:
            return


def _is_similar(
    sides: Sequence[tuple[list, list]],
    lengths: Sequence[tuple[int, int]],
    similarity: SimilarityConfig,
) -> bool:
    spans = [
        sides[0][i][: lengths[0][i]][::-1] + sides[1][i][: lengths[1][i]]
        for i in (0, 1)
    ]
    dup_shingles, leader_shingles = (
        set(zip(*(span[shift:] for shift in range(similarity.shingle_words))))
        for span in spans
    )
    return 100 * len(dup_shingles & leader_shingles) >= similarity.percent * len(
        dup_shingles | leader_shingles
    )


def _word_end_offset(text: bytes, num_words: int) -> int:
    """Return the byte offset at which the first ``num_words`` words end."""
    remainder = text.split(None, num_words)[num_words:]
    return len(text[: len(text) - sum(map(len, remainder))].rstrip())
