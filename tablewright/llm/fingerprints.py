"""Scaled sketches (FracMinHash), which keep every shingle hash within a fixed fraction of the hash range.

All texts use the same threshold, so a sketch grows with its text, the sketch of a union is the union of the
sketches, and containment is estimated as accurately for texts of very different lengths as for equally long ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
    when,
)

from tablewright.llm.arrays import apply_to_texts, counts_to_offsets, to_list_array
from tablewright.llm.words import WordBatch
from tablewright.roles import InputError

SHINGLE_WORDS = 5
SKETCH_SCALE = 4

_DIGEST_BIT = np.uint64(2**63)


def sketch(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, scale: int = SKETCH_SCALE
) -> Column:
    """Return the sorted hashes of about one in ``scale`` of a text's distinct shingles.

    ASCII case and whitespace are ignored. Only a null or blank text has an empty sketch. A text with no hash in the
    sampled range, which is common for short texts, falls back to a single digest of all its shingles. Digests are
    negative and therefore outside that range, so they only match the digest of an equal text.
    """
    if min(shingle_words, scale) < 1:
        raise InputError("The shingle width and the scale must be at least 1.")
    max_hash = np.uint64(2**64 // scale - 1)

    def compute_sketches(texts: list[bytes]) -> pa.Array:
        shingles = WordBatch(texts).shingles(shingle_words)
        sampled = shingles.where(shingles.hashes <= max_hash)
        needs_digest = (sampled.sizes == 0) & (shingles.sizes > 0)
        digests = (
            np.diff(np.insert(np.cumsum(shingles.hashes), 0, 0)[shingles.bounds])
            | _DIGEST_BIT
        )
        hashes = np.insert(
            sampled.hashes, sampled.bounds[:-1][needs_digest], digests[needs_digest]
        )
        return to_list_array(
            hashes.view(np.int64), counts_to_offsets(sampled.sizes + needs_digest)
        )

    return apply_to_texts(compute_sketches, text, "array<bigint>")


def fingerprint(sketch_col: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch_col, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SKETCH_SCALE
) -> DataFrame:
    """Add ``sketch`` and ``fingerprint`` to every row, without a shuffle. Both depend only on the text."""
    return docs.withColumn("sketch", sketch("text", shingle_words, scale)).withColumn(
        "fingerprint", fingerprint("sketch")
    )


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the query text's shingles that occur in the reference text, given their sketches.

    A blank text, or one with only a digest, counts as contained only in an equal text.
    """
    containment = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(containment, (size(reference) == 0).cast("double"))


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group, or globally. Returns one row per ``hash``, as a merged sketch may not fit in one task."""
    return sketches_df.select(*keys, explode("sketch").alias("hash")).distinct()


def estimate_corpus_containment(
    sketches_df: DataFrame, corpus_sketch_df: DataFrame, scale: int = SKETCH_SCALE
) -> DataFrame:
    """For each ``doc_id``, return the fraction of its hashes found in a merged corpus sketch of the given ``scale``.

    The result is null when the sketches are inconclusive: for a blank text, or a digest missing from the corpus.
    """
    hashes_df = sketches_df.select("doc_id", explode_outer("sketch").alias("hash"))
    joined_df = hashes_df.join(
        corpus_sketch_df.select("hash", lit(True).alias("found")), "hash", "left"
    )
    usable_hash = when(lit(scale == 1) | (col("hash") >= 0) | col("found"), col("hash"))
    return joined_df.groupBy("doc_id").agg(
        try_divide(count("found"), count(usable_hash)).alias("containment")
    )
