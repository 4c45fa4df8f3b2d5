"""Find cue words: single words that strongly predict a label, such as insults in toxic documents."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    log,
    zeroifnull,
)

from tablewright.llm.arrays import apply_to_texts, to_list_array
from tablewright.llm.words import PUNCTUATION_TRANSLATION, HashSets, WordBatch
from tablewright.runtime import materialize

MIN_PRECISION = 0.9
# Maximum fraction of a word's positive documents that a single stronger cue may explain.
MAX_EXPLAINED = 0.8


def find_cue_words(sample_df: DataFrame) -> tuple[int, ...]:
    """Return the hashes of words that predict ``label`` 1 in a bounded sample of ``draw``, ``label`` and ``text`` rows.

    A cue must have a precision of at least 90% and be statistically significant after correcting for vocabulary size.
    Words that nearly always co-occur with the same stronger cue, such as harmless words in a heavily duplicated text,
    add no signal and are excluded. The result is empty unless the sample contains both labels.
    """

    def hash_distinct_words(texts: list[bytes]) -> pa.Array:
        words = WordBatch(texts, PUNCTUATION_TRANSLATION)
        hash_sets = HashSets.of(words.hashes(), words.bounds)
        return to_list_array(hash_sets.hashes.view(np.int64), hash_sets.bounds)

    base_rate = sample_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return ()
    word = explode(apply_to_texts(hash_distinct_words, "text", "array<long>"))
    doc_words_df = materialize(sample_df.select("draw", "label", word.alias("word")))
    word_stats_df = materialize(
        doc_words_df.groupBy("word").agg(
            count("*").alias("n"), avg("label").alias("share")
        )
    )

    # By the Chernoff bound, a word reaches its positive rate by chance with probability at most exp(-evidence).
    pos_rate = col("share")
    neg_rate = 1 - col("share")
    evidence = col("n") * (
        pos_rate * log(pos_rate / base_rate)
        + zeroifnull(neg_rate * log(neg_rate / (1 - base_rate)))
    )
    candidates_df = word_stats_df.where(pos_rate >= MIN_PRECISION).select(
        "word", evidence.alias("evidence")
    )
    candidates_df = candidates_df.where(
        col("evidence") > math.log(1 + word_stats_df.count())
    )
    by_positive_doc = (
        doc_words_df.where("label = 1").join(candidates_df, "word").groupBy("draw")
    )
    doc_cues_df = by_positive_doc.agg(
        expr("max(struct(evidence, word)).word AS strongest"),
        collect_list("word").alias("words"),
    )
    cooccurrence_df = (
        doc_cues_df.select("strongest", explode("words").alias("word"))
        .groupBy("word", "strongest")
        .count()
    )
    explained_df = cooccurrence_df.groupBy("word").agg(
        expr("max(if(strongest = word, 0, count)) / sum(count) AS share")
    )
    return tuple(
        sorted(
            row.word
            for row in explained_df.where(col("share") <= MAX_EXPLAINED).collect()
        )
    )


def find_cue_offsets(texts: list[bytes], cue_hashes: tuple[int, ...]) -> np.ndarray:
    """Return the start offset in `WordBatch.raw` of each cue occurrence, ignoring case and surrounding punctuation."""
    words = WordBatch(texts, PUNCTUATION_TRANSLATION)
    return words.starts[
        np.isin(words.hashes().view(np.int64), np.array(cue_hashes, np.int64))
    ]
