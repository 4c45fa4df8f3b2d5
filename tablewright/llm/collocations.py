"""Extract collocations using set-oriented mining (SETM; Houtsma and Swami, 1995).

Texts are split into segments at punctuation, and word occurrences are materialized, sorted by segment and position.
For each phrase length, occurrences are counted by phrase, filtered to the frequent phrases with a semi-join, and
materialized. That relation is then merge-joined with itself, offset by one position, to generate the next length.

A relation is a table of sorted `OccurrenceRun` rows of a few megabytes each. Segments never span runs, so the merge
join needs no shuffle. Each run pre-aggregates its counts, shuffles each phrase once, and gets back a flag marking it as
frequent or not. Common words and large languages therefore cause no skew, and nothing that grows with the corpus is
broadcast.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    rtrim,
    struct,
    when,
)

from tablewright.llm.arrays import (
    get_byte_offsets,
    to_binary_array,
    concat_bytes,
    to_list_array,
    iter_text_chunks,
)
from tablewright.llm.occurrences import OccurrenceRun, unpack_phrases
from tablewright.operators.joins import lookup_join, salted_join
from tablewright.operators.ordering import with_running_totals
from tablewright.roles import InputError
from tablewright.runtime import (
    materialize,
    scratch_folder,
    session_settings,
    materialize_as_parquet,
    get_compute_partition_count,
)

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
RUN_BYTES = 2**23

_GROUP_KEY = ("lang", "phrase")
_PACKED_RUN_SCHEMA = ", ".join(f"{name} binary" for name in OccurrenceRun._fields)
# Rows are megabytes in size, so read, write and transfer them to Python in small batches.
_LARGE_ROW_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 8,
    "parquet.page.size.row.check.min": 1,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**23,
}


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped if a longer
    one containing it accounts for at least ``absorbed_percent`` of its occurrences. The ``top`` highest-ranked
    candidates are reported per language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    top: int = 2000


def mine_collocations(
    docs_df: DataFrame, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Return the top phrases per ``lang``, counting all occurrences in the full texts with ASCII letters lowercased.

    A ``phrase`` occurs ``a`` times, including overlaps, in a language with ``n`` words. When it is split in two, its
    parts occur ``l`` and ``r`` times. Its ``score`` is ``floor(1000000 * a * a / (l * r))``, computed exactly at the
    lowest-scoring split (the earliest on a tie). ``rank`` orders by descending score, descending ``a``, then phrase bytes.

    A null language defaults to ``und``, null or empty text contributes no words, and duplicate rows are each counted.
    All other columns, including ids, are ignored. Empty input returns no rows.
    """
    if rules.max_words < 2:
        raise InputError("A phrase has at least two words.")
    spark = docs_df.sparkSession
    with scratch_folder(spark, "phrases") as scratch_dir:
        with session_settings(spark, _LARGE_ROW_CONF):
            frequent_df, totals_df = _count_frequent_phrases(
                docs_df, rules, scratch_dir
            )
        scored_df = materialize_as_parquet(
            _score_phrases(frequent_df, rules).withColumn("one", lit(1)), scratch_dir
        )
        ranked_df = with_running_totals(
            scored_df, ["lang"], struct(-col("score"), -col("a"), "phrase"), ["one"]
        )
        top_df = ranked_df.withColumnRenamed("one_upto", "rank").where(
            col("rank") <= rules.top
        )
        report_df = lookup_join(top_df, totals_df, ["lang"])
        return materialize(
            report_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def _count_frequent_phrases(
    docs_df: DataFrame, rules: PhraseRules, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the frequency ``f`` of every frequent word and phrase, and the total word count ``n`` per language."""
    runs_df = unigrams_df = materialize_as_parquet(
        _build_unigram_runs(docs_df).withColumn("run", monotonically_increasing_id()),
        scratch_dir,
    )
    total_bytes = unigrams_df.agg(F.sum("text_bytes")).first()[0] or 0
    shards = max(
        get_compute_partition_count(docs_df.sparkSession),
        math.ceil(total_bytes / RUN_BYTES),
    )
    candidates = OccurrenceRun.unpacked
    level_dfs = []
    while True:
        counts_df = materialize_as_parquet(
            _count_by_group(runs_df, candidates, shards, rules.min_count), scratch_dir
        )
        level_dfs.append(counts_df.selectExpr("lang", "inline(frequent)"))
        if len(level_dfs) == rules.max_words:
            break
        runs_df = materialize_as_parquet(
            _semi_join(runs_df, candidates, counts_df, shards), scratch_dir
        )
        candidates = _extend_run
    phrase = rtrim(col("phrase").cast("string"), lit("\n"))
    frequent_df = functools.reduce(DataFrame.union, level_dfs).withColumn(
        "phrase", phrase
    )
    return frequent_df, unigrams_df.groupBy("lang").agg(F.sum("words").alias("n"))


def _build_unigram_runs(docs_df: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table({"lang": batch["lang"], "row": np.arange(len(batch))})
            by_language = indexed.group_by("lang", use_threads=False)
            for lang, row_indices in zip(
                *by_language.aggregate([("row", "list")]).columns
            ):
                for _, texts in iter_text_chunks(
                    batch["text"].take(row_indices.values), RUN_BYTES
                ):
                    run = OccurrenceRun.of_words(texts)
                    sizes = {
                        "words": [len(run.places)],
                        "text_bytes": [sum(map(len, texts))],
                    }
                    yield pa.record_batch(
                        {"lang": [lang.as_py()]} | sizes | run.packed()
                    )

    texts_df = docs_df.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text"
    )
    return texts_df.mapInArrow(
        tokenize_batches,
        f"lang string, words long, text_bytes long, {_PACKED_RUN_SCHEMA}",
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
    # Python workers are reused across tasks, so Arrow would otherwise retain the largest run's memory indefinitely.
    pa.default_memory_pool().release_unused()


def _extend_run(row: dict) -> OccurrenceRun:
    return OccurrenceRun.unpacked(row).extended()


def _count_by_group(
    runs_df: DataFrame,
    candidates: Callable[[dict], OccurrenceRun],
    shards: int,
    min_count: int,
) -> DataFrame:
    """Count candidate phrases by hash-partitioning them into shards, with one packed row per run and shard.

    Each packed row yields an output row whose ``kept`` mask marks its frequent phrases. One row per shard and language
    also lists all of that group's frequent phrases in ``frequent``.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            run = candidates(row)
            shard_ids = run.shards(shards)
            order = np.argsort(shard_ids, kind="stable")
            nonempty_shards, starts = np.unique(shard_ids[order], return_index=True)
            phrases = run.phrases.take(order)
            counts = run.counts()[order]
            offsets = np.append(starts, len(order))
            yield pa.record_batch(
                {
                    name: pa.repeat(row[name], len(nonempty_shards))
                    for name in ("lang", "run")
                }
                | {"shard": nonempty_shards.astype(np.int32)}
                | {
                    "counts": to_binary_array(counts, counts.itemsize * offsets).cast(
                        "binary"
                    )
                }
                | {
                    "phrases": to_binary_array(
                        concat_bytes(phrases), get_byte_offsets(phrases)[offsets]
                    ).cast("binary")
                }
            )

    def merge_counts(shard: pa.Table) -> pa.Table:
        packed_counts = shard["counts"].combine_chunks()
        phrases = unpack_phrases(concat_bytes(shard["phrases"].combine_chunks()))
        encoded = phrases.dictionary_encode()
        counts = concat_bytes(packed_counts).view(np.int32)
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(totals, encoded.indices.to_numpy(), counts.astype(np.int64))
        is_frequent = totals >= min_count
        keep_masks = to_binary_array(
            is_frequent[encoded.indices.to_numpy()].view(np.uint8),
            get_byte_offsets(packed_counts) // counts.itemsize,
        )
        frequent_phrases = encoded.dictionary.filter(is_frequent).cast("binary")
        frequent_batch = pa.record_batch(
            {"phrase": frequent_phrases, "f": totals[is_frequent]}
        )
        frequent_lists = to_list_array(
            frequent_batch.to_struct_array(),
            np.append(0, np.full(len(shard), len(frequent_batch))),
        )
        result = shard.select(["lang", "run", "shard"]).append_column(
            "kept", keep_masks.cast("binary")
        )
        return result.append_column("frequent", frequent_lists)

    key_schema = "lang string, run long, shard int"
    partial_counts_df = runs_df.mapInArrow(
        compute_partial_counts, f"{key_schema}, counts binary, phrases binary"
    )
    by_shard = partial_counts_df.repartitionById(shards, "shard").groupBy(
        "shard", "lang"
    )
    return by_shard.applyInArrow(
        merge_counts,
        f"{key_schema}, kept binary, frequent array<struct<phrase binary, f long>>",
    )


def _semi_join(
    runs_df: DataFrame,
    candidates: Callable[[dict], OccurrenceRun],
    counts_df: DataFrame,
    shards: int,
) -> DataFrame:
    """Keep only the occurrences of frequent candidates, preserving the sorted runs."""

    def keep_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            run = candidates(row)
            keep_mask = np.frombuffer(b"".join(row["kept"]), bool)
            frequent_ids = np.sort(
                np.argsort(run.shards(shards), kind="stable")[keep_mask]
            )
            yield pa.record_batch(
                {"lang": [row["lang"]], "run": [row["run"]]}
                | run.having(frequent_ids).packed()
            )

    masks = (
        counts_df.select("run", "shard", "kept")
        .repartition(shards, "run")
        .groupBy("run")
    )
    masks = masks.agg(
        expr("sort_array(collect_list(struct(shard, kept))).kept AS kept")
    )
    joined_df = runs_df.repartition(shards, "run").join(masks.hint("merge"), "run")
    return joined_df.mapInArrow(
        keep_frequent, f"lang string, run long, {_PACKED_RUN_SCHEMA}"
    )


def _score_phrases(frequent_df: DataFrame, rules: PhraseRules) -> DataFrame:
    """Score each candidate at its lowest-scoring split and drop those subsumed by a longer phrase.

    The parts of a frequent phrase are always frequent, so their counts are available in ``frequent_df``.
    """
    phrases_df = frequent_df.selectExpr(
        *_GROUP_KEY, "f AS a", "size(split(phrase, ' ')) AS words"
    ).where("words > 1")
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"
    splits_df = phrases_df.selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
    parts_df = splits_df.selectExpr(
        *_GROUP_KEY, "a", "cut", f"posexplode({parts_expr}) AS (side, part)"
    )
    parts_df = salted_join(
        parts_df, frequent_df.toDF("lang", "part", "f"), ["lang", "part"]
    ).repartition(*_GROUP_KEY)
    part_counts = (
        F.max(when(col("side") == side, col("f"))).alias(name)
        for side, name in enumerate("lr")
    )
    score_expr = f"({SCORE_SCALE} * CAST(a AS DECIMAL(19)) * a) div (CAST(l AS DECIMAL(19)) * r) AS score"
    lowest_split = expr(f"min(struct({score_expr}, cut, a, l, r)) AS lowest")
    split_counts_df = parts_df.groupBy(*_GROUP_KEY, "a", "cut").agg(*part_counts)
    candidates_df = (
        split_counts_df.groupBy(*_GROUP_KEY)
        .agg(lowest_split)
        .select(*_GROUP_KEY, "lowest.*")
    )

    # Checking split parts is enough: among the phrases containing a candidate, one of the most frequent is one word longer.
    subphrases_df = splits_df.selectExpr(
        "lang", f"explode({parts_expr}) AS phrase", "a"
    ).where("phrase LIKE '% %'")
    superphrase_counts_df = subphrases_df.groupBy(*_GROUP_KEY).agg(
        F.max("a").alias("longer")
    )
    joined_df = candidates_df.join(
        superphrase_counts_df.hint("merge"), list(_GROUP_KEY), "left"
    ).fillna({"longer": 0})
    return joined_df.where(
        100 * col("longer") < rules.absorbed_percent * col("a")
    ).drop("longer", "cut")
