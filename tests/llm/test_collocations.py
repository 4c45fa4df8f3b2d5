"""Tests for relational collocation mining."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm import collocations, queries, queries_sql
from tablewright.llm.collocations import PhraseRules, mine_collocations
from tablewright.llm.occurrences import OccurrenceRun
from tablewright.runtime import create_small_df
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


def make_corpus_df(spark, rows):
    df = create_small_df(spark, rows, "doc_id long, lang string, text string")
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("doc", "piece", "position", "phrase", "f", "rank")
        ),
    )


def brute_force_collocations(rows, rules):
    counts_by_lang, report = defaultdict(Counter), []
    for _, lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for k in range(1, rules.max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    words[i : i + k] for i in range(len(words) - k + 1)
                )
    for lang, counts in sorted(counts_by_lang.items()):
        total_words, scored_phrases = (
            sum(count for words, count in counts.items() if len(words) == 1),
            [],
        )
        candidates = {
            " ".join(words): words
            for words in counts
            if len(words) > 1 and counts[words] >= rules.min_count
        }
        for phrase, words in candidates.items():
            superphrase_counts = [
                counts[other]
                for text, other in candidates.items()
                if text != phrase and f" {phrase} " in f" {text} "
            ]
            splits = [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (10**6 * counts[words] ** 2 // (left * right), k, left, right)
                for k, left, right in splits
            )
            if (
                100 * max(superphrase_counts, default=0)
                < rules.absorbed_percent * counts[words]
            ):
                scored_phrases.append(
                    (phrase, counts[words], *split_counts, total_words, score)
                )
        scored_phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        report += [
            (lang, rank, *row)
            for rank, row in enumerate(scored_phrases[: rules.top], start=1)
        ]
    return report


def test_collocations_match_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.phrase_collocations(spark, data_dir),
        run_sql(queries_sql.PHRASE_COLLOCATIONS, data_dir),
    )


@pytest.mark.parametrize(
    ("rules", "run_bytes"),
    [
        (PhraseRules(max_words=4, min_count=3, top=60), collocations.RUN_BYTES),
        (PhraseRules(min_count=4), 3000),
    ],
)
def test_collocations_match_brute_force_on_edge_case_rows(
    spark, monkeypatch, rules, run_bytes
):
    monkeypatch.setattr(collocations, "RUN_BYTES", run_bytes)
    rng = random.Random(1)
    fragments = [
        "a ",
        "B ",
        "b\t",
        "É ",
        "é  ",
        "～ ",
        "😀 ",
        "new york city ",
        "x y ",
        ". ",
        "\n",
        "\v",
        "`%_ ",
    ]
    rows = [
        (n, rng.choice(["en", "", "und", None]), "".join(rng.choices(fragments, k=60)))
        for n in range(80)
    ]
    rows += [
        (None, "en", None),
        (1, "blank", ""),
        (2, "long", "la " * 50_000),
        *[(3, "copies", "Ad hoc")] * 5,
    ]
    assert collect_sorted_rows(
        mine_collocations(make_corpus_df(spark, rows), rules)
    ) == brute_force_collocations(rows, rules)


def test_empty_input_returns_no_phrases_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert mine_collocations(make_corpus_df(spark, [])).collect() == []
    assert not {
        name
        for name, value in spark.conf.getAll.items()
        if original_conf.get(name, "false") != value
    }


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**13
    left_count = 3 * 10**13 + 1
    right_count = 6 * 10**13 - 1
    counts = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    counts_df = create_small_df(spark, counts, "lang string, phrase string, f long")
    assert (
        collocations._score_phrases(counts_df, PhraseRules()).first().score == 499_999
    )


def test_ngrams_extend_only_within_segments_and_over_retained_neighbours():
    def list_occurrences(run):
        return [
            (position % 2**32, run.phrases[code].as_py())
            for position, code in zip(run.places, run.codes)
        ]

    unigrams = OccurrenceRun.of_words([b"One two\tthree, one two", b"two one"])
    assert list_occurrences(unigrams.extended()) == [
        (0, b"one two\n"),
        (1, b"two three\n"),
        (0, b"one two\n"),
        (0, b"two one\n"),
    ]
    assert list_occurrences(unigrams.extended().extended()) == [(0, b"one two three\n")]
    assert list_occurrences(unigrams.having([0, 2]).extended()) == []
    assert list_occurrences(
        OccurrenceRun.unpacked(
            {name: value for name, (value,) in unigrams.packed().items()}
        )
    ) == list_occurrences(unigrams)


def test_phrase_sharding_is_balanced_and_consistent_across_runs():
    text = " ".join(map(str, range(4000))).encode()
    assignments = []
    for run in (
        OccurrenceRun.of_words([text]).extended(),
        OccurrenceRun.of_words([b"other words first", text[2000:]]).extended(),
    ):
        assignments.append(dict(zip(run.phrases.to_pylist(), run.shards(8))))
    assert (
        len(Counter(assignments[0].values())) == 8
        and max(Counter(assignments[0].values()).values()) < 600
    )
    assert all(
        assignments[0].get(phrase, shard) == shard
        for phrase, shard in assignments[1].items()
    )
