"""Tests for spelling variant detection. The test words are synthetic and intentionally misspelled."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablewright.llm.bit_slices import PositionIndex
from tablewright.llm.spelling import group_variants, find_spelling_variants
from tablewright.operators import joins
from tablewright.roles import InputError
from tablewright.runtime import session_settings, create_small_df
from tests.llm.corpus import make_documents_df, load_document_texts
from tests.support import collect_sorted_rows


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    first_diff = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[first_diff + (len(a) == len(b)) :] == b[first_diff + 1 :]


def build_expected_groups(counts, neighbors):
    """Build the expected rows from the word counts and each word's neighbors at edit distance 1."""
    top_neighbor = {
        word: min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    corrections = {
        word: other
        for word, other in top_neighbor.items()
        if other and counts[other] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w in sorted(counts)
    ]


def brute_force_groups(counts):
    return build_expected_groups(
        counts,
        {
            word: [other for other in counts if one_edit_apart(word, other)]
            for word in counts
        },
    )


def make_occurrences_df(spark, counts):
    counts_df = create_small_df(spark, counts.items(), "word string, n int")
    return counts_df.selectExpr(
        "explode(array_repeat(word, n)) AS word", "n", "'mine' AS form"
    )


def test_index_finds_exactly_the_pairs_at_edit_distance_one_within_each_range():
    strings = [
        word
        for length in (4, 5)
        for word in itertools.product((1, 2, 3), repeat=length)
    ]
    random.Random(1).shuffle(strings)
    in_second_range = np.arange(len(strings)) >= 70
    index = PositionIndex(np.array([(*word, 0)[:5] for word in strings]))
    actual = index.one_edit_apart(
        70 * in_second_range,
        np.where(in_second_range, len(strings), 70),
        np.ones(len(strings), bool),
    )
    pairs = [
        (i, j)
        for i, j in itertools.product(range(len(strings)), repeat=2)
        if in_second_range[i] == in_second_range[j]
    ]
    pairs = [
        (i, j) for i, j in pairs if index.width in (len(strings[i]), len(strings[j]))
    ]
    assert sorted(zip(*actual)) == [
        (i, j) for i, j in pairs if one_edit_apart(strings[i], strings[j])
    ]


@pytest.mark.parametrize(
    ("block_letters", "broadcast_bytes"), [(4096, joins.BROADCAST_BYTES), (12, 0)]
)
def test_dense_vocabulary_groups_match_brute_force(
    spark, monkeypatch, block_letters, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    words = ("".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(900))
    counts = {word: rng.choice([2, 2, 3, 20, 20, 200]) for word in words}
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        result_df = group_variants(
            make_occurrences_df(spark, counts),
            min_length=1,
            block_letters=block_letters,
        )
    assert collect_sorted_rows(result_df) == brute_force_groups(counts)


def test_resolves_variant_chains_to_root_and_breaks_ties_lexicographically(spark):
    chain = {"b" * step + "a" * (7 - step): 2 * 10**step for step in range(6)}
    counts = chain | {
        "tiebreak": 2,
        "tiebreaks": 20,
        "tiebréak": 20,
        "almostxx": 2,
        "almostxy": 19,
    }
    actual = collect_sorted_rows(
        group_variants(
            make_occurrences_df(spark, counts | {"tiebreax": 1, "almost": 50, None: 5})
        )
    )
    assert actual == brute_force_groups(counts)
    assert {root for word, _, root, *_ in actual if word in chain} == {"bbbbbaa"}
    assert ("tiebreak", "tiebreaks", "tiebreaks", 2, 2, 20) in actual


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(3).choices("abc", k=20_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "Élephant9éLEPHANT"),
        (None, "Élephant9éLEPHANT"),
        (3, f"{long_word} " * 20),
    ]
    rows += [(4, f"{long_word[:7]}{long_word[8:]}.") for _ in range(2)]
    counts = {
        "Élephant": 2,
        "élephant": 2,
        long_word: 20,
        long_word[:7] + long_word[8:]: 2,
    }
    assert collect_sorted_rows(
        find_spelling_variants(make_documents_df(spark, rows))
    ) == brute_force_groups(counts)
    assert find_spelling_variants(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InputError, match="dominance"):
        find_spelling_variants(make_documents_df(spark, rows), dominance=1)


def test_corpus_groups_match_exhaustive_edit_search(spark, data_dir):
    tokens = (
        token
        for text in load_document_texts(data_dir).values()
        for token in re.findall("[A-Za-zÀ-ÿ]{7,}", text)
    )
    counts = {
        word: n
        for word, n in Counter(
            token.encode().lower().decode() for token in tokens
        ).items()
        if n > 1
    }
    replacements = {"", *itertools.chain(*counts)}

    def find_neighbors(word):
        edits = itertools.product(range(len(word) + 1), replacements, (0, 1))
        candidates = {
            word[:i] + letter + word[i + num_deleted :]
            for i, letter, num_deleted in edits
        }
        return [other for other in candidates if other in counts and other != word]

    result_df = find_spelling_variants(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    assert collect_sorted_rows(result_df) == build_expected_groups(
        counts, {word: find_neighbors(word) for word in counts}
    )
