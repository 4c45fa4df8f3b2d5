"""Tests for the word, shingle and MinHash kernels."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.words import WordBatch
from tests.llm.brute_force import shingle_set
from tests.llm.corpus import make_random_text

WORD_STRATEGY = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "É",
        "é",
        "a\0",
        "x" * 8,
        "x" * 9,
        "x" * 16 + "y",
        "x" * 8 + "y" + "x" * 8,
    ]
)
TEXT_STRATEGY = st.lists(
    WORD_STRATEGY | st.sampled_from([" ", " ", "\n\t", "\xa0"]), max_size=12
).map("".join)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=6), st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    shingles = WordBatch([text.encode() for text in texts]).shingles(width)
    hashed_sets = [
        set(shingles.hashes[start:end])
        for start, end in itertools.pairwise(shingles.bounds)
    ]
    reference_sets = [shingle_set(text, width) for text in texts]
    digests = shingles.digests().to_pylist()
    assert list(shingles.sizes) == list(map(len, reference_sets))
    for a, b in itertools.combinations(range(len(texts)), 2):
        assert len(hashed_sets[a] & hashed_sets[b]) == len(
            reference_sets[a] & reference_sets[b]
        )
        assert (digests[a] == digests[b]) == (reference_sets[a] == reference_sets[b])


def test_minhash_band_collisions_are_independent_and_match_theoretical_rate():
    word_lists = [make_random_text(seed, 100).encode().split() for seed in range(1000)]
    left_keys, right_keys = (
        WordBatch([b" ".join(words[window]) for words in word_lists])
        .shingles(1)
        .minhash_keys(28, 4)
        for window in (slice(90), slice(10, None))
    )
    collisions = (left_keys == right_keys).sum(axis=1)
    collision_prob = 0.8**4
    assert collisions.mean() == pytest.approx(28 * collision_prob, rel=0.03)
    assert collisions.var() == pytest.approx(
        28 * collision_prob * (1 - collision_prob), rel=0.15
    )
    assert len(np.unique(left_keys)) == left_keys.size
