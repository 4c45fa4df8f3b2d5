"""Tokenization, shingling and MinHash for a batch of texts."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    to_binary_array,
    combine_hashes,
    mix_hashes,
    concat_ranges,
    rows_as_bytes,
)

_SPACE = ord(" ")
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps each separator to a space."""
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TRANSLATION = make_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class WordBatch:
    """A batch of tokenized texts. Words are indexed across the batch, and text ``i`` starts at index ``bounds[i]``."""

    def __init__(self, texts: list[bytes], split: bytes = WHITESPACE_TRANSLATION):
        self.raw = b" ".join([b"", *texts, b" " * 8])
        self._folded = self.raw.translate(split)
        in_word = np.frombuffer(self._folded, np.uint8) != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = self._edges[::2]
        self.lengths = self._edges[1::2] - self.starts
        self.text_starts = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the normalized bytes of the words at the given indices."""
        return to_binary_array(
            self._folded, np.append(self._edges, len(self._folded))
        ).take(2 * indices)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each selected word, reading it in 8-byte chunks."""
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        chunks = np.ndarray(len(self._folded) - 7, "<u8", self._folded, strides=(1,))
        totals = (
            chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, chunk_counts)
        offsets = 8 * concat_ranges(1, chunk_counts)
        tail_chunks = (
            chunks[starts[word_idx] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            totals,
            word_idx,
            mix_hashes(tail_chunks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix_hashes(totals)

    def shingles(self, width: int) -> HashSets:
        """Hash each text's distinct ``width``-word shingles. A shorter text has one shingle; an empty text has none."""
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        offsets = counts_to_offsets(self.counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        shingle_hashes = combine_hashes(
            [padded[shift : offsets[-1] + shift] for shift in range(width)]
        )
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return HashSets.of(
            shingle_hashes[concat_ranges(offsets[:-1], counts)],
            counts_to_offsets(counts),
        )


class HashSets(NamedTuple):
    """Sorted sets of 64-bit hashes, stored as one flat array with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, bounds: np.ndarray) -> HashSets:
        """Sort each segment of ``hashes`` in place and return the deduplicated sets."""
        for start, end in itertools.pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return HashSets(hashes, bounds).where(is_first[:-1])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> HashSets:
        """Filter the sets to the hashes selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return HashSets(self.hashes[indices], np.searchsorted(indices, self.bounds))

    def digests(self) -> pa.Array:
        """Return a 128-bit fingerprint of each set."""
        prefix_sums = np.zeros((2, len(self.hashes) + 1), np.uint64)
        np.cumsum(
            [self.hashes, mix_hashes(self.hashes)], axis=1, out=prefix_sums[:, 1:]
        )
        return rows_as_bytes(np.diff(prefix_sums[:, self.bounds]).T)

    def minhash_keys(self, num_keys: int, hashes_per_key: int) -> np.ndarray:
        """Return a row of LSH band keys per set. Two sets share a key with probability ``jaccard ** hashes_per_key``."""
        non_empty = np.flatnonzero(self.sizes)
        values = self.hashes.astype(np.uint32)
        starts = self.bounds[non_empty]
        multipliers = (
            mix_hashes(
                np.arange(1, num_keys * hashes_per_key + 1, dtype=np.uint64)
                * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.zeros((len(multipliers), len(self.sizes)), np.uint64)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        min_hashes |= multipliers.astype(np.uint64)[:, None] << 32
        return (
            combine_hashes(
                mix_hashes(min_hashes).reshape(
                    hashes_per_key, num_keys, len(self.sizes)
                )
            )
            .view(np.int64)
            .T
        )
