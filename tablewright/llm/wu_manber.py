"""Wu-Manber multi-pattern search (1994), applied to words instead of characters."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import combine_hashes, concat_ranges
from tablewright.llm.words import WordBatch

_BLOCK_WORDS = 3
_LANE_WORDS = 64


class PatternSet:
    """Equal-length patterns, each a row of indices into ``vocabulary``. ``hashes`` has one hash per vocabulary word."""

    def __init__(self, patterns: np.ndarray, vocabulary: pa.Array, hashes: np.ndarray):
        self.patterns = patterns
        self.vocabulary = vocabulary
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        hash_columns = [hashes[column] for column in patterns.T]

        # Shift table: maps the hash of the window's last block to the distance to its nearest occurrence in a pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            2 ** ((len(patterns) * max_shift).bit_length() + 2),
            min(max_shift, 255),
            np.uint8,
        )
        for offset in range(max_shift):
            block_hashes = combine_hashes(hash_columns[offset : offset + self._block])
            self._shifts[self._cells(block_hashes)] = min(max_shift - 1 - offset, 255)

        # Bucket patterns by the hash of their last block, and sort each bucket by the hash of the full pattern.
        keys = self._keys(hash_columns)
        self._order = np.argsort(keys)
        self._sorted_keys = keys[self._order]

    def search(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match that lies within a single text."""
        starts = self._stops(words) - self.length + 1
        starts = starts[
            starts + self.length
            <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
        ]
        keys = self._keys(self._hashes(words, starts, self.length))
        low, high = (
            np.searchsorted(self._sorted_keys, keys, side) for side in ("left", "right")
        )
        starts = np.repeat(starts, high - low)
        pattern_ids = self._order[concat_ranges(low, high - low)]

        candidate_words = words.spellings(
            (starts[:, None] + np.arange(self.length)).ravel()
        )
        word_matches = pc.equal(
            candidate_words, self.vocabulary.take(self.patterns[pattern_ids].ravel())
        )
        is_match = (
            word_matches.to_numpy(zero_copy_only=False)
            .reshape(-1, self.length)
            .all(axis=1)
        )
        return starts[is_match], pattern_ids[is_match]

    def _stops(self, words: WordBatch) -> np.ndarray:
        """Return the word indices where the shift is zero. The scan is vectorized, with one cursor per text segment."""
        num_words = len(words.starts)
        cursors = np.arange(self.length - 1, num_words, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, num_words)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._cells(
                    combine_hashes(
                        self._hashes(words, cursors - self._block + 1, self._block)
                    )
                )
            ]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _cells(self, block_hashes: np.ndarray) -> np.ndarray:
        return block_hashes.view(np.int64) & (len(self._shifts) - 1)

    def _keys(self, hash_columns: list[np.ndarray] | np.ndarray) -> np.ndarray:
        return (combine_hashes(hash_columns[-self._block :]) << 32) | (
            combine_hashes(hash_columns) >> 32
        )

    @staticmethod
    def _hashes(words: WordBatch, starts: np.ndarray, window_size: int) -> np.ndarray:
        return words.hashes((np.arange(window_size)[:, None] + starts).ravel()).reshape(
            window_size, len(starts)
        )
