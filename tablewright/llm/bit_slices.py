"""Bit-parallel search for strings at edit distance one, with 64 comparisons per machine word.

The index holds a bitset per position and character; bit ``i`` is set if string ``i`` has that character there.
A query is scanned one character at a time while tracking three sets of strings: exact matches so far, matches with
one substitution, and matches with one insertion, which are therefore read one position ahead.
"""

from __future__ import annotations

import numpy as np

from tablewright.llm.arrays import concat_ranges

_LIMB_BITS = 64
_ALL_ONES = np.uint64(2**64 - 1)


class PositionIndex:
    """Bitset index over strings of length ``width`` or ``width + 1``, given as zero-padded rows of character codes."""

    def __init__(self, char_codes: np.ndarray):
        self.letters = char_codes
        self.width = char_codes.shape[1] - 1
        string_ids = np.arange(len(char_codes))
        self._limb = string_ids // _LIMB_BITS
        self._bit = np.uint64(1) << (string_ids % _LIMB_BITS).astype(np.uint64)
        self._shape = int(char_codes.max()) + 1, self._limb[-1] + 1

    def at(self, position: int) -> np.ndarray:
        """Return one bitset per character, marking the strings that have that character at ``position``."""
        bitsets = np.zeros(self._shape, np.uint64)
        np.add.at(
            bitsets.ravel(),
            self.letters[:, position] * self._shape[1] + self._limb,
            self._bit,
        )
        return bitsets

    def one_edit_apart(
        self, starts: np.ndarray, ends: np.ndarray, allow_append: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index pairs of strings at edit distance one, in both orders.

        String ``i`` is compared with strings ``starts[i]`` to ``ends[i] - 1``. Only strings of length ``width`` act as
        queries: a deletion is the reverse of an insertion, and pairs of longer strings belong to a wider index.
        Appending a final character counts as an edit only where ``allow_append`` is true.
        """
        query_ids = np.flatnonzero(self.letters[:, self.width] == 0)
        limb_counts = (
            (ends[query_ids] - 1) // _LIMB_BITS - starts[query_ids] // _LIMB_BITS + 1
        )
        query = np.repeat(query_ids, limb_counts)
        limb = concat_ranges(starts[query_ids] // _LIMB_BITS, limb_counts)
        low_shift = starts[query] - limb * _LIMB_BITS
        high_shift = (limb + 1) * _LIMB_BITS - ends[query]
        exact = (_ALL_ONES << low_shift.clip(0).astype(np.uint64)) & (
            _ALL_ONES >> high_shift.clip(0).astype(np.uint64)
        )
        substituted = np.zeros_like(exact)
        inserted = exact
        current_bitsets = self.at(0)
        for position in range(self.width):
            char = self.letters[query, position]
            next_bitsets = self.at(position + 1)
            aligned_matches = current_bitsets[char, limb]
            shifted_matches = next_bitsets[char, limb]
            substituted = (substituted & aligned_matches) | exact
            exact = exact & aligned_matches
            inserted = (inserted & shifted_matches) | exact
            current_bitsets = next_bitsets
        same_length = current_bitsets[0, limb]
        inserted = np.where(allow_append[query], inserted, inserted & ~exact)
        left, right = _expand_bitsets(query, limb, substituted & ~exact & same_length)
        shorter, longer = _expand_bitsets(query, limb, inserted & ~same_length)
        return np.concatenate([left, shorter, longer]), np.concatenate(
            [right, longer, shorter]
        )


def _expand_bitsets(
    query: np.ndarray, limb: np.ndarray, bitsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand bitsets into parallel arrays of query and string indices, with one pair per set bit."""
    nonempty = np.flatnonzero(bitsets)
    bits = np.unpackbits(
        bitsets[nonempty].astype("<u8").view(np.uint8), bitorder="little"
    )
    row, bit = np.divmod(np.flatnonzero(bits), _LIMB_BITS)
    return query[nonempty[row]], limb[nonempty[row]] * _LIMB_BITS + bit
