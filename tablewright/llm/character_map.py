"""The character mapping step of a SentencePiece normalizer, such as NFKC, as a deterministic byte-level transducer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8, so no rule can match across a text boundary.
_TEXT_SEPARATOR = b"\xff"
# Bit masks of a double-array cell: the incoming byte label, the end-of-rule flag, and the offset scaling flag.
_LABEL, _FINAL, _SCALED = 0x800000FF, 0x100, 0x200


class CharacterMap(NamedTuple):
    """Normalization patterns stored as a double-array trie whose final states hold offsets into ``replacements``."""

    cells: np.ndarray
    replacements: bytes

    @staticmethod
    def parse(serialized: bytes) -> CharacterMap:
        """Parse a model's serialized map: the trie size, the trie, and the null-terminated replacements."""
        trie_end = 4 + int.from_bytes(serialized[:4], "little")
        return CharacterMap(
            np.frombuffer(serialized[4:trie_end], "<u4"), serialized[trie_end:]
        )

    def rewrite(self, texts: list[str]) -> list[str]:
        """Apply the longest matching rule from left to right, leaving unmatched characters unchanged."""
        data = b"".join(text.encode() + _TEXT_SEPARATOR for text in texts)
        parts, cursor = [], 0
        for start, end, offset in self._longest_matches(
            np.frombuffer(data, np.uint8)
        ).tolist():
            if start >= cursor:
                parts += (
                    data[cursor:start],
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
                cursor = end
        return [
            text.decode()
            for text in b"".join([*parts, data[cursor:]]).split(_TEXT_SEPARATOR)[:-1]
        ]

    def _longest_matches(self, data: np.ndarray) -> np.ndarray:
        """Return a (start, end, replacement offset) row per character where a rule matches, vectorized over all starts."""
        ends, offsets = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        length = 0
        states = np.full(len(starts), _decode_offset(self.cells[0]))
        while len(starts):
            labels = data[starts + length]
            cells = self.cells[states ^ labels]
            is_active = (cells & _LABEL == labels) & (labels != ord(_TEXT_SEPARATOR))
            starts = starts[is_active]
            states = (states ^ labels ^ _decode_offset(cells))[is_active]
            length = length + 1
            is_final = cells[is_active] & _FINAL > 0
            ends[starts[is_final]], offsets[starts[is_final]] = (
                starts[is_final] + length,
                self.cells[states[is_final]] % 2**31,
            )
        match_starts = np.flatnonzero(ends)
        return np.column_stack(
            [match_starts, ends[match_starts], offsets[match_starts]]
        )


def _decode_offset(cells: np.ndarray) -> np.ndarray:
    return (cells >> 10) << ((cells & _SCALED) >> 6)
