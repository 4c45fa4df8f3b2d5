"""Sorted runs of phrase occurrences for a batch of texts in one language, ordered by text segment and position."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tablewright.llm.arrays import to_binary_array, concat_bytes, owners
from tablewright.llm.words import WordBatch, make_translation_table

# Delimiters that end a text segment (piece), and delimiters that only end a word.
PIECE_ENDS, WORD_ENDS = b".,;:!?\n\v\f\r", b" \t"

_WORD_SPLIT_TABLE = make_translation_table(PIECE_ENDS + WORD_ENDS)
_IS_PIECE_END = bytes(byte in PIECE_ENDS for byte in range(256))
_LINE_SPLIT_TABLE = make_translation_table(b"\n")
_POSITION_BITS = 32


class OccurrenceRun(NamedTuple):
    """A sorted, dictionary-encoded run of phrase occurrences.

    Occurrence ``i`` is the phrase ``phrases[codes[i]]`` at ``places[i]``, which packs its segment and position into
    one integer. Phrases are distinct and terminated by a line feed, which cannot appear in a word.
    """

    places: np.ndarray
    codes: np.ndarray
    phrases: pa.Array

    @staticmethod
    def of_words(texts: list[bytes]) -> OccurrenceRun:
        """Build a run of every word in the texts, with ASCII letters lowercased."""
        words = WordBatch(texts, _WORD_SPLIT_TABLE)
        word_indices = np.arange(len(words.starts))
        is_segment_end = np.frombuffer(words.raw.translate(_IS_PIECE_END), bool)
        segment_ids = np.searchsorted(
            np.flatnonzero(is_segment_end), words.starts
        ) + owners(words.counts)
        positions = word_indices - np.maximum.accumulate(
            word_indices * (np.diff(segment_ids, prepend=-1) > 0)
        )
        encoded = words.spellings(word_indices).dictionary_encode()
        phrases = _join_elementwise(encoded.dictionary, b"", b"\n")
        return OccurrenceRun(
            segment_ids << _POSITION_BITS | positions,
            encoded.indices.to_numpy(),
            phrases,
        )

    def extended(self) -> OccurrenceRun:
        """Return the occurrences that are one word longer, via a merge self-join on segment and adjacent position.

        Both sides are sorted with unique join keys, so the right cursor is always one row ahead of the left.
        """
        left = np.flatnonzero(self.places[:-1] + 1 == self.places[1:])
        pairs = pa.array(
            self.codes[left].astype(np.int64) << 32 | self.codes[left + 1]
        ).dictionary_encode()
        left_codes, right_codes = np.divmod(pairs.dictionary.to_numpy(), 2**32)
        prefixes = pc.binary_slice(self.phrases, 0, -1)
        last_words = pc.replace_substring_regex(self.phrases, ".* ", "")
        phrases = _join_elementwise(
            prefixes.take(left_codes), last_words.take(right_codes), b" "
        )
        return OccurrenceRun(self.places[left], pairs.indices.to_numpy(), phrases)

    def having(self, selected_codes: np.ndarray) -> OccurrenceRun:
        """Keep only the occurrences of the given phrase codes (a semi-join)."""
        code_mapping = np.full(len(self.phrases), -1, np.int32)
        code_mapping[selected_codes] = np.arange(len(selected_codes))
        codes = code_mapping[self.codes]
        return OccurrenceRun(
            self.places[codes >= 0],
            codes[codes >= 0],
            self.phrases.take(selected_codes),
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each phrase."""
        return np.bincount(self.codes, minlength=len(self.phrases)).astype(np.int32)

    def shards(self, num_shards: int) -> np.ndarray:
        """Hash each phrase to a shard id below ``num_shards``. A phrase gets the same shard in every run."""
        hashes = WordBatch(
            [concat_bytes(self.phrases).tobytes().replace(b" ", b"\t")],
            _LINE_SPLIT_TABLE,
        ).hashes()
        return (hashes % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))

    def packed(self) -> dict[str, list[bytes]]:
        """Serialize the run as one row with three compressed columns."""
        columns = (
            np.diff(self.places, prepend=0),
            self.codes,
            concat_bytes(self.phrases),
        )
        return {
            name: [zstandard.compress(column.tobytes(), 1)]
            for name, column in zip(self._fields, columns)
        }

    @staticmethod
    def unpacked(row: dict[str, bytes]) -> OccurrenceRun:
        """Deserialize a row produced by `packed`."""
        deltas, codes, phrases = (
            zstandard.decompress(row[name]) for name in OccurrenceRun._fields
        )
        return OccurrenceRun(
            np.frombuffer(deltas, np.int64).cumsum(),
            np.frombuffer(codes, np.int32),
            unpack_phrases(phrases),
        )


def unpack_phrases(data: bytes | np.ndarray) -> pa.Array:
    """Split a buffer of concatenated, newline-terminated phrases into an array."""
    return to_binary_array(
        data,
        np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1),
    )


def _join_elementwise(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate strings element-wise, using the last argument as the separator."""
    return pc.binary_join_element_wise(
        *(pa.scalar(p, pa.large_binary()) if isinstance(p, bytes) else p for p in parts)
    )
