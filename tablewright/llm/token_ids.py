"""Encode text to token ids with a `tokenizers` file, caching results so each task encodes a distinct word only once."""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tablewright.llm.arrays import (
    counts_to_offsets,
    get_byte_offsets,
    to_binary_array,
    concat_bytes,
)
from tablewright.roles import InputError
from tablewright.sources.files import read_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 * 2**20
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 48 * 2**20
_WORDS_PER_CALL = 24
# This byte never occurs in valid UTF-8, so it is safe to use as an end-of-text sentinel.
_TERMINATOR = b"\xff"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACE = 1
_VISIBLE = 2
_ALPHANUMERIC = 4
_MARK = 8


def load_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer's JSON from any Spark-supported file system, defaulting to the local file in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a tokenizer file, or set TOKENIZER_DIR.")
    tokenizer_json = read_bytes(
        spark,
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}",
    )
    if len(tokenizer_json) > MAX_TOKENIZER_BYTES:
        raise InputError(
            f"The tokenizer has {len(tokenizer_json)} bytes; at most {MAX_TOKENIZER_BYTES} can be broadcast."
        )
    return tokenizer_json.decode()


class WordEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    Output is never truncated. A byte-level BPE tokenizer always starts a new token at whitespace followed by a visible
    character, and at punctuation preceded by a letter or digit. Texts are split into words at these boundaries, and
    each word's ids are stored in a size-limited cache. For any other tokenizer type, each text is treated as one word.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_kinds = bytes(256)
        self._token_bytes = None
        if _supports_per_word_encoding(settings):
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in settings["added_tokens"]
            }
            id_to_token = {
                token_id: token
                for token, token_id in settings["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.bincount(
                list(id_to_token), list(map(len, id_to_token.values()))
            ).astype(np.int64)
            self._byte_kinds = bytes(
                _classify_byte(bytes([byte]), added_tokens.values())
                for byte in range(256)
            )
        self._words = pa.array([_TERMINATOR], pa.large_binary())
        self._ids = pa.array(
            [np.array(end_id, TOKEN_ID_DTYPE).tobytes()], pa.large_binary()
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return their concatenated token ids and the token count of each text."""
        data = _TERMINATOR.join([*texts, b""])
        text_offsets = counts_to_offsets([len(text) + 1 for text in texts])
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = is_boundary[text_offsets[1:] - 1] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(to_binary_array(data, word_offsets))
        return (
            concat_bytes(ids).view(TOKEN_ID_DTYPE),
            np.diff(get_byte_offsets(ids)[np.searchsorted(word_offsets, text_offsets)])
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _cuts(self, data: bytes) -> np.ndarray:
        """Return a mask of guaranteed token boundaries, with one entry per byte plus one for the end of ``data``."""
        byte_flags = np.frombuffer(data.translate(self._byte_kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_flags[:-1] & _SPACE > 0) & (
            byte_flags[1:] & _VISIBLE > 0
        )
        is_boundary[1:-1] |= (byte_flags[:-1] & _ALPHANUMERIC > 0) & (
            byte_flags[1:] & _MARK > 0
        )
        return is_boundary

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a byte string, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                cached[: len(cached) // 4 + 1] for cached in (self._words, self._ids)
            )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        if len(dict_encoded.dictionary) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
            )
            self._words = dict_encoded.dictionary
        return self._ids.take(dict_encoded.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where that cannot change their ids, then split the ids by token length."""
        data = concat_bytes(words).tobytes()
        word_offsets = get_byte_offsets(words)
        can_concat = self._cuts(data)[word_offsets] & (
            np.arange(len(word_offsets)) % _WORDS_PER_CALL > 0
        )
        texts = (
            data[start:end].decode()
            for start, end in itertools.pairwise(word_offsets[~can_concat].tolist())
        )
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
        id_offsets = counts_to_offsets(list(map(len, id_lists)))
        if can_concat.any():
            id_offsets = np.searchsorted(
                counts_to_offsets(self._token_bytes[ids]), word_offsets
            )
        return to_binary_array(ids, TOKEN_ID_DTYPE.itemsize * id_offsets)


def _classify_byte(byte: bytes, added_tokens: Collection[bytes]) -> int:
    """Return the character class flags that are guaranteed to apply to a byte.

    Flags are omitted where they could cause a split inside an added token or in the whitespace before one.
    """
    is_visible = byte > b" " and byte not in _MULTIBYTE_SPACE_LEAD_BYTES + _TERMINATOR
    is_punctuation = (
        is_visible
        and byte.isascii()
        and not byte.isalnum()
        and not any(byte in token for token in added_tokens)
    )
    can_start_word = is_visible and not any(
        token.startswith(byte) for token in added_tokens
    )
    return (
        _SPACE * byte.isspace()
        + _VISIBLE * can_start_word
        + _ALPHANUMERIC * byte.isalnum()
        + _MARK * is_punctuation
    )


def _supports_per_word_encoding(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    return (
        settings["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            char.isspace() for token in added_tokens for char in token["content"]
        )
    )
