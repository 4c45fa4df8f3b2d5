"""Parse quoted text in messages: extract the author's own text and hash the passages at each quote depth."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrays_overlap, btrim, coalesce, lit

from tablewright.llm.arrays import apply_to_texts, counts_to_offsets, to_list_array

# Matches the end of an attribution line such as "On Monday, Kim wrote:" in English, German, French or Spanish.
_ATTRIBUTION = re.compile(
    r"(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió) ?:$", re.IGNORECASE
)
_SENTENCE_END = re.compile(r"[.!?]\s|\n\n")


class _ParsedLine(NamedTuple):
    """A message line. ``body`` is the text after the quote markers; ``bare`` means quoted without an attribution."""

    depth: int
    bare: bool
    body: str
    whole: str


def split_message_parts(text: Column | str) -> Column:
    """Split a message into blocks of unquoted lines and blocks of unattributed quotes with their passage ``hashes``.

    Attribution lines and the quotes they introduce are dropped. Null is treated as empty.
    """

    def split_parts(texts: list[bytes]) -> pa.Array:
        message_blocks = (
            [
                list(block)
                for _, block in itertools.groupby(
                    _parse_lines(text), attrgetter("bare")
                )
            ]
            for text in texts
        )
        part_type = pa.struct([("text", pa.string()), ("hashes", pa.list_(pa.int64()))])
        return pa.array(
            [
                [part for block in blocks if (part := _part(block))]
                for blocks in message_blocks
            ],
            pa.list_(part_type),
        )

    return apply_to_texts(
        split_parts, text, "array<struct<text string, hashes array<long>>>"
    )


def strip_quoted_parts(parts: Column | str, known_hashes: Column | str) -> Column:
    """Join the parts from `split_message_parts` that contain none of the ``known_hashes``.

    A hash match is required to drop a part because code and prompts can also start with ``>``.
    """
    original_parts = F.filter(
        parts,
        lambda part: ~coalesce(
            arrays_overlap(part["hashes"], known_hashes), lit(False)
        ),
    )
    return btrim(array_join(original_parts["text"], "\n"), lit("\n"))


def passages(text: Column | str) -> Column:
    """Return the ``hash`` and ``length`` of each distinct sentence and of the full text at each quote ``depth``.

    Depth 0 is unquoted. Case, whitespace and sentence-ending punctuation are normalized, so hashes are stable under
    line rewrapping. The full-text entry comes last. For a single sentence, that entry has length 0 and a separate
    hash, to distinguish it from the same sentence in a longer text. A passage is ``bare`` if any line at its depth is.
    """

    def hash_passages(texts: list[bytes]) -> pa.Array:
        passages_by_text = [list(_iter_passages(_parse_lines(text))) for text in texts]
        depths, hashes, lengths, bare_flags = (
            np.array(list(itertools.chain(*passages_by_text)), np.int64)
            .reshape(-1, 4)
            .T
        )
        batch = pa.record_batch(
            {"depth": depths, "hash": hashes, "length": lengths, "bare": bare_flags > 0}
        )
        return to_list_array(
            batch.to_struct_array(),
            counts_to_offsets([len(entries) for entries in passages_by_text]),
        )

    return apply_to_texts(
        hash_passages,
        text,
        "array<struct<depth long, hash long, length long, bare boolean>>",
    )


def _parse_lines(text: bytes) -> list[_ParsedLine]:
    """Parse a message into lines, dropping attribution lines."""
    lines, prev_depth, is_attributed = [], 0, False
    for line in (
        text.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .split("\n")
    ):
        body = line.lstrip(" \t>")
        depth = line.count(">", 0, len(line) - len(body))
        if depth > prev_depth and lines:
            candidate_index = -2 if len(lines) > 1 and not lines[-1].body else -1
            candidate = lines[candidate_index].body.rstrip(" \t")
            if candidate.endswith(":") and _ATTRIBUTION.search(candidate):
                is_attributed = True
                del lines[candidate_index]
        prev_depth = depth
        is_attributed = is_attributed and bool(depth or not body)
        lines.append(
            _ParsedLine(
                depth, bool(depth) and not is_attributed, body if depth else line, line
            )
        )
    return lines


def _part(block: list[_ParsedLine]) -> tuple[str, list[int]] | None:
    raw_lines = [line.whole for line in block if line.bare or not line.depth]
    return (
        (
            "\n".join(raw_lines),
            [passage[1] for passage in _iter_passages(block)] if block[0].bare else [],
        )
        if raw_lines
        else None
    )


def _iter_passages(lines: list[_ParsedLine]) -> Iterator[tuple[int, int, int, bool]]:
    segments_by_depth = defaultdict(list)
    bare_depths = {line.depth for line in lines if line.bare}
    for depth, block in itertools.groupby(lines, attrgetter("depth")):
        segments_by_depth[depth] += _SENTENCE_END.split(
            "\n".join([line.body for line in block]).lower()
        )
    for depth, segments in segments_by_depth.items():
        sentences = [
            sentence
            for segment in segments
            if (sentence := " ".join(segment.split()).strip(" .!?"))
        ]
        for passage in dict.fromkeys(
            [*sentences, " ".join(sentences)] if sentences else ()
        ):
            yield depth, xxhash.xxh3_64_intdigest(passage.encode()) - 2**63, len(
                passage
            ), depth in bare_depths
        if len(sentences) == 1:
            yield depth, xxhash.xxh3_64_intdigest(
                sentences[0].encode(), seed=1
            ) - 2**63, 0, depth in bare_depths
