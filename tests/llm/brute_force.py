"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def shingle_hash(shingle: tuple[bytes, ...], width: int) -> int:
    """Compute the unsigned SplitMix64-based hash of a shingle using pure Python integers."""
    golden_gamma, acc = 0x9E3779B97F4A7C15, 0

    def mix(value: int) -> int:
        value %= 2**64
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    for word in (*shingle, *[b""] * (width - len(shingle))):
        first, *rest = (
            int.from_bytes(word[offset : offset + 8], "little") + offset * golden_gamma
            for offset in range(0, len(word) or 1, 8)
        )
        acc = acc * golden_gamma + mix(
            first + len(word) * golden_gamma + sum(map(mix, rest))
        )
    return mix(acc)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def cluster_by_jaccard(shingle_sets: dict, threshold_percent: int = 80) -> dict:
    """Map each key to the smallest key in its Jaccard similarity cluster, comparing all pairs that share a shingle."""
    inverted_index = defaultdict(list)
    for key, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(key)
    candidate_pairs = {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(keys, 2)
    }

    def is_similar(left: set, right: set) -> bool:
        if 100 * min(len(left), len(right)) < threshold_percent * max(
            len(left), len(right)
        ):
            return False
        overlap = len(left & right)
        return 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)

    return find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in candidate_pairs
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )


def find_duplicate_paragraphs(
    texts: dict[int, str], min_words: int = 20
) -> list[tuple[int, int, int]]:
    """Return (doc_id, start byte, end byte) for each paragraph that is not the first in its near-duplicate cluster.

    A paragraph is one long line or a run of consecutive short lines.
    """
    short_line_pattern = rb"[^\S\n]*+(?:\S++[^\S\n]*+){1,%d}(?:\n|\Z)" % (min_words - 1)
    paragraph_pattern = re.compile(rb"(?:%b)+|[^\n]*\n|[^\n]+" % short_line_pattern)
    matches = (
        (doc_id, match)
        for doc_id, text in texts.items()
        for match in paragraph_pattern.finditer(text.encode())
    )
    paragraphs = {
        (doc_id, *match.span()): match[0].decode()
        for doc_id, match in matches
        if len(match[0].split()) >= min_words
    }
    short_doc_ids = (
        doc_id
        for doc_id, text in texts.items()
        if 5 <= len(text.encode().split()) < min_words
    )
    paragraphs |= {
        (doc_id, 0, len(texts[doc_id].encode())): texts[doc_id]
        for doc_id in short_doc_ids
    }
    roots = cluster_by_jaccard(
        {span: shingle_set(paragraph, 5) for span, paragraph in paragraphs.items()}
    )
    return [span for span in roots if roots[span] != span]


def find_duplicate_ngrams(
    texts: dict[int, str], ngram_size: int
) -> list[tuple[int, int, int]]:
    """Return (doc_id, start byte, end byte) for each word n-gram that occurred earlier.

    Each span includes one trailing whitespace byte, if present.
    """
    seen, duplicates = set(), []
    for doc_id in sorted(texts):
        matches = list(re.finditer(rb"(\S+)\s?", texts[doc_id].encode().lower()))
        words = tuple(match[1] for match in matches)
        for start in range(len(matches) - ngram_size + 1):
            if (ngram := words[start : start + ngram_size]) in seen:
                duplicates.append(
                    (
                        doc_id,
                        matches[start].start(),
                        matches[start + ngram_size - 1].end(),
                    )
                )
            seen.add(ngram)
    return duplicates


def find_duplicate_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's duplicate byte spans and the bytes that remain after removing them."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                keep_mask[start : start + width] = bytes(width)
            seen.add(window)
        result[doc_id] = [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(itertools.compress(data, keep_mask))
    return result


def contamination(
    texts: dict[int, str | None], benchmark_items: Iterable[tuple], width: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, contaminated word positions and matching benchmark item IDs."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    result, lengths = {}, set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return result
