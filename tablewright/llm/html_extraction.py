"""Extracts the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block with the log odds that it is content. A positive score is the block's capacity to the
source, and a negative one its capacity to the sink. Tags and class names are ordinary features with learned weights.

Edges between adjacent blocks and between siblings in the tree penalize giving them different labels, so a short line
or a link inside an article is kept, while an isolated sentence among menus is dropped.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, lit, pmod, xxhash64

from tablewright.llm.arrays import apply_to_texts
from tablewright.llm.html_blocks import (
    ASIDE,
    BOILERPLATE_HINTS,
    FURNITURE,
    HEADER,
    LOOSE,
    MAIN,
    SURROUNDINGS,
    VAGUE,
    TextBlock,
    BlockElement,
    parse_text_blocks,
)
from tablewright.llm.html_layouts import ARTICLE_MARKER, SyntheticLayout
from tablewright.llm.min_cut import find_source_side
from tablewright.runtime import get_compute_partition_count

MAX_PAGES = 1_000
PRIOR_PRECISION = 10.0

_NEIGHBOUR_WEIGHT, _SIBLING_WEIGHT = 1.0, 0.5
_CAPACITY_SCALE = 1000
_NEWTON_STEPS = 40
_MIN_ARTICLE_LENGTH = 120

_PROSE_TAGS = frozenset(("p", "pre", "blockquote"))
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class BlockClassifier(NamedTuple):
    """Logistic regression weights for a block's text and markup features.

    The defaults were learned by `fit_block_classifier` from a weak zero-mean prior and are the prior for later fits.
    """

    bias: float = -1.79
    word_doublings: float = 0.39
    linked_tenths: float = 0.02
    is_bare_link: float = -15.16
    ends_sentence: float = 0.57
    is_prose: float = -0.94
    is_heading: float = -1.78
    is_title: float = 2.38
    family_tenths: float = 0.06
    beside_largest_family: float = 4.19
    in_aside: float = -16.06
    in_furniture: float = -14.31
    within_surroundings: float = -0.10
    loosely_named: float = -5.06
    vaguely_named: float = 3.72
    in_header: float = -2.81
    in_main: float = 3.39
    outside_main: float = -5.61
    in_chief_article: float = 3.39
    outside_chief_article: float = -1.10
    in_other_article: float = -4.45


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    prior: BlockClassifier = BlockClassifier(),
    precision: float = PRIOR_PRECISION,
) -> BlockClassifier:
    """Fit the classifier to a crawl, using `build_training_examples` on about ``max_pages`` distinct pages.

    Pages are sampled by hash, and only the count of each feature combination is collected to the driver. A higher
    ``precision`` keeps the weights closer to the ``prior``. With no examples, the prior weights are returned.
    """

    def label_blocks(texts: list[bytes]) -> pa.Array:
        examples = [
            build_training_examples(text.decode(errors="replace"), zlib.crc32(text))
            for text in texts
        ]
        return pa.array(examples, pa.list_(pa.list_(pa.int32())))

    sample_df = pages.select("html").where(
        pmod(xxhash64("html"), lit(max(pages.count(), 1))) < max_pages
    )
    examples = explode_outer(
        apply_to_texts(label_blocks, "html", "array<array<int>>")
    ).alias("example")
    distinct_df = sample_df.repartition(
        get_compute_partition_count(pages.sparkSession), "html"
    ).distinct()
    example_counts = (
        distinct_df.select(examples).dropna().groupBy("example").count().collect()
    )
    return fit_weights(
        {tuple(example): count for example, count in example_counts}, prior, precision
    )


def build_training_examples(page: str, seed: int) -> list[tuple[int, ...]]:
    """Return ``(label, *features)`` examples from a page with article markup and a `SyntheticLayout` of its article."""
    blocks = parse_text_blocks(page)
    rows = _extract_features(blocks)
    labels = [
        int(
            row.in_chief_article
            and not (row.in_aside or row.in_furniture or row.is_bare_link)
        )
        for row in rows
    ]
    if not any(labels):
        return []
    synthetic = parse_text_blocks(
        SyntheticLayout(
            [block.text for block in itertools.compress(blocks, labels)], seed
        ).page()
    )
    augmented = [
        (int(block.text.startswith(ARTICLE_MARKER)), *row)
        for block, row in zip(synthetic, _extract_features(synthetic))
    ]
    return [
        *dict.fromkeys((label, *row) for label, row in zip(labels, rows)),
        *augmented,
    ]


def fit_weights(
    counts: dict[tuple[int, ...], int], prior: BlockClassifier, precision: float
) -> BlockClassifier:
    """Fit a logistic regression with a Gaussian prior to examples weighted by their counts."""
    table = np.array(
        sorted((*example, count) for example, count in counts.items()), float
    ).reshape(-1, len(prior) + 2)
    labels = table[:, 0]
    features = table[:, 1:-1]
    frequencies = table[:, -1]
    weights = np.array(prior, float)
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * frequencies * predicted * (1 - predicted)
        ) @ features + precision * np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            frequencies * (predicted - labels) @ features
            + precision * (weights - prior),
        )
        weights -= step / max(np.abs(step).max(), 1)
    return BlockClassifier(*weights.tolist())


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add ``text`` to every row: the content blocks of its ``html`` in order, joined by blank lines.

    Pages are processed independently, without a shuffle. Null, empty or boilerplate-only HTML produces an empty
    string. Unclosed elements end with their parent, and ties are labelled as boilerplate.
    """

    def extract_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                extract_page_text(text.decode(errors="replace"), classifier)
                for text in texts
            ],
            pa.string(),
        )

    return pages.withColumn("text", apply_to_texts(extract_texts, "html", "string"))


def extract_page_text(
    page: str, classifier: BlockClassifier = BlockClassifier()
) -> str:
    """Extract the main text of a single page."""
    blocks, lines = parse_text_blocks(page), []
    capacities = [
        round(_CAPACITY_SCALE * math.sumprod(classifier, row))
        for row in _extract_features(blocks)
    ]
    for _, line in itertools.groupby(
        zip(blocks, find_source_side(capacities, _edges(blocks))),
        lambda pair: pair[0].line,
    ):
        parts = [
            (
                " " * block.spacing[0] + block.text + " " * block.spacing[1]
                if is_content
                else " "
            )
            for block, is_content in line
        ]
        lines.append(
            parts[0].strip() if len(parts) == 1 else " ".join("".join(parts).split())
        )
    return "\n\n".join(filter(None, lines))


def _extract_features(blocks: list[TextBlock]) -> list[BlockClassifier]:
    """Return a feature vector for each block, with one small integer per classifier weight.

    A "family" is a group of sibling blocks. Its size is the length of its non-link text, taken relative to the page's
    largest family. The primary ("chief") article is the one with the most non-link text. That article and the main
    section each count only if they hold at least a quarter of the page's non-link text. Text flagged `ASIDE` or
    `FURNITURE` is excluded from all of these totals.
    """
    blocks = _clear_wrapper_hints(blocks)
    size_by_parent = Counter()
    size_by_article = Counter()
    main_size = 0
    for text, link_density, box, hints, article, *_ in blocks:
        if not hints & (ASIDE | FURNITURE):
            size = len(text) * (1 - link_density)
            size_by_parent[box.parent] += size
            size_by_article[article] += size
            main_size += size * bool(hints & MAIN)
    has_main = main_size and 4 * main_size >= size_by_article.total()
    largest_parent, largest_size = max(
        size_by_parent.items(), key=lambda item: item[1], default=(None, 0)
    )
    primary = max(filter(None, size_by_article), key=size_by_article.get, default=None)
    primary = (
        primary
        if primary and 4 * size_by_article[primary] >= size_by_article.total()
        else None
    )
    rows = []
    for text, link_density, box, hints, article, *_ in blocks:
        is_prose = box.tag in _PROSE_TAGS
        is_heading = box.tag in _HEADING_TAGS
        in_primary = primary and article is primary
        in_main = hints & MAIN
        flags = {
            "bias": True,
            "is_bare_link": link_density > 0.8 and not (is_prose or is_heading),
            "ends_sentence": text[-1] in ".!?。",
            "is_prose": is_prose,
            "is_heading": is_heading,
            "is_title": box.tag == "h1",
            "beside_largest_family": largest_size
            and _is_near_descendant(box, largest_parent),
            "in_aside": hints & ASIDE,
            "in_furniture": hints & FURNITURE,
            "within_surroundings": hints & SURROUNDINGS,
            "loosely_named": hints & LOOSE,
            "vaguely_named": hints & VAGUE,
            "in_header": hints & HEADER,
            "in_main": in_main and not primary,
            "outside_main": has_main and not (in_main or in_primary),
            "in_chief_article": in_primary,
            "outside_chief_article": primary
            and not in_primary
            and not (in_main and box.tag == "h1"),
            "in_other_article": article and not in_primary,
        }
        rows.append(
            BlockClassifier(
                word_doublings=min((text.count(" ") + 1).bit_length(), 8),
                linked_tenths=round(10 * link_density),
                family_tenths=round(
                    10 * size_by_parent.get(box.parent, 0) / max(largest_size, 1)
                ),
                **{name: 1 if flag else 0 for name, flag in flags.items()},
            )
        )
    return rows


def _clear_wrapper_hints(blocks: list[TextBlock]) -> list[TextBlock]:
    """Downgrade boilerplate hints to `SURROUNDINGS` when they wrap a container with an h1 and most of the prose."""
    title_parents = {
        block.box.parent
        for block in blocks
        if block.box.tag == "h1" and block.hints & BOILERPLATE_HINTS
    }
    if not title_parents:
        return blocks
    text_sizes, title_parents = Counter(), title_parents | {
        box.parent for box in title_parents if box.tag == "header"
    }
    for text, link_density, box, hints, *_ in blocks:
        if not hints & BOILERPLATE_HINTS:
            text_sizes[None] += len(text) * (1 - link_density)
        elif container := next(
            (node for node in (box.parent, _grandparent(box)) if node in title_parents),
            None,
        ):
            text_sizes[container] += len(text) * (1 - link_density)
    min_size = max(2 * text_sizes.pop(None, 0), _MIN_ARTICLE_LENGTH)
    wrappers = set()
    box = max(
        (node for node in text_sizes if text_sizes[node] >= min_size),
        key=text_sizes.get,
        default=None,
    )
    while box:
        wrappers.add(box)
        box = box.parent
    return [
        (
            b._replace(hints=b.hints & ~BOILERPLATE_HINTS | SURROUNDINGS)
            if b.suspect in wrappers
            else b
        )
        for b in blocks
    ]


def _grandparent(box: BlockElement) -> BlockElement | None:
    return box.parent and box.parent.parent


def _is_near_descendant(
    box: BlockElement | None, ancestor: BlockElement | None
) -> bool:
    for _ in range(4):
        if box is None or (box := box.parent) is ancestor:
            break
    return box is ancestor


def _edges(blocks: list[TextBlock]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block, weaker with tree distance, and to its previous sibling."""
    last_child_index = {}
    for index, block in enumerate(blocks):
        if index:
            left = blocks[index - 1].box
            right = block.box
            distance = 0
            while left is not right and distance < 8:
                left, right = (
                    (left.parent, right)
                    if left.depth > right.depth
                    else (left, right.parent)
                )
                distance += 1
            yield index - 1, index, round(
                _CAPACITY_SCALE * _NEIGHBOUR_WEIGHT / max(distance - 1, 1)
            )
        if block.box.parent in last_child_index:
            yield last_child_index[block.box.parent], index, round(
                _CAPACITY_SCALE * _SIBLING_WEIGHT
            )
        last_child_index[block.box.parent] = index
