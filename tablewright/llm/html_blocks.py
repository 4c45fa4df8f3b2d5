"""Parses possibly malformed HTML into text blocks annotated with their position in the document tree."""

from __future__ import annotations

import functools
import html
import itertools
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

# Bit flags that text inherits from its enclosing elements. FURNITURE (navigation, forms and similar UI) is downgraded
# to SURROUNDINGS when it wraps an article, as is a form at the start of the page. A name that only partly matches the
# boilerplate keywords is LOOSE if its last word matches, as in "acme-sidebar", and otherwise VAGUE ("side-effects").
ASIDE, FURNITURE, SURROUNDINGS, LOOSE, VAGUE, HEADER, MAIN, ARTICLE, _CODE, _HIDDEN = (
    1 << bit for bit in range(10)
)
BOILERPLATE_HINTS = ASIDE | FURNITURE | LOOSE

# Standard HTML elements, grouped by parsing behaviour.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_IMPLIED_END_TAGS |= dict.fromkeys(
    ("p", "h1", "h2", "h3", "h4", "h5", "h6"), _BLOCK_TAGS
)

# Tags, and keywords in class names, ids and roles, that indicate an element's purpose.
_TAG_HINTS = {
    _HIDDEN: "audio button canvas datalist object select svg template video",
    _CODE: "code pre samp",
    ASIDE: "aside dialog footer",
    FURNITURE: "form menu nav",
    HEADER: "header",
    MAIN: "main",
    ARTICLE: "article",
}
_NAME_HINTS = {
    ASIDE: "ad ads adsbygoogle advert advertisement advertising adverts comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus foot footer gdpr newsletter popup promo recommended related replies "
    "side sidebar sponsor sponsored subscribe",
    FURNITURE: "alert banner breadcrumb breadcrumbs masthead menu modal nav navbar navigation notice pager pagination "
    "share sharing signup social toolbar topbar widget",
    HEADER: "header",
    MAIN: "article articlebody content entry main post story",
    0: "area articles bar block body bottom box buttons col column container form global inner item items left links "
    "list outer page panel posts primary right secondary section site slot stories text top unit wrap wrapper",
}
_TAG_TO_HINT = {tag: hint for hint, tags in _TAG_HINTS.items() for tag in tags.split()}
_WORD_TO_HINT = {
    word: hint for hint, words in _NAME_HINTS.items() for word in words.split()
}

_MARKUP = re.compile(
    rf"""<(?: ({"|".join(_RAW_TEXT_TAGS.split())}) (?=[\s/>]) .*? (?: </\1 [^>]* >? | \Z)
            | (/?) ([a-z][^\s/>]*) ((?: [^>=]++ | = \s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
            | !-- .*? (?: --> | \Z)
            | [!?/] [^>]* >?
            | \Z )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names that describe a state or a topic, as in "has-sidebar" or "category-social".
_QUALIFIER = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S*")


@dataclass(slots=True, eq=False)
class BlockElement:
    """A block-level element."""

    tag: str
    parent: BlockElement | None
    depth: int


class TextBlock(NamedTuple):
    """A run of text with the same ``hints``, and its link density (``linked``).

    A block spans all the text between two block-level tags, unless an inline element with its own hints splits it.
    The resulting blocks share a ``line``, and ``spacing`` records whether each had leading and trailing whitespace.
    ``suspect`` is the innermost enclosing block element flagged with one of the `BOILERPLATE_HINTS`.
    """

    text: str
    linked: float
    box: BlockElement
    hints: int
    article: BlockElement | None
    suspect: BlockElement | None
    line: int
    spacing: tuple[bool, bool]


class _Element(NamedTuple):
    tag: str
    box: BlockElement
    hints: int
    article: BlockElement | None
    suspect: BlockElement | None
    in_link: bool


def parse_text_blocks(page: str) -> list[TextBlock]:
    """Return a page's visible blocks in order, with character references decoded and whitespace normalized."""
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._stack = [_Element("", BlockElement("", None, 0), 0, None, None, False)]
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, _Element]] = []

    def text(self, text: str) -> None:
        if not self._stack[-1].hints & _HIDDEN:
            self._pieces.append(
                (_unescape_html(text) if "&" in text else text, self._stack[-1])
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLIED_END_TAGS.get(self._stack[-1].box.tag, ()):
                self.close(self._stack[-1].box.tag)
        elif tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        _, box, hints, article, suspect, in_link = self._stack[-1]
        own_hints = (
            _get_element_hints(tag, attributes)
            if attributes
            else _TAG_TO_HINT.get(tag, 0)
        )
        if tag in _BLOCK_TAGS:
            box = BlockElement(tag, box, box.depth + 1)
        else:
            own_hints &= (
                _HIDDEN if hints & _CODE else _HIDDEN | _CODE | ASIDE | FURNITURE
            )
        if tag == "form" and not self.blocks:
            own_hints = own_hints & ~FURNITURE | SURROUNDINGS
        elif tag in ("article", "main") and (
            wrapper_hints := hints & (FURNITURE | HEADER | ASIDE * (tag == "main"))
        ):
            hints = hints & ~wrapper_hints | SURROUNDINGS
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._open_at[tag].append(len(self._stack))
        article = article or (box if tag == "article" else None)
        suspect = box if own_hints & BOILERPLATE_HINTS else suspect
        self._stack.append(
            _Element(tag, box, hints | own_hints, article, suspect, in_link)
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self._open_at[tag]:
            return
        stack_index = self._open_at[tag][-1]
        while len(self._stack) > stack_index:
            self._open_at[self._stack.pop().tag].pop()

    def end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces, line, pending_space = (
            self._pieces,
            [],
            len(self.blocks),
            False,
        )
        for hints, run in itertools.groupby(
            fragments, lambda fragment: fragment[1].hints & ~_CODE
        ):
            run = list(run)
            raw, (_, element) = "".join([text for text, _ in run]), run[0]
            if text := " ".join(raw.split()):
                link_density = sum(
                    [len(part.strip()) for part, parent in run if parent.in_link]
                ) / len(raw.strip())
                spacing = pending_space or raw[0].isspace(), raw[-1].isspace()
                context = element.box, hints, element.article, element.suspect
                self.blocks.append(
                    TextBlock(text, link_density, *context, line, spacing)
                )
            pending_space = not text


def _unescape_html(text: str) -> str:
    # Python rejects integers with thousands of digits. Unless zero-padded, such a number is not a valid code point.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _get_element_hints(tag: str, attributes: str) -> int:
    """Return the hint flags implied by an element's tag and attributes."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return _HIDDEN
    hints = _TAG_TO_HINT.get(tag, 0)
    names = " ".join(values.get(key, "") for key in ("class", "id", "role", "itemprop"))
    for name in (
        () if tag in ("html", "body", "main") else _QUALIFIER.sub("", names).split()
    ):
        words = re.findall("[a-z]+", name)
        name_hints = functools.reduce(
            int.__or__, [_WORD_TO_HINT.get(word, 0) for word in words], 0
        )
        if name_hints & ~MAIN and all(word in _WORD_TO_HINT for word in words):
            name_hints &= ~MAIN
        elif name_hints & ~MAIN:
            name_hints = LOOSE if words[-1] in _WORD_TO_HINT else VAGUE
        hints |= name_hints
    return hints
