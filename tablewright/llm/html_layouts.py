"""Generates labelled training examples by rendering a page's own paragraphs in random layouts.

A classifier trained only on real pages would just relearn the markup rule that labelled them. Here each section gets a
semantic tag, a class name, an ambiguous name or no hint at all, parts of the article get misleading names, and teasers
and comments resemble small articles. This forces the model to learn how reliable each signal is.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

# A private-use character that prefixes every text block of the article.
ARTICLE_MARKER = "\ue000"

# The candidate tags and class names for each type of page section.
_HINTS = {
    "story": ("article article main", "post entry-content content story main"),
    "menu": ("nav", "menu navbar breadcrumbs"),
    "top": ("header", "header masthead"),
    "advert": ("aside form", "ad ad-slot banner promo share-box"),
    "sidebar": ("aside", "sidebar related-posts recommended"),
    "comments": ("aside", "comments comment-list replies"),
    "notice": ("dialog form", "cookie-notice newsletter alert"),
    "bottom": ("footer", "footer copyright"),
}
_MISLEADING_NAMES = "side-effects related-work comments-open social-policy notice-period market-share".split()


class SyntheticLayout:
    """A randomly generated page built from the given paragraphs."""

    def __init__(self, paragraphs: Sequence[str], seed: int):
        self._paragraphs = paragraphs
        self._draw = random.Random(seed)
        self._hinted, self._semantic = self._draw.choice(
            [0, 0.6, 0.9, 1]
        ), self._draw.choice([0, 0.5, 1])
        self._prose, self._sectioned = self._draw.choice(
            ["p", "p", "p", "div"]
        ), self._chance(0.3 * self._hinted)

    def page(self) -> str:
        """Render the HTML. A text block starts with `ARTICLE_MARKER` if and only if it belongs to the article."""
        site_header = self._line(self._draw.choice(["h1", "div"]), 3) + self._some(
            0.5, self._line("p", 8)
        )
        before = [
            self._part("top", site_header, 0.6),
            self._part("menu", self._links(), 0.9),
            self._advert(0.4),
        ]
        after = [
            self._part(
                "sidebar",
                self._line("h3", 3) + self._teasers() + self._some(0.5, self._links()),
                0.6,
            ),
            self._part("comments", self._comments(), 0.4, surely_hinted=True),
            self._part("notice", self._text(self._prose), 0.3, surely_hinted=True),
            self._part(
                "bottom",
                self._some(0.5, self._links()) + self._line(self._prose, 10),
                0.8,
            ),
        ]
        self._draw.shuffle(after)
        article = self._part("story", self._story(), 0.95)
        if self._chance(0.25 * self._hinted):
            article = self._element(
                self._draw.choice(["main", "div id=content"]),
                article + after.pop() + after.pop(),
            )
        page = article if self._chance(0.1) else "".join([*before, article, *after])
        return f"<form>{page}</form>" if self._chance(0.08) else page

    def _story(self) -> str:
        title = self._line("h1", 10, ARTICLE_MARKER)
        sections = []
        for _ in range(self._draw.choice([1, 1, 2, 3, 5, 8])):
            section = self._some(
                0.15, self._line("h2", 6, ARTICLE_MARKER)
            ) + self._text(self._prose, ARTICLE_MARKER)
            section += self._some(0.15, self._line(self._prose, 4, ARTICLE_MARKER))
            section += self._some(
                0.08, f"<p>{self._line('a href=x', 5, ARTICLE_MARKER)}</p>"
            )
            section += self._some(
                0.08, f"<ul>{self._line('li', 12, ARTICLE_MARKER) * 3}</ul>"
            )
            section += self._some(
                0.04, f"<table><tr>{self._line('td', 3, ARTICLE_MARKER) * 3}</table>"
            )
            section += self._some(
                0.05,
                f"<div>{self._text(self._draw.choice(['pre', 'blockquote']), ARTICLE_MARKER)}</div>",
            )
            if self._chance(0.12):
                section = f"<section id={self._draw.choice(_MISLEADING_NAMES)}>{section}</section>"
            elif self._sectioned:
                section = f"<section>{section}</section>"
            sections += [section, self._advert(0.12)]
        footer = self._some(0.15, self._links()) + self._part(
            "comments", self._comments(), 0.1, surely_hinted=True
        )
        title = (
            f"<header>{title}</header>"
            if self._chance(0.3 * self._semantic * self._hinted)
            else title
        )
        return self._some(0.85, title) + "".join(sections) + footer

    def _advert(self, probability: float) -> str:
        return self._part(
            "advert",
            self._draw.choice([self._text("div"), self._line("div", 3)]),
            probability,
            True,
        )

    def _teasers(self) -> str:
        tag = self._draw.choice(["article", "div"])
        count = self._draw.choice([0, 1, 1, 3])
        summary = self._text("p") if self._hinted == 1 else self._line("p", 20)
        return (
            f"<{tag}><h3>{self._line(self._draw.choice(['a href=x', 'b']), 8)}</h3>{summary}</{tag}>"
            * count
        )

    def _comments(self) -> str:
        tags = [
            self._draw.choice(["article", "div", "div class=content"])
        ] * self._draw.randint(1, 4)
        return "".join(
            self._element(tag, self._line("div", 3) + self._text("p")) for tag in tags
        )

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li>{self._line('a href=x', 3)}' for _ in range(self._draw.randint(2, 6)))}</ul>"

    def _part(
        self,
        section_type: str,
        inner_html: str,
        probability: float,
        surely_hinted: bool = False,
    ) -> str:
        """Render a section. A ``surely_hinted`` one is omitted if it gets no hint, as it would look like article text."""
        semantic_tag, base_name = (
            self._draw.choice(choices.split()) for choices in _HINTS[section_type]
        )
        if not self._chance(self._hinted):
            return (
                ""
                if surely_hinted
                else self._some(probability, self._element("div", inner_html))
            )
        use_prefix = section_type != "story" and self._chance(0.2)
        tag, class_name = (
            (semantic_tag, "")
            if self._chance(self._semantic)
            else ("div", f"acme-{base_name}" if use_prefix else base_name)
        )
        class_name += self._some(
            0.15 * (section_type == "story"), f" {self._draw.choice(_MISLEADING_NAMES)}"
        )
        return self._some(
            probability, self._element(f"{tag} class='{class_name}'", inner_html)
        )

    def _text(self, tag: str, marker: str = "") -> str:
        return self._element(
            tag, marker + html.escape(self._draw.choice(self._paragraphs))
        )

    def _line(self, tag: str, max_words: int, marker: str = "") -> str:
        words = self._draw.choice(self._paragraphs).split(None, max_words)[
            : self._draw.randint(1, max_words)
        ]
        return self._element(
            tag, marker + html.escape(" ".join(words)) + self._some(0.3, ".")
        )

    def _some(self, probability: float, markup: str) -> str:
        return markup if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    @staticmethod
    def _element(start_tag: str, inner_html: str) -> str:
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
