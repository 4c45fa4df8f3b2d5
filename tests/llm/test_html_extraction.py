"""Tests for HTML main-text extraction. The pages built here are synthetic."""

import html
import itertools
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from tablewright.llm.html_layouts import ARTICLE_MARKER, SyntheticLayout
from tablewright.llm.min_cut import find_source_side
from tablewright.runtime import create_small_df
from tablewright.sources.lender import read_table
from tests.llm.corpus import make_random_text

A, B, C, NOISE = (f"{make_random_text(seed, 45)}." for seed in range(4))
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
SIDEBAR_HTML = (
    f"<div class=sidebar><article><h3>Also read</h3><p>{NOISE}</p></article></div>"
)
PAGES = {
    "semantic tags": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article><header><h1>Title</h1></header><p>{A}<p>Yes."
    f"<aside>{NOISE}</aside><p>{B}</p><footer>Tags</footer></article><section id=comments><article><p>{NOISE}"
    f"</article></section></main><div role=dialog class='cookie-notice'>{NOISE}</div><footer>{NOISE}</footer>",
    "class names": f"<body class=has-sidebar><div id=menu>{NAV_LINKS_HTML}</div><div class='post tag-social'><h1>Title</h1>"
    f"<div>{A}</div><div class=ad-slot>{NOISE}</div><div>Yes.</div><div>{B}<span class=ad>Buy</span></div></div>"
    f"<div class=sidebar><p>{NOISE}</div><div class=comment-list><p>{NOISE}<p>{C}</div>",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><p>{A}</p><p><a href=x>Yes.</a></p><p>{B}</p></div>"
    f"<div><div>Follow us.</div>{NAV_LINKS_HTML}<div>All rights reserved.</div></div>",
    "tables": f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1><p>{A}<p>Yes.<p>{B}<tr><td><a href=x>Contact</a></table>",
    "a form around it all": f"<form><nav>{NAV_LINKS_HTML}<ARTICLE><H1>Title</H1><P>{A}<P>Yes.<P>{B}{NAV_LINKS_HTML}"
    f"<form><label>{NOISE}</label><button>Send</button></form>",
    "hidden parts": f"<title>Tab</title><article><h1 title='a > b'>Ti<b>tle</h1><script>x = '</p>{NOISE}'</script>"
    f"<p>\n {A.replace(' ', '<br>', 1)}<!-- <p>{NOISE} --><p hidden>{NOISE}<p>&#89;es&period;&nbsp;<svg><text>x</svg>"
    f"<p style='display: none'>{NOISE}<p>{B}<style>p {{}}",
    "a misleading article": f"<nav>{NAV_LINKS_HTML}</nav><article class='post comments-open'>{ARTICLE_HTML}</article><footer>Legal",
    "misleading sections": f"<article><h1>Title</h1><section id=side-effects><p>{A}<p>Yes.</section>"
    f"<section id=related-work><p>{B}</section><div class=related-posts><p>{NOISE}</div></article>",
    "a sidebar's name around it all": f"<div class=sidebar-right><div>{ARTICLE_HTML}</div>{SIDEBAR_HTML}</div>",
    "a sponsored article": f"<nav>{NAV_LINKS_HTML}</nav><article class='post sponsored'>{ARTICLE_HTML}<aside>{NOISE}</aside></article>",
    "a box for each block": f"<article><div><h1>Title</h1></div><div><p>{A}</div><div><p>Yes.</div><div><p>{B}</div>",
    "content that is not the story": f"<header><div class=content>Site</div></header><div>{ARTICLE_HTML}</div>",
    "an article and a teaser": f"<article>{ARTICLE_HTML}</article>{SIDEBAR_HTML}",
    "a plain story and a teaser": f"<div>{ARTICLE_HTML}</div>{SIDEBAR_HTML}",
    "a plain story in a form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div></form>",
}


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return fit_block_classifier(read_table(spark, data_dir, "pages"))


def test_extracts_article_blocks_from_all_stored_pages(spark, data_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pd.read_parquet(f"{data_dir}/pages.parquet")
    expected = {
        page.page_id: (
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages.itertuples()
    }
    assert {
        row.page_id: row[1:] for row in queries.page_texts(spark, data_dir).collect()
    } == expected


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_with_default_and_fitted_classifiers(fitted, layout):
    assert fitted != BlockClassifier()
    assert (
        extract_page_text(PAGES[layout])
        == extract_page_text(PAGES[layout], fitted)
        == f"Title\n\n{A}\n\nYes.\n\n{B}"
    )


@pytest.mark.parametrize("layout", PAGES)
def test_classifier_weights_determine_extracted_blocks(layout):
    inverted_text = extract_page_text(
        PAGES[layout], BlockClassifier(*(-weight for weight in BlockClassifier()))
    )
    assert A not in inverted_text and B not in inverted_text
    assert (
        extract_page_text(PAGES[layout], BlockClassifier(*[0] * len(BlockClassifier())))
        == ""
    )


def test_classifier_fitted_from_zero_prior_generalizes_to_unseen_layouts(
    spark, data_dir
):
    zero_prior = BlockClassifier(*[0] * len(BlockClassifier()))
    classifier = fit_block_classifier(
        read_table(spark, data_dir, "pages"), prior=zero_prior, precision=0.05
    )
    extracted_blocks, expected_count = [], 0
    for page in (
        SyntheticLayout(
            [A, B, C, make_random_text(4, 12), make_random_text(5, 120)], seed
        ).page()
        for seed in range(300)
    ):
        extracted_blocks += filter(
            None, extract_page_text(page, classifier).split("\n\n")
        )
        expected_count += page.count(ARTICLE_MARKER)
    true_positives = sum(block.startswith(ARTICLE_MARKER) for block in extracted_blocks)
    assert (
        true_positives > 0.97 * len(extracted_blocks)
        and true_positives > 0.97 * expected_count
    )


@pytest.mark.parametrize("name", ["hljs-comment", "token comment"])
def test_preserves_syntax_highlighted_code(name):
    page = f"<article><p>{A}</p><pre><code>x = 1 <span class='{name}'># one</span>\ny = 2</code></pre></article>"
    assert extract_page_text(page) == f"{A}\n\nx = 1 # one y = 2"


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def compute_cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(itertools.compress(terminals, labels)), sum(labels)

    assert tuple(find_source_side(terminals, edges)) == min(
        itertools.product((False, True), repeat=7), key=compute_cost
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &x",
                "<p>",
                "</p>",
                "<li>",
                "<td>",
                "<a href",
                "<nav>",
                "</div>",
                "<!--",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("<article>" + "".join(fragments)).split("\n\n")
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav>", ""),
        (A, A),
        *[("<article>a &lt; b < c &#" + "9" * 5000, "a < b < c �")] * 2,
        ("<article>" + "<p>Line." * 20_000, "\n\n".join(["Line."] * 20_000)),
        ("<article>" + "<div>" * 20_000 + "Deep.", "Deep."),
    ]
    rows = [(None, page, 1, 2) for page, _ in cases]
    pages_df = create_small_df(
        spark, rows, "url string, html string, text int, example int"
    )
    result_df = extract_main_text(pages_df, fit_block_classifier(pages_df))
    assert result_df.columns == pages_df.columns and [
        row.text for row in result_df.collect()
    ] == [text for _, text in cases]
    assert (
        fit_block_classifier(pages_df.limit(0)) == BlockClassifier()
        and extract_main_text(pages_df.limit(0)).isEmpty()
    )
