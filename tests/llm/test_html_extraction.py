"""Tests for the HTML block parser and the conditional random field (CRF) labeller. All pages are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matrixframe.llm import queries
from matrixframe.llm.html_blocks import TextBlock, extract_text_blocks
from matrixframe.llm.html_extraction import (
    BlockLabeller,
    chain_marginals,
    default_labeller,
    extract_main_text,
    fit_labeller,
)
from matrixframe.llm.page_layouts import generate_labelled_pages
from tests.llm.corpora import read_sample_rows
from tests.support import make_df, collect_sorted_tuples

ARTICLE_PARAGRAPH = "The river rose through the night, and by morning the lower fields had become a lake with hedges in it."
ARTICLE_HTML = f"<h1>Flood &amp; mud</h1><p>{ARTICLE_PARAGRAPH}<p>Nobody\n  was <b>hu</b>rt &#8212; <a href='/x'>so</a> far, they say."
MAIN_TEXT = f"Flood & mud\n{ARTICLE_PARAGRAPH}\nNobody was hurt — so far, they say."
COMMENT_HTML = "<p>I have lived here for forty years and I have never seen anything like this, not even in the bad year.</p>"
HTML_FRAGMENTS = [
    *"<>/=\"' &;x\n",
    "<p",
    "</div>",
    "<a ",
    "<!--",
    "-->",
    "<script",
    "&#x110000;",
    "<li>",
]

PAGES = [
    f"""<html><head><title>Flood</title><style>p {{}}</style><script>x = "</p><p>code";</script></head><body>
    <header><h1>Daily Example</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies.</div>
    <main><article>{ARTICLE_HTML}<div class="ad">Buy boots now.</div><section class="comments">{COMMENT_HTML}</section></article>
    <aside><h2>More</h2>{COMMENT_HTML}</aside></main><form><label>Mail</label><button>Go</button></form>
    <footer>&copy; Example</footer></body></html>""",
    f"""<DIV CLASS="topMenu"><ul><li><a href="/a?b>c">News</a><li><a href=/s>Sport</a></ul></DIV><!-- <p>old</p> -->
    <div class="post">{ARTICLE_HTML}</div><div id="comments"><div class="comment">{COMMENT_HTML * 3}</div></div>
    <div class="site-footer">Made by Example.</div>""",
    f"<table><tr><td><a href=/>Home</a><br><a href=/a>About</a><td>{ARTICLE_HTML}</table>",
    ARTICLE_HTML,
]


@pytest.mark.parametrize("page", PAGES)
def test_extracts_main_text_from_handwritten_layouts(page):
    assert default_labeller().main_text(page) == MAIN_TEXT


def test_exact_match_rate_on_held_out_layouts():
    assert (
        np.mean(
            [
                default_labeller().main_text(page) == text
                for page, text in generate_labelled_pages(300, seed=1)
            ]
        )
        > 0.9
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    def extract_article(page):
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split(r"</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sample_rows(sample_tables, "pages", ("page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in sorted(pages)
    ]
    assert (
        collect_sorted_tuples(queries.page_main_texts(spark, sample_tables)) == expected
    )


def test_handles_edge_case_pages_duplicate_rows_and_column_name_conflict(spark):
    nested_page = f"<article>{'<div>' * 100}<p>{ARTICLE_PARAGRAPH}"
    long_page = "<article>" + f"<p>{ARTICLE_PARAGRAPH}" * 20_000
    pages = [
        None,
        "",
        "<p> </p><script>never closed",
        "<!-- never closed",
        nested_page,
        nested_page,
        long_page,
    ]
    pages_df = make_df(
        spark,
        "n int, html string, text int",
        [(n, page, 0) for n, page in enumerate(pages)],
    )
    expected = [
        "",
        "",
        "",
        "",
        ARTICLE_PARAGRAPH,
        ARTICLE_PARAGRAPH,
        "\n".join([ARTICLE_PARAGRAPH] * 20_000),
    ]
    assert collect_sorted_tuples(
        extract_main_text(pages_df).select("n", "text")
    ) == list(enumerate(expected))
    assert extract_main_text(pages_df.limit(0)).collect() == []
    assert len(extract_text_blocks("<div class=x>text" * 20_000)) == 20_000


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_non_empty_blocks_with_normalized_whitespace(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_text_blocks("".join(fragments))
    )


def test_fits_labeller_on_custom_labelled_pages(spark):
    pages = [
        (f'<div class="zork">keep {n}</div><article>drop {n}</article>', f"keep {n}")
        for n in range(30)
    ]
    labelled_df = make_df(
        spark, "html string, main_text string", [*pages, (None, "x"), ("", "")]
    )
    model = fit_labeller(labelled_df, max_pages=20)
    assert (
        model.main_text('<div class="zork">this</div><article>not this</article>')
        == "this"
    )


def test_viterbi_and_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    for size in range(1, 8):
        scores, transitions = rng.normal(size=size), rng.normal(size=(2, 2, 2))
        transition_types = rng.integers(2, size=size)
        paths = np.array(list(product((0, 1), repeat=size)))
        transition_scores = [
            sum(
                transitions[transition_type, a, b]
                for transition_type, (a, b) in zip(transition_types[1:], pairwise(path))
            )
            for path in paths
        ]
        weights = np.exp(paths @ scores + transition_scores)
        model = BlockLabeller(
            {str(n): score for n, score in enumerate(scores)}, transitions.tolist()
        )
        blocks = [
            TextBlock("", [str(n)], bool(transition_type))
            for n, transition_type in enumerate(transition_types)
        ]
        assert model.decode(blocks) == list(paths[weights.argmax()])
        content_marginals, _ = chain_marginals(
            scores, transitions[transition_types], np.array([size])
        )
        np.testing.assert_allclose(content_marginals, weights @ paths / weights.sum())
