"""Test main text extraction on synthetic HTML pages with known article text."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulark.llm.html_text import (
    cluster_threshold,
    extract_page_text,
    extract_main_text,
    gaussian_smooth,
)
from tabulark.llm.jobs import page_texts
from tabulark.llm.tables import read_corpus_table
from tabulark.runtime import literal_table
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, to_tuples

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 25),
    "End.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BLOCKS[1:])
BODY = TITLE + PARAGRAPHS
MENU = "<ul>" + "".join(f"<li><a href='/{n}'>item {n}</a>" for n in range(9)) + "</ul>"
REPLIES = "".join(
    f"<div><b>reader</b> <i>now</i><p>{generate_text(n, 40)}</p></div>"
    for n in range(9, 15)
)
SECTIONS = "".join(f"<section><p>{text}</section>" for text in BLOCKS[1:])
UNCLOSED_BODY = BODY.replace("</p>", "<b><br>")
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article></main>
        <aside><p>{generate_text(4, 300)}</p></aside><footer>{generate_text(5, 40)}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice">{generate_text(4, 50)}</div>
        <div class="post">{BODY}<div class="ad-slot">{generate_text(5, 30)}</div></div>
        <div id="comments"><article><p>{generate_text(6, 400)}</p></article></div></div>""",
    "unnamed": f"""<div>{MENU}</div><div>{generate_text(4, 12)}</div><div>{BODY}</div><div>{REPLIES}</div>
        <div>{generate_text(5, 14)} <a href=x>more</a></div>""",
    "talkative": f"<div class=a>{BODY}</div><div class=b><h3>Yours</h3><p>{generate_text(4, 400)}</div>",
    "nested": f"<article>{BODY}<article><p>{generate_text(4, 50)}</p></article></article>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{generate_text(4, 9)}<tr><td>{generate_text(5, 9)}</table>",
    "form": f"<form id=all><div>{MENU}</div><div>{BODY}<form>Name <input></form></div></form>",
    "headline": f"<div>{MENU}</div><div>{TITLE}<div class=text>{PARAGRAPHS}</div></div><p>x</p>",
    "header": f"<article><header>{TITLE}<p>By us</p></header>{PARAGRAPHS}{MENU}</article>",
    "divs": f"{MENU}<div>{TITLE}{PARAGRAPHS.replace('p>', 'div>')}</div><div>{generate_text(4, 8)}</div>",
    "sections": f"<div>{TITLE}{SECTIONS}</div>",
    "flat": f"<body>{MENU}<div>{generate_text(4, 9)}</div>{BODY}{MENU}<div>{generate_text(5, 9)}</div></body>",
    "unclosed": f"<head><title>t</title><nav>{MENU}</nav><article>{UNCLOSED_BODY}",
    "hidden": f"""<script>a="<p>{generate_text(4, 99)}</p>"</script><article>{BODY}<p hidden>x</p><!-- y -->
        <div style="display: none"><p>z</p></div><noscript><p>n</p></noscript></article>""",
    "topics": f'{MENU}{TITLE}<article class="tag-social category-ads">{PARAGRAPHS}</article>',
    "wrapped": f"""<div class="content-sidebar-wrap"><div>{BODY.replace("h1>", "h2>")}</div>
        <div class=sidebar><p>{generate_text(4, 30)}</p></div></div>""",
    "posted": f"<form><nav>{MENU}</nav><article>{BODY.replace('h1>', 'h2>')}</article></form>",
    "labelled": f"""<article>{TITLE}<div aria-hidden=true>x</div><div aria-label=Advertisement>y
        </div>{PARAGRAPHS}<div itemprop=comment>{generate_text(4, 30)}</div></article>""",
    "compounds": f"""<div>{TITLE}<div class=adslot>{generate_text(4, 20)}</div>{PARAGRAPHS}
        <ol class=commentlist><li><p>{generate_text(5, 90)}</ol><div id=cookiebar>z</div></div>""",
    "second": f"<main><article>{BODY}</article><article><p>{generate_text(4, 2000)}</article></main>",
    "announced": f"<article>{BODY}<section><h3>6 Comments</h3>{REPLIES}</section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b &#233;\n\t<b>bo</b>ld &lt;p&gt; <a href=x>link</a> </p><ul><li>one<li>two"
    assert extract_page_text(page) == "a&b é bold <p> link\none\ntwo"


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<p>See <a href=x>the long report on it</a>.</p>",
            ["See the long report on it."],
        ),
        ("<p><a href=x>previous</a> | <a href=y>next</a></p>", []),
        (
            "<p>Read on in <a class=related href=x>this</a> too</p>",
            ["Read on in this too"],
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        ("<table><tr><td>a<td>b<tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
    ],
)
def test_preserves_inline_links_code_and_tables(markup, lines):
    assert (
        extract_page_text(f"{MENU}<div>{BODY}{markup}</div>").split("\n")
        == BLOCKS + lines
    )


def test_boilerplate_only_page_returns_empty_text():
    comments = f"<div id=comments><h2>Comments</h2><p>{generate_text(4, 50)}</p><form>Name</form></div>"
    assert (
        extract_page_text(
            f"<nav>{MENU}</nav>{comments}<footer><p>{generate_text(5, 9)}</footer>"
        )
        == ""
    )


def test_smoothing_and_clustering():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 9.0, 0, 0, 0]), 1.0)
    assert (smoothed.sum(), smoothed[2] / smoothed[3]) == pytest.approx(
        (9, np.exp(-0.5))
    )
    assert cluster_threshold(np.array([1, 90, 2, 60, 0.5, 200])) == 60


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*re.findall("<[^>]*>|[^<]{1,90}", str(LAYOUTS)), "<![", "<"])
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    paragraphs = [generate_text(n, 20) for n in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "just  text": "just text",
        "<div>" * 20_000 + "deep": "deep",
        "<p>".join(["", *paragraphs]): "\n".join(paragraphs),
    }
    rows = [(None, page, "other") for page in cases] * 2
    pages = literal_table(spark, rows, "page_id long, html string, text string")
    assert_rows_equal(
        extract_main_text(pages), [(None, cases[page]) for _, page, _ in rows]
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_job_extracts_article_from_each_page(spark, medium_dir):
    expected = []
    for page_id, url, page in to_tuples(read_corpus_table(spark, medium_dir, "pages")):
        blocks = re.split(
            "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(page_texts(spark, medium_dir), expected)
