"""Tests for main text extraction on generated, held-out and hand-written pages (all synthetic)."""

import html
import re

import pytest

from patentloom.llm import queries
from patentloom.llm.dom import Page
from patentloom.llm.main_text import (
    extract_main_text,
    fit_extractor,
    extract_page_text,
    standard_extractor,
)
from patentloom.llm.page_examples import generate_labelled_pages
from tests.comparison import assert_same_rows
from tests.llm.texts import LONG_TEXT, generate_text

TITLE = "River plan approved"
FIRST_PARAGRAPH = "The council voted on Monday to rebuild the river wall, after three floods in five years."
SECOND_PARAGRAPH = (
    "Work starts in May. It is expected to take two summers and to close the footpath."
)
ARTICLE = f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
READER_COMMENT = (
    "I have lived here for thirty years, and nobody has ever asked us what we think. "
    * 3
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/s">Sport</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Example</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<aside>Buy boots today and save.</aside>
        <p>{SECOND_PARAGRAPH}</article><section id="comments"><h2>2 comments</h2><article><p>{READER_COMMENT}
        </article></section></main><footer><p>&copy; 2020 The Daily Example.</footer>""",
    "named": f"""<div class="cookie-bar">We value your privacy. <button>OK</button></div>
        <div id="topMenu">{MENU}</div><div class="content-sidebar-wrap"><div class="post">
        <h2>{TITLE}</h2><div class="entry-content"><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Cheap flights
        to the sun, this week only.</div><p>{SECOND_PARAGRAPH}</p></div></div><div class="sidebar">
        <p>{READER_COMMENT}</div></div><ol class="comment-list"><li>
        <div class="content"><p>{READER_COMMENT}</ol>""",
    "opaque": f"""<div class="a1">{MENU}</div><div class="b2"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH}</p></div><div class="c3">All rights reserved.</div>""",
    "table": f"""<form><table><tr><td>{MENU}<td><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <tr><td><a href="/c">Contact</a> | <a href="/t">Terms</a></table></form>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>{TITLE} | The Daily Example</title></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page, standard_extractor()) == ARTICLE


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        ("<P>&lt;b&gt; &amp;amp; &#233;&nbsp;&#x1F600;</P>", ["<b> &amp; é 😀"]),
        (
            '<p title="a>b">x<script>"</p>"</script>y<!-- <p>z --><style>p{}</style>',
            ["xy"],
        ),
        (
            "<div><svg><title>icon</title><text>t</text></svg>1 < 2</span></div>",
            ["1 < 2"],
        ),
        ("<b><p>a</b>b</p><p>cut <a href='", ["ab", "cut"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_accuracy_on_held_out_layouts():
    is_correct = []
    for markup, text in generate_labelled_pages(200, seed=1):
        extracted, expected = extract_page_text(markup, standard_extractor()).split(
            "\n"
        ), text.split("\n")
        blocks = [block.text for block in Page(markup).blocks]
        is_correct += [(block in extracted) == (block in expected) for block in blocks]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_extracts_exact_article_text_from_generated_pages(spark, data_dir, generated):
    expected = []
    for page in generated("pages"):
        paragraphs = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].split("<p>")
        blocks = [
            html.unescape(re.sub("<[^>]*>", " ", part)).split() for part in paragraphs
        ]
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, data_dir), expected)


def test_extractor_learns_from_custom_labels(table):
    pages = [
        (
            f"<article><p>{generate_text(20, n)}</p></article><aside>{generate_text(9, -n)}</aside>",
            generate_text(9, -n),
        )
        for n in range(1, 40)
    ]
    model = fit_extractor(table("html string, text string", [*pages[1:], (None, None)]))
    assert extract_page_text(pages[0][0], model) == pages[0][1]


def test_handles_edge_case_pages(table):
    pages = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        *[(f"<article><p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH)] * 2,
        (f"<article><p>{LONG_TEXT}", LONG_TEXT),
        (
            "<div>" * 20_000 + f"<article><p>{FIRST_PARAGRAPH}" + "<a " * 20_000,
            FIRST_PARAGRAPH,
        ),
    ]
    rows = [(page_id, page, "old") for page_id, (page, _) in enumerate(pages)]
    schema = "`page.id` int, html string, Text string"
    expected = [(page_id, text) for page_id, (_, text) in enumerate(pages)]
    assert_same_rows(extract_main_text(table(schema, rows)), expected)
    assert extract_main_text(table(schema, [])).collect() == []
