import html
import os
import re

import pytest

from ledgerlens.llm.html_text import extract_text, main_text, page_texts

STORY = "<p>It rained all day, and the river rose, so the bridge was closed.</p><p>By night, the <b>water</b> fell&nbsp;again.</p>"
TOLD = "It rained all day, and the river rose, so the bridge was closed. By night, the water fell again."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("  ", ""), ("plain   text &amp; more", "plain text & more"), ("<p>one<p>two", "one two"),
    (f"<body><div class='content'>{STORY}</div></body>", TOLD),
    (f"<header><a href='/'>Home</a></header><nav><a>Menu</a></nav><main><h1>Flood</h1>{STORY}</main><footer>Imprint</footer>",
     f"Flood {TOLD}"),
    (f"<div id=cookie-notice>We use cookies, many, many, many.</div><article>{STORY}<div class='share'>Share</div></article>"
     "<section class='comments'><p>First, I say, first, first!</p></section><form><p>Write, please, to us</p></form>", TOLD),
    (f"<script>var a='</p><p>no</p>';</script><style>p{{}}</style><!-- <p>no</p> --><div><div>{STORY}</div><div class=sidebar>"
     "<p>Other, shorter, news</p></div></div><p hidden>secret</p>", TOLD),
    ("<article>a<br>b <i>c</i>d\n\te<ul><li>x<li>y</ul></article>", "a b cd e x y"),
    ("<article><p title='>'>1 &lt; 2 < 3</p><p unclosed='>tail</article>", "1 < 2 < 3 tail"),
    ("<script>never closed <p>text</p>", ""), ("<p>end <", "end <"),
])
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("around", [
    "class='has-sidebar'", "class='page no-sidebar'", "class=overflow-hidden", "class='side-by-side'", "title='Hidden valleys'",
    "data-hidden='false'", "data-x='a class=menu'", "class='sidebar'",
])
def test_layout_names_around_an_article(around):
    assert main_text(f"<body><div {around}><article>{STORY}</article></div></body>") == TOLD
    assert main_text(f"<body><div {around}><div>{STORY}</div></div><p class='site-footer'>Imprint</p></body>") == TOLD


def test_short_parts_of_an_article():
    long = STORY * 5
    told = " ".join([TOLD] * 5)
    assert main_text(f"<div><h2>Flood</h2><p>Lead</p><div>{long}</div><p>Closing</p></div>") == f"Flood Lead {told} Closing"
    assert main_text(f"<article><header><h1>Flood</h1></header><div><section>{long}</section><section>Short</section></div></article>"
                     ) == f"Flood {told} Short"
    assert main_text(f"<main><header><h1>Flood</h1></header><article>{long}</article></main>") == f"Flood {told}"


def test_lists_of_links():
    """An article keeps its sources; a list of mere links on a page without one is a menu."""
    links = "<ul><li><a href=1>Report one</a><li><a href=2>Report two</a><li><a href=3>Report three</a></ul>"
    assert main_text(f"<article>{STORY}<h2>Sources</h2>{links}</article>") == f"{TOLD} Sources Report one Report two Report three"
    assert main_text(f"<div>{links}{STORY}</div>") == TOLD
    assert main_text(f"<article><nav>{links}</nav>{STORY}</article>") == TOLD


def test_long_page():
    assert main_text("<div>" * 300 + "<p>" + "word, " * 200_000 + "</p>").count("word,") == 200_000


def test_articles_of_all_pages(spark, tables):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(tables, "pages.parquet")).collect()}
    rows = page_texts(spark, tables).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", pages[r.page_id] or "", re.S)
        plain = re.sub(r"<[^>]*>", " ", re.sub(r"</?[ab]\b[^>]*>", "", article[1] if article else ""))
        assert r.text == " ".join(html.unescape(plain).split())
        assert r.n_chars == len(r.text)


def test_clashing_column(spark):
    df = spark.createDataFrame([("<p>new</p>", "old"), (None, None)], "html string, text string")
    assert [r.text for r in extract_text(df).collect()] == ["new", ""]
