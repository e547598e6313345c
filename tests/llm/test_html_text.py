"""Main text of made-up pages, with and without markup that names the article."""

from __future__ import annotations

import pytest

from shoplake.llm.html_text import main_text, page_text
from tests.llm.rows import stored

LONG = "A paragraph that is long enough to stand out from menus &amp; notices, as articles do."
TEXT = LONG.replace("&amp;", "&")

PAGES = [
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Short.</article><footer>(c)</footer>", f"Title {TEXT} Short."),
    (f"<div class='sidebar'><p>{LONG}</p></div><div id=content><h1>Title</h1><p>{LONG}</p><div class=ad>Buy</div><p>End.</p></div>", f"Title {TEXT} End."),
    (f"<header>Site</header><main><header><h1>T</h1></header><p>{LONG}</main><section class='comments'><article>{LONG}</article></section>", f"T {TEXT}"),
    (f"<article><p>one\n two<br>three<script>var a = '</p>';</script><style>p{{}}</style><!-- {LONG} --><p>{LONG}", f"one two three {TEXT}"),
    (f"<nav><ul><li>Menu<article><p>{LONG}</p></article>", TEXT),
    (f"<article>{LONG}<form><input name=x>Name</form><p>a < b &lt; c &eacute;</p></article>", f"{TEXT} a < b < c é"),
    (f"<div class='layout has-sidebar'><article class='post comments-open'><p>{LONG}</p><p class='market-share'>Share.</p></article></div>", f"{TEXT} Share."),
    (f"<main><h1>Title</h1><article><p>{LONG}</p></article></main><div class='site-footer'>Imprint</div>", f"Title {TEXT}"),
    (f"<article><p>{LONG}</p><div class='related-posts'>{LONG}</div><div id='post-comments'>{LONG}</div><p>End.</p></article>", f"{TEXT} End."),
    (f"<div class='content with-menu'><p>{LONG}</p></div><ul class='main-nav'><li>{LONG}</ul>", TEXT),
    ("<article><p>Tiny.</p></article>", "Tiny."),
    ("<nav><a href=/>Home</a></nav>", ""),
    ("plain", "plain"),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize(("html", "text"), PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_page_text(spark, tmp_path):
    schema = "page_id bigint, url string, html string, text string"
    pages = spark.createDataFrame([(i, None, html, "clash") for i, (html, _) in enumerate(PAGES)], schema)
    rows = {r.page_id: (r.text, r.n_chars) for r in page_text(spark, stored(pages, tmp_path, "pages")).collect()}
    assert rows == {i: (text, len(text)) for i, (_, text) in enumerate(PAGES)}
    assert page_text(spark, stored(pages.limit(0), tmp_path, "pages")).count() == 0
