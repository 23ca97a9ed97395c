"""The main text of web pages, all made up for the tests."""

from __future__ import annotations

import time

import pytest

from vitrine.llm.articles import article_texts, main_text, page_articles

ONE = "Rivers carry sand, silt and clay down from the hills, and leave them where the water slows, year after year."
TWO = "Where a river meets the sea, its load builds a delta, which grows, splits and shifts with every flood."
SHORT = "So much for deltas."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/shop'>Shop</a></ul>"
REPLY = "I have lived by the river for years, and can only agree, with one remark: floods are rarer now, and weaker."


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{MENU}</nav><article><h1>Deltas</h1><p>{ONE}<p>{TWO}</p><p>{SHORT}</article><footer>&copy; us</footer>",
        # No element or name says what is what.
        f"<body><div>{MENU}</div><div><h1>Deltas</h1><p>{ONE}</p><p>{TWO}</p><div>{SHORT}</div></div><div>Made by us</div>",
        # Sections, a page that is one form, and the article's own header and footer.
        f"<form><main><header><h1>Deltas</h1><p>By us</p></header><section><p>{ONE}</section><section><p>{TWO}</section>"
        f"<section><p>{SHORT}</section><footer>Tags: river</footer></main><input><button>Send</button></form>",
        # Notices, adverts, side columns, forms and longer comments than text.
        f"<div class='cookie-notice'><p>{REPLY}</p></div><div id=page class='has-sidebar'><article><h1>Deltas</h1><p>{ONE}"
        f"<div class=ad-slot><p>{REPLY}</div><p>{TWO}<span class='share'><span>Share</span> this</span></p><p>{SHORT}</p>"
        f"</article><aside>{REPLY}</aside><section id=comments>{f'<p>{REPLY}</p>' * 9}</section><form><p>{REPLY}</form></div>",
        # Broken markup, scripts, comments and references.
        f"<!doctype html><title>A > B</title><script>if (a<b) w('</p><p>{ONE}')</script><style>p>a{{}}</style><article a='>'>"
        f"<h1>Del&#116;as</h1><!-- <p>{REPLY}</p> --><p><b>{ONE}<br><p>{TWO.replace(' ', '&#10; ')}</p></i><p>{SHORT} <",
    ],
)
def test_the_article_is_kept_and_the_rest_goes(page):
    assert main_text(page).removesuffix(" <") == "\n".join(["Deltas", ONE, TWO, SHORT])


def test_white_space_and_references_within_a_block():
    assert main_text("<p>\n a <b>b</b>c<br>d\t&amp;&nbsp;&lt;e&gt; &unknown; <td>next</p>") == "a bc d & <e> &unknown;\nnext"


def test_short_and_empty_pages():
    assert main_text("only text") == "only text"
    assert [main_text(p) for p in (None, "", "<", "<p>", "<!--", "<nav>menu</nav>", "</p></div>")] == ["", "", "<", "", "", "", ""]


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", '<a b="', "<script>", "<p><b>", "<div>", "<li><div>", "</div>", "= '", "&amp", "<i class=ad>"])
def test_time_grows_with_the_page_only(piece):
    started = time.monotonic()
    main_text(piece * 100_000)
    assert time.monotonic() - started < 20


def test_every_page_gets_a_text_and_keeps_its_columns(spark):
    long_page = f"<article>{f'<p>{ONE}</p>' * 20_000}</article>"
    rows = [(1, f"<p>{ONE}", "x"), (1, f"<p>{ONE}", "x"), (None, None, None), (2, "", "y"), (3, long_page, "z")]
    found = article_texts(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert found.columns == ["page_id", "html", "text"]
    assert {r["page_id"]: r["text"] for r in found.collect()} == {1: ONE, None: "", 2: "", 3: "\n".join([ONE] * 20_000)}
    assert found.count() == 5
    assert article_texts(found.limit(0)).count() == 0


def test_stored_pages_lose_their_menus_and_footers(spark, sf_small):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    found = page_articles(spark, sf_small).collect()
    assert len(found) == len(pages)
    for row in found:
        assert row["n_chars"] == len(row["text"]) > 0
        assert "©" not in row["text"] and "track(" not in row["text"]
