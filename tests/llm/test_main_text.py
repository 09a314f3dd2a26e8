"""Main text of small pages written for the tests."""

from __future__ import annotations

import html
import re
import tracemalloc

import pytest

from sitepulse.llm.main_text import extract_main_text, extract_pages, main_text

BODY = "<p>The first paragraph says a lot, and it says it well.</p><p>So does the second one; it is as long as that.</p>"
TEXT = "The first paragraph says a lot, and it says it well.\nSo does the second one; it is as long as that."


@pytest.mark.parametrize("page, text", [
    (f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1>{BODY}</article><footer>&copy; us</footer>", f"Title\n{TEXT}"),
    (f"<body><div id=menu><a>One</a> <a>Two</a></div><div class='post'>{BODY}</div></body>", TEXT),
    (f"<article>{BODY}<div class='comments'><p>I like it, really, very much so, thanks.</p></div></article>", TEXT),
    (f"<div class='cookie-notice'>We use cookies, as all do.</div>{BODY}<form><p>Your name, please.</p></form>", TEXT),
    (f"<article><script>if (a < b) '</p>'</script><style>p>b {{}}</style><!-- <p>no</p> -->{BODY}</article>", TEXT),
    ("<p>It&#39;s  A&amp;B,\n caf&eacute;&nbsp;&lt;b&gt;.<br>Next <b>bold<p>open, and still fine.", "It's A&B, café <b>. Next bold\nopen, and still fine."),
    (f"<ARTICLE>{BODY}<p title='a > b'>And a last, short one.</ARTICLE", f"{TEXT}\nAnd a last, short one."),
    ("", ""), (None, ""), ("<script>var a;", ""), ("<!-- never closed <p>text, text.</p>", ""), ("plain words, no tags.", "plain words, no tags."),
])
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", [
    f"<article><img class='ad' src=x>{BODY}</article>", f"<body><input class=search>{BODY}</body>",
    f"<body class='has-sidebar'>{BODY}</body>", f"<main id=social>{BODY}</main>",
    f"<article class='post category-social'>{BODY}</article>", f"<div class='page with-sidebar'>{BODY}</div>",
    f"<div><section><div class=ad>Buy this, now.<p>Or that.</section>{BODY}</div>",
    f"<article><p class=promo>Buy this, now.{BODY}</article>",
    f"<article><div class=share><img><br><ul><li>One<li>Two</ul></div>{BODY}</article>",
])
def test_only_what_is_left_out_is_lost(page):
    assert main_text(page) == TEXT


def test_deep_and_long_pages():
    assert main_text("<div>" * 3_000 + BODY) == TEXT
    assert len(main_text(f"<article>{'<p>Words, and more words.</p>' * 20_000}</article>").split("\n")) == 20_000
    main_text("<a '" * 20_000)


def test_memory_grows_with_elements_not_with_their_depth():
    tracemalloc.start()
    try:
        assert main_text("<div>" * 100_000 + BODY) == TEXT
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()


def test_given_pages(spark, sf001):
    """In the given pages the article element holds exactly the main text."""
    pages = {row.page_id: row.html or "" for row in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = extract_pages(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        inside = re.search(r"<article>(.*?)(?:</article>|\Z)", pages[row.page_id], re.DOTALL)
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"<[^>]*\Z", "", inside[1]) if inside else "")
        texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", " ", block)).split()) for block in blocks)
        assert row.text == "\n".join(filter(None, texts)) and row.n_chars == len(row.text)


def test_tables(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (2, "u", BODY, None)],
                                  "page_id bigint, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [
        (1, None, "", 0), (1, None, "", 0), (2, "u", TEXT, len(TEXT))]
    assert extract_main_text(pages.where("false")).count() == 0
