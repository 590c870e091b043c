"""The article of hand-written pages, with markup of many kinds around it."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from bowser.llm.html_text import extracted_text, main_text, page_texts

FIRST = "The first paragraph of this invented article is long enough to stand for running text, with a comma or two."
SECOND = "The second one goes on in the same way &amp; ends with an <b>em</b>phasis<br>and a second   line &#233;."
PLAIN = [FIRST, "The second one goes on in the same way & ends with an emphasis and a second line é."]
MENU = "".join(f'<li><a href="/{i}">Menu entry number {i}</a></li>' for i in range(12))


@pytest.mark.parametrize("holder", ["<article>{}</article>", "<div class='content'>{}</div>", "<table><tr><td>{}</td></tr></table>", "{}"])
def test_article_without_what_surrounds_it(holder):
    article = holder.format(f"<h1>Title</h1><p>{FIRST}<p>{SECOND}</p>")
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style></head><body>
      <nav><ul>{MENU}</ul></nav><header>Site name</header><script>if (a < b) document.write("<p>No</p>")</script>
      <div id="sidebar"><p>{FIRST}</p></div><div class="cookie-notice">We use cookies</div>
      {article}<!-- <p>No</p> -->
      <section class="comments"><p>{FIRST}</p></section><form>Name <input name=a> <textarea>No</textarea></form>
      <aside>Advert</aside><footer>Imprint</footer></body></html>"""
    assert main_text(page).split("\n") == ["Title", *PLAIN]


@pytest.mark.parametrize("holder", [
    "<div class='content no-sidebar'>{}</div>", "<main class=has-sidebar>{}</main>", "<article class='post tag-social'>{}</article>",
    "<form id=page><div>{}</div></form>", "<div class=widget><article>{}</article></div>",
])
def test_article_stays_whatever_is_named_around_it(holder):
    article = holder.format(f"<p>{FIRST}</p><div class=ad-slot>Advert</div><p>{SECOND}</p>")
    assert main_text(f"<nav><ul>{MENU}</ul></nav>{article}<div class='share-buttons'>Share</div>").split("\n") == PLAIN


def test_headings_stay_and_comments_of_any_name_go():
    article = f"<article><h2 id=comments>Comments on the law</h2><p>{FIRST}</p><p>{SECOND}</p></article>"
    assert main_text(f"{article}<div class=user-comments><p>{FIRST}</p></div>").split("\n") == ["Comments on the law", *PLAIN]


def test_captions_stay():
    page = f"<article><p>{FIRST}</p><figure><img src=a.png><figcaption>A caption</figcaption></figure><p>{SECOND}</p></article>"
    assert main_text(page).split("\n") == [FIRST, "A caption", PLAIN[1]]


def test_long_comments_do_not_replace_the_article():
    comments = f"<div class=comments>{f'<div><p>{FIRST}</p></div>' * 9}</div>"
    assert main_text(f"<article><p>{FIRST}<p>{SECOND}</article>{comments}").split("\n") == PLAIN


@pytest.mark.parametrize("before", [
    "<p class=notice>Updated", "<ul><li>One<li class=share>Share</ul>", "<table><tr><td>One<td class=ad>Advert</table>",
    "<div><p class=notice>Updated</div>",
])
def test_left_out_element_ends_where_its_end_tag_is_implied(before):
    lines = main_text(f"<head><meta charset=utf-8><body><article>{before}<p>{FIRST}<p>{SECOND}</article><p>After").split("\n")
    assert [x for x in lines if x not in ("One", "After")] == PLAIN


def test_short_blocks_between_long_ones_stay():
    parts = "".join(f"<section><h2>Part {i}</h2><p>{FIRST}</p><ul><li>One<li>Two</ul></section>" for i in range(3))
    want = [x for i in range(3) for x in (f"Part {i}", FIRST, "One", "Two")]
    assert main_text(f"<body><ul class=menu>{MENU}</ul><div>{parts}</div></body>").split("\n") == want


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("   ", ""), ("just text", "just text"), ("<", "<"), ("a < b", "a < b"), ("<p>open", "open"),
    ("</div></p>x", "x"), ("<p title='a > b'>y</p>", "y"), ("<p>a b</p>", "a b"), ("<!-- never closed", ""),
])
def test_odd_markup(html, text):
    assert main_text(html) == text


def test_deep_and_long_pages():
    assert main_text("<div>" * 30_000 + "deep") == "deep"
    assert main_text("<p>word</p>" * 50_000).count("word") == 50_000


@pytest.mark.parametrize("page", ["<b>x " * 100_000, "<p><div>" + "<i>x " * 50_000 + "</u><hr>" * 50_000], ids=["inline", "rules"])
def test_time_grows_with_the_page_only(page):
    """Made-up pages with tags that nobody closes; searching all open elements for each would take minutes."""
    start = time.process_time()
    assert main_text(page).count("x") == page.count("x")
    assert time.process_time() - start < 20


def test_tables_of_pages(spark, sf_small):
    pages = spark.createDataFrame([(1, None), (2, "<p>a"), (2, "<p>a")], "page_id int, html string")
    rows = pages.select("page_id", extracted_text(F.col("html")).alias("t")).collect()
    assert sorted(map(tuple, rows)) == [(1, ""), (2, "a"), (2, "a")]
    assert pages.limit(0).select(extracted_text(F.col("html"))).count() == 0
    found = page_texts(spark, sf_small).collect()
    assert len(found) == spark.read.parquet(f"{sf_small}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in found)
