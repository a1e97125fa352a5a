"""Extracted text against what pages mark as their article, and against pages without marks."""

import html
import os
import re
import time

import pytest

from marketlane.llm.main_text import main_text, marked_stretch, page_texts, read_page, text_of


def marked(page):
    inner = page[page.index("<article>") + 9:page.rindex("</article>")]
    inner = re.sub(r"</?(?:b|i|em|strong|a|span)\b[^>]*>", "", inner)
    return " ".join(html.unescape(re.sub(r"<[^>]+>", " ", inner)).split())


def test_given_pages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(root, "pages.parquet")).collect()}
    out = page_texts(spark, root).collect()
    assert len(out) == len(pages)
    for r in out:
        assert (r.url, r.text) == (pages[r.page_id].url, marked(pages[r.page_id].html)) and r.n_chars == len(r.text)


BODY = "<p>The storm reached the coast early on <b>Sun</b>day morning.</p>\n<p>Nobody was  hurt &amp; trains ran on time.</p>"
TEXT = "The storm reached the coast early on Sunday morning. Nobody was hurt & trains ran on time."


def run(spark, rows):
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    return main_text(df).collect()


def test_parts_that_are_no_article(spark):
    """Made-up pages: one marks its article, the others have to be found by the weights."""
    menu = '<nav><a href="/a">Home</a> <a href="/b">News</a></nav>'
    extra = ('<aside>More stories here</aside><div class="ad-box">Buy now <div>cheap</div> today</div><script>var a="<p>x</p>";</script>'
             '<form><input name=q> Search it</form><div id="comments"><p>First! Nice text.</p></div><!-- <p>old</p> -->')
    page = lambda body: f"<html><head><title>T</title><style>p{{}}</style></head><body>{menu}{body}<footer>&copy; 2024</footer></body></html>"
    rows = [(1, "u", page(f"<article>{BODY}{extra}</article>")), (2, "u", page(f"<div>{BODY}</div>{extra}")), (3, None, page(extra))]
    assert [(r.page_id, r.text) for r in sorted(run(spark, rows))] == [(1, TEXT), (2, TEXT), (3, "")]


def test_article_text_that_looks_like_something_else():
    """Made-up pages whose markup is unclosed, oddly quoted or named like a menu."""
    read = lambda page: text_of(read_page(page))
    assert read('<div class="search-tips"><p>Use few words.</p></div><p id="share-prices">Prices rose.</p>') == "Use few words. Prices rose."
    assert read('<p class="ad">Buy<p>One.</p><p>Two.</p>') == "One. Two."
    assert read('<div><p class="ad">Buy</div><p>One.') == "One."
    assert read("<div><div class='ad box'>Buy</b><div>now</div></div>One.</div>") == "One."
    assert read("<ul><li class=ad>Buy<li>One<li>Two</ul>") == "One Two"
    assert read("<p>One <span class=ad>buy <span>now</span> or</span> two <button>Go<p>on</p></button>three") == "One two three"
    assert read("<p title=it's>One.</p><p title=\"a > b\">It's two.</p></>") == "One. It's two."
    unclosed = read_page("<article><p>One.</p><div class=ad>Buy</article><p>Two.</p>")
    assert text_of(unclosed[slice(*marked_stretch(unclosed))]) == "One."
    assert read("a < b &lt;p> <script >var a='<p>'</script x>c<!-- d -->e") == "a < b <p> ce"


@pytest.mark.parametrize("part", ["<a x ", "<a x=' ", "<a x='\" ", "<p class=ad>", "<div><span class=ad><span>", "<script ", "</", "<!--",
                                  "<b><div></b>", "<p><button><div>"])
def test_long_broken_pages_take_one_pass(part):
    start = time.process_time()
    read_page(part * (2_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, "u", "just words"), (3, "u", "just words"), (None, None, "<p>no id"),
            (4, "u", "<p>" + "many words " * 100000), (5, "u", "a < b <p unclosed"), (6, "u", "<nav>only menu")]
    got = {(r.page_id, r.text[:20], r.n_chars) for r in run(spark, rows)}
    assert {(1, "", 0), (2, "", 0), (3, "just words", 10), (None, "no id", 5), (4, "many words many word", 1099999), (6, "", 0)} <= got
    assert run(spark, []) == []
