import random
import re

import duckdb

from clickprep.llm.main_text import extract_main_text, label_blocks, made_up_page, train_labeller
from clickprep.llm.page_blocks import page_blocks
from tests.conftest import data_dir

# A made-up page with unclosed tags, a script that holds markup, and things to leave out inside the article.
PAGE = """<!DOCTYPE html><html><head><title>Old mill</title><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav><!-- <p>hidden</p> -->
<div class="cookie-notice"><p>We use cookies.</p></div>
<article><h1>The  old&nbsp;mill</h1><p>It stood &amp; turned<br>for <b>ninety</b> years. a < b
<p>Then the river&#39;s course changed.<div class="ad">Buy flour</div><ul><li>one<li>two</ul>
<form><button>Send</button></form></article>
<section class="comments"><p>Great read!</p></section><aside><p>More mills</p></aside><footer>&copy; Mill</footer>"""


def test_held_out_pages():
    rng = random.Random(77)
    pages = [made_up_page(rng) for _ in range(300)]
    blocks = [page_blocks(html) for html, _ in pages]
    right = [kept == (text in main) for (_, main), page, labels in zip(pages, blocks, label_blocks(train_labeller(), blocks))
             for (_, text, _), kept in zip(page, labels)]
    assert sum(right) >= 0.99 * len(right)


def test_drawings_hide_only_their_own_content():
    texts = lambda html: [text for _, text, _ in page_blocks(html)]
    for drawing in ('<svg class="i"/>', "<svg />", "<math/>", "<svg-icon></svg-icon>", "<object-view></object-view>", '<svg title="a>b"><text>no</text></SVG >',
                    "<svg>", "<object data='x'>", "<script>no</script>", "<template><p>no</p></template>"):
        assert texts(f"<p>one</p>{drawing}<p>two</p><svg-icon></svg-icon><p>three</p>") == ["one", "two", "three"], drawing
    assert texts("<p>one</p><script>no <p>no</p>") == ["one"]
    assert texts('<p>one</p><svg/><p>two</p><svg><text>no</text></svg><p>three</p>') == ["one", "two", "three"]


def test_pages(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<html><body></body>", "x"), (5, "<article><p>" + "long " * 30_000, "x")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()}
    assert got[1] == "The old mill\n\nIt stood & turned for ninety years. a < b\n\nThen the river's course changed.\n\none\n\ntwo"
    assert got[2] == got[3] == got[4] == "" and len(got[5]) == 149_999
    assert extract_main_text(spark.createDataFrame([], "page_id int, html string")).count() == 0


def kept_blocks(html):
    blocks = page_blocks(html)
    return [text for (_, text, _), kept in zip(blocks, label_blocks(train_labeller(), [blocks])[0]) if kept]


# Made-up articles in layouts whose names do not tell what is an article.
HEAD, FIRST, SECOND = "The old mill", "The mill stood by the river for ninety years.", "Then the water went away and the village was left."


def test_articles_without_telling_names():
    assert kept_blocks(f"<html><body><p>{FIRST}</p><p>{SECOND}</p></body></html>") == [FIRST, SECOND]
    columns = (f'<div class="container"><div class="row"><div class="col-md-8"><h1>{HEAD}</h1><p>{FIRST}</p><p>{SECOND}</p></div>'
               '<div class="col-md-4"><p>Subscribe to our newsletter</p><ul><li><a href="/">Most read</a></li></ul></div></div></div>')
    assert kept_blocks(columns) == [HEAD, FIRST, SECOND]
    assert kept_blocks(f'<div class="siteHeader">Mill news</div><div class="postBody"><h1>{HEAD}</h1><p>{FIRST}</p></div>') == [HEAD, FIRST]


def test_notices_and_adverts_inside_an_article():
    assert kept_blocks(f"<article><h1>{HEAD}</h1><p>{FIRST}</p><p>Advertisement</p><p>{SECOND}</p><p>We use cookies</p><p>{FIRST} So they say.</p></article>") == [
        HEAD, FIRST, SECOND, f"{FIRST} So they say."]


def test_quotes_in_tags_follow_the_rules_of_html():
    texts = lambda html: [text for _, text, _ in page_blocks(html)]
    assert texts('<p title="5" tv">two</p><p>and <a href="x>three</a></p>') == ["two", "and three"]
    assert texts("<p title='a>b' data-x = \"c>d\" e>one</p><p a=b'c>two</p>a < b <!-- no --> c<!-- open <p>no") == ["one", "two", "a < b c"]
    assert texts("<a" * 200_000) == ["<a" * 200_000]


def test_articles_of_the_page_table_stay_whole_without_their_element():
    pages = [r[0] for r in duckdb.sql(f"SELECT html FROM '{data_dir('sf0.01')}/pages.parquet' WHERE html IS NOT NULL").fetchall()]
    blocks = [page_blocks(html) for html in pages]
    renamed = [page_blocks(re.sub(r"<(/?)article\b", r"<\1div", html)) for html in pages]
    for page, other, kept in zip(blocks, renamed, label_blocks(train_labeller(), renamed)):
        article = [text for path, text, _ in page if "article" in path]
        assert [text for (_, text, _), keep in zip(other, kept) if keep] == article
