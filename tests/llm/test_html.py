"""Main text extraction on pages written for the test and on real-looking pages."""
import html as escape
import re
import time

import numpy as np

from maskframe.llm import html

PAGE = """<!DOCTYPE html><html class="no-js"><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="with-sidebar"><header><h2>Site name</h2></header><div id="cookie-notice">We use cookies</div><nav><ul><li><a href="/">Home</a></ul></nav>
<article><h1>A &amp; B</h1><p>One <b>bold</b>
 line<br>more<p>Two &lt;x&gt;<div class="ad">Buy</div><p>Three<form><input name=q>Find</form><!-- <p>hidden --><aside>Side</aside></article>
<section class="comments"><article><p>First!</p></article></section><footer>&copy; x</footer>"""


def test_regions_and_references():
    got = [t for r, t in html.blocks(PAGE) if r == html.ARTICLE]
    assert got == ["A & B", "One bold line more", "Two <x>", "Three"]
    for odd in ("", "<", "plain", "<p", "<!-- open", "<script>x", "</p></div>", "<a href='>'>x</a>", "&#x110000; &bogus; &amp"):
        html.blocks(odd)
    assert html.blocks("<a href='>'>x</a> y") == [(html.OPEN, "x y")]


def test_an_empty_icon_does_not_swallow_what_follows():
    for icon in ('<svg class="i"/>', "<SVG a='>' />", '<svg class="i"/><svg><path d="M0"/><text>icon</text></svg>', "<svg><title>icon</title></svg>"):
        assert html.blocks(f"<p>a</p>{icon}<p>rest of the article</p>") == [(html.OPEN, "a"), (html.OPEN, "rest of the article")]


def test_ordinary_names_do_not_hide_an_article():
    text = "<h2 id=search>Search</h2><p>One</p><h2 id='related-work'>Related</h2><section id=related-work><p>Two</p></section>"
    want = ["Search", "One", "Related", "Two"]
    for page in (f'<article class="post category-social tag-ads">{text}</article>', f'<div class="right-sidebar"><div><article>{text}</article></div><p>Menu</p></div>',
                 f'<section class="menu-open"><main>{text}</main></section>'):
        assert [t for r, t in html.blocks(page) if r == html.ARTICLE] == want
    teasers = f'<article>{text}</article><div class="sidebar"><article>Teaser</article></div><div class="related"><article>Other</article></div>'
    assert [t for r, t in html.blocks(teasers) if r == html.ARTICLE] == want
    for other in ('<div class="comments"><article>x</article></div>', '<article class="comment-body">x</article>', "<aside><article>x</article></aside>"):
        assert [r for r, _ in html.blocks(other)] == [html.NOISE]


def test_unclosed_tags_take_little_time():
    begin = time.time()
    for part in ("<svg b", "<a b=", "<!", "<script", "<p class='x' "):
        html.blocks(part * 20_000)
    assert time.time() - begin < 5


def test_recurring_runs_match_a_direct_search():
    rng = np.random.default_rng(3)
    owner = np.sort(rng.integers(0, 12, 400))
    words = rng.integers(0, 3, 400)
    for length, pages in ((3, 2), (5, 3), (6, 2)):
        runs = {}
        for i in range(400 - length + 1):
            if owner[i] == owner[i + length - 1]:
                runs.setdefault(tuple(words[i:i + length]), []).append(i)
        want = np.zeros(400, bool)
        for starts in runs.values():
            if len(set(owner[starts])) >= pages:
                for i in starts:
                    want[i:i + length] = True
        assert (html.recurring(words, owner, length, pages) == want).all()


def test_boilerplate_of_a_host_is_removed(spark):
    line = "subscribe now to get all our news by mail"
    rows = [(i, f"http://a.org/{i}", f"<div>{line}</div><div>{' '.join(f'w{i}.{k}' for k in range(20))} {line}</div>") for i in range(9)]
    rows += [(50, None, None), (51, "bad url", ""), (None, "http://b.org", "<p>x</p>")]
    got = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: " ".join(f"w{i}.{k}" for k in range(20)) for i in range(9)} | {50: "", 51: "", None: "x"}


def test_boilerplate_is_counted_over_the_whole_host(spark):
    line = "subscribe now to get all our news by mail"
    own = {i: " ".join(f"w{i}.{k}" for k in range(20)) for i in range(60)}
    rows = [(i, f"http://a.org/{i}", f"<div>{own[i]}</div>" + f"<div>{line}</div>" * (i % 20 == 0)) for i in own]
    rows += [(i, f"http://b.org/{i}", f"<div>{own[i]}</div><div>{line}</div>") for i in (0, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = sorted([(f"http://a.org/{i}", own[i]) for i in own] + [(f"http://b.org/{i}", f"{own[i]}\n{line}") for i in (0, 1)])
    for cell_pages in (250, 4, 1):
        assert sorted((r.url, r.text) for r in html.extract(pages, cell_pages=cell_pages).collect()) == want


def test_phrases_that_articles_share_are_kept(spark):
    phrase, notice = "at the end of the day it is what it is", " ".join(f"terms{k}" for k in range(25))
    menu = "".join(f"<div>{x}</div>" for x in ("Home", "About us", "Contact", "News", "Shop"))
    line = "subscribe now to get all our news by mail"
    own = {i: [f"a{i} b{i} {phrase} c{i}", "Yes.", f"{phrase} d{i}", f"e{i} {phrase}"] for i in range(12)}
    rows = [(i, f"http://a.org/{i}", menu + "".join(f"<p>{x}</p>" for x in own[i]) + f"<p>f{i} {notice} g{i}</p>"
             + (f"<p>{line}</p>" if i < 4 else f"<p>h{i} {line}</p>")) for i in own]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {i: "\n".join([*texts, f"f{i} g{i}"] + [f"h{i}"] * (i >= 4)) for i, texts in own.items()}
    for cell_pages in (250, 1):
        assert {r.page_id: r.text for r in html.extract(pages, cell_pages=cell_pages).collect()} == want


def test_articles_of_the_page_table(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = {r.page_id: r for r in html.extract_pages(spark, sf001).collect()}
    assert got.keys() == pages.keys()
    for i, page in pages.items():
        article = re.search(r"<article>(.*?)</article>", page, re.S)[1]
        parts = re.split(r"</?(?:p|h1)>", article.replace("<br>", " "))
        parts = [" ".join(escape.unescape(re.sub("<[^>]*>", "", p)).split()) for p in parts]
        assert got[i].text == "\n".join(p for p in parts if p) and got[i].n_chars == len(got[i].text)
