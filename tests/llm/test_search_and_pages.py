"""Top-k search against brute force, and the main text of made-up pages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clickscope.llm.inner_product_search import top_inner_products
from clickscope.llm.main_text import extract_main_text, main_text


def test_search_matches_brute_force(spark):
    r = random.Random(5)
    rows = [(i, [r.randint(-9, 9) for _ in range(8)]) for i in range(900)]
    rows += [(1000 + i, [3, 1, 0, 0, 2, 0, 0, 1]) for i in range(300)]  # many ties
    odd = [(2000, None), (2001, [1, None]), (None, [1] * 8), (2002, []), (2003, [9])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<bigint>")
    got = top_inner_products(df, F.col("vec_id") % 100 == 0, 7).collect()
    known = dict(rows) | {2002: [], 2003: [9]}
    found = {}
    for row in sorted(got, key=lambda x: (x.query_id, x.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == {i for i in known if i % 100 == 0}
    for query, best in found.items():
        scores = [(i, sum(a * b for a, b in zip(v, known[query]))) for i, v in known.items() if i != query]
        assert best == sorted(scores, key=lambda x: (-x[1], x[0]))[:7]


def test_search_with_few_rows(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id bigint, vector array<bigint>")
    got = top_inner_products(df, F.col("vec_id") == 0, 5).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2)]
    assert top_inner_products(df.limit(0), F.lit(True), 5).collect() == []


LONG = "This is a long enough sentence about the matter at hand, with many plain words in it. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p > a {{}}</style></head><body class="single">
<header><a href=/>Home</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
<div class="cookie-notice">We use cookies. Accept them all, please, they are good for you.</div>
<main><h1>Head &amp; line</h1><div><p>{LONG}<b>bold</b> x&lt;y<br>next<p>Short.<!-- no > <p>hidden</p> -->
<ul><li>one<li>two</ul><script>var a = "<p>code</p>";</script><aside>Buy now</aside><p>{LONG}</div>
<section id="comments"><p>{LONG * 4}</p></section></main><footer>&copy; us</footer></body></html>"""


def test_article_without_page_furniture():
    plain = " ".join(LONG.split())
    assert main_text(PAGE).split("\n") == ["Head & line", f"{plain} bold x<y next", "Short.", "one", "two", plain]


@pytest.mark.parametrize("wrap", [
    '<div class="content-sidebar-wrap">{}</div>', '<div class="has-sidebar"><div id="with-menu">{}</div></div>',
    "<form action=/ method=post><input name=q>{}<button>Send</button></form>", "<nav><a href=/>Home</a>{}"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_wrappers_named_like_furniture_keep_their_article(wrap, article):
    inner = f"""{article.format(f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>")}
<div class="sidebar"><article>Other news of the day</article></div><div class="comments"><p>{LONG * 4}</p></div>"""
    plain = " ".join(LONG.split())
    page = f"<html><head><title>T</title></head><body>{wrap.format(inner)}<footer>{LONG * 3}</footer></body></html>"
    got = main_text(page).split("\n")
    assert [line for line in got if line != "Home"] == ["Title", plain, plain]


@pytest.mark.parametrize("tag", ["article", "div", "body"])
@pytest.mark.parametrize("links", [0, 12])
def test_subheadings_and_short_paragraphs_stay(tag, links):
    linked = " ".join(f"{'plain words ' * 5}<a href=/{i}>link</a>" for i in range(links)) or LONG
    parts = [(f"Part {i}", linked * (3 if i == 2 else 1), "Short.") for i in range(5)]
    for form in ("<section><h2>{}</h2><p>{}</p><p>{}</p></section>", "<h2>{}</h2><div><p>{}</p></div><p>{}</p>"):
        page = f"<{tag}><nav><a href=/>Home</a></nav><h1>Title</h1>{''.join(form.format(*p) for p in parts)}</{tag}>"
        got = main_text(page).split("\n")
        assert len(got) == 16 and got[0] == "Title"
        assert got[1::3] == [p[0] for p in parts] and got[3::3] == ["Short."] * 5


def test_article_parts_with_telling_ids_and_links_stay():
    parts = [f'<h2 id="{i}">{i}</h2><p id="{i}">{LONG}</p>' for i in ("related-work", "search", "comments")]
    parts += [f'<section id="{i}"><h2>{i}</h2><p>{LONG}</p></section>' for i in ("navigation", "notice-periods", "related-work")]
    gone = ['<div id="share"><a href=/1>Send this page to a friend</a></div>', '<div id="search"><form>Find<input></form> Find</div>',
            f'<div id="comments"><p>{LONG}</p></div>', '<ul class="menu"><li><a href=/2>More</a></ul>']
    page = f"<article><h1>T</h1>{''.join(parts)}<p><a href=/r>The full report is here</a></p>{''.join(gone)}</article>"
    plain = " ".join(LONG.split())
    names = ["related-work", "search", "comments", "navigation", "notice-periods", "related-work"]
    assert main_text(page).split("\n") == ["T", *(x for n in names for x in (n, plain)), "The full report is here"]


def test_odd_pages(spark):
    for page in (None, "", "<", "<p", "<!-- open", "<script>x", "</p></div>", "<a 'b><c \"d>"):
        assert isinstance(main_text(page), str)
    assert main_text("just text &eacute;") == "just text é"
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    assert main_text(deep) == "deep"
    df = spark.createDataFrame([(1, None, "u"), (1, "<p>aé  b</p>", None)], "page_id int, html string, text string")
    got = extract_main_text(df, ["page_id"]).collect()
    assert sorted(tuple(r) for r in got) == [(1, "", 0), (1, "aé b", 4)]
