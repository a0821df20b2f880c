import html
import re
from itertools import product

import numpy as np
import pytest

from tessera.llm import html_extraction
from tessera.llm.boosted_trees import fit_trees
from tessera.llm.html_extraction import CHANGE, article_model, extract_articles, inside_article, main_texts, page_articles_job
from tessera.llm.html_nodes import Nodes, features
from tessera.llm.page_layouts import labelled_pages


def texts(page):
    nodes = Nodes()
    nodes.add_page(page)
    features(nodes)
    return [t for t in nodes.texts if t]


# Pages written for the tests, many of them damaged on purpose.
@pytest.mark.parametrize("page,want", [
    ("", []), ("just text", ["just text"]), ("a &amp; b &lt;p&gt; &nbsp;\n c&copy", ["a & b <p> c©"]),
    ("<p>one<p>two <b>bold</b>\n three<div>four</div>tail", ["one", "two bold three", "four", "tail"]),
    ("<p>a<br>b<hr>c", ["a b", "c"]), ("1 < 2 <3 and 4 > 3", ["1 < 2 <3 and 4 > 3"]),
    ("<script>var t='</p>';<p>x</p></script>y<style>p{}</STYLE>z", ["yz"]), ("a<script>never closed <p>b", ["a"]),
    ("a<!-- <p>b</p> -->c<!-->d<!-- open <p>e", ["acd"]), ('<p title="a > b">x</p><p title=\'>\'>y', ["x", "y"]),
    ("<p title=don't>x</p>", ["x"]), ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", ["a", "b", "c", "d", "e"]),
    ("<table><tr><td>a<td>b<tr><td><p>c</table>d", ["a", "b", "c", "d"]), ("</div></p>a</b>b", ["ab"]),
    ("<button>go</button>a<select><option>x</select>b", ["a", "b"]), ("a<p", ["a"]), ("&#65;&#x42;&#0;", ["AB�"]),
])
def test_texts_of_damaged_pages(page, want):
    assert texts(page) == want


@pytest.mark.parametrize("unit", ["<div>", "<p>a", "<a <", "<!--", "<b x=\"", "</div>", "<li>x", "<td>", "<script>", "&amp", "<"])
def test_time_grows_with_the_page_only(unit):
    nodes = Nodes()
    nodes.add_page(unit * 30_000)
    features(nodes)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 5))
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000], trees=20, depth=3)
    assert ((model.log_odds(x[3000:]) > 0) == y[3000:]).mean() > 0.97


def test_labelling_is_the_likeliest_without_contradictions():
    """Against all labellings of small trees: outside (0), inside (1), cut out (2), never turning back."""
    rng = np.random.default_rng(3)
    after = {0: (0, 1), 1: (1, 2), 2: (2,)}
    for _ in range(60):
        nodes = Nodes()
        for i in range(6):
            nodes.add(int(rng.integers(0, i)) if i else -1, 0)
        odds = rng.normal(0, 2, 6)

        def value(states):
            above = [0 if p < 0 else states[p] for p in nodes.parent]
            if any(s not in after[a] for s, a in zip(states, above)):
                return -np.inf
            return sum(o * (s == 1) - CHANGE * (s != a) for o, s, a in zip(odds, states, above))

        best = max(product(range(3), repeat=6), key=value)
        kept = inside_article(nodes, np.ones(6), odds)
        assert kept.tolist() == [s == 1 for s in best]


def test_pages_not_trained_on():
    pages, labels = labelled_pages(200, 123)
    right = kept = wanted = 0
    for page, label, got in zip(pages, labels, main_texts(pages, article_model())):
        want = [t for t, main in zip(texts(page), label) if main]
        got = got.split("\n") if got else []
        right, kept, wanted = right + len(set(want) & set(got)), kept + len(set(got)), wanted + len(set(want))
    assert right / kept > 0.99 and right / wanted > 0.99


def test_article_among_other_parts():
    """A page made up for the test."""
    page = """<html><body><header class="site-header"><a href=/>Daily Planet</a><p>News since 1938</p></header>
      <nav><ul><li><a href=/a>World</a></li><li><a href=/b>Sport</a></li></ul></nav>
      <div class="cookie-banner"><p>We use cookies to improve your visit.</p><button>Accept</button></div>
      <div id="content"><h1>Bridge opens  after ten years</h1><p>The new bridge over the river opened on Monday, a decade after work began.</p>
      <div class="advertisement">Buy our wonderful umbrellas today, at half the price.</div>
      <p>Thousands of people &mdash; many on bicycles &mdash; crossed it in the first hour, the mayor said.</p>
      <ul><li>Length: 410 metres<li>Cost: 90 million</ul></div>
      <aside class="sidebar"><h3>Most read</h3><ul><li><a href=/c>Storm warning</a></li><li><a href=/d>Budget vote</a></li></ul></aside>
      <section id="comments"><h3>Comments</h3><div class="comment"><p>Anna</p><p>Finally! I have waited for this bridge since I was at school.</p></div></section>
      <form class="newsletter"><label>Your e-mail <input></label></form><footer><p>&copy; Daily Planet. All rights reserved.</p></footer></body></html>"""
    assert next(main_texts([page], article_model())).split("\n") == [
        "Bridge opens after ten years", "The new bridge over the river opened on Monday, a decade after work began.",
        "Thousands of people — many on bicycles — crossed it in the first hour, the mayor said.", "Length: 410 metres", "Cost: 90 million"]


def article_by_tags(page):
    """Works for stored pages only, which all have one ``article`` without other parts inside."""
    found = re.search(r"<article>(.*)</article>", page or "", re.S)
    blocks = re.split(r"</?p>|<br>|</?h1>", found[1]) if found else []
    return "\n".join(b for b in (" ".join(html.unescape(re.sub("</?b>", "", b)).split()) for b in blocks) if b)


def test_stored_pages(spark, odd, monkeypatch):
    monkeypatch.setattr(html_extraction, "PAGES_AT_ONCE", 40)
    got = sorted(map(tuple, page_articles_job(spark, odd).collect()), key=repr)
    rows = spark.read.parquet(f"{odd}/pages.parquet").collect()
    want = [(r.page_id, r.url, t := article_by_tags(r.html), len(t)) for r in rows]
    assert got == sorted(want, key=repr)


def test_odd_rows(spark):
    rows = [(1, None, "t"), (1, "", "t"), (2, "<article><p>Some words, here.</p></article>", None)] * 2
    got = extract_articles(spark.createDataFrame(rows, "page_id int, html string, text string"), carry=["page_id", "text"]).collect()
    assert sorted(tuple(r) for r in got) == [(1, "")] * 4 + [(2, "Some words, here.")] * 2
    assert extract_articles(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
