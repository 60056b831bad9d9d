"""Main text: accuracy on unseen layouts, and the pages of the test table word for word."""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import main_text
from tunestar.llm.common import table


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.layout_trees(spark)


def extracted(spark, trees, pages):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
    return [r[0] for r in df.orderBy("page_id").select(main_text.main_text(F.col("html"), trees)).collect()]


def test_pages_of_the_table(spark, trees, sf0001):
    pages = [r["html"] for r in table(spark, sf0001, "pages").collect()]
    for page, text in zip(pages, extracted(spark, trees, pages), strict=True):
        article = page[page.index("<article>"):page.index("</article>")]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:article|h1|p)>", article)]
        assert text == "\n".join(b for b in blocks if b)


def test_unseen_layouts(trees):
    rng, right, total = random.Random(99), 0, 0
    for _ in range(200):
        source = main_text.sample_page(rng)
        page = main_text.Page(source)
        wanted = main_text.Page(source)
        for i in range(1, len(wanted.marked)):
            wanted.marked[i] |= wanted.marked[wanted.parents[i]]
        text = page.text(main_text.probabilities(trees, page.features()))
        right, total = right + (text == wanted.text(np.array(wanted.marked, float))), total + 1
    assert right >= 0.95 * total


def test_odd_pages(spark, trees):
    pages = [None, "", "plain  text &amp; more", "<p>a<p>b", "<article><p>x &lt;b&gt; <i>y</i>z<!-- no --></article>", "<script>var a='<p>'", "</div></p>"]
    assert extracted(spark, trees, pages) == ["", "", "plain text & more", "a\nb", "x <b> yz", "", ""]


def test_scripts_end_at_their_own_tag(spark, trees):
    inner = ["<script>for(i=0;i<n;i++){f(i)}</script>", "<script>a<b; s = \"it's\"; // don't</SCRIPT >", "<style>a::after{content:'<b \"'}</style>",
             "<title>x <y 'z</title>", "<textarea><p title=\"</textarea>", "<script>s='</scripts>'+'<p>'</script>"]
    article = "<article><h1>Head line</h1><p>First part of the text.</p><p>Second part of the text.</p></article>"
    pages = [f"<html><head>{x}</head><body>{article}</body></html>" for x in inner] + [f"<html><body>{x}{article}{x}</body></html>" for x in inner]
    for page, text in zip(pages, extracted(spark, trees, pages), strict=True):
        assert text == "Head line\nFirst part of the text.\nSecond part of the text.", page


def test_no_contradictions():
    rng = np.random.default_rng(0)
    for _ in range(50):
        n = 12
        parents = [-1] + [int(rng.integers(0, i)) for i in range(1, n)]
        p = rng.uniform(0.02, 0.98, n)
        best = max((sum(np.log(p[i] if bits >> i & 1 else 1 - p[i]) for i in range(n)), bits) for bits in range(0, 1 << n, 2)
                   if all(bits >> i & 1 or not bits >> parents[i] & 1 for i in range(1, n)))[1]
        assert main_text.likeliest_drops(parents, p) == [bool(best >> i & 1) for i in range(n)]
