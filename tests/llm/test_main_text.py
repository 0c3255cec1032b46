"""Main texts of pages that the tests write themselves."""

from __future__ import annotations

import pytest

from tillroll.llm.main_text import extract_main_text

SCHEMA = "page_id long, url string, html string, host string, text string"


def texts(spark, *pages, url="https://news.example.com/{}"):
    rows = [(i, url.format(i), html, "x", "y") for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(pages)
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


PARTS = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t = "</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>The Daily</h1></header><nav><ul><li>Home<li>World</ul></nav><!-- <p>no --><div class="ad">Buy!</div>
%s
<aside>Elsewhere</aside><section id="comments"><article class="comment">First!</article></section>
<form>Search <input value="no"></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    "article, expected",
    [
        ("<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<p>Five&nbsp;six</article>", "A & B\nOne two three four\nFive six"),
        ("<main><p>One</p><div class='cookie-notice'>We use cookies</div><p>Two</p></main>", "One\nTwo"),
        ("<div class=content><p>One that is longer than all the rest of this page</p></div>", "One that is longer than all the rest of this page"),
        ("<article><p><b>Never ended<p>Two</article>", "Never ended\nTwo"),
        ("<article><ul><li>One<li>Two</ul><table><tr><td>3<td>4</table><p>1 < 2 &lt;b&gt;</p></article>", "One\nTwo\n3\n4\n1 < 2 <b>"),
        ("<article></article>", ""),
    ],
)
def test_keeps_the_article_alone(spark, article, expected):
    assert texts(spark, PARTS % article) == [expected]


def test_removes_what_recurs_beside_different_articles(spark):
    boxed = "<article><p>Article {0} has its own long text, the {0}th.</p><p>Free to share.</p><div>Join our club</div></article>"
    pages = [boxed.format(i) for i in range(8)]
    # Copies of one article are no template, though its box stands on as many pages.
    copied = ["<article><p>The same text on all of these pages, word for word.</p><div>An inner box</div></article>"] * 8
    found = texts(spark, *pages, *copied)
    assert found[:8] == [f"Article {i} has its own long text, the {i}th.\nFree to share." for i in range(8)]
    assert set(found[8:]) == {"The same text on all of these pages, word for word.\nAn inner box"}
    # Another host's pages, too few to tell.
    assert texts(spark, *pages[:3])[0].endswith("Join our club")


def test_odd_pages(spark):
    long = "<article>" + "<p>word &amp; word</p>" * 50_000 + "</article>"
    odd = [None, "", "no markup", "<article", "<!-- open", "<p" * 20_000, '<a href="x>y', "<article><p>a</p></div></article></article><p>b", long, "<div>" * 3000 + "deep"]
    found = texts(spark, *odd, url="nowhere {}")
    assert found == ["", "", "no markup", "", "", "", "y", "a", "\n".join(["word & word"] * 50_000), "deep"]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, "<p>x</p>", "", "")] * 2
    assert [row.text for row in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()] == ["x", "x"]
