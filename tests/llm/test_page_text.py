"""Page text: markup cases worked out by hand, and templates found by their recurrence."""

from __future__ import annotations

import pytest

from tidemark.llm import html_text

CASES = [
    (None, ""),
    ("", ""),
    ("just < text", "just < text"),
    ("<p>a &lt;b&gt; &amp;amp; c&nbsp;\n d<p>e<br>f <b>g</b>h", "a <b> &amp; c d\ne f gh"),
    ("<nav>menu</nav><article><h1>T</h1><p>x</article>after<footer>f</footer>", "T\nx"),
    ("<body class='has-sidebar'><div id=sidebar>s</div><main>m<div class='comments'>c</div></main>", "m"),
    ("<script>'<p>no</p>'</script><style>p{}</style><!-- <p>no --><p>yes</p>", "yes"),
    ("<ul><li>one<li>two</ul><form>f<p>g</form>tail", "one\ntwo\ntail"),
    ('<p title="a > b">q</p><div class=ad>buy</div>', "q"),
    ("<article><p><b>unclosed<br><p>next</p></article>", "unclosed\nnext"),
    ('<article class="post-12 category-social"><p>a</p><div class="social">s</div></article>', "a"),
    ('<div class="content right-sidebar">b<article><p>a</p></article></div><div class="sidebar">s</div>', "a"),
    ('<div id="banner-page"><div class="no-share related"><main>m</main></div></div>', "m"),
    ("<form><nav>n</nav><article><p>a</p><form>mail</form></article></form>", "a"),
    ("<form id=all><header>h</header><div><p>a</p></div><footer>f</footer></form>", "a"),
    ('<div class="post-12 category-social"><p>a</p></div><div class="social">s</div>', "a"),
    ('<div class="content right-sidebar"><p>a</p></div><div class="right-sidebar">s</div>', "a"),
    ('<article><p>a</p></article><div id="comments"><article class="comment"><p>c</p></article></div>', "a"),
    ('<main><p>a</p><ol class="comment-list comments"><li><article>c</article></ol></main>', "a"),
]


@pytest.mark.parametrize(("page", "text"), CASES)
def test_markup(page, text):
    assert html_text.main_text(page, frozenset()) == text


def test_malformed_markup_takes_linear_time():
    for part in ('<p a="', "<div>", "<!", "<a ", "<nav>", "<form>", "</p>", "<li><p>"):
        html_text.main_text(part * 50_000, frozenset())


def test_recurring_subtrees_go_and_articles_stay(spark):
    strip = "<div><p>Our shop <i>since</i> 1999</p></div>"
    rows = [(i, "http://a.com/x", f"<p>Text {i}</p>{strip}") for i in range(30)]
    rows += [(100 + i, "http://b.com/", f"<p>Text {i}</p>{strip}") for i in range(3)]
    rows += [(200 + i, "http://a.com/", f"{strip}<article><p>Same news</p></article>") for i in range(40)]
    rows += [(300, None, strip), (301, "http://a.com/", None), (302, None, None)]
    pages = spark.createDataFrame(rows, "host int, url string, html string")
    found = {r.page.host: r.text for r in html_text.extract_text(pages).collect()}
    assert len(found) == len(rows)
    assert found[7] == "Text 7" and found[101] == "Text 1\nOur shop since 1999"
    assert found[205] == "Same news" and found[300] == "Our shop since 1999" and found[301] == found[302] == ""
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_templates_of_a_large_host_need_no_more_pages(spark):
    menu, box = "<div><ul><li>Shoes<li>Hats</ul></div>", "<div>Read our offers</div>"
    rows = [(i, "http://a.com/x", f"{menu if i < 12 else ''}<p>Text {i}</p>") for i in range(300)]
    rows += [(i, "http://a.com/y", f"<article><p>News {i}</p>{box if i < 312 else ''}</article>") for i in range(300, 400)]
    rows += [(i, "http://a.com/z", f"<p>Text {i}</p><div>On few pages</div>") for i in range(400, 409)]
    pages = spark.createDataFrame(rows, "id int, url string, html string")
    found = {r.page.id: r.text for r in html_text.extract_text(pages).collect()}
    assert found == {
        i: f"News {i}" if 300 <= i < 400 else f"Text {i}" + "\nOn few pages" * (i >= 400) for i in range(409)
    }
