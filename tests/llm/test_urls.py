"""Url verdicts: rules against a plain-Python reading, reputation against its priors."""

from __future__ import annotations

import pytest

from tidemark.llm import urls

RULES = [("allow", "org/"), ("block", "ads.org/x"), ("block", "com/de/"), ("allow", "a.com/de/1")]


def expected(url):
    """Host, path, rule and verdict of a rule, read naively."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    best = None
    for verdict, rule in RULES:
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            if best is None or len(rule) > len(best[1]):
                best = (verdict, rule)
    return host, path, best[1] if best else None, best[0] if best else None


def test_rules_equal_plain_reading(spark):
    given = [
        None, "", "no scheme", "http://", "HTTP://Www.ORG/a?b#c", "x://ads.org/xyz", "x://ads.org?x/", "x://bads.org/x",
        "https://a.com/de/12", "https://b.a.com/de/2#/de/", "https://a.com/fr/", "x://a.org://b.com/de/", "x://ÄB.com/de/\n1",
        "https://a.com/de/12",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(given)], "id int, url string, host string")
    none = spark.createDataFrame([], "host string, good int")
    rows = urls.judge_urls(pages, none, RULES).orderBy("page.id").collect()
    assert len(rows) == len(given)
    for row in rows:
        host, path, rule, verdict = expected(row.page.url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or "allow") and row.page.host == "x"


def test_hosts_are_shrunk_towards_their_domain(spark):
    counts = {"good.a.com": (40, 40), "few.a.com": (1, 0), "bad1.b.com": (60, 1), "bad2.b.com": (60, 2), "c.co.uk": (30, 29)}
    outcomes = [(h, int(i < good)) for h, (n, good) in counts.items() for i in range(n)]
    outcomes = spark.createDataFrame([*outcomes, (None, 1), ("good.a.com", None)], "host string, good int")
    hosts = [*counts, "new.b.com", "new.net", ""]
    pages = spark.createDataFrame([(f"http://{h}/",) for h in hosts], "url string")
    found = {r.host: r for r in urls.judge_urls(pages, outcomes).collect()}
    assert found["bad1.b.com"].verdict == "block" and found["good.a.com"].verdict == "allow"
    assert found["few.a.com"].verdict == "allow" and found["few.a.com"].good_share > 0.1
    assert found["new.b.com"].good_share < found["new.net"].good_share < found["c.co.uk"].good_share
    assert {r.url for r in urls.allowed_pages(pages, outcomes).collect()}.isdisjoint({"http://bad1.b.com/"})


@pytest.mark.parametrize(
    ("host", "domain", "suffix"),
    [("a.b.example.com", "example.com", "com"), ("x.shop.co.uk", "shop.co.uk", "co.uk"), ("com", "com", "com")],
)
def test_registered_domain(spark, host, domain, suffix):
    df = spark.createDataFrame([(host,)], "host string")
    assert tuple(df.select(*urls.registered_domain(df.host)).first()) == (domain, suffix)


def test_plan_has_no_python(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    none = spark.createDataFrame([], "host string, good int")
    assert "Python" not in urls.judge_urls(pages, none, RULES)._jdf.queryExecution().toString()
