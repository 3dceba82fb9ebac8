"""URL rules by hand, and host ranks against a dense matrix."""

import numpy as np
import pytest

from piiveil.llm.url_filter import FOLLOWED, UrlRule, host_ranks, html_links, judge_urls

RULES = (UrlRule("allow", "org"), UrlRule("block", "news.org", "/ads/"), UrlRule("block", "bad.com"))
URLS = {
    "http://News.ORG/ads/1?x=/": ("news.org", "/ads/1", "news.org/ads/", "block"),
    "https://a.news.org/ads": ("a.news.org", "/ads", "org/", "allow"),
    "https://badnews.org/ads/": ("badnews.org", "/ads/", "org/", "allow"),
    "http://org?q=1": ("org", "", None, "allow"),
    "x://y.bad.com/#://z.org/": ("y.bad.com", "/", "bad.com/", "block"),
    "http://bad.com:80/": ("bad.com:80", "/", None, "allow"),
    "no address": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://ÄB.org/" + "p" * 200_000: ("Äb.org", "/" + "p" * 200_000, "org/", "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(1, u, "h") for u in URLS] * 2, "page_id long, url string, host string")
    rows = judge_urls(pages, spark.createDataFrame([], "source string, target string"), RULES).collect()
    assert len(rows) == 2 * len(URLS)
    assert {(r.host, r.path, r.rule, r.verdict) for r in rows} == set(URLS.values())


def test_links_of_pages(spark):
    html = ("<a href='/x'>1</a><A class=\"c\"\nHREF=//b.com/y>2</A><a href=\"https://c.com\">3</a>"
            "<a href='#top'>4</a><a href=mailto:ann@example.com>5</a><a name=n>6</a><a href=z.html>7</a>")
    pages = spark.createDataFrame([(1, "http://a.com/d/?q", html), (2, None, html), (3, "http://a.com", None)],
                                  "page_id long, url string, html string")
    assert [r.target for r in html_links(pages).collect()] == [
        "http://a.com/x", "http://b.com/y", "https://c.com", "http://a.com/z.html"]


def test_ranks_match_a_dense_matrix(spark):
    dice, n = np.random.default_rng(2), 15
    matrix = (dice.random((n, n)) < 0.15) & ~np.eye(n, dtype=bool)
    matrix[3] = False
    pairs = [(f"http://h{a}/1", f"http://h{b}/2") for a, b in np.argwhere(matrix)]
    allowed, blocked = np.arange(n) % 4, np.arange(n) % 5 // 4
    hosts = spark.createDataFrame([(f"h{i}", 4, int(allowed[i]), int(blocked[i])) for i in range(n)],
                                  "host string, pages long, allowed long, blocked long")
    found = {r.host: (r.trust, r.distrust) for r in host_ranks(
        hosts, spark.createDataFrame(pairs * 3, "source string, target string")).collect()}
    for at, seeds, ways in ((0, allowed, matrix), (1, blocked, matrix.T)):
        moves = ways / np.maximum(1, ways.sum(axis=1, keepdims=True))
        ranks = np.linalg.solve(np.eye(n) - FOLLOWED * moves.T, seeds / seeds.sum())
        ranks /= ranks.sum()
        assert [found.get(f"h{i}", (0, 0))[at] for i in range(n)] == pytest.approx(ranks, abs=1e-3)


def test_hosts_are_judged_by_their_links(spark):
    pages = spark.createDataFrame(
        [(i, f"http://{h}/") for i, h in enumerate(["good.org", "liked.net", "bad.com", "friend.net", "alone.net"])],
        "page_id long, url string")
    links = spark.createDataFrame([("http://good.org/", "http://liked.net/"), ("http://friend.net/", "http://bad.com/"),
                                   (None, "http://bad.com/"), ("http://bad.com/", None)], "source string, target string")
    found = {r.host: r.verdict for r in judge_urls(pages, links, RULES).collect()}
    assert found == {"good.org": "allow", "liked.net": "allow", "bad.com": "block", "friend.net": "block", "alone.net": "allow"}


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, spark.createDataFrame([], "source string, target string"), RULES).count() == 0
