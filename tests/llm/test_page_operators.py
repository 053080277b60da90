"""Operators on web pages, over small made-up rows."""

import hashlib

import by_hand

from fleetwatch.llm import url_filter, web_archive
from fleetwatch.session import scratch_path

URLS = [
    "http://a.example.net/en/1", "https://b.example.net/de/1", "http://EXAMPLE.com/de/x?q=1", "http://example.com/es/x", "https://www.org/fr/#top",
    "http://notnet/x", "http://m.shop.example.com/es/y/", "http://shop.example.com/es/y.html", "no scheme", "", None, "x://net", "http://net/z?a", "http://old.example.org/a",
]


def test_rules_and_hosts(spark):
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(URLS)], "page_id long, url string, html string, verdict string")
    rules = spark.createDataFrame(by_hand.RULES, "action string, host string, path string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.page_links(pages), rules).collect()}
    for i, url in enumerate(URLS):
        host, path, rule, action = by_hand.ruled_url(url)
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, action or "allow"), url


def test_pages_that_differ_in_their_query_are_no_aliases(spark):
    rules = spark.createDataFrame([("block", "net", "/")], "action string, host string, path string")
    pages = [("http://shop.org/item?id=1", '<link rel="canonical" href="http://bad.net/">'), ("http://shop.org/item?id=2", "<p>")]
    pages = spark.createDataFrame(pages, "url string, html string")
    judged = url_filter.judge_urls(pages, url_filter.page_links(pages), rules).collect()
    assert {r.url[-1]: r.verdict for r in judged} == {"1": "block", "2": "allow"}


def test_blocks_follow_links_unless_an_alias_is_allowed(spark):
    html = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.example.org/x", html.format("http://bad.net/x")), (2, "http://b.example.org/x", html.format("http://a.example.org/x")),
        (3, "http://c.example.org/x", '<meta http-equiv="refresh" content="0; url=http://d.net/de/">'),
        (4, "http://e.example.org/fr/", html.format("http://c.example.org/x")), (5, "http://f.example.org/x", "<p>canonical</p>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(by_hand.RULES, "action string, host string, path string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.page_links(pages), rules).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_links_are_read_in_any_spelling(spark):
    page = "http://a.example.org/x/y/z.html?q=1"
    tags = {
        '<link href="http://b.net/1" rel="canonical">': "http://b.net/1", "<LINK REL=CANONICAL HREF=http://b.net/2>": "http://b.net/2",
        '<link rel="canonical" href="../w?a=1&amp;b=2">': "http://a.example.org/x/w?a=1&b=2", '<link rel="canonical" href="/v">': "http://a.example.org/v",
        "<link rel='canonical' href='//b.net/3'/>": "http://b.net/3", '<link title="a > b" rel="canonical" href="u">': "http://a.example.org/x/y/u",
        """<meta content="0; url='http://b.net/4'" http-equiv="refresh">""": "http://b.net/4", '<META HTTP-EQUIV="Refresh" CONTENT="5;URL=/t">': "http://a.example.org/t",
        '<link rel="stylesheet" href="/canonical.css">': None, '<meta http-equiv="refresh" content="30">': None,
    }
    pages = spark.createDataFrame([(f"{page}&n={i}", f"<html>{tag}<p>") for i, tag in enumerate(tags)], "url string, html string")
    links = {r.a: r.b for r in url_filter.page_links(pages).collect()}
    assert links == {f"{page}&n={i}": target for i, target in enumerate(tags.values()) if target}


def test_archive_round_trip(spark):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://a/", long), (1, "http://b/\r\nX: y", long), (2, None, None), (4, "http://c/", "short"), (5, "http://d/", "short"), (5, "http://d/", "short")]
    folder = scratch_path(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    records = web_archive.read_archives(spark, folder)
    got = {r.page_id: tuple(r)[1:] for r in web_archive.page_captures(records).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    size = len(long.encode())
    assert got == {
        1: (size, digest(long), "response", None), 3: (size, digest(long), "revisit", 1), 2: (0, digest(""), "response", None),
        4: (5, digest("short"), "response", None), 5: (5, digest("short"), "response", None),
    }
    assert {r.uri for r in records.filter("type = 'response'").collect()} == {"http://b/X: y", None, "http://c/", "http://d/"}


def test_empty_archive(spark):
    folder = scratch_path(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archive.page_captures(web_archive.read_archives(spark, folder)).count() == 0
