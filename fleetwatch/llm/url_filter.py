"""Allow and block rules for URLs, applied to all addresses of a page.

A blocked page is often reachable under addresses that no rule names: behind a redirect, or as a
copy that names another address as its canonical one. Such links join addresses into groups of
aliases. An address that no rule fits is blocked if an alias is blocked and none is allowed; a rule
that fits the address itself always decides.

Defined results: a null URL, or one without ``://``, has an empty host and path, has no aliases and
is allowed; repeated rows get equal results; links with a null end are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import connected_components
from fleetwatch.llm.tables import Scratch

#: A link or meta tag, whose quoted values may hold any character.
TAG = r"""(?i)<(?:link|meta)\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def attribute(tag: Column, name: str) -> Column:
    """The value of an attribute of an HTML tag, in any place, case and kind of quotes, or an empty string."""
    before = r"""(?is)^<(?:[^>"']|"[^"]*+"|'[^']*+')*?(?<=[\s"'/])"""
    value = F.regexp_extract(tag, rf"""{before}{name}\s*=\s*("[^"]*+"|'[^']*+'|[^\s"'>]++)""", 1)
    return F.replace(F.btrim(F.regexp_replace(value, "^[\"']|[\"']$", ""), F.lit(" \t\n\r\f")), F.lit("&amp;"), F.lit("&"))


def resolved(target: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to."""
    origin = F.regexp_extract(url, "^[^:/?#]+://[^/?#]*", 0)
    path = F.regexp_extract(target, "^[^?#]*", 0)
    whole = F.when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(F.regexp_replace(path_of(url), "[^/]*$", ""), path))
    parts = F.split(F.regexp_replace(F.regexp_replace(whole, "^/", ""), r"(^|/)(\.\.?)$", "$1$2/"), "/")

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    clean = F.array_join(F.aggregate(parts, F.expr("CAST(array() AS array<string>)"), step), "/")
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(url, "^[^:/?#]+:", 0), target))
        .when(F.startswith(target, F.lit("#")), url)
        .when(F.startswith(target, F.lit("?")), F.concat(origin, path_of(url), target))
        .otherwise(F.concat(origin, F.lit("/"), clean, F.regexp_extract(target, "[?#].*$", 0)))
    )


def _declared(tag: Column) -> Column:
    """Where a canonical link or a refresh tag leads, or an empty string."""
    canonical = F.array_contains(F.split(F.lower(attribute(tag, "rel")), r"\s+"), "canonical")
    refresh = F.regexp_extract(attribute(tag, "content"), r"""(?i)^[\d.]*\s*[;,\s]\s*(?:url\s*=\s*)?["']?([^"']*)""", 1)
    return F.when(canonical, attribute(tag, "href")).when(F.lower(attribute(tag, "http-equiv")) == "refresh", F.btrim(refresh)).otherwise("")


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``a, b``: from each page to the addresses that the redirect and canonical links in its HTML name.

    Addresses are taken as they are: those that differ in their query may be different pages.
    """
    url, html = F.col(url_col), F.col(html_col)
    tags = F.filter(F.regexp_extract_all(html, F.lit(TAG), F.lit(0)), lambda tag: tag.rlike("(?i)canonical|refresh"))
    found = F.transform(F.filter(F.transform(tags, _declared), lambda target: target != ""), lambda target: resolved(target, url))
    linking = pages.filter(F.contains(url, F.lit("://")) & html.rlike("(?i)canonical|http-equiv"))
    return linking.select(url.alias("a"), F.explode(found).alias("b")).filter(F.contains("b", F.lit("://")))


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``host, path, rule, action`` to distinct ``url`` rows: the longest rule that fits.

    ``rules`` has ``action, host, path``. A rule fits its host and all subdomains, for paths that
    start with its own.
    """
    parts = F.split("host", r"\.")
    suffixes = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))
    known = rules.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), "action")
    split = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fitting = split.select("url", "path", F.explode(suffixes).alias("suffix")).join(known, "suffix").filter(F.startswith("path", "prefix"))
    rule = F.concat("suffix", "prefix")
    best = fitting.groupBy("url").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "action")).alias("best"))
    return split.join(best, "url", "left").select("url", "host", "path", "best.rule", "best.action")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Every row of ``pages`` with ``host, path, rule, verdict`` and the ``alias_group`` its URL belongs to."""
    scratch = Scratch(pages.sparkSession, "url-filter")
    groups = scratch.save(connected_components(links).select(F.col("node").alias("url"), F.col("component").alias("group")))
    urls = pages.select(F.col(url_col).alias("url")).filter("url IS NOT NULL").unionByName(groups.select("url")).distinct()
    judged = scratch.save(ruled(urls, rules).join(groups, "url", "left"))
    blocked = judged.filter("group IS NOT NULL AND action IS NOT NULL").groupBy("group").agg(
        (F.bool_or(F.col("action") == "block") & ~F.bool_or(F.col("action") == "allow")).alias("blocked")
    )
    verdict = F.coalesce("action", F.when(F.col("blocked"), "block").otherwise("allow"))
    known = judged.join(blocked, "group", "left").select(F.col("url").alias("_url"), "host", "path", "rule", verdict.alias("verdict"), F.col("group").alias("alias_group"))
    clash = [c for c in pages.columns if c in known.columns]
    joined = pages.drop(*[c for c in clash if c != url_col]).join(known, F.col(url_col) == F.col("_url"), "left").drop("_url")
    return joined.fillna({"host": "", "path": "", "verdict": "allow"})
