"""Filter URLs by rules and, where no rule fits, by the company their hosts keep.

Rules name hosts and path prefixes to allow or block. The pages they decide are seeds:
trust flows from allowed hosts along links (what good hosts link to is likely good),
and distrust flows from blocked hosts against the links (who links to bad hosts is
likely bad). Both are personalised PageRanks over the graph of hosts, computed together
as joins and aggregations. A host that has gathered far more distrust than trust is
blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piiveil.llm.groups import stored

FOLLOWED = 0.7
STEPS = 20
STEPS_PER_TABLE = 5
BLOCK_SHARE = 2 / 3


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains, where the path
    starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; empty for NULL and for text without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[UrlRule], host: Column, path: Column, wanted: str = "rule") -> Column:
    """The longest rule that fits, as text like ``example.org/news/`` or, with
    ``wanted="verdict"``, its verdict; NULL if none fits. Of equally long rules the
    one with the longer host wins, then the earlier one."""
    out = F.lit(None).cast("string")
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    for rule in reversed(ordered):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        out = F.when(fits, rule.verdict if wanted == "verdict" else rule.host + rule.path).otherwise(out)
    return out


def html_links(pages: DataFrame) -> DataFrame:
    """All links of the pages' ``html`` as ``(page_id, source, target)`` URLs.

    Relative links get the scheme and host of their page. Links within a page and
    other schemes, such as mail addresses, are left out, as are pages without a URL."""
    href = F.regexp_extract_all("html", F.lit(r"(?i)<a\s[^<>]*?href\s*=\s*[\"']?([^\"'<>\s]+)"), 1)
    found = pages.where("url like '%://%'").select("page_id", F.col("url").alias("source"), F.explode(href).alias("href"))
    scheme = F.split_part("source", F.lit("://"), F.lit(1))
    target = F.when(F.col("href").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("href")).when(
        F.startswith("href", F.lit("//")), F.concat(scheme, F.lit(":"), "href")).when(
        ~F.col("href").rlike("^(#|[A-Za-z][A-Za-z0-9+.-]*:)"),
        F.concat(scheme, F.lit("://"), url_host("source"), F.lit("/"), F.ltrim("href", F.lit("/"))))
    return found.select("page_id", "source", target.alias("target")).where("target is not null")


def _seeds(hosts: DataFrame) -> DataFrame:
    """How much trust and distrust starts at each host: the shares of its pages that
    rules allow and block, as parts of the sum over all hosts."""
    kinds = F.explode(F.array(F.struct(F.lit("trust").alias("kind"), (F.col("allowed") / F.col("pages")).alias("share")),
                              F.struct(F.lit("distrust").alias("kind"), (F.col("blocked") / F.col("pages")).alias("share"))))
    seeds = hosts.select("host", kinds.alias("seed")).select("host", "seed.*").where("share > 0")
    totals = seeds.groupBy("kind").agg(F.sum("share").alias("total"))
    return seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("share") / F.col("total")).alias("seed"))


def _ways(links: DataFrame) -> DataFrame:
    """Where trust and distrust go: each pair of hosts once, however many pages link."""
    pairs = links.select(url_host("source").alias("a"), url_host("target").alias("b")).where(
        "a != b and a != '' and b != ''").distinct()
    both = pairs.select(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("next")).unionByName(
        pairs.select(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("next")))
    out = both.groupBy("kind", "host").agg(F.count("*").alias("ways"))
    return both.join(out, ["kind", "host"]).select("kind", "host", "next", (F.lit(FOLLOWED) / F.col("ways")).alias("part"))


def host_ranks(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` of every host that either reaches.

    ``hosts`` has ``host``, ``pages``, ``allowed`` and ``blocked``. A walk goes on with a
    probability of 0.7, so 20 steps leave out less than a thousandth of it. What arrives
    at hosts without further links ends there, which changes no proportion between hosts.
    """
    seeds, ways = stored(_seeds(hosts)), stored(_ways(links))
    ranks = seeds.withColumnRenamed("seed", "rank")
    for step in range(1, STEPS + 1):
        moved = ranks.join(ways, ["kind", "host"]).select("kind", F.col("next").alias("host"),
                                                          (F.col("rank") * F.col("part")).alias("rank"))
        ranks = seeds.withColumnRenamed("seed", "rank").unionByName(moved).groupBy("kind", "host").agg(
            F.sum("rank").alias("rank"))
        if step % STEPS_PER_TABLE == 0:
            ranks = stored(ranks)
    totals = ranks.groupBy("kind").agg(F.sum("rank").alias("total"))
    parts = ranks.join(F.broadcast(totals), "kind").select("host", "kind", (F.col("rank") / F.col("total")).alias("part"))
    return parts.groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("part"))), F.lit(0.0)).alias(kind)
        for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Allow or block every URL of ``pages`` (``page_id``, ``url``).

    ``links`` holds URL pairs ``(source, target)``, for example from :func:`html_links`.
    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the longest
    rule that fits, or NULL), ``verdict`` (that rule's or, without one, the host's) and
    the host's ``trust`` and ``distrust``, each a share of all there is.

    Without a rule, a URL is blocked if distrust makes up more than two thirds of what
    its host gathered; hosts that neither reaches are allowed. A URL that is NULL or has
    no ``://`` has an empty host and is allowed. Rows with repeated or missing ids are
    judged each on their own. Rules become one expression, so some hundred of them are
    fine, and further columns are ignored.
    """
    parted = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = parted.withColumns({"rule": fitting_rule(rules, F.col("host"), F.col("path")),
                                 "ruled": fitting_rule(rules, F.col("host"), F.col("path"), "verdict")})
    hosts = judged.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked"))
    ranks = host_ranks(hosts, links)
    bad = F.col("distrust") > BLOCK_SHARE * (F.col("trust") + F.col("distrust"))
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
