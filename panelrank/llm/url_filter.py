"""Allow and block rules for urls, carried over redirects and canonical links."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelrank.llm.components import connected_components


class Rule(NamedTuple):
    """``verdict`` is ``allow`` or ``block``; ``site`` is a host and a path, like ``example.com/en/``."""

    verdict: str
    site: str


#: The crawl's rules.
CRAWL_RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else ``''``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; ``''`` if there is none."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_key(url: Column) -> Column:
    """Host, path and query: what names a resource, whatever the scheme and fragment."""
    query = F.coalesce(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), F.lit(""))
    return F.concat(url_host(url), url_path(url), query)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct(site, verdict)``, or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    Among equally long rules an allow rule comes first.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.site), r.verdict, r.site)):
        site, slash, rest = rule.site.partition("/")
        here = (host == site) | host.endswith("." + site)
        value = F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))
        fits.append(F.when(here & path.startswith(slash + rest), value))
    return F.coalesce(*fits, F.lit(None).cast("struct<site:string,verdict:string>"))


def alias_links(pages: DataFrame) -> DataFrame:
    """``source, target`` urls of the canonical links and refresh redirects in ``pages`` (url, html).

    Targets may be absolute or relative to the page.  Links in comments don't count, and
    ``&amp;`` stands for ``&``.  Pages without a url, html or link give no rows.
    """
    seen = F.regexp_replace("html", r"(?s)<!--.*?(?:-->|\z)", "")
    tag = F.explode(F.regexp_extract_all(seen, F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), F.lit(1)))
    quoted = r"""\s*=\s*["']?\s*"""
    canonical = F.when(
        F.col("tag").rlike(rf"(?i)\brel{quoted}canonical\b"),
        F.regexp_extract("tag", rf"""(?i)\bhref{quoted}([^"'\s>]+)""", 1),
    )
    refresh = F.when(
        F.col("tag").rlike(rf"(?i)\bhttp-equiv{quoted}refresh\b"),
        F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    link = F.col("link")
    site = F.regexp_extract("source", "^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("source", "^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    target = (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(F.regexp_replace(folder, "([^/])$", "$1/"), link))
    )
    return (
        pages.where("url like '%://%'")
        .select(F.col("url").alias("source"), tag.alias("tag"))
        .select("source", F.regexp_replace(F.coalesce(canonical, refresh), "(?i)&(amp|#38|#x26);", "&").alias("link"))
        .where("link <> ''")
        .select("source", target.alias("target"))
    )


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = CRAWL_RULES, default: str = "allow"
) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by its rule, or else by its aliases' rules.

    ``links`` (source, target) holds redirects and canonical links between urls.  Urls
    joined by links, directly or through others, are aliases.  A url that no rule fits
    is allowed if a rule allows one of its aliases, else blocked if a rule blocks one,
    else gets ``default``.

    Returns ``page_id, host, path, rule, verdict``, one row per row of ``pages``.  A null
    url or one without ``://`` has an empty host and path, no rule and no aliases.
    """
    known = links.select(url_key(F.col("source")).alias("a"), url_key(F.col("target")).alias("b"))
    groups = connected_components(known.where("a <> '' and b <> ''"))
    as_url = F.concat(F.lit("://"), F.col("node"))
    site = matching_rule(url_host(as_url), url_path(as_url), rules)
    # min() puts allow before block, so that an explicit allow wins within a group.
    decided = groups.groupBy("component").agg(F.min(site["verdict"]).alias("inherited")).where("inherited is not null")
    inherited = groups.join(decided, "component").select("node", "inherited")
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url_key(url).alias("node"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(inherited, "node", "left").select(
        "page_id",
        "host",
        "path",
        F.col("rule.site").alias("rule"),
        F.coalesce("rule.verdict", "inherited", F.lit(default)).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the crawl's rules on every stored page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, alias_links(pages))
