"""URL block lists that follow redirects and canonical links.

A blocked site often stays reachable under another address. Addresses that
redirect to one another, or name the same canonical page, form a component,
and a decision about one of them holds for all that no rule covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm.components import components

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

DEFAULT_RULES = [(BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/")]


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path behind the host, without query and fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table: verdict, rule_host, rule_path."""
    return spark.createDataFrame(rules, "verdict string, rule_host string, rule_path string")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that decides each url: url, rule, verdict; urls without one are left out.

    A rule holds for its host and all subdomains if the path starts with its
    path; the longest wins, and of rules as long the first by text. Urls meet
    rules on every domain that holds their host, so a long block list is an
    ordinary join.
    """
    parts = F.split(F.col("host"), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."))
    reached = urls.select("url").where("url is not null").distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}) \
        .select("url", "path", F.explode(F.array_distinct(domains)).alias("rule_host"))
    rule = F.concat("rule_host", "rule_path")
    fitting = reached.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    best = F.max_by(F.struct(rule.alias("rule"), "verdict"), F.struct(F.length(rule), rule, F.col("verdict") == ALLOW))
    return fitting.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def canonical_links(pages: DataFrame) -> DataFrame:
    """Links from pages to the address that their head names as canonical or refreshes to: a, b."""
    tag = F.regexp_extract("html", r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    canonical = F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    named = pages.select("url", site.alias("site"), F.explode(F.array(canonical, refresh)).alias("b"))
    return named.select(
        F.col("url").alias("a"), F.when(F.col("b").startswith("/"), F.concat("site", "b")).otherwise(F.col("b")).alias("b"),
    ).where(F.col("b").contains("://"))


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge the url of every page: page_id, host, path, rule, verdict.

    `redirects` has columns a and b, two addresses of one page. A url's own
    rule decides. Without one, an allow rule for any of its aliases lets it
    pass, else a block rule for any of them blocks it, else it is allowed. A
    null url, or one without ://, has no host and no aliases and is allowed.
    """
    links = canonical_links(pages)
    links = links.unionByName(redirects.select("a", "b")) if redirects is not None else links
    aliases = components(links)
    decided = match_rules(aliases.select(F.col("node").alias("url")), rules).join(aliases, F.col("url") == F.col("node"))
    groups = decided.groupBy("component").agg(F.min("verdict").alias("by_alias"))
    inherited = aliases.join(groups, "component").select(F.col("node").alias("url"), "by_alias")
    own = match_rules(pages, rules)
    return pages.select("page_id", "url").join(own, "url", "left").join(inherited, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", "by_alias", F.lit(ALLOW)).alias("verdict"))
