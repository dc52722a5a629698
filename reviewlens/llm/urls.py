"""Allow and block rules for URLs that follow redirects and canonical links.

A page that no rule names may still be another address of a blocked page.
Redirects and canonical links join addresses into groups (connected
components over the edges); a group inherits what the rules say of its
members.  An explicit allow goes before any inherited block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.store import stored


class Rule(NamedTuple):
    """``action`` (allow or block) for a host, its subdomains, and a path prefix."""

    action: str
    host: str
    path: str = "/"


BOOKSHOP_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name the visit, not the page.
_TRACKING = r"(?i)(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*(&|$)"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/ ? #``, A-Z in lower case; '' without."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``? #``; '' without."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The page that a URL names: no scheme, ``www.``, fragment, visit parameters or final slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), r"[?&]+$", "")
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), query)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(action, rule) of the longest fitting rule; NULL if none fits."""
    found = F.lit(None).cast("struct<action:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.action == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.action).alias("action"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` parts carried out."""
    kept = F.aggregate(
        F.split(path, "/"),
        F.expr("CAST(array() AS array<string>)"),
        lambda done, part: F.when(part == ".", done)
        .when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(part))),
    )
    return F.array_join(kept, "/")


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) URLs: all canonical and refresh links that pages declare.

    Links without a host are completed from their page's: those that start with
    a slash from its host, others from its folder, and a query alone from its path.
    """
    site = F.regexp_extract("url", r"^(.*?://[^/?#]*)", 1)
    targets = F.concat(*(F.regexp_extract_all("html", F.lit(link), F.lit(1)) for link in (_CANONICAL, _REFRESH)))
    links = pages.select("url", site.alias("site"), path_of(F.col("url")).alias("path"), F.explode(targets).alias("target"))
    links = links.where(r"target <> '' AND site <> '' AND (target LIKE '%://%' OR NOT target RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:')")
    place, rest = F.regexp_extract("target", "^[^?#]*", 0), F.regexp_extract("target", "[?#].*$", 0)
    folder = F.regexp_extract("path", "^.*/", 0)
    folder = F.when(folder == "", "/").otherwise(folder)
    full = (
        F.when(F.col("target").rlike("^[^?#/]*://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
        .when(place == "", F.concat("site", "path", rest))
        .when(place.startswith("/"), F.concat("site", _without_dots(place), rest))
        .otherwise(F.concat("site", _without_dots(F.concat(folder, place)), rest))
    )
    return links.select(F.col("url").alias("source"), full.alias("target"))


def judged(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url, html).

    Returns (page_id, host, path, rule, verdict).  The longest rule that fits
    decides.  A page without a rule is blocked if its group of addresses has a
    blocked page and none that a rule allows; all others are allowed.
    ``redirects`` (source, target) adds URL pairs to the links that the pages
    declare.  NULL URLs and those without ``://`` have no host, path or group.
    """
    found = matching_rule(F.col("host"), F.col("path"), rules)
    url = F.col("url")
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"))
    placed = placed.withColumn("found", found).select("page_id", "host", "path", "address", "found.action", "found.rule")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    edges = links.select(address_of(F.col("source")).alias("node"), address_of(F.col("target")).alias("other"))
    groups = stored(connected_components(edges.where("node <> '' AND other <> '' AND node <> other")), "urls")
    placed = placed.join(groups.withColumnRenamed("node", "address"), "address", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "address")), "urls")
    inherited = (
        placed.where("host <> ''")
        .groupBy("component")
        .agg(F.max(F.col("action") == "allow").alias("allowed"), F.max(F.col("action") == "block").alias("blocked"))
        .where("blocked AND NOT allowed")
        .select("component", F.lit("block").alias("inherited"))
    )
    verdict = F.coalesce("action", "inherited", F.lit("allow"))
    return placed.join(stored(inherited, "urls"), "component", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )


def judged_pages(spark, data_dir: str) -> DataFrame:
    """Every page with its host, path, rule and verdict."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet"), BOOKSHOP_RULES)
