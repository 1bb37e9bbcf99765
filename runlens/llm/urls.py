"""URL filters: allow and block rules, carried over redirects and canonical links.

A rule names a host and the start of a path; it holds for the host and all its
subdomains, and the longest fitting rule wins.  URLs that redirect to each
other or name each other as canonical are aliases: a URL without a rule of its
own takes the decision of its aliases, and an allow rule among them outweighs
a block rule.

Defined results for odd input: a NULL URL, or one without ``://``, has an
empty host and path, fits no rule and is allowed; repeated rows are judged
alike; extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = """(?is)<link\\b(?=[^>]*\\brel\\s*=\\s*["']?canonical\\b)[^>]*\\bhref\\s*=\\s*["']?([^"'\\s>]+)"""
REFRESH = """(?is)<meta\\b(?=[^>]*\\bhttp-equiv\\s*=\\s*["']?refresh\\b)[^>]*\\burl\\s*=\\s*["']?([^"'\\s>]+)"""
BASE = """(?is)<base\\b[^>]*\\bhref\\s*=\\s*["']?([^"'\\s>]+)"""


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def same_page(url: Column) -> Column:
    """One spelling for URLs of the same page: scheme and host in lower case, no default port, no fragment."""
    scheme = F.translate(F.regexp_extract(url, "^([^/?#:]+)://", 1), UPPER, LOWER)
    site = F.regexp_replace(F.concat(scheme, F.lit("://"), host(url)), "^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(scheme == "", url).otherwise(F.concat(site, F.when(rest.startswith("/"), "").otherwise("/"), rest))


def best_rule(url: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule, written as host and path, that fits; NULL if none does.

    ``rules`` holds (verdict, rule) pairs; of equally long ones allow comes first.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host(url) == name) | host(url).endswith("." + name)) & path(url).startswith(slash + start)

    ranked = sorted(rules, key=lambda r: (-len(r[1]), r[0] != "allow"))
    return F.coalesce(*(F.when(fits(rule), rule) for _, rule in ranked), F.lit(None).cast("string"))


def resolve(page: Column, to: Column) -> Column:
    """The whole URL of ``to`` as written on a page; NULL if it is relative and the page's URL has no site.

    Follows RFC 3986: a target may start with a scheme, a host, a path from
    the root or from the page's folder, a query or a fragment.
    """
    site = F.regexp_extract(page, "(?s)^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract(path(page), "(?s)^.*/", 0)
    start = F.regexp_extract(to, "(?s)^[^?#]*", 0)
    # Each ".." leaves the folder before it; one at the end, like ".", names a folder.
    full = F.when(start.startswith("/"), start).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), start))
    parts = F.split(F.regexp_replace(full, "(/\\.\\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: (
        F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(part)))))
    inside = F.concat(F.lit("/"), F.array_join(kept, "/"), F.substring(to, F.length(start) + 1, F.length(to)))
    return (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to).when(site == "", None)
            .when(to.startswith("//"), F.concat(F.regexp_extract(site, "^[^:]*:", 0), to))
            .when(to.startswith("?"), F.concat(site, path(page), to))
            .when(to.startswith("#"), F.concat(F.regexp_extract(page, "(?s)^[^#]*", 0), to))
            .otherwise(F.concat(site, inside)))


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): each page's URL with the one it redirects to or names as canonical."""
    # The base goes through the explode too, so that no later filter searches the page for it again.
    base, *targets = (F.replace(F.regexp_extract("html", pattern, 1), F.lit("&amp;"), F.lit("&"))
                      for pattern in (BASE, CANONICAL, REFRESH))
    found = (pages.where("url is not null")
             .select("url", F.explode(F.array(*(F.struct(base.alias("base"), to.alias("to")) for to in targets))).alias("link"))
             .select("url", "link.base", "link.to").where("to != ''"))
    start = F.when(F.col("base") == "", F.col("url")).otherwise(resolve(F.col("url"), F.col("base")))
    return found.select("url", "to", start.alias("base")).select(
        F.col("url").alias("a"), resolve(F.col("base"), F.col("to")).alias("b"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], links: DataFrame | None = None) -> DataFrame:
    """Per page (page_id, host, path, rule, verdict).

    ``links`` (a, b) adds known redirects to those that the pages themselves state.
    """
    verdicts = F.create_map(*(F.lit(x) for verdict, rule in rules for x in (rule, verdict)))
    edges = page_links(pages) if links is None else page_links(pages).unionByName(links.select("a", "b"))
    edges = edges.select(same_page(F.col("a")).alias("a"), same_page(F.col("b")).alias("b"))
    members = connected_components(edges).withColumn("verdict", verdicts[best_rule(F.col("node"), rules)])
    # "allow" sorts before "block".
    groups = members.groupBy("component").agg(F.min("verdict").alias("inherited")).where("inherited is not null")
    aliases = members.select("node", "component").join(groups, "component").select("node", "inherited")
    judged = pages.select("page_id", same_page(F.col("url")).alias("url"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                          best_rule(F.col("url"), rules).alias("rule"))
    return judged.join(aliases, F.col("url") == F.col("node"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], "inherited", F.lit("allow")).alias("verdict"))
