"""Page filtering by host and path rules and by a list of addresses.

A Bloom filter with one small block of bits per key marks the pages that may
be on the list; only those take part in the exact join, which removes the
false positives. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancekit.llm.bloom import split_by

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that track a visit and do not choose a page.
TRACKING = "^(utm_[^=]*|ref|fbclid|gclid|sessionid)(=|$)"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null or without it."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Host in lower case without ``www.``, ``m.`` or a standard port; path
    without closing slashes; query parameters sorted, tracking ones left out;
    no scheme and no fragment. Empty for an address without a host.
    """
    host = F.regexp_replace(F.regexp_replace(host_of(url), "^(www|m)\\.", ""), ":(80|443)$", "")
    query = F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.when(host == "", F.lit("")).otherwise(
        F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))
    )


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule is written host + path, like ``example.org/es/``. It fits its host
    and all subdomains when the page's path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, then in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        at, begins = name.partition("/")[0], "/" + name.partition("/")[2]
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(begins)
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(then)).otherwise(verdict)
    return rule, verdict


def filter_pages(pages: DataFrame, rules: list[tuple[str, str]], listed: DataFrame, url: str = "url") -> DataFrame:
    """Judge every page by its address.

    ``listed`` has a column ``address`` of canonical addresses to block. Adds
    host, path, rule and verdict (``allow`` or ``block``) and on_list. A
    fitting rule decides; else listed addresses are blocked and all others
    allowed. A null address has an empty host and path and is allowed.
    Repeated pages are judged one by one; columns with the names of added ones
    are replaced.
    """
    added = ["host", "path", "rule", "verdict", "on_list"]
    listed = listed.select(F.col("address").alias("_listed")).where("_listed <> ''").distinct()
    address, source = canonical(F.col(url)), F.col(url)
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    judged = (
        pages.withColumns({"_address": address, "_host": host_of(source), "_path": path_of(source)})
        .drop(*[c for c in pages.columns if c.lower() in added and c.lower() != url.lower()])
        .withColumns({"_rule": rule, "_verdict": verdict})
    )
    possible, surely_not = split_by(judged, F.col("_address"), listed, "_listed")
    surely_not = surely_not.withColumn("_on", F.lit(False))
    possible = possible.join(listed, F.col("_address") == F.col("_listed"), "left")
    possible = possible.withColumn("_on", F.col("_listed").isNotNull()).drop("_listed")
    out = surely_not.unionByName(possible)
    kept = [c for c in out.columns if not c.startswith("_") or c in pages.columns]
    method = F.when(F.col("_on"), F.lit("block")).otherwise(F.lit("allow"))
    return out.select(
        *[F.col(f"`{c}`") for c in kept if c.lower() not in added],
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        F.coalesce("_verdict", method).alias("verdict"), F.col("_on").alias("on_list"),
    )


def crawl_traps(pages: DataFrame, url: str = "url", at_least: int = 3) -> DataFrame:
    """Canonical addresses that were fetched ``at_least`` times: loops and calendars that waste a crawl."""
    seen = pages.select(canonical(F.col(url)).alias("address")).where("address <> ''")
    return seen.groupBy("address").agg(F.count("*").alias("fetched")).where(F.col("fetched") >= at_least).select("address")
