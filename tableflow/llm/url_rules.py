"""Allow and block rules for URLs, carried over to a page's other addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.llm.components import connected_components

#: A rule: verdict (``allow`` or ``block``), host, start of the path.
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """The host of a URL with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule (``verdict``, ``rule``) that fits, or null.

    A rule fits its host and every subdomain of it, for paths that start with
    its path.  Length is that of host and path together; of two rules of the
    same length, ``allow`` wins.
    """
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule_host, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        rule = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + start).alias("rule"))
        fits = F.when(on_host & path.startswith(start), rule).otherwise(fits)
    return fits


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: Sequence[Rule], url: str = "url", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` holds redirects and canonical links between URLs.  URLs that
    such links connect are addresses of the same page.  A page gets the
    verdict of its own longest rule.  Without one, it is blocked if a rule
    blocks any of its addresses, linked URLs outside ``pages`` included, and
    allowed otherwise.  So an explicit allow always stands.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Rows stay as they are, repeated ones too; columns with the
    names of the result's are replaced.
    """
    found = matching_rule(url_host(F.col("_url")), url_path(F.col("_url")), rules)
    groups = connected_components(links, src, dst)
    named = groups.withColumnRenamed("node", "_url").withColumn("_found", found)
    blocked = named.where("_found.verdict = 'block'").select("component").distinct()
    aliases = named.where("_found is null").join(blocked, "component", "left_semi")
    # The second key repeats the first in another form: both sides are then
    # shuffled for the join, which lets Spark split a URL with very many rows.
    aliases = aliases.select("_url", F.xxhash64("_url").alias("_hash"), F.lit(True).alias("_alias"))
    result = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
    result = result.withColumn("_url", F.col(f"`{url}`").cast("string")).withColumn("_hash", F.xxhash64("_url"))
    result = result.join(aliases.dropDuplicates(["_url"]), ["_url", "_hash"], "left").withColumn("_found", found)
    by_alias = F.when(F.col("_alias"), "block").otherwise("allow")
    return (
        result.withColumn("host", url_host(F.col("_url")))
        .withColumn("path", url_path(F.col("_url")))
        .withColumn("rule", F.col("_found.rule"))
        .withColumn("verdict", F.coalesce(F.col("_found.verdict"), by_alias))
        .drop("_url", "_hash", "_alias", "_found")
    )
