"""Judge page addresses by host and path rules, and carry blocks over to their aliases.

An address follows the longest rule that fits it. One without a rule shares the fate of
its aliases: addresses linked by redirects, canonical links or a common canonical form are
one page, and the page is blocked if a rule blocks any of its addresses and none allows
one. Addresses that occur only as the target of a link count as well. DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import stored
from sylva.llm.graph import connected_components

# Tags that can name another address; comments and scripts are read over. Only a value in quotes can hold ``>``.
TAG = r"""(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<((?:link|meta|base)(?=[\s/])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>"""
ATTRIBUTE = r"""(?s)[^\s"'>/=]++\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s]++)"""
REFRESH = r"""(?is)^[\d.\s]*+[;,\s]*+(?:url\s*+=\s*+)?+(?:"([^"]++)|'([^']++)|([^"'].*+))"""
# Query parameters that only say where a visitor came from.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&#]*&?"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; otherwise empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_form(url: Column) -> Column:
    """The address without scheme, ``www.`` or mobile host, tracking parameters, fragment, final slash or ``.html``."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m|mobile|amp)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/|/index\.html?|\.html?)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(\?[^#]*)", 1), TRACKING, "")
    return F.concat(host, path, F.regexp_replace(query, r"[?&]$", ""))


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's first attribute of that name, wherever it stands; null without one."""
    found = F.filter(F.regexp_extract_all(tag, F.lit(ATTRIBUTE), F.lit(0)), lambda a: a.rlike(rf"(?i)^{name}\s*="))
    value = F.regexp_replace(F.get(found, F.lit(0)), r"""(?s)^[^=]*+=\s*+(?:(["'])(.*)\1$)?+""", "$2")
    return F.trim(F.regexp_replace(F.regexp_replace(value, r"[\t\r\n]", ""), "(?i)&(?:amp|#38|#x26);", "&"))


def link_target(tag: Column) -> Column:
    """Where a canonical link or a refresh leads, as written; null for other tags."""
    canonical = tag.rlike("(?i)^link") & _attribute(tag, "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)")
    refresh = tag.rlike("(?i)^meta") & (F.lower(_attribute(tag, "http-equiv")) == "refresh")
    content = _attribute(tag, "content")
    target = F.trim(F.concat(*(F.regexp_extract(content, REFRESH, k) for k in (1, 2, 3))))
    return F.when(canonical, _attribute(tag, "href")).when(refresh & (target != ""), target)


def resolved(target: Column, url: Column) -> Column:
    """The full address that ``target`` means on the page ``url``; null for other schemes, as in ``mailto:``."""
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.rlike(r"^(?:#|$)"), url)
        .when(target.startswith("?"), F.concat(site, path_of(url), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )

    def step(path: Column, part: Column) -> Column:
        up = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", path).otherwise(F.concat(path, F.array(part)))

    parts = F.split(F.regexp_replace(path_of(full), r"/(\.\.?)$", "/$1/"), "/", -1)
    path = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    around = [F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)[^?#]*(.*)$", k) for k in (1, 2)]
    return F.when(path_of(full).rlike(r"/\.\.?(?:/|$)"), F.concat(around[0], path, around[1])).otherwise(full)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Host, path, rule and verdict of every page.

    ``pages`` has a unique ``page_id``, ``url`` and ``html``. A rule is (verdict, host, path): it fits
    the host and all its subdomains where the path starts with the rule's; the longest fitting
    rule wins, of equally long ones the first. ``rules`` is a list that fits in memory. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (null: none fits) and ``verdict``. Relative links are
    resolved against the page's address or its ``base`` tag. Null addresses and those
    without ``://`` have an empty host and path, no aliases, and are allowed.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))

    def fitting(host: Column, path: Column) -> tuple[Column, Column]:
        rule, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
        for verdict, rule_host, rule_path in reversed(ordered):
            fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(rule_path)
            rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
            ruled = F.when(fits, F.lit(verdict)).otherwise(ruled)
        return rule, ruled

    tags = F.filter(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(TAG), F.lit(1)), lambda tag: tag.rlike("(?i)^base|canonical|refresh"))
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical_form(F.col("url")).alias("page"), tags.alias("tags"))
    rule, ruled = fitting(F.col("host"), F.col("path"))
    judged = stored(parsed.withColumns({"rule": rule, "ruled": ruled}), "urls")

    addresses = judged.where("host <> ''")
    base = F.get(F.filter(F.transform(F.filter("tags", lambda tag: tag.rlike("(?i)^base")), lambda tag: _attribute(tag, "href")), lambda href: href.isNotNull()), F.lit(0))
    links = addresses.where(F.size("tags") > 0).withColumn("base", base)
    links = links.withColumn("base", F.coalesce(resolved(F.col("base"), F.col("url")), "url"))
    links = links.select("page", "base", F.explode("tags").alias("tag")).select("page", "base", link_target(F.col("tag")).alias("target"))
    links = links.where("target is not null").select("page", resolved(F.col("target"), F.col("base")).alias("target")).where("target is not null")
    target = F.col("target")
    links = stored(links.select("page", canonical_form(target).alias("other"), fitting(host_of(target), path_of(target))[1].alias("ruled")), "links")
    component = connected_components(links.select(F.col("page").alias("a"), F.col("other").alias("b"))).toDF("page", "component")

    def with_component(rows: DataFrame) -> DataFrame:
        return rows.join(component, "page", "left").withColumn("component", F.coalesce("component", "page"))

    aliases = with_component(addresses.select("page", "ruled").union(links.select("other", "ruled"))).groupBy("component").agg(
        F.bool_or(F.col("ruled") == "block").alias("blocked"), F.bool_or(F.col("ruled") == "allow").alias("allowed")
    )
    judged = with_component(judged).join(aliases.where("blocked and not coalesce(allowed, false)"), "component", "left")
    passed_on = F.when(F.col("blocked") & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", passed_on).alias("verdict"))
