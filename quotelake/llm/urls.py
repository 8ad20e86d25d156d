"""Alias-aware URL filtering: a block propagates to every address that refers to the same page.

Redirects and canonical links form the edges of a graph of addresses (normalized URLs). If a rule blocks
any address in a connected component, the rest are blocked too, unless a rule explicitly allows them.
Only built-in functions and joins are used, so the rules scale to a blocklist of any size.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.binding import let
from quotelake.llm.ranking import nested_literal
from quotelake.operators.components import connected_components, relabel_by_component
from quotelake.operators.joins import join_lookup
from quotelake.storage import materialize

# Match comments and scripts in full so that any tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)
_REFRESH_TARGET = r"""(?i)^[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
_TRACKING_PARAMETER = r"(?i)^(?:utm_\w*|gclid|fbclid|msclkid)(?:=|$)|^$"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules such as ("block", "example.com/en/") as a table of (verdict, host, path)."""
    parts = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [
        {"verdict": verdict, "host": host, "path": slash + path}
        for verdict, host, slash, path in parts
    ]
    return spark.range(1, numPartitions=1).select(
        F.inline(
            nested_literal(
                rows, "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each (page_id, url, html) row.

    A (verdict, host, path) rule matches URLs on its host or any subdomain that have its path as a prefix.
    The longest rule takes precedence, and "allow" wins ties. Aliases come from each page's canonical
    link and meta refresh redirect, and from `redirects`, a crawl log of (url, target).
    URLs that normalize to the same address are also aliases: they may differ in scheme, default port,
    username, dot segments, fragment or tracking parameters.

    Returns `page_id`, `url`, `host`, `path`, `rule` (the rule matching the raw URL), `verdict`,
    `alias_group` (the smallest address among the page's aliases) and `blocked_by` (the smallest
    blocked address among its aliases, set only for a blocked page with no directly matching rule).

    There is one output row per input row, including duplicates and null ids. A URL that is null or
    lacks "://" has an empty host and path, has no aliases and is allowed. Null HTML has no links.
    Rules without a host, or with a verdict other than "allow" or "block", are ignored, and a null
    rule path matches all paths. With no rules, every page is allowed. Other columns are ignored.
    """
    url = F.col("url")
    parsed_df = materialize(
        pages.select(
            "page_id",
            "url",
            *_extract_host_and_path(url),
            address(url).alias("address"),
            F.transform(
                _extract_alias_links(F.col("html")),
                lambda link: address(resolve_url(url, link)),
            ).alias("targets"),
        )
    )
    edges = parsed_df.select("address", F.explode("targets").alias("target"))
    if redirects is not None:
        redirect_edges = redirects.select(
            address(url), address(resolve_url(url, F.col("target")))
        )
        edges = edges.union(materialize(redirect_edges.toDF(*edges.columns)))

    nodes = parsed_df.select("address").union(
        edges.select(F.explode(F.array("address", "target")))
    )
    addresses = (
        nodes.dropna()
        .distinct()
        .select("address", *_extract_host_and_path(F.concat(F.lit("://"), "address")))
    )
    host_paths = parsed_df.select("host", "path").union(addresses.drop("address"))
    # Force a sort-merge join: URLs compress so well that Spark's file-size estimate would broadcast far too many rows.
    best_rules = materialize(_best_matching_rules(host_paths, rules)).hint("merge")
    aliases = _propagate_verdicts(
        join_lookup(addresses, best_rules, ["host", "path"]),
        connected_components(edges),
    )

    joined_df = join_lookup(
        join_lookup(parsed_df.drop("targets"), best_rules, ["host", "path"]),
        aliases,
        ["address"],
    )
    blocked_by = F.when(F.isnull("rule"), F.col("blocked_by"))
    verdict = F.coalesce(
        "verdict", F.when(blocked_by.isNull(), "allow").otherwise("block")
    )
    verdicts_df = joined_df.withColumns({"verdict": verdict, "blocked_by": blocked_by})
    return verdicts_df.select(
        "page_id", "url", "host", "path", "rule", "verdict", "alias_group", "blocked_by"
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the pages allowed by `apply_url_rules`, preserving all columns."""
    blocked = materialize(
        apply_url_rules(pages, rules, redirects)
        .filter("verdict = 'block'")
        .select("url")
        .distinct()
    )
    return (
        pages.select("url", F.struct("*").alias("row"))
        .join(blocked, "url", "left_anti")
        .select("row.*")
    )


def address(url: Column) -> Column:
    """Normalize a URL to "host/path?query", or return null if it has no host."""

    def normalize(url: Column) -> Column:
        host, path = _extract_host_and_path(url)
        host = F.nullif(
            F.regexp_replace(host, r"(?s)^.*@|\.?(?::(?:80|443)?)?\z", ""), F.lit("")
        )
        parameters = F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
        query = F.array_join(
            F.filter(
                parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER)
            ),
            "&",
        )
        path = (
            F.when(path.contains("/."), _remove_dot_segments(path))
            .when(path == "", "/")
            .otherwise(path)
        )
        return F.concat(host, path, F.regexp_replace(query, r"(?s)^(?=.)", "?"))

    return let(url, normalize)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve a possibly relative `link` against the `base` URL. Return null for links such as "mailto:"."""

    def prepend_base(pattern: str, sep: str = "") -> Column:
        return F.concat(
            F.nullif(F.regexp_extract(base, f"(?s)^.*?:(?=//){pattern}", 0), F.lit("")),
            F.lit(sep),
            link,
        )

    return (
        F.when(link.rlike(r"^[A-Za-z][\w+.-]*:"), F.when(link.rlike("^[^:]*://"), link))
        .when(link.startswith("//"), prepend_base(""))
        .when(link.startswith("/"), prepend_base("//[^/?#]*"))
        .when(link.startswith("?"), prepend_base("//[^?#]*"))
        .when(link.rlike(r"^(?:#|\z)"), base)
        .otherwise(prepend_base("//[^/?#]*(?:[^?#]*(?=/))?", "/"))
    )


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    return host.alias("host"), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias(
        "path"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(acc, r"/[^/]*\z", "")
        child_path = F.concat_ws("/", acc, segment)
        return (
            F.when(segment == "..", parent_path)
            .when(segment == ".", acc)
            .otherwise(child_path)
        )

    relative_path = F.regexp_replace(
        F.substr(path, F.lit(2)), r"(?<=^|/)(\.\.?)\z", "$1/"
    )
    return F.aggregate(F.split(relative_path, "/"), F.lit(""), apply_segment)


def _extract_alias_links(html: Column) -> Column:
    """Extract the raw links from a page's canonical tags and meta refresh redirects."""

    def get_attribute(tag: Column, name: str) -> Column:
        raw_value = F.regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1
        )
        return F.trim(
            F.replace(
                F.regexp_replace(raw_value, """^["']""", ""), F.lit("&amp;"), F.lit("&")
            )
        )

    def extract_link(tag: Column) -> Column:
        target = F.regexp_extract(get_attribute(tag, "content"), _REFRESH_TARGET, 1)
        is_refresh = F.lower(get_attribute(tag, "http-equiv")) == "refresh"
        is_canonical = get_attribute(tag, "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)")
        return F.when(is_canonical, get_attribute(tag, "href")).when(is_refresh, target)

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_HEAD_TAG), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    return F.array_compact(F.transform(tags, extract_link))


def _best_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (host, path, rule, verdict) for each distinct row of `host_paths` that matches a rule.

    Each row is exploded into its host suffixes, paired with one path prefix per rule path length for
    that suffix. Rules can then be matched with an equi-join, regardless of how many a host has.
    """
    valid_df = rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    )
    rules = materialize(
        valid_df.groupBy(
            _ascii_lower(F.col("host")).alias("suffix"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        ).agg(F.min("verdict").alias("verdict"))
    )
    max_labels = rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    prefix_lengths = materialize(
        rules.groupBy("suffix").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    )

    label_counts = F.sequence(F.lit(1), F.lit(max_labels))
    suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    candidates = host_paths.withColumn(
        "suffix", F.explode(F.array_distinct(suffixes))
    ).join(prefix_lengths, "suffix")
    prefixes = F.transform("lengths", lambda length: F.left("path", length))
    matches = candidates.withColumn(
        "prefix", F.explode(F.array_distinct(prefixes))
    ).join(rules, ["suffix", "prefix"])
    rule = F.concat("suffix", "prefix")
    best = F.max(
        F.struct(
            F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
        )
    )
    return (
        matches.groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _propagate_verdicts(addresses: DataFrame, components: DataFrame) -> DataFrame:
    """Propagate blocks to aliases and return (address, alias_group, blocked_by). The input `verdict` may be null."""
    direct_verdicts = addresses.select(
        "address", "verdict", F.col("address").alias("alias_group")
    )
    grouped_df = materialize(
        relabel_by_component(direct_verdicts, "alias_group", components)
    )
    blocks_df = (
        grouped_df.filter("verdict = 'block'")
        .groupBy("alias_group")
        .agg(F.min("address").alias("blocked_by"))
    )
    blocked_by = F.when(~F.col("verdict").eqNullSafe("allow"), F.col("blocked_by"))
    joined_df = join_lookup(grouped_df, blocks_df, ["alias_group"])
    return joined_df.select("address", "alias_group", blocked_by.alias("blocked_by"))
