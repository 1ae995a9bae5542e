"""Allow or block pages by their URL and its aliases, using only DataFrame operations.

Redirects and canonical links are edges between URLs that identify the same page. Each connected
component is a group of aliases, and a block on one URL propagates to the rest of its component.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    concat,
    explode,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tallymill.llm.components import connected_components
from tallymill.operators.joins import broadcast_if_small, is_small, null_safe_join
from tallymill.sources.scratch import ScratchTables

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that any tags inside them are skipped.
_LINK_AND_META_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL = r"""(?is)\Alink(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH = r"""(?is)\Ameta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]*)"""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a ``host, path, verdict`` DataFrame from a short list of rules, using literals."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<host string, path string, verdict string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply allow and block rules to pages with columns ``page_id, url, html``.

    Returns ``page_id, host, path, rule, verdict, url, blocked_alias`` for each input row.

    ``rules`` has ``host, path, verdict``; rows with a null, or a verdict other than ``allow`` or
    ``block``, are ignored. A rule matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest host and path take precedence, and ``allow`` wins ties. A rule that
    matches the page directly overrides rules on its aliases.

    An unmatched page is blocked if at least one alias is blocked and none is explicitly allowed;
    ``blocked_alias`` is then the first blocked alias in sort order. Aliases come from canonical
    links and meta refresh redirects in ``html``, and from ``redirects`` (``url, target``). They may
    form chains and cycles, and need not appear in ``pages``. URL schemes and fragments are ignored.

    A null URL, or one without ``://``, has an empty host and path and no aliases. A null ``html``
    has no links. Duplicate rows get the same verdict. Other columns are not read.
    """
    scratch = ScratchTables(pages.sparkSession, "url-verdicts")
    targets = _extract_link_targets(F.col("html")).alias("targets")
    row_id = monotonically_increasing_id().alias("key")
    page_urls = scratch.keep(pages.select("page_id", "url", targets, row_id))

    links = page_urls.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    rules = _RuleMatcher(rules)
    blocked = scratch.keep(_find_blocked_aliases(links, rules, scratch))
    scratch.release_all_but(page_urls, blocked)

    url = F.col("url")
    page_urls = page_urls.select("key", "page_id", "url", *parse_host_and_path(url))
    verdicts = rules.apply(page_urls).withColumn("address", _normalize_url(url))
    verdicts = verdicts.join(broadcast_if_small(blocked), "address", "left")
    return verdicts.selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
        "url",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path that follow the first ``://``."""
    host, path = (coalesce(_url_part(url, group), lit("")) for group in (1, 2))
    return _lower(host).alias("host"), path.alias("path")


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve a link against ``base``, returning null if it does not point to another page."""
    origin = concat(lit("://"), _url_part(base, 1))
    path = _url_part(base, 2)
    base_dir = coalesce(regexp_substr(path, lit(r"(?s)\A.*/")), lit("/"))
    return (
        when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), None)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, path, target))
        .otherwise(concat(origin, base_dir, target))
    )


class _RuleMatcher:
    """Match URLs to a rule set of any size using equi-joins on host suffixes and path prefixes."""

    def __init__(self, rules: DataFrame):
        valid_rules = rules.filter("verdict IN ('allow', 'block')").dropna(
            subset=["host", "path"]
        )
        self._rules = valid_rules.select(
            _lower(F.col("host")).alias("suffix"),
            F.col("path").alias("prefix"),
            "verdict",
        )
        self._strategy = "broadcast" if is_small(self._rules) else "merge"
        self._most_labels = self._rules.agg(F.max(_n_labels("suffix"))).first()[0] or 1

    def apply(self, urls: DataFrame) -> DataFrame:
        """Add the best-matching ``rule, verdict`` to rows with ``host, path`` and a unique ``key``.

        Path prefixes are generated only at lengths used by the host's rules, so lookups per URL
        are bounded by the path length even if the host has millions of rules.
        """
        depths = sequence(lit(1), least(_n_labels("host"), lit(self._most_labels)))
        suffixes = urls.select(
            "key", "host", "path", explode(depths).alias("depth")
        ).selectExpr("key", "path", "substring_index(host, '.', -depth) AS suffix")
        prefix_lengths = self._rules.select(
            "suffix", length("prefix").alias("cut")
        ).distinct()
        matches = (
            suffixes.join(prefix_lengths.hint(self._strategy), "suffix")
            .filter("cut <= length(path)")
            .selectExpr("key", "suffix", "left(path, cut) AS prefix")
            .join(self._rules.hint(self._strategy), ["suffix", "prefix"])
            .selectExpr("key", "suffix || prefix AS rule", "verdict")
        )
        precedence = struct(-length("rule"), "verdict", "rule")
        best_matches = matches.groupBy("key").agg(F.min(precedence).alias("winner"))
        return urls.join(
            best_matches.select("key", "winner.rule", "winner.verdict"), "key", "left"
        )


def _find_blocked_aliases(
    links: DataFrame, rules: _RuleMatcher, scratch: ScratchTables
) -> DataFrame:
    """Return ``address, blocked_alias`` for every URL in a blocked connected component."""
    resolved = links.select(
        "url", resolve_url(F.col("url"), F.col("target")).alias("target")
    )
    edges = resolved.select(
        *(_normalize_url(F.col(col)).alias(col) for col in ("url", "target"))
    )
    nodes = connected_components(edges, scratch).withColumnRenamed("node", "key")
    verdicts = rules.apply(
        nodes.select("*", *parse_host_and_path(concat(lit("://"), "key")))
    )
    grouped = verdicts.filter("rule IS NOT NULL").groupBy("component")
    components = grouped.agg(
        F.min("key").alias("blocked_alias"), F.min("verdict").alias("verdict")
    )
    blocked = null_safe_join(
        nodes, components.filter("verdict = 'block'"), ["component"]
    )
    return blocked.selectExpr("key AS address", "blocked_alias")


def _extract_link_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_url = concat(
            regexp_extract(tag, _CANONICAL, 1), regexp_extract(tag, _REFRESH, 1)
        )
        return replace(raw_url, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(html, lit(_LINK_AND_META_TAGS), 1)
    return array_remove(transform(tags, extract_target), "")


def _normalize_url(url: Column) -> Column:
    """Return a URL's host, path and query with dot segments resolved, or null if it has no host."""
    host = _lower(_url_part(url, 1))
    path = _url_part(url, 2)

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(
        regexp_replace(substr(path, lit(2)), r"(?<![^/])\.\.?\z", "$0/"), "/"
    )
    resolved_path = aggregate(segments, lit(""), resolve_segment)
    normalized_path = when(path.contains("/.") | (path == ""), resolved_path).otherwise(
        path
    )
    return when(host != "", concat(host, normalized_path, _url_part(url, 3)))


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(url, _HOST_PATH_QUERY, group)


def _lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _n_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
