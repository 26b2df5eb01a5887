"""URL filtering in Spark SQL using allow and block rules, with blocks propagated to a page's aliases.

Redirects and canonical links identify two URLs as the same page and form the edges of an alias graph. Blocking a
URL also blocks every other URL in its connected component, except those that a rule explicitly allows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tidemark.functions.barrier import pushdown_barrier
from tidemark.operators.graph import connected_components, deduplicate_edges
from tidemark.operators.skew import JoinLookup
from tidemark.runtime import written

# Captures the host, path and query string.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Captures link and meta tags. Comments and scripts are matched only to skip the tags inside them.
HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)
CANONICAL_TAG_PATTERN = r"""(?is)^link\b.*\srel\s*=\s*["']?\s*canonical\b"""
CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
REFRESH_TAG_PATTERN = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
REFRESH_TARGET_PATTERN = (
    r"""(?i)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match wins, and allow takes precedence on ties.
    A page with no matching rule is blocked if any of its aliases is blocked, and ``blocked_alias`` then holds the
    first such URL in sort order. Other unmatched pages are allowed.

    Aliases come from canonical links and meta refresh tags anywhere in ``html``, and from the optional crawler
    ``redirects`` (``url``, ``target``). Chains and cycles of any length are followed, including through URLs that
    are not in ``pages``. Null and malformed URLs have no aliases, and rules containing a null are ignored. Each row
    is evaluated by its URL, regardless of its id.
    """
    rule_index = _UrlRuleIndex(rules)
    html_redirects = _extract_redirect_targets(pages)
    edges = build_alias_edges(
        html_redirects
        if redirects is None
        else html_redirects.union(redirects.select("url", "target"))
    )
    components = connected_components(edges).withColumn(
        "url", concat(lit("://"), "node")
    )
    blocked_nodes = rule_index.applied_to(components).filter("verdict = 'block'")
    blocked_components = JoinLookup(
        blocked_nodes.groupBy("component").agg(F.min("node").alias("blocked_alias")),
        ["component"],
    )
    alias_lookup = JoinLookup(
        blocked_components.join(components).select("node", "blocked_alias"), ["node"]
    )

    page_verdicts = rule_index.applied_to(
        pages.select("page_id", "url", _normalize_url(col("url")).alias("node"))
    )
    return alias_lookup.join(page_verdicts, "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
        "if(rule IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def build_alias_edges(redirects: DataFrame) -> DataFrame:
    """Return the distinct edges between each normalized ``url`` and its ``target``, resolving relative targets."""
    url, target = col("url"), col("target")
    origin = concat(lit("://"), extract_host(url))
    absolute_target = (
        when(target.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*://"), target)
        .when(target.rlike("^([a-zA-Z][a-zA-Z0-9+.-]*:|#|$)"), None)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, extract_path(url), target))
        .otherwise(
            concat(
                origin,
                regexp_extract(extract_path(url), "(?s)^(.*)/", 1),
                lit("/"),
                target,
            )
        )
    )
    resolved = redirects.select(url, pushdown_barrier(absolute_target).alias("target"))
    edge = struct(
        _normalize_url(url).alias("node"), _normalize_url(target).alias("other")
    )
    return deduplicate_edges(
        resolved.select(pushdown_barrier(edge).alias("ends")).select("ends.*")
    )


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, group), lit(""))


def _normalize_url(url: Column) -> Column:
    """Normalize to host, path (dot segments resolved) and query. Scheme and fragment do not affect page identity."""

    def resolve_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", segments)
            .otherwise(array_append(segments, segment))
        )

    path = extract_path(url)
    resolved_path = array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), resolve_segment), "/"
    )
    normalized_path = (
        when(path == "", "/").when(path.contains("/."), resolved_path).otherwise(path)
    )
    return concat(nullif(extract_host(url), lit("")), normalized_path, _part(url, 3))


def _extract_redirect_targets(pages: DataFrame) -> DataFrame:
    tag = col("tag")
    tags = pages.select(
        "url",
        explode(regexp_extract_all("html", lit(HEAD_TAGS_PATTERN), 1)).alias("tag"),
    )
    target = when(
        tag.rlike(CANONICAL_TAG_PATTERN),
        regexp_extract(tag, CANONICAL_TARGET_PATTERN, 1),
    )
    target = target.when(
        tag.rlike(REFRESH_TAG_PATTERN), regexp_extract(tag, REFRESH_TARGET_PATTERN, 1)
    )
    return tags.select(
        "url", replace(target, lit("&amp;"), lit("&")).alias("target")
    ).dropna()


class _UrlRuleIndex:
    """A rule lookup table of any size, joined on the domain suffixes of a host."""

    def __init__(self, rules: DataFrame):
        domain = translate("host", ascii_uppercase, ascii_lowercase).alias("domain")
        valid_rules = written(
            rules.select(domain, col("path").alias("prefix"), "verdict").dropna()
        )
        max_depth, invalid_verdict = valid_rules.selectExpr(
            "max(size(split(domain, '[.]')))",
            "max(verdict) FILTER (WHERE verdict NOT IN ('allow', 'block'))",
        ).first()
        if invalid_verdict is not None:
            raise ValueError(
                f"A rule's verdict is allow or block, not {invalid_verdict!r}."
            )
        self._rules = JoinLookup(valid_rules, ["domain"], stored=True)
        self._depth = max_depth or 1

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Add the ``host`` and ``path`` of each ``url``, plus the ``rule`` and ``verdict`` of its best match if any."""
        parsed = df.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        domain_suffixes = array(
            *(
                substring_index("host", ".", -depth)
                for depth in range(1, self._depth + 1)
            )
        )
        candidate_rules = self._rules.join(
            parsed.select("host", "path", explode(domain_suffixes).alias("domain"))
        )
        best_match_expr = "min(struct(-length(domain || prefix) AS longest_first, verdict, domain || prefix AS rule)) AS best"
        best_matches = (
            candidate_rules.filter("startswith(path, prefix)")
            .groupBy("host", "path")
            .agg(expr(best_match_expr))
        )
        verdict_lookup = JoinLookup(
            best_matches.select("host", "path", "best.rule", "best.verdict"),
            ["host", "path"],
        )
        return verdict_lookup.join(parsed, "left")
