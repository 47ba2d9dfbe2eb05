"""Rule-based URL filtering that propagates blocks through redirects and canonical links.

Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.literals import constant_array
from tillhouse.llm.columns import ascii_lower, let, pack, unpack
from tillhouse.llm.components import connected_components
from tillhouse.operators.frames import materialize
from tillhouse.operators.lookup import salted_join

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

_INERT_HTML = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*"""
_CANONICAL_TARGET = r"""\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?"""
_REFRESH_TARGET = r"""\burl\s*=\s*["']?([^"'\s<>]+)"""


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which don't distinguish pages. Return null without a host."""
    normalized_url = F.concat(
        F.lit("://"), url_host(url), url_path(url), _extract_url_part(url, 3)
    )
    return F.when(_extract_url_part(url, 1) != "", normalized_url)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def find_matching_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct, or null. Ties resolve in favour of allow."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    rule_dicts = (
        rule._replace(host=rule.host.lower())._asdict() for rule in sorted_rules
    )
    rule_array = constant_array(
        rule_dicts, "struct<verdict:string,host:string,path:string>"
    )

    def find_best_match(url_parts: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            in_domain = url_parts["dotted"].endswith(F.concat(F.lit("."), rule["host"]))
            return in_domain & url_parts["path"].startswith(rule["path"])

        return F.get(F.filter(rule_array, matches_url), 0)

    dotted_host = F.concat(F.lit("."), url_host(url))
    return let(
        F.struct(dotted_host.alias("dotted"), url_path(url).alias("path")),
        find_best_match,
    )


def extract_aliases(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return edges from each page's ``url`` to its canonical link or meta refresh ``target``.

    Tags inside comments and scripts are ignored. Relative targets are resolved against the page's
    URL, but ``..`` segments are not collapsed. Pages with null HTML produce no edges.
    """
    cleaned_html = F.regexp_replace(html_col, _INERT_HTML, "")
    patterns = _CANONICAL_TAG + _CANONICAL_TARGET, _REFRESH_TAG + _REFRESH_TARGET
    targets = let(
        cleaned_html,
        lambda html: F.array(*(F.regexp_extract(html, p, 1) for p in patterns)),
    )
    candidate_pages = pages.filter(F.col(html_col).rlike("(?i)canonical|refresh"))
    links = candidate_pages.select(
        F.col(url_col).alias("url"), F.explode(targets).alias("target")
    )
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return links.filter("target != ''").select(
        "url", _resolve(target, F.col("url")).alias("target")
    )


def _resolve(target: Column, base_url: Column) -> Column:
    origin = F.concat(
        F.substring_index(base_url, "://", 1), F.lit("://"), url_host(base_url)
    )
    base_dir = F.regexp_extract(url_path(base_url), "^(.*)/", 1)
    prefix = first_match(
        [
            (target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit("")),
            (
                target.startswith("//"),
                F.concat(F.substring_index(base_url, "://", 1), F.lit(":")),
            ),
            (target.startswith("/"), origin),
            (target.startswith("?"), F.concat(origin, url_path(base_url))),
            (target.startswith("#"), F.substring_index(base_url, "#", 1)),
        ],
        F.concat(origin, base_dir, F.lit("/")),
    )
    return F.concat(prefix, F.regexp_replace(target, r"^\./", ""))


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], aliases: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``aliases`` has two columns of URLs that point to the same content: crawl redirects, the output
    of ``extract_aliases``, or both. Transitively linked URLs are equivalent, whether or not they
    appear in ``pages``. A page that matches a rule gets that rule's verdict, so an explicit allow
    overrides any blocked alias. Any other page is allowed unless a rule blocks an equivalent URL;
    the blocked URL that sorts first is reported as its ``blocked_alias``.

    All rows are returned, including duplicates. A URL that is null or lacks ``://`` has an empty
    host and path, no rule and no alias, and is allowed. Existing columns with the output names are
    replaced; all others are preserved. Rules are embedded in the query plan, which scales to a few
    thousand rules.
    """
    packed = pack(pages, url=F.col(url_col), node=normalize_url(F.col(url_col)))
    pages_with_ids = packed.withColumn("place", F.monotonically_increasing_id())
    blocked_aliases = _find_blocked_aliases(aliases, rules)
    joined = salted_join(
        pages_with_ids,
        blocked_aliases,
        ["node"],
        "place",
        packed.groupBy("node").count(),
    )

    rule = F.col("rule")
    blocked_alias = F.when(rule.isNull(), F.substr("blocked", F.lit(len("://") + 1)))
    return unpack(
        joined.withColumn("rule", find_matching_rule(F.col("url"), rules)),
        host=url_host(F.col("url")),
        path=url_path(F.col("url")),
        rule=F.concat(rule["host"], rule["path"]),
        verdict=F.coalesce(
            rule["verdict"], F.nvl2("blocked", F.lit("block"), F.lit("allow"))
        ),
        blocked_alias=blocked_alias,
    )


def _find_blocked_aliases(aliases: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each normalized URL (``node``) whose connected component has a ``blocked`` URL."""
    edges = aliases.toDF("a", "b").select(
        normalize_url(F.col("a")), normalize_url(F.col("b"))
    )
    node_components = connected_components(edges)
    is_blocked = find_matching_rule(F.col("node"), rules)["verdict"] == "block"
    component_stats = node_components.groupBy("component").agg(
        F.min(F.when(is_blocked, F.col("node"))).alias("blocked"),
        F.count("*").alias("count"),
    )
    component_stats = materialize(component_stats.filter("blocked IS NOT NULL"))
    blocked_nodes = salted_join(
        node_components,
        component_stats,
        ["component"],
        "node",
        component_stats,
        "inner",
    )
    return blocked_nodes.select("node", "blocked")
