"""Rule-based URL filtering that propagates blocks to a page's aliases.

Redirects and canonical links group URLs into connected components that serve the same content. A URL that matches no
rule is blocked if its component contains a blocked URL. An explicitly allowed URL is never blocked and does not
propagate blocks, so an allowed login page that many sites redirect to does not merge their components.
"""

import html
from collections.abc import Iterable, Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.sql import named_columns
from wakeline.llm.texts import sanitize_text
from wakeline.plans.components import connected_components
from wakeline.plans.groups import join_totals
from wakeline.plans.scratch import materialize, scratch_scope

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Captures the host, path and query after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only so that tags inside them are skipped.
_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
_IS_CANONICAL = r"""(?is)^link.*\srel\s*=\s*["']?canonical\b"""
_IS_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?([^"'\s]+)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""

# Patterns stripped to infer a canonical URL: mirror host prefixes and tracking parameters.
_MIRROR_PREFIX = r"(?i)^([^/?#]*://)(?:www|m|amp)\.(?=[^./?#]+\.)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&#]*&?"
_DANGLING_SEPARATOR = r"[?&](?=#|\z)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``judge_urls`` from ``(action, host, path)`` tuples."""
    schema = pa.schema(dict.fromkeys(["action", "host", "path"], pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` for each canonical link and meta refresh anywhere in a page's ``html``.

    Targets are resolved against the page's ``url``. Pages without a URL or HTML, and malformed targets, are skipped.
    """

    def extract_target(tag: Column) -> Column:
        canonical = F.when(tag.rlike(_IS_CANONICAL), F.regexp_extract(tag, _HREF, 1))
        return canonical.when(
            tag.rlike(_IS_REFRESH), F.regexp_extract(tag, _REFRESH_URL, 1)
        )

    def resolve_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = map(
                _resolve_url, batch["source"].to_pylist(), batch["target"].to_pylist()
            )
            yield pa.record_batch(
                {"source": batch["source"], "target": pa.array(targets, pa.string())}
            ).drop_null()

    targets = F.transform(F.regexp_extract_all("html", F.lit(_TAGS), 1), extract_target)
    links = pages.filter("url IS NOT NULL").select(
        sanitize_text("url").alias("source"), F.explode(targets).alias("target")
    )
    return links.filter("target != ''").mapInArrow(
        resolve_targets, "source string, target string"
    )


def infer_alias_links(pages: DataFrame) -> DataFrame:
    """Link each ``url`` with a mirror prefix (such as ``www.``) or tracking parameters to the URL without them."""
    target = F.regexp_replace("url", _MIRROR_PREFIX, "$1")
    for pattern in (_TRACKING_PARAMETER, _DANGLING_SEPARATOR):
        target = F.regexp_replace(target, pattern, "")
    return pages.select(F.col("url").alias("source"), target.alias("target")).filter(
        "source != target"
    )


@scratch_scope()
def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block the ``url`` of each page.

    A rule (``action`` allow or block, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix.
    The longest matching rule applies, and allow takes precedence in a tie. Rules with a null field or an unknown action
    are ignored. ``links`` (``source``, ``target``) are undirected and may pass through URLs that are not in ``pages``.
    URLs that differ only in scheme, fragment or host case are treated as equal.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Duplicate rows are
    kept, and other columns are ignored. The result is materialized; intermediate link and component tables are deleted.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (host and path of the applied rule, if any), ``verdict``, and
        ``blocked_alias``: for a page blocked without a matching rule, a blocked URL in the same component.
    """
    pages = pages.select("page_id", _normalize_url("url").alias("address"))
    links = materialize(
        links.select(
            *(
                _normalize_url(url_col).alias(url_col)
                for url_col in ("source", "target")
            )
        ),
        "links",
    ).dropna()
    addresses = pages.select("address").union(
        links.selectExpr("explode(array(source, target))")
    )
    rule_matches = materialize(_match_rules(addresses, rules), "ruled")

    for url_col in ("source", "target"):
        links = links.join(
            rule_matches.filter("action = 'allow'").selectExpr(f"address AS {url_col}"),
            url_col,
            "left_anti",
        )
    components = connected_components(links, "source", "target")
    components = components.selectExpr(
        "explode(array(node, component)) AS address", "component"
    ).distinct()
    blocked_components = (
        components.join(rule_matches, "address")
        .groupBy("component")
        .agg(*named_columns(blocked_alias="min(address)"))
    )
    aliases = join_totals(components, blocked_components, ["component"])

    verdicts = (
        pages.join(rule_matches, "address", "left")
        .join(aliases, "address", "left")
        .select(
            "page_id",
            *(
                F.coalesce(_part("address", group), F.lit("")).alias(name)
                for group, name in ((1, "host"), (2, "path"))
            ),
            "rule",
            *named_columns(
                verdict="coalesce(action, if(blocked_alias IS NULL, 'allow', 'block'))",
                blocked_alias="if(rule IS NULL, blocked_alias, NULL)",
            ),
        )
    )
    return materialize(verdicts, "verdicts", is_result=True)


def _resolve_url(base: str, target: str) -> str | None:
    with suppress(ValueError):
        return urljoin(base, html.unescape(target))
    return None


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL to its lowercased host followed by its path and query, or null if it has no ``://``."""
    host, path, query = (
        F.regexp_extract(url_col, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return F.when(
        F.col(url_col).contains("://"),
        F.concat(F.translate(host, _UPPER, _LOWER), path, query),
    )


def _part(address_col: str, group: int) -> Column:
    return F.regexp_extract(address_col, _URL_PARTS.removeprefix("://"), group)


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and ``action`` per matched ``address``. Joins on parent domains to scale to many rules."""
    rules = rules.filter("action IN ('allow', 'block')").select(
        F.translate("host", _UPPER, _LOWER).alias("domain"),
        F.col("path").alias("prefix"),
        "action",
    )
    max_depth = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    candidates = addresses.select(
        "address", _part("address", 1).alias("host"), _part("address", 2).alias("path")
    )
    candidates = candidates.withColumn("domain", F.explode(domains))
    matches = candidates.join(rules, "domain").filter("startswith(path, prefix)")
    best_match = (
        "min(struct(-length(domain || prefix), action, domain || prefix AS rule))"
    )
    return matches.groupBy("address").agg(
        *named_columns(rule=f"{best_match}.rule", action=f"{best_match}.action")
    )
