"""URL filtering with allow and block rules. Blocks propagate to every alias of a blocked URL.

Each lookup table is materialized before its join, so Spark knows its size and broadcasts it only if it is small.
Otherwise both sides are shuffled, and AQE handles skew from a hot host, URL or component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    least,
    left,
    lit,
    lower,
    nullif,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from ridgepole.llm.components import connected_components
from ridgepole.llm.relational import let, null_to_empty
from ridgepole.llm.urls import normalize_url, url_host
from ridgepole.sources.scratch import Scratch

ALLOW = "allow"
BLOCK = "block"


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    scratch: Scratch,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return each page's key, `host`, `path`, `rule`, `verdict` and `blocked_alias`.

    A rule (`verdict`, `host`, `path`) matches URLs on its host or any subdomain by path prefix. The longest combined
    host and path takes precedence, with ties going to allow. A matching rule is final, so an explicit allow overrides
    any alias. An unmatched page is blocked if `aliases` (`source`, `target`), such as redirects and canonical links,
    connect it in either direction to a URL blocked by a rule, whether or not that URL was crawled. The minimum such
    URL is its `blocked_alias`. Allows do not propagate, since linking to a trusted site would then unblock a page.

    A URL that is null or has no `://` has an empty host and path, no rule and no alias, and is allowed. A null rule
    path is treated as empty. Rules without a host or a known verdict are ignored, as are aliases without a host. Null
    and duplicate keys pass through, and other input columns are ignored.
    """
    rules = scratch.pin(_clean_rules(rules))
    edges = aliases.select(
        normalize_url("source").alias("left"), normalize_url("target").alias("right")
    )
    components = connected_components(
        edges.filter("left.host <> '' AND right.host <> ''"), scratch
    )
    components = components.withColumnRenamed("node", "address")
    page_urls = pages.select(col(key).alias("key"), normalize_url(url).alias("address"))
    all_urls = (
        page_urls.select("address").unionByName(components.select("address")).distinct()
    )
    rule_matches = scratch.pin(_match_rules(all_urls, rules, scratch))

    directly_blocked = components.join(
        rule_matches.filter(col("verdict") == BLOCK), "address"
    )
    blocked_components = scratch.pin(
        directly_blocked.groupBy("component").agg(F.min("address").alias("cause"))
    )
    propagated_blocks = scratch.pin(
        components.join(blocked_components, "component").select("address", "cause")
    )
    evaluated = page_urls.join(
        rule_matches.join(propagated_blocks, "address", "full"), "address", "left"
    )

    is_blocked_by_alias = col("rule").isNull() & col("cause").isNotNull()
    blocked_alias = concat_ws(
        "?", concat("cause.host", "cause.path"), nullif("cause.query", lit(""))
    )
    return evaluated.select(
        col("key").alias(key),
        "address.host",
        "address.path",
        "rule",
        when(is_blocked_by_alias, BLOCK)
        .otherwise(coalesce("verdict", lit(ALLOW)))
        .alias("verdict"),
        when(is_blocked_by_alias, blocked_alias).alias("blocked_alias"),
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    domain = url_host(concat(lit("://"), "host")).alias("domain")
    cleaned = rules.select(
        lower("verdict").alias("verdict"), domain, null_to_empty("path").alias("prefix")
    )
    return cleaned.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("domain") != "")
    ).distinct()


def _match_rules(urls: DataFrame, rules: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each URL that matches a rule.

    Each path is truncated to only the prefix lengths used by its domains' rules and then matched with an equi-join, so
    the cost does not grow with the number of rules on a host.
    """
    prefix_lengths = scratch.pin(
        rules.groupBy("domain").agg(collect_set(F.length("prefix")).alias("lengths"))
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = urls.select(
        "address",
        explode(_domain_suffixes(col("address.host"), max_labels)).alias("domain"),
    )
    prefixes = transform("lengths", lambda length: left("address.path", length))
    candidates = domains.join(prefix_lengths, "domain").select(
        "address", "domain", explode(prefixes).alias("prefix")
    )
    rule = concat("domain", "prefix")
    best_match = F.max(
        struct(F.length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict")
    )
    matched = (
        candidates.join(rules, ["domain", "prefix"])
        .groupBy("address")
        .agg(best_match.alias("strongest"))
    )
    return matched.select("address", "strongest.rule", "strongest.verdict")


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's domain suffixes of up to `max_labels` labels, since longer ones cannot match a rule."""

    def build_suffixes(labels: Column) -> Column:
        counts = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            counts, lambda count: concat_ws(".", F.slice(labels, -count, count))
        )

    return let(split(host, r"\."), build_suffixes)
