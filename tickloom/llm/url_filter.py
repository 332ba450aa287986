"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Trust propagates from trusted seeds along the links between hosts, using personalised PageRank.
Distrust propagates from blocked seeds along reversed links, since a host controls its outbound
links but not its inbound ones. A host is blocked if its distrust reaches a threshold and exceeds
its trust.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.graphs import personalised_pagerank
from tickloom.llm.tables import aggregate_by_key, unused_column_name, materialize
from tickloom.runtime import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
# Maximum number of labels in a domain name.
_MAX_LABELS = 127


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for host reputation propagation. Scores are in units of one seed's injected mass.

    With ``domain_ties``, a host and its parent domain are linked in both directions, so that a
    site's subdomains share their reputation.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.5
    domain_ties: bool = True


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    The verdict comes from the matching rule, falling back to the host's verdict. Reputation is
    seeded by hosts where the rules allow or block a majority of pages. ``seeds``, a DataFrame of
    ``host`` and ``verdict``, extends and overrides these; a host listed with both is blocked.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed, as are unknown
    hosts. A name with over 127 labels is not a valid domain, so its last 127 labels are used as its
    parent. Null HTML has no links, and links are deduplicated. The HTML is scanned once in full and
    is shuffled only if the caller retains it and the host table is too large to broadcast. In that
    case, the skewed partitions of very large hosts are split across tasks.
    """
    urls = parse_urls(pages)
    host_rules = materialize(_rules_by_host(urls, rules))
    merged_seeds = _apply_seed_overrides(
        _derive_seeds_from_rules(urls, rules, host_rules), seeds
    )
    reputation = compute_host_reputation(
        host_edges(pages, config.domain_ties), merged_seeds, config
    )
    temp_col = unused_column_name(urls)
    hosts = host_rules.join(reputation, "host", "full").select(
        "host", F.struct("*").alias(temp_col)
    )

    host_info = F.col(temp_col)
    rule = _first_matching_rule(host_info["rules"])
    output_cols = {
        "rule": rule["rule"],
        "verdict": F.coalesce(rule["verdict"], host_info["verdict"], F.lit(ALLOW)),
        **{name: F.zeroifnull(host_info[name]) for name in ("trust", "distrust")},
    }
    joined_df = urls.join(broadcast_if_small(materialize(hosts)), "host", "left")
    return joined_df.withColumns(output_cols).drop(temp_col)


def parse_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` (without the query string or fragment)."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.regexp_extract(url, _URL_PATTERN, 1)
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def host_edges(pages: DataFrame, domain_ties: bool = True) -> DataFrame:
    """Return distinct (``src``, ``dst``) hyperlink and parent-domain edges, without self-loops."""
    urls = parse_urls(pages).filter(F.col("host") != "")
    linked_hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_LINK_HOST_PATTERN)
    )
    links = urls.select(
        F.col("host").alias("src"), F.explode_outer(linked_hosts).alias("dst")
    )
    edges = links.withColumn("dst", _ascii_lower(F.col("dst")))
    if domain_ties:
        hostnames = (
            urls.select("host").distinct().filter(~F.col("host").rlike(r"^[0-9.:]+$"))
        )
        domains = hostnames.select(
            F.explode(_domain_suffixes(F.col("host"))).alias("src")
        )
        suffix = F.regexp_extract("src", r"^[^.]*\.([^.]+\..+)", 1)
        parent = F.substring_index(suffix, ".", -_MAX_LABELS)
        parent_edges = domains.withColumn("dst", parent).filter(F.col("dst") != "")
        edges = edges.union(parent_edges).union(parent_edges.select("dst", "src"))
    return edges.filter(F.col("src") != F.col("dst")).distinct()


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for each host reachable from a seed."""
    bidirectional = F.stack(
        F.lit(2), F.lit(ALLOW), "src", "dst", F.lit(BLOCK), "dst", "src"
    )
    ranks = personalised_pagerank(
        edges.select(bidirectional.alias("graph", "src", "dst")),
        seeds.select(F.col("verdict").alias("graph"), F.col("host").alias("node")),
        config.damping,
        config.steps,
    )

    def sum_ranks(verdict: str) -> Column:
        # Round so that floating-point summation order cannot break a tie.
        return F.round(
            F.sum(F.when(F.col("graph") == verdict, F.col("rank")).otherwise(0.0)), 10
        )

    scores = ranks.groupBy(F.col("node").alias("host")).agg(
        sum_ranks(ALLOW).alias("trust"), sum_ranks(BLOCK).alias("distrust")
    )
    return scores.withColumn("verdict", _host_verdict(config))


def _host_verdict(config: PropagationConfig) -> Column:
    distrust = F.col("distrust")
    is_blocked = (distrust >= config.min_distrust) & (distrust > F.col("trust"))
    return F.when(is_blocked, BLOCK).otherwise(ALLOW)


def _rules_by_host(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, longest first; block wins ties."""
    domain = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(domain, path)
    entry = F.struct(
        F.length(rule_name), "verdict", rule_name.alias("rule"), path.alias("path")
    )
    entries = rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (domain != "")).select(
        domain.alias("domain"), entry.alias("entry")
    )
    hosts = urls.select("host").distinct()
    matched_df = hosts.withColumn(
        "domain", F.explode(_domain_suffixes(F.col("host")))
    ).join(entries, "domain")
    return matched_df.groupBy("host").agg(
        F.sort_array(F.collect_set("entry"), False).alias("rules")
    )


def _first_matching_rule(rules: Column) -> Column:
    return F.get(
        F.filter(rules, lambda rule: F.col("path").startswith(rule["path"])), 0
    )


def _derive_seeds_from_rules(
    urls: DataFrame, rules: DataFrame, host_rules: DataFrame
) -> DataFrame:
    """Return the hosts where the rules give a majority of pages the same ``verdict``.

    Page counts are pre-aggregated before the join, with paths truncated to the longest rule path.
    """

    def has_majority(verdict: str) -> Column:
        matched_count = F.when(
            _first_matching_rule(F.col("rules"))["verdict"] == verdict, F.col("count")
        )
        return 2 * F.sum(matched_count) > F.sum("count")

    max_path_len = rules.select(F.max(F.length("path"))).first()[0] or 0
    prefix_counts = urls.groupBy(
        "host", F.substring("path", 1, max_path_len).alias("path")
    ).count()
    verdict = F.when(has_majority(BLOCK), BLOCK).when(has_majority(ALLOW), ALLOW)
    joined_df = prefix_counts.join(broadcast_if_small(host_rules), "host")
    return aggregate_by_key(joined_df, ["host"], verdict=verdict).dropna()


def _apply_seed_overrides(
    derived_seeds: DataFrame, overrides: DataFrame | None
) -> DataFrame:
    if overrides is None:
        return derived_seeds
    valid_df = overrides.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    by_host = valid_df.groupBy(_ascii_lower(F.col("host")).alias("host"))
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    explicit_seeds = by_host.agg(verdict.alias("verdict"))
    return derived_seeds.join(explicit_seeds, "host", "anti").union(explicit_seeds)


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the host and all its parent domains."""
    num_labels = F.least(F.size(F.split(host, r"\.")), F.lit(_MAX_LABELS))
    suffixes = F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    return F.array_union(suffixes, F.array(host))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
