"""Allow or block URLs using explicit rules, falling back to host reputation in the link graph.

Trust propagates from trusted hosts along outgoing links (TrustRank; Gyöngyi et al., 2004), and
distrust propagates backwards from blocked hosts (Anti-TrustRank; Krishnan and Raj, 2006).
Implemented entirely with Spark SQL expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold import scratch
from kinfold.errors import InvalidCall
from kinfold.operators.joins import find_hot_keys, lookup

ALLOW, BLOCK = "allow", "block"
# Captures the host from each anchor tag whose href includes one.
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule matching the prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for rank propagation and the blocking threshold.

    Each seed starts with rank 1, and each hop scales the rank by `damping`. Iteration stops once the
    propagated rank drops to the fraction `tolerance` of the total seed rank. A host is blocked if its
    distrust is at least `min_distrust` and exceeds its trust. Distrust is diluted when many hosts link
    to the same hub, so a host is also blocked if its exposure (see `compute_host_exposure`) meets that
    threshold and its trust does not exceed its distrust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.1

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise InvalidCall(
                "rank settles only with a damping below 1 and a tolerance above 0"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `trust`, `distrust` and `verdict` to rows with `url` and `html` columns.

    The longest matching rule applies, with block rules winning ties. A host is a seed if the rules give
    a majority of its pages the same verdict. Pages with no matching rule are classified using
    `compute_host_ranks` and `compute_host_exposure`, so pages unreachable from any seed are allowed.
    A null URL, or one without `://`, has an empty host and path and no links. Null HTML has no links.
    Duplicate rows are preserved and each is classified.
    """
    pages_with_rules = apply_url_rules(pages, rules)
    n_allowed, n_blocked = (
        F.count_if(F.col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    majority_vote = F.when(2 * n_allowed > F.count("*"), True).when(
        2 * n_blocked > F.count("*"), False
    )
    seeds = scratch.save(
        pages_with_rules.groupBy("host").agg(majority_vote.alias("trusted")).dropna()
    ).rows
    links = scratch.save(extract_host_links(pages)).rows
    host_scores = compute_host_ranks(links, seeds, config).join(
        compute_host_exposure(links, seeds, config), "host", "full"
    )
    trust = F.col("trust")
    distrust = F.col("distrust")
    threshold = config.min_distrust
    is_distrusted = ((distrust >= threshold) & (distrust > trust)) | (
        (F.col("exposure") >= threshold) & (distrust >= trust)
    )
    flag_column = "_" + max(pages_with_rules.columns, key=len)
    host_scores = scratch.save(
        host_scores.fillna(0.0).select(
            "host", trust, distrust, is_distrusted.alias("is_distrusted")
        )
    )
    host_scores = host_scores.view(
        host_scores.rows.withColumnRenamed("is_distrusted", flag_column)
    )

    scored_pages = lookup(
        pages_with_rules.drop("trust", "distrust"), host_scores, ["host"], "left"
    ).fillna(0.0, ["trust", "distrust"])
    fallback_verdict = F.when(F.col(f"`{flag_column}`"), BLOCK).otherwise(ALLOW)
    return scored_pages.withColumn(
        "verdict", F.coalesce("verdict", fallback_verdict)
    ).drop(flag_column)


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the best matching `rule` and its `verdict` (null if none)."""
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise InvalidCall(f"a rule must {ALLOW} or {BLOCK}, not {unknown_verdicts}")
    path = F.coalesce(F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1), F.lit(""))
    parsed_pages = pages.withColumns(
        {"host": _extract_host(F.col("url")), "path": path}
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        host = rule.host.lower()
        is_match = F.concat(F.lit("."), "host").endswith("." + host) & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, rule_struct)
    return parsed_pages.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct host-to-host links as `src` and `dst`, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINK_HOST_PATTERN), 1)
    )
    links = pages.select(
        _extract_host(F.col("url")).alias("src"), F.explode(targets).alias("dst")
    )
    links = links.withColumn("dst", _lower_ascii(F.col("dst")))
    return links.filter(
        (F.col("src") != "") & (F.col("src") != F.col("dst"))
    ).distinct()


def compute_host_ranks(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reached. `seeds` has `host` and boolean `trusted`.

    Both scores are personalised PageRanks, computed as the sum of the contributions after 0, 1, 2, ...
    hops, so each iteration propagates and writes only the rank delta. Dangling hosts (those with no
    outgoing edges) do not redistribute their rank.
    """
    forward_edge = F.struct(
        F.lit(True).alias("trusted"),
        F.col("src").alias("host"),
        F.col("dst").alias("to"),
    )
    reverse_edge = F.struct(
        F.lit(False).alias("trusted"),
        F.col("dst").alias("host"),
        F.col("src").alias("to"),
    )
    join_keys = ["trusted", "host"]
    edges = scratch.save(
        links.select(F.inline(F.array(forward_edge, reverse_edge)))
    ).rows
    out_degrees = scratch.save(edges.groupBy(join_keys).count()).rows
    get_hot_keys = cache(partial(find_hot_keys, edges, join_keys))
    trust = F.sum(F.when(F.col("trusted"), F.col("rank")).otherwise(0.0))
    distrust = F.sum(F.when(F.col("trusted"), 0.0).otherwise(F.col("rank")))

    def materialize_delta(ranks: DataFrame) -> scratch.MaterializedTable:
        rank_per_link = config.damping * F.col("rank") / F.col("count")
        contributions = ranks.join(out_degrees, join_keys, "left").select(
            *join_keys, "rank", rank_per_link.alias("per_link")
        )
        return scratch.save(contributions, trust=trust, distrust=distrust)

    deltas = [
        materialize_delta(
            seeds.select(join_keys).dropna().distinct().withColumn("rank", F.lit(1.0))
        )
    ]
    while deltas[-1].n_rows and any(
        residual > config.tolerance * deltas[0].measures[metric]
        for metric, residual in deltas[-1].measures.items()
    ):
        messages = lookup(edges, deltas[-1], join_keys, hot_keys=get_hot_keys)
        deltas.append(
            materialize_delta(
                messages.groupBy("trusted", F.col("to").alias("host")).agg(
                    F.sum("per_link").alias("rank")
                )
            )
        )
    return (
        scratch.read_materialized_tables(deltas)
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
    )


def compute_host_exposure(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `exposure`, the probability that a random walk from a `host` ends at a blocked seed.

    The walk follows a random link with probability `damping` and stops at the first seed. The score
    therefore depends on a host's outgoing links, not on the in-degree of their targets. Contributions
    are summed over walk lengths until no host gains more than `tolerance`. Unexposed hosts are omitted.
    """
    edges = scratch.save(
        links.join(seeds.select(F.col("host").alias("src")), "src", "left_anti")
    ).rows
    out_degrees = scratch.save(edges.groupBy("src").count()).rows
    get_hot_keys = cache(partial(find_hot_keys, edges, ["dst"]))
    materialize_delta = partial(scratch.save, most=F.max("exposure"))
    blocked_seeds = (
        seeds.filter(~F.col("trusted"))
        .select(F.col("host").alias("dst"))
        .dropna()
        .distinct()
    )
    deltas = [materialize_delta(blocked_seeds.withColumn("exposure", F.lit(1.0)))]
    while deltas[-1].n_rows and deltas[-1].measures["most"] > config.tolerance:
        exposure_sums = (
            lookup(edges, deltas[-1], ["dst"], hot_keys=get_hot_keys)
            .groupBy("src")
            .agg(F.sum("exposure").alias("sum"))
        )
        exposure = config.damping * F.col("sum") / F.col("count")
        deltas.append(
            materialize_delta(
                exposure_sums.join(out_degrees, "src").select(
                    F.col("src").alias("dst"), exposure.alias("exposure")
                )
            )
        )
    return (
        scratch.read_materialized_tables(deltas)
        .groupBy(F.col("dst").alias("host"))
        .agg(F.sum("exposure").alias("exposure"))
    )


def _extract_host(url: Column) -> Column:
    return F.coalesce(_lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
