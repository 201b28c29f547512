"""URL filtering with explicit rules, falling back to an empirical-Bayes host reputation when no rule matches.

A host's share of good pages has a hierarchical beta prior: each host is centred on its registered domain, each domain
on its suffix, and each suffix on the whole crawl. The prior strength at each level is estimated from the variance
between siblings. Hosts with few or no labelled pages are therefore shrunk towards their parent's estimate, while hosts
with many are scored mostly on their own data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigwatch.functions.expressions import (
    derive,
    to_aliased_columns,
    get_unique_column_name,
)
from sigwatch.operators.lookup import join_lookup
from sigwatch.sources.scratch import materialize

LEVELS = ("site", "domain", "suffix")
# Labels that form a public suffix together with a two-letter country code, as in co.uk.
SECOND_LEVEL_DOMAINS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# Prior strength, as a pseudo-count of pages. The default applies to levels with no siblings to compare.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0


class Rule(NamedTuple):
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Reputation:
    """Fitted reputation model: the ``pages`` and ``good`` counts and the prior strength for each hierarchy level."""

    counts: dict[str, DataFrame]
    strengths: dict[str, float]
    good_share: float
    suffixes: Sequence[str] = ()

    def posteriors(self, hosts: DataFrame) -> DataFrame:
        """Return each ``host`` with the beta posterior ``mean`` and ``weight`` (in pages) of its good-page share."""
        df = _with_host_hierarchy(hosts, self.suffixes)
        for level in LEVELS:
            level_counts = self.counts[level].selectExpr(
                level, f"pages AS {level}_pages", f"good AS {level}_good"
            )
            df = join_lookup(df, level_counts, [level], spread_by="host").fillna(
                0.0, [f"{level}_pages", f"{level}_good"]
            )

        mean = F.lit(self.good_share)
        for level, child in reversed(list(zip(LEVELS, (None, *LEVELS)))):
            pages = F.col(f"{level}_pages")
            good = F.col(f"{level}_good")
            if child:
                # Exclude the child's own pages from its prior to avoid double counting.
                discount = _evidence_weight(
                    F.col(f"{child}_pages"), self.strengths[child]
                )
                pages = pages - discount * F.col(f"{child}_pages")
                good = good - discount * F.col(f"{child}_good")
            weight = pages + self.strengths[level]
            mean = (good + self.strengths[level] * mean) / weight
        return df.select("host", mean.alias("mean"), weight.alias("weight"))


def extract_host(url_col: str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if missing."""
    raw_host = F.coalesce(F.regexp_extract(url_col, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(raw_host, ascii_uppercase, ascii_lowercase)


def extract_path(url_col: str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if missing."""
    return F.coalesce(F.regexp_extract(url_col, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fit_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> Reputation:
    """Fit a reputation model on ``url`` and the boolean label ``good``. Rows without a host or label are ignored.

    ``suffixes`` lists additional two-label public suffixes, such as those of hosting platforms.
    """
    labelled = outcomes.select(extract_host("url").alias("host"), "good").where(
        "host != '' AND good IS NOT NULL"
    )
    host_counts = labelled.groupBy("host").agg(
        *to_aliased_columns(pages="double(count(*))", good="double(count_if(good))")
    )
    evidence = _with_host_hierarchy(host_counts, suffixes)
    counts = {}
    strengths = {}
    sum_exprs = to_aliased_columns(
        pages="coalesce(sum(pages), 0)", good="coalesce(sum(good), 0)"
    )
    for depth, level in enumerate(LEVELS):
        counts[level] = materialize(evidence.groupBy(*LEVELS[depth:]).agg(*sum_exprs))
        strengths[level] = _estimate_prior_strength(counts[level], LEVELS[depth + 1 :])
        discount = _evidence_weight(F.col("pages"), strengths[level])
        evidence = counts[level].withColumns(
            {name: F.col(name) * discount for name in ("pages", "good")}
        )
    pages, good = evidence.agg(*sum_exprs).first()
    return Reputation(counts, strengths, (good + 1) / (pages + 2), tuple(suffixes))


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.9,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``good_share`` and ``good_share_bound``.

    The longest matching rule applies, with ties going to the first. If none matches, a page is blocked when the upper
    posterior bound at ``confidence`` is below ``min_good_share``. A null URL, or one without ``://``, has an empty host
    and path and is treated as an unknown host. Duplicate rows are preserved, empty input gives empty output, and
    existing columns with the same names as the added ones are overwritten.
    """
    salt_col = get_unique_column_name(pages, "_spread")
    parsed = pages.withColumns(
        {
            "host": extract_host(url_col),
            "path": extract_path(url_col),
            salt_col: F.spark_partition_id(),
        }
    )
    # The Wilson interval on the posterior's pseudo-counts accounts for the skew of the beta distribution.
    z = NormalDist().inv_cdf(confidence)
    margin = f"{z}D * sqrt(weight * mean * (1 - mean) + {z * z / 4}D)"
    upper_bound = f"(weight * mean + {z * z / 2}D + {margin}) / (weight + {z * z}D)"
    posteriors = reputation.posteriors(materialize(parsed.select("host").distinct()))
    host_scores = materialize(
        posteriors.select(
            "host", *to_aliased_columns(good_share="mean", good_share_bound=upper_bound)
        )
    )

    matched_rule = F.lit(None).cast("string")
    verdict = F.when(F.col("good_share_bound") < min_good_share, "block").otherwise(
        "allow"
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matched_rule = F.coalesce(
        *(F.when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules),
        matched_rule,
    )
    verdict = F.coalesce(
        *(F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules), verdict
    )
    scored = join_lookup(
        parsed.drop("good_share", "good_share_bound"),
        host_scores,
        ["host"],
        spread_by=salt_col,
    )
    return scored.withColumns({"rule": matched_rule, "verdict": verdict}).drop(salt_col)


def _matches_rule(rule: Rule) -> Column:
    host = F.col("host")
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
        "path"
    ).startswith(rule.path)


def _with_host_hierarchy(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (the host without user info, port or trailing dot), its registered ``domain`` and its ``suffix``."""
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")

    def last_labels(n: int) -> Column:
        return F.substring_index("site", ".", -n)

    is_ip_address = F.col("site").rlike(r"^(\[|[0-9.]+\z)")
    has_two_label_suffix = last_labels(2).rlike(
        rf"^({'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}\z"
    ) | last_labels(2).isin(*suffixes)
    return hosts.withColumn("site", site).withColumns(
        {
            "domain": F.when(is_ip_address, F.col("site"))
            .when(has_two_label_suffix, last_labels(3))
            .otherwise(last_labels(2)),
            "suffix": F.when(is_ip_address, "[address]")
            .when(has_two_label_suffix, last_labels(2))
            .otherwise(last_labels(1)),
        }
    )


def _evidence_weight(pages: Column, strength: float) -> Column:
    """Return the weight of each page in the parent level's counts, so that a large host cannot dominate its siblings."""
    return (strength + 1) / (strength + pages)


def _estimate_prior_strength(
    level_counts: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the beta-binomial prior strength by the method of moments, pooled over all sibling groups."""
    group_stats = level_counts.groupBy(*parent_cols).agg(
        *to_aliased_columns(
            freedom="count(*) - 1",
            variance="sum(good) / sum(pages) * (1 - sum(good) / sum(pages))",
            scatter="sum(good * good / pages) - pow(sum(good), 2) / sum(pages)",
            leverage="sum(pages) - sum(pages * pages) / sum(pages)",
        )
    )
    moment_terms = derive(
        group_stats,
        excess="scatter - variance * freedom",
        scale="variance * (leverage - freedom)",
    )
    excess, scale = (
        moment_terms.where("freedom > 0").agg(F.sum("excess"), F.sum("scale")).first()
    )
    if not scale or scale < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(MAX_STRENGTH, max(MIN_STRENGTH, scale / excess - 1))
        if excess > 0
        else MAX_STRENGTH
    )
