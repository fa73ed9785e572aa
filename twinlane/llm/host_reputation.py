"""Empirical Bayes reputation scores for web hosts, based on the fraction of their pages labelled bad.

The hierarchy is host, registered domain, public suffix and finally the whole web. At each level, a node's bad rate
is drawn from a beta distribution centred on its parent's rate. The variance among siblings is estimated from all
outcomes. Hosts with many labelled pages are scored on those pages; hosts with few or none shrink toward their parent.
"""

import math
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_replace,
    sqrt,
    substring_index,
    when,
)

from twinlane.operators.joins import skew_aware_left_join
from twinlane.sources.scratch import materialize

# Common multi-label public suffixes. Pass the full Public Suffix List for complete coverage.
COMMON_SUFFIXES = frozenset(
    """ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp co.kr com.mx co.nz com.tr co.za
    blogspot.com github.io""".split()
)

_LEVELS = ["site", "domain", "suffix", "web"]
# Intraclass correlation of a node's outcomes given its parent: the default when it cannot be estimated, and its bounds.
_ASSUMED_CORRELATION = 0.1
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.9


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def compute_site_reputation(
    outcomes_df: DataFrame,
    credibility: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Compute each site's ``n_labelled`` and ``n_bad`` page counts and its posterior from ``(site, bad)`` rows.

    ``bad_rate`` is the posterior mean, and the true rate exceeds ``bad_rate_bound`` with probability at least
    ``credibility``. A null ``bad`` is not counted, but its site still appears in the output.
    """
    counts_df = outcomes_df.groupBy("site").agg(
        count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
    )
    evidence = {
        "pages": col("n_labelled").cast("double"),
        "bad": col("n_bad").cast("double"),
    }
    nodes = counts_df.withColumns({**_ancestors(col("site"), suffixes), **evidence})

    # Bottom-up pass: aggregate the weighted counts.
    levels = []
    for level, parent in pairwise(_LEVELS):
        nodes = materialize(nodes, "reputation")
        correlation = _estimate_sibling_correlation(nodes, parent)
        nodes = nodes.withColumn("share", _effective_page_weight(correlation))
        levels.append((level, parent, nodes, correlation))
        nodes = nodes.groupBy(*_LEVELS[_LEVELS.index(parent) :]).agg(
            *[F.sum(col(name) * col("share")).alias(name) for name in ("pages", "bad")]
        )

    # Top-down pass: compute posteriors, starting from a uniform prior for the whole web.
    posteriors = nodes.withColumns(
        {"alpha": col("bad") + 1, "strength": col("pages") + 2}
    )
    for level, parent, nodes, correlation in reversed(levels):
        parents = posteriors.select(parent, "alpha", "strength")
        posteriors = skew_aware_left_join(
            nodes, parents, [parent], spread_by=[level]
        ).withColumns(_compute_posterior(correlation))

    rate = col("alpha") / col("strength")
    strength = col("strength")
    bound = _lower_bound(rate, strength, 1 - credibility)
    return posteriors.select(
        "site",
        "n_labelled",
        "n_bad",
        rate.alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def _ancestors(site: Column, suffixes: Collection[str]) -> dict[str, Column]:
    """Derive ancestor columns using the longest listed suffix, or else the last label. An IP is its own domain."""
    suffix = substring_index(site, ".", -1)
    domain = substring_index(site, ".", -2)
    for num_labels in sorted({name.count(".") + 1 for name in suffixes}):
        candidate_suffix = substring_index(site, ".", -num_labels)
        is_listed = candidate_suffix.isin(
            sorted(name for name in suffixes if name.count(".") + 1 == num_labels)
        )
        suffix = when(is_listed, candidate_suffix).otherwise(suffix)
        domain = when(is_listed, substring_index(site, ".", -num_labels - 1)).otherwise(
            domain
        )
    is_ip_address = site.rlike(r"^(\[|[0-9.]+\z)")
    return {
        "domain": when(is_ip_address, site).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "web": lit(0),
    }


def _effective_page_weight(correlation: float) -> Column:
    """Return a page's weight in the parent's counts. Correlation between pages reduces the effective sample size."""
    return 1 / (1 + greatest(col("pages") - 1, lit(0)) * correlation)


def _estimate_sibling_correlation(nodes: DataFrame, parent_col: str) -> float:
    """Estimate the correlation by the method of moments, pooling sibling variance beyond sampling noise over parents.

    Nodes are weighted using the assumed correlation, so that a node with very many pages does not dominate.
    """
    pages = col("pages")
    rate = col("bad") / col("pages")
    weight = pages * _effective_page_weight(_ASSUMED_CORRELATION)
    mean = F.sum(weight * rate) / F.sum(weight)

    def expected_sum_sq(relative_variance: Column) -> Column:
        weighted_variance = weight * relative_variance
        return (
            mean
            * (1 - mean)
            * (
                F.sum(weighted_variance)
                - F.sum(weight * weighted_variance) / F.sum(weight)
            )
        )

    sum_sq = F.sum(weight * rate * rate) - F.sum(weight) * mean * mean
    sibling_groups = nodes.filter(pages > 0).groupBy(parent_col)
    moments_df = sibling_groups.agg(
        (sum_sq - expected_sum_sq(1 / pages)).alias("excess"),
        expected_sum_sq(1 - 1 / pages).alias("scale"),
    )
    excess, scale = moments_df.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1:
        return _ASSUMED_CORRELATION
    return min(max(round(excess / scale, 9), _LEAST_CORRELATION), _MOST_CORRELATION)


def _compute_posterior(correlation: float) -> dict[str, Column]:
    """Derive a node's posterior ``alpha`` and ``strength`` (alpha plus beta) from its parent's.

    The node's contribution to its parent is subtracted first to avoid double counting. The resulting leave-one-out
    posterior, widened by the variance among siblings, is the node's prior.
    """
    alpha = col("alpha") - col("bad") * col("share")
    strength = col("strength") - col("pages") * col("share")
    prior_strength = 1 / (correlation + (1 - correlation) / (strength + 1)) - 1
    return {
        "alpha": prior_strength * alpha / strength + col("bad"),
        "strength": prior_strength + col("pages"),
    }


def _lower_bound(rate: Column, strength: Column, tail_prob: float) -> Column:
    """Return the tighter of two closed-form lower tail bounds for a beta distribution: Cantelli and sub-Gaussian."""
    margin_factor = least(
        rate * (1 - rate) * (1 - tail_prob) / tail_prob, lit(-math.log(tail_prob) / 2)
    )
    return greatest(rate - sqrt(margin_factor / (strength + 1)), lit(0.0))
