"""Allow or block pages by URL using explicit rules, falling back to host reputation."""

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    split,
    struct,
    translate,
    when,
)

from twinlane.llm.columns import text_or_empty, unwrap_row
from twinlane.llm.host_reputation import (
    COMMON_SUFFIXES,
    normalize_host,
    compute_site_reputation,
)
from twinlane.llm.html_text import extract_text
from twinlane.llm.quality_rules import apply_quality_rules
from twinlane.operators.joins import skew_aware_left_join
from twinlane.sources.scratch import materialize

# Keywords that indicate gambling, pharmacy, adult or advertising pages when they appear as whole words in a URL.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.4,
    credibility: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked, given ``labels`` with columns ``(url, bad)``.

    The longest matching rule applies, with ties broken by order in ``rules``. If none matches, a page is blocked when
    its host's bad rate exceeds ``max_bad_rate`` at the given ``credibility`` (see ``compute_site_reputation``). Adds
    ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``bad_rate`` and ``bad_rate_bound``.

    URLs that are null or lack ``://`` get an empty host and path and share one reputation. Labels with a null ``bad``
    are ignored and duplicates each count; with no labels, only rules can block. URLs are never truncated. Duplicate
    pages are kept, and input columns with the same name as an output column are overwritten. Labels are pre-aggregated
    per host before any shuffle, and skewed hosts are salted in the reputation join.
    """
    host, path = parse_host_and_path("url")
    parsed_df = pages.select(
        struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    parsed_df = parsed_df.withColumn("site", normalize_host(col("host")))
    site_labels_df = labels.select(
        normalize_host(host).alias("site"), col("bad").cast("boolean")
    )
    observations_df = site_labels_df.unionByName(
        parsed_df.select("site"), allowMissingColumns=True
    )
    reputation_df = materialize(
        compute_site_reputation(observations_df, credibility, suffixes), "reputation"
    )

    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    decision = coalesce(
        *[
            when(
                rule.fits(col("host"), col("path")),
                _build_decision_struct(lit(rule.name), lit(rule.verdict)),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ],
        _build_decision_struct(lit(None).cast("string"), reputation_verdict),
    )
    # Salt on the whole row, since many pages may share a URL or have none. Casting to string makes any row hashable.
    joined_df = skew_aware_left_join(
        parsed_df, reputation_df, ["site"], spread_by=[col("row").cast("string")]
    )
    joined_df = joined_df.withColumn("decision", decision)
    return unwrap_row(
        joined_df.select(
            "row", "host", "path", "decision.*", "bad_rate", "bad_rate_bound"
        )
    )


def label_pages(pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Generate heuristic ``(url, bad)`` labels for an unlabelled crawl.

    A page is bad if its visible text fails the quality rules or its URL contains one of ``spam_words``. Pages with
    null HTML get a null label.
    """
    url_words = split(lower(text_or_empty("url")), "[^a-z]+")
    is_spam = arrays_overlap(url_words, lit(list(spam_words)).cast("array<string>"))
    quality_df = apply_quality_rules(
        extract_text(pages.select("url", "html", isnotnull("html").alias("fetched")))
    )
    return quality_df.select(
        "url", when(col("fetched"), is_spam | ~col("kept")).alias("bad")
    )


def parse_host_and_path(url_col: str) -> tuple[Column, Column]:
    """Extract the host and path from a URL column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows it.
    """
    host, path = (
        regexp_extract(text_or_empty(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _build_decision_struct(rule: Column, verdict: Column) -> Column:
    return struct(rule.alias("rule"), verdict.alias("verdict"))
