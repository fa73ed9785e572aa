"""Learn an insult lexicon from labelled documents.

A lexicon maps words and stems (written as ``abcde*``) to a cost: the negative log probability that an occurrence is
an insult. A stem matches all longer words with that prefix. It provides the fallback cost for words absent from the
training data and the prior for observed words, which is then updated from the labels of their own documents.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expm1,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
)

from twinlane.llm.tasks import map_values
from twinlane.sources.scratch import materialize

STEM_LENGTHS = (7, 6, 5, 4)
MAX_LEARNED_TERMS = 1_000_000
# Words with a cost above this threshold are not treated as insults.
MAX_INSULT_COST = -math.log(0.1)

# Priors: the odds that a term is an insult, and the toxic rate among documents that contain an insult.
_INSULT_ODDS, _TOXIC_SHARE_OF_INSULT = 1e-3, 0.95
# Candidate nonzero fractions of a stem's occurrences that are insults. All are below 1 so a word can differ from its stem.
_INSULT_FRACTIONS = (0.25, 0.5, 0.75, 0.95)


def get_stems(word: str) -> list[str]:
    """Return the prefix stems of ``word``, longest first."""
    return [f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)]


def cost_in(lexicon: Mapping[str, float], word: str) -> float | None:
    """Look up the cost of ``word``, falling back to its longest known stem. Return None if neither is found."""
    return next(
        (lexicon[term] for term in (word, *get_stems(word)) if term in lexicon), None
    )


def learn_insult_lexicon(
    labelled_df: DataFrame, tokens: Callable[[str], list[str]]
) -> dict[str, float]:
    """Learn a lexicon from ``(label, text)`` rows.

    The result contains likely insult stems, all observed words matching those stems, and other likely insult words.
    The baseline toxic rate for a non-insult term is the pooled rate across all terms. Raises ValueError if more than
    ``MAX_LEARNED_TERMS`` stems or words are learned.
    """
    spark = labelled_df.sparkSession
    terms = map_values(
        spark, partial(_extract_distinct_terms, tokens), col("text"), "array<string>"
    )
    grouped_by_term = labelled_df.select("label", explode(terms).alias("term")).groupBy(
        "term"
    )
    term_counts_df = materialize(
        grouped_by_term.agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        ),
        "terms",
    )
    toxic_count, clean_count = term_counts_df.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if (
        not toxic_count
        or toxic_count / (toxic_count + clean_count) >= _TOXIC_SHARE_OF_INSULT
    ):
        return {}
    base_rate = toxic_count / (toxic_count + clean_count)

    is_stem = col("term").endswith("*")
    is_likely_insult = col("cost") <= MAX_INSULT_COST
    stem_lexicon = _collect_term_costs(
        term_counts_df.filter(is_stem)
        .withColumn("cost", _stem_cost(base_rate))
        .filter(is_likely_insult)
    )

    stem_cost = map_values(spark, partial(cost_in, stem_lexicon), col("term"), "double")
    prior_log_odds = coalesce(-log(expm1("stem_cost")), lit(math.log(_INSULT_ODDS)))
    word_cost = log1p(exp(-prior_log_odds - _log_likelihood_ratio(1.0, base_rate)))
    words_df = (
        term_counts_df.filter(~is_stem)
        .withColumn("stem_cost", stem_cost)
        .withColumn("cost", word_cost)
    )
    return stem_lexicon | _collect_term_costs(
        words_df.filter(is_likely_insult | isnotnull("stem_cost"))
    )


def _log_likelihood_ratio(insult_fraction: float, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's labels if ``insult_fraction`` of its uses are insults versus none."""
    toxic_rate = base_rate + insult_fraction * (_TOXIC_SHARE_OF_INSULT - base_rate)
    return col("toxic") * math.log(toxic_rate / base_rate) + col("clean") * math.log(
        (1 - toxic_rate) / (1 - base_rate)
    )


def _stem_cost(base_rate: float) -> Column:
    """Return the negative log of a stem's posterior mean insult fraction, or null if the mean underflows a double."""
    prior_log_odds = math.log(_INSULT_ODDS / len(_INSULT_FRACTIONS))
    log_odds = {0.0: lit(0.0)} | {
        fraction: prior_log_odds + _log_likelihood_ratio(fraction, base_rate)
        for fraction in _INSULT_FRACTIONS
    }
    weights = {
        fraction: exp(value - greatest(*log_odds.values()))
        for fraction, value in log_odds.items()
    }
    return -log(
        sum(fraction * weight for fraction, weight in weights.items())
        / sum(weights.values())
    )


def _collect_term_costs(terms_df: DataFrame) -> dict[str, float]:
    rows = terms_df.select("term", "cost").take(MAX_LEARNED_TERMS + 1)
    if len(rows) > MAX_LEARNED_TERMS:
        raise ValueError(
            "the labels mark too many terms to broadcast; train on fewer examples"
        )
    return dict(rows)


def _extract_distinct_terms(
    tokens: Callable[[str], list[str]], text: bytes
) -> list[str]:
    words = set(tokens(text.decode()))
    prefixes = {
        word[:length] for length in STEM_LENGTHS for word in words if length < len(word)
    }
    return [*words, *[f"{prefix}*" for prefix in prefixes]]
