"""Toxicity scoring based on clauses that match a weighted grammar of verbal attacks (``toxicity_grammar``).

Training on labelled data learns additional insults (``insult_lexicon``) and calibrates how much matched evidence
makes a document toxic.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import filterfalse
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from twinlane.llm.columns import with_struct_fields
from twinlane.llm.examples import sample_training_examples
from twinlane.llm.insult_lexicon import (
    MAX_INSULT_COST,
    STEM_LENGTHS,
    cost_in,
    learn_insult_lexicon,
)
from twinlane.llm.tasks import map_values, to_valid_utf8
from twinlane.llm.toxicity_grammar import SEED_WORDS, WordClass, attack_grammar
from twinlane.sources.scratch import materialize

_QUOTE_CHARS = frozenset(SEED_WORDS[WordClass.QUOTE].split())
_TOKEN_PATTERN = re.compile(rf"\w+(?:'\w+)*|[{''.join(sorted(_QUOTE_CHARS))}]")
_CLAUSE_DELIMITER_PATTERN = re.compile(r"[.!?;:,]+")

# Default weights for the three features from ``_extract_features``, and the regularization strength towards them.
_PRIOR_WEIGHTS = (-4.0, 1.0, 8.0)
_PRIOR_PRECISION = 0.5
# Entry and word length (in characters) limits keep each worker's cache of non-toxic words to about 30 MB.
_REMEMBERED_WORDS = 300_000
_REMEMBERED_LENGTH = 32

_ASSESSMENT_SCHEMA = "score double, n_toxic_clauses bigint, worst_clause string"
_DEFAULT_WORD_CLASSES = ((WordClass.OTHER, 0.0),)
_ATTACK_WORD_CLASSES = (WordClass.INSULT, WordClass.VIOLENCE)
# Returns the prefix that a word shares with all of its stems.
_get_stem_prefix = itemgetter(slice(min(STEM_LENGTHS)))


class ToxicityModel:
    """A lexicon, grammar and calibration weights. ``insults`` maps words, and stems like ``abcdef*``, to costs."""

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        weights: Sequence[float] = _PRIOR_WEIGHTS,
    ):
        self.insults = dict(insults or {})
        self.weights = tuple(weights)
        self._grammar = attack_grammar()
        self._seeds = {
            word: ((word_class, 0.0),)
            for word_class, words in SEED_WORDS.items()
            for word in words.split()
        }
        attack_terms = [
            word
            for word_class in _ATTACK_WORD_CLASSES
            for word in SEED_WORDS[word_class].split()
        ]
        attack_terms += [
            term for term, cost in self.insults.items() if cost <= MAX_INSULT_COST
        ]
        self._attack_openings = set(map(_get_stem_prefix, attack_terms))
        self._harmless: set[str] = set()

    def assess(self, text: bytes) -> tuple[float, int, str | None]:
        """Return the text's score, the number of clauses scoring at least 0.5, and the first top-scoring clause."""
        matches = list(self.matched_clauses(text.decode()))
        logit = sum(
            weight * value
            for weight, value in zip(self.weights, _extract_features(matches, text))
        )
        worst_clause = max(matches, key=lambda match: match[1], default=(None,))[0]
        return (
            0.5 + 0.5 * math.tanh(logit / 2),
            sum(score >= 0.5 for _, score in matches),
            worst_clause,
        )

    def features(self, text: bytes) -> list[float]:
        return _extract_features(list(self.matched_clauses(text.decode())), text)

    def matched_clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield each clause the grammar accepts with its score. A quotation can span clauses but not lines."""
        for line in text.splitlines():
            if not self._can_match(_tokenize(line)):
                continue
            open_quote = []
            for clause in _CLAUSE_DELIMITER_PATTERN.split(line):
                tokens = open_quote + _tokenize(clause)
                open_quote = ['"'] * (
                    sum(token in _QUOTE_CHARS for token in tokens) % 2
                )
                if self._can_match(tokens):
                    cost = self._grammar.shortest_distance(map(self._readings, tokens))
                    yield clause.strip(), math.exp(-cost)

    def _can_match(self, tokens: list[str]) -> bool:
        for token in filterfalse(self._harmless.__contains__, tokens):
            if (
                _get_stem_prefix(token) in self._attack_openings
                and self._readings(token)[-1][0] in _ATTACK_WORD_CLASSES
            ):
                return True
            if (
                len(token) <= _REMEMBERED_LENGTH
                and len(self._harmless) < _REMEMBERED_WORDS
            ):
                self._harmless.add(token)
        return False

    def _readings(self, token: str) -> tuple[tuple[WordClass, float], ...]:
        if token in self._seeds:
            return self._seeds[token]
        cost = cost_in(self.insults, token)
        return (
            _DEFAULT_WORD_CLASSES
            if cost is None or cost > MAX_INSULT_COST
            else (*_DEFAULT_WORD_CLASSES, (WordClass.INSULT, cost))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None = None, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_toxic_clauses`` and ``worst_clause``. ``model`` defaults to the untrained model.

    Text with no matching clause, including null or empty text, gets the model's lowest score and a null
    ``worst_clause``. Runs in time linear in text length, without a shuffle. Duplicate rows are kept, and input columns
    with the same name as an output column are overwritten.
    """
    return with_struct_fields(
        docs,
        map_values(
            docs.sparkSession,
            (model or ToxicityModel()).assess,
            to_valid_utf8(text),
            _ASSESSMENT_SCHEMA,
        ),
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = 40_000
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents (see ``sample_training_examples``).

    Returns the untrained model if there are no usable labels.
    """
    spark = docs.sparkSession
    sample_df = materialize(
        sample_training_examples(docs, labels, label, max_examples), "examples"
    )
    insults = learn_insult_lexicon(sample_df, _tokenize)
    features = map_values(
        spark, ToxicityModel(insults).features, col("text"), "array<double>"
    )
    examples = np.array(
        sorted(
            [is_toxic, *values]
            for is_toxic, values in sample_df.select("label", features).collect()
        )
    )
    return (
        ToxicityModel(
            insults, _fit_calibration_weights(examples[:, 1:], examples[:, 0])
        )
        if len(examples)
        else ToxicityModel()
    )


def _fit_calibration_weights(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit logistic regression with a Gaussian prior. Using a Hessian upper bound makes every step improve the fit."""
    prior = np.array(_PRIOR_WEIGHTS)
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_PRECISION * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(500):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        weights -= inv_hessian_bound @ (
            features.T @ errors + _PRIOR_PRECISION * (weights - prior)
        )
    return weights.tolist()


def _extract_features(matches: list[tuple[str, float]], text: bytes) -> list[float]:
    """Return an intercept, log1p of the total clause score, and log1p of that total per 500 bytes for longer texts."""
    total_score = sum(score for _, score in matches)
    return [
        1.0,
        math.log1p(total_score),
        math.log1p(total_score / max(len(text) / 500, 1)),
    ]


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))
