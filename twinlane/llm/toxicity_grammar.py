"""A weighted grammar for verbal attacks, built as a cascade of five transducers over a clause's word classes.

The insult and threat transducers may rewrite a word as one of the ``ATTACK_LABELS``. The others propagate that label
and add costs for its context: a missing target, negation and reported speech. Costs are negative log scores, so a
clause scores ``exp(-cost)`` of its lowest-cost path: 1 for "you are an idiot", and far less for
"you are not an idiot", "they called me an idiot" or "kill the process".
"""

import math
from collections.abc import Iterator
from enum import IntEnum
from functools import cache, reduce

from twinlane.llm.transducers import Acceptor, Arc, Transducer, compose


class WordClass(IntEnum):
    """Input word classes, followed by the output labels for a first insult, a subsequent insult and a threat."""

    OTHER = 0
    INSULT = 1
    VIOLENCE = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    ABUSE = 8
    TIRADE = 9
    THREAT = 10


ATTACK_LABELS = (WordClass.ABUSE, WordClass.TIRADE, WordClass.THREAT)

# Seed lexicon for each word class, available without training. Covers English, French, German and Spanish.
SEED_WORDS = {
    WordClass.INSULT: """asshole bastard bitch dumbass idiot idiots imbecile jerk loser losers moron morons scum stupid
        abruti connard crétin imbécile salaud arschloch dummkopf trottel estúpido gilipollas idiota imbécil""",
    WordClass.VIOLENCE: """beat burn destroy hurt kill murder punch shoot stab strangle
        frapper tuer erschießen töten umbringen golpear matar""",
    WordClass.INTENT: "gonna going i'll shall should we'll will allons vais werde werden vamos voy",
    WordClass.TARGET: "you you're your yourself te toi tu vous dich dir euch eres tú usted",
    WordClass.NEGATION: "aren't don't isn't never no not won't wouldn't jamais pas kein keine nicht nie nunca",
    WordClass.REPORT: "called calls claimed said says told wrote dit traité nannte sagte dijo llamó",
    WordClass.QUOTE: '" “ ” „ « »',
}

# Maximum distance, in words, at which an intent word, target or negation affects an attack.
_CONTEXT_WINDOW = 4
_WITHOUT_INTENT_COST = 1.0
_UNTARGETED_COSTS = {WordClass.ABUSE: 0.5, WordClass.TIRADE: 0.0, WordClass.THREAT: 4.0}
_NEGATED_COST = 3.0
_REPORTED_SPEECH_COST = 2.0


@cache
def attack_grammar() -> Acceptor:
    """Compose the cascade into an acceptor whose accepting paths label exactly one word of a clause as an attack."""
    cascade = [
        Transducer(False, _get_insult_arcs),
        Transducer(0, _get_threat_arcs),
        Transducer(
            (None, 0),
            _get_target_arcs,
            lambda state: math.inf if state[0] is None else state[0],
        ),
        Transducer(0, _get_negation_arcs),
        Transducer((False, False), _get_reported_speech_arcs),
    ]
    return Acceptor(
        reduce(compose, cascade),
        [word for word in WordClass if word not in ATTACK_LABELS],
    )


def _get_insult_arcs(follows_insult: bool, word: WordClass) -> Iterator[Arc]:
    yield follows_insult or word == WordClass.INSULT, word, 0.0
    if word == WordClass.INSULT:
        yield True, WordClass.TIRADE if follows_insult else WordClass.ABUSE, 0.0


def _get_threat_arcs(intent_reach: int, word: WordClass) -> Iterator[Arc]:
    yield (
        _CONTEXT_WINDOW if word == WordClass.INTENT else max(intent_reach - 1, 0)
    ), word, 0.0
    if word == WordClass.VIOLENCE:
        yield 0, WordClass.THREAT, 0.0 if intent_reach else _WITHOUT_INTENT_COST


def _get_target_arcs(state: tuple[float | None, int], word: WordClass) -> Iterator[Arc]:
    """Yield arcs that penalize an attack with no target in its context window.

    ``pending_cost`` is None before the attack. Afterwards, it is the cost charged unless a target appears in the window.
    """
    pending_cost, reach = state
    if word in ATTACK_LABELS:
        if pending_cost is None:
            yield (
                (0.0, 0) if reach else (_UNTARGETED_COSTS[word], _CONTEXT_WINDOW)
            ), word, 0.0
    elif word == WordClass.TARGET:
        yield (
            (None, _CONTEXT_WINDOW)
            if pending_cost is None
            else (0.0 if reach else pending_cost, 0)
        ), word, 0.0
    else:
        yield (pending_cost, max(reach - 1, 0)), word, 0.0


def _get_negation_arcs(reach: int, word: WordClass) -> Iterator[Arc]:
    """Yield arcs that penalize negated attacks. A second negation within the context window cancels the first."""
    if word == WordClass.NEGATION:
        yield 0 if reach else _CONTEXT_WINDOW, word, 0.0
    else:
        yield max(reach - 1, 0), word, (
            _NEGATED_COST if reach and word in ATTACK_LABELS else 0.0
        )


def _get_reported_speech_arcs(
    state: tuple[bool, bool], word: WordClass
) -> Iterator[Arc]:
    """Yield arcs that penalize attacks inside quotes, or between a reporting verb and the next quotation mark."""
    is_reported, is_quoted = state
    if word == WordClass.QUOTE:
        yield (False, not is_quoted), word, 0.0
    else:
        cost = (
            _REPORTED_SPEECH_COST
            if (is_reported or is_quoted) and word in ATTACK_LABELS
            else 0.0
        )
        yield (is_reported or word == WordClass.REPORT, is_quoted), word, cost
