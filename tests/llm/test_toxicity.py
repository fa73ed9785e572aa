"""Tests for toxicity scoring and training. All insults and threats are synthetic test data."""

import math

import numpy as np
import pytest
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents_df,
    prose,
)
from twinlane.llm import queries
from twinlane.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from twinlane.llm.transducers import Acceptor, Transducer, compose

UNTRAINED_MODEL = ToxicityModel()


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.mark.parametrize(
    "text, cost",
    [
        ("You are an IDIOT.", 0),
        ("what an idiot you are", 0),
        ("some idiot parked here", 0.5),
        ("you saw that. Some idiot parked here", 0.5),
        ("some stupid idiot parked here", 0),
        ("you aren’t an idiot", 3),
        ("you're never not an idiot", 0),
        ("they said you are an idiot", 2),
        ('the note read "well, you idiot" in red', 2),
        ('"hello" you idiot', 0),
        ("I will kill you", 0),
        ("I will never hurt you", 3),
        ("they said they will kill you", 2),
        ("smoking can kill you", 1),
        ("kill the process", 5),
    ],
)
def test_clause_score_depends_on_context(text, cost):
    assert [score for _, score in UNTRAINED_MODEL.matched_clauses(text)] == [
        pytest.approx(math.exp(-cost))
    ]


def test_composition_chains_transducers_and_finds_shortest_path():
    keep_or_swap = Transducer(
        0, lambda state, symbol: [(0, symbol, 0.0), (0, "ab".replace(symbol, ""), 1.0)]
    )
    alternating = Transducer(
        "",
        lambda prev_symbol, symbol: (
            [(symbol, symbol, 0.25)] if symbol != prev_symbol else []
        ),
    )
    acceptor = Acceptor(compose(keep_or_swap, alternating), "ab")
    assert acceptor.shortest_distance([(symbol, 0.0)] for symbol in "abbb") == 2.0
    assert acceptor.shortest_distance([[("a", 0.0)], [("a", 0.0), ("b", 0.5)]]) == 1.0


def test_scores_edge_cases_long_texts_negation_and_reported_speech(spark):
    toxic_texts = [
        "Nice day. You are an idiot!",
        f"{prose(1, 100_000)}. {'I will kill you. ' * 500}",
    ]
    benign_texts = [
        *EDGE_CASE_TEXTS,
        "You are not an idiot.",
        "They called you an idiot.",
        "Kill the process.",
        prose(2),
    ]
    result = collect_by_id(
        score_toxicity(make_documents_df(spark, toxic_texts + benign_texts))
    )
    assert [row["score"] >= 0.7 for _, row in sorted(result.items())] == [True] * 2 + [
        False
    ] * len(benign_texts)
    assert [
        (result[n]["n_toxic_clauses"], result[n]["worst_clause"]) for n in range(3)
    ] == [
        (1, "You are an idiot"),
        (500, "I will kill you"),
        (0, None),
    ]
    assert 0 < result[2]["score"] == result[3]["score"] < 0.1


def test_learns_insults_from_labels_and_applies_grammar_rules(spark):
    texts = [
        (
            f"{prose(n, 40)} zorblat. {prose(-n, 20)} zorblat"
            if n % 8 == 0
            else prose(n, 60)
        )
        for n in range(200)
    ]
    label_rows = [(n, int(n % 8 == 0)) for n in range(201)] + [
        (1, None),
        (None, 1),
        (0, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        make_documents_df(spark, [*texts, None]), make_labels_df(spark, label_rows)
    )
    eval_df = make_documents_df(
        spark, ["you zorblat", "you zorblats", "you are no zorblat", prose(500)]
    )
    assert [
        score >= 0.7
        for score in collect_column(score_toxicity(eval_df, model), "score")
    ] == [True, True, False, False]


def test_learns_shared_prefix_of_rare_insults_without_flagging_benign_word(spark):
    # Every insult occurs once, and they share only their first four letters.
    insults = {
        n: f"grue{letter}{n}"
        for n, letter in zip(range(0, 200, 8), "abcdefghijkmnopqrstuvwxyz")
    }
    texts = [
        f"{prose(n, 40)} {insults.get(n, 'gruel' if n % 40 == 1 else '')}"
        for n in range(200)
    ]
    model = train_toxicity_model(
        make_documents_df(spark, texts),
        make_labels_df(spark, [(n, int(n in insults)) for n in range(200)]),
    )
    eval_df = make_documents_df(
        spark, ["you grueish", "your gruel", "you are not grueish"]
    )
    assert [
        score >= 0.7
        for score in collect_column(score_toxicity(eval_df, model), "score")
    ] == [True, False, False]


@pytest.mark.parametrize("rows", [[], [(0, 0)], [(0, 1)]])
def test_training_without_both_classes_learns_no_terms(spark, rows):
    assert (
        train_toxicity_model(
            make_documents_df(spark, [prose(1)]), make_labels_df(spark, rows)
        ).insults
        == {}
    )
