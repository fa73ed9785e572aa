import random
import re
from collections import Counter
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    make_documents_df,
    get_executed_plan,
    prose,
)
from twinlane.llm import queries
from twinlane.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    drop_rule_failures,
)


def brute_force_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def test_counts_match_brute_force_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        prose(1, 150_000),
        prose(2, 500) * 200,
        "x " * 100_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "b\r\n"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    for doc_id, row in collect_by_id(
        apply_quality_rules(make_documents_df(spark, texts))
    ).items():
        assert brute_force_counts(texts[doc_id] or "").items() <= row.items()


def test_each_rule_flags_only_its_own_violation(spark):
    # Each text is deliberately corrupted to fail exactly one rule.
    words = prose(3, 120).split()
    lines = [" ".join(words[i : i + 10]) for i in range(0, 120, 10)]
    failing_text_by_rule = {
        "too_short": " ".join(words[:9]),
        "repeated_passages": " ".join(words + words[:30]),
        "word_length": " ".join(word if len(word) < 4 else word * 4 for word in words),
        "symbols": " ".join(word if len(word) < 4 else f"#{word}" for word in words),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": "\n".join([" ".join(words), "a", "b", "a", "b", "b", "a"]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    result = apply_quality_rules(
        make_documents_df(
            spark, [*failing_text_by_rule.values(), "\n".join(lines), None, ""]
        )
    )
    assert collect_column(result, "failed_rules") == [
        *([name] for name in failing_text_by_rule),
        [],
        ["too_short"],
        ["too_short"],
    ]


def test_rule_bounds_are_inclusive(spark):
    rule = QualityRule("symbols", "n_symbols", per="n_words", least=0.1, most=0.3)
    docs = make_documents_df(
        spark, ["a b c d e f g h i j" + "#" * count for count in range(5)]
    )
    assert collect_column(apply_quality_rules(docs, [rule]), "kept") == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert all(collect_column(apply_quality_rules(docs, []), "kept"))


def test_filter_splits_text_once_in_jvm_without_shuffle(spark, corpus_dir):
    plan = get_executed_plan(
        drop_rule_failures(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count(r"[^\x20\x09-\x0D]+") == 1
    )
