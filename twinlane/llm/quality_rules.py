"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in Spark functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    crc32,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from twinlane.llm.columns import let, text_or_empty, with_struct_fields

WINDOW_WORDS = 5

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = rf"^[{_WHITESPACE_CHARS}]*[-*•‣◦▪][{_WHITESPACE_CHARS}]"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with as on be by at this are from have not
    de la le les et des un une du en que qui est pour dans sur pas au avec par
    der die und den von zu das mit sich auf für ist im dem nicht ein eine als
    el y los del se las por con no una su para es al
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Threshold rule that fails a text if ``count / per`` is below ``least`` or above ``most``.

    The rule only applies to texts with at least ``from_words`` words. ``count`` and ``per`` name statistics computed
    by ``apply_quality_rules``; without ``per``, the thresholds apply to the raw count. Ratios are compared using
    integer arithmetic, so a text exactly at a threshold passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def fails(self, stats: Column) -> Column:
        def compare_to(threshold: float) -> Column:
            ratio = Fraction(threshold).limit_denominator()
            return (
                stats[self.count] * ratio.denominator
                - (stats[self.per] if self.per else 1) * ratio.numerator
            )

        too_low = lit(False) if self.least is None else compare_to(self.least) < 0
        too_high = lit(False) if self.most is None else compare_to(self.most) > 0
        return (stats["n_words"] >= self.from_words) & (too_low | too_high)


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.2),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50
    ),
    QualityRule("doubled_words", "n_doubled_words", per="n_words", most=0.4),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule(
        "bullet_lines", "n_bullet_lines", per="n_lines", most=0.9, from_words=50
    ),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.5, from_words=50
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the text statistics below, ``failed_rules`` (rule names) and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.

    * ``n_words`` and ``word_chars``: the word count and total word length in code points
    * ``n_symbols``: occurrences of ``# * $ % & | < >``
    * ``n_stop_words``: words matching ``stop_words`` in lowercase, capitalised or uppercase form
    * ``n_doubled_words``: words equal to the previous word
    * ``n_repeat_words``: words covered by any 5-gram that occurs more than once
    * ``n_lines``, and its subsets ``n_dup_lines`` (equal to an earlier line), ``n_bullet_lines``, ``n_ellipsis_lines``

    A null or empty text has all counts 0 and fails ``too_short``. Time complexity is ``O(n log n)`` for ``n`` words.
    Runs without a shuffle, preserves duplicate rows and overwrites input columns that share a name with an output.
    """

    def evaluate_rules(stats: Column) -> Column:
        rule_results = array(
            *[when(rule.fails(stats), rule.name) for rule in rules]
        ).cast("array<string>")
        failed_rules = F.filter(rule_results, lambda name: name.isNotNull())
        return stats.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return with_struct_fields(
        docs, let(_compute_text_stats(text_or_empty(text), stop_words), evaluate_rules)
    )


def drop_rule_failures(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, preserving the input schema."""
    wrapped_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return apply_quality_rules(wrapped_df, rules).filter("kept").select("row.*")


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {
            case_fn(word)
            for word in stop_words
            for case_fn in (str.lower, str.capitalize, str.upper)
        }
    )

    def build_stats(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        stats = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in stats.items()]
        )

    words = regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(struct(words.alias("words"), lines.alias("lines")), build_stats)


def _ends_with_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        rf"(\.\.\.|…)[{_WHITESPACE_CHARS}]*+$"
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by five-word windows that occur more than once.

    Windows are compared by checksum first, and only those with matching checksums are built and compared as strings.
    To avoid double counting, each repeated window contributes five words or the distance to the next, if smaller.
    """

    def build_window(start: Column) -> Column:
        window = concat_ws(
            " ", *[words[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        spans = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(spans, lit(0), lambda total, span: total + span)

    def count_repeated_words(checksums: Column) -> Column:
        # Pack each window into one long: the checksum in the high 32 bits and the start index in the low 32 bits.
        packed = transform(
            checksums, lambda checksum, start: shiftleft(checksum, 32) + start
        )
        candidates = _filter_to_duplicates(packed, lambda entry: shiftright(entry, 32))
        windows = transform(
            candidates,
            lambda entry: build_window(entry.bitwiseAND(0xFFFFFFFF).cast("int")),
        )
        starts = sort_array(
            _filter_to_duplicates(windows, lambda entry: entry["window"])["start"]
        )
        return when(
            F.size(array_distinct(checksums)) < F.size(checksums),
            let(starts, count_covered_words),
        ).otherwise(0)

    return let(_window_checksums(words), count_repeated_words)


def _window_checksums(words: Column) -> Column:
    """Compute sliding-window checksums from per-word checksums, doubling the width up to ``WINDOW_WORDS``."""

    def widen_windows(step: int, prev_checksums: Column) -> Column:
        size = greatest(F.size(prev_checksums) - step, lit(0))
        slices = F.slice(prev_checksums, 1, size), F.slice(
            prev_checksums, step + 1, size
        )
        return zip_with(
            *slices, lambda left, right: shiftleft(left, 3 * step).bitwiseXOR(right)
        )

    checksums = transform(words, lambda word: crc32(word))
    width = 1
    while step := min(width, WINDOW_WORDS - width):
        checksums = let(checksums, partial(widen_windows, step))
        width = width + step
    return checksums


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items with equal keys must be adjacent when sorted."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *[key(get(sorted_items, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(sort_array(items), keep_duplicates)
