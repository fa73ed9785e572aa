"""Column expressions that parse typed values from a post's free-text fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    transform,
    trim,
    when,
)

from twinlane.record import PLACEHOLDERS

_FOLLOWER_COUNT_PATTERN = r"\A[0-9]{1,9}(\.[0-9]{1,3})?[kM]?\z"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def null_if_placeholder(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Return ``text``, or null if it exactly matches a placeholder."""
    return when(~text.isin(*placeholders), text)


def remove_placeholders(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace placeholders with a space, matching case-insensitively anywhere in ``text`` to catch variants."""
    return regexp_replace(
        text,
        "(?i)" + "|".join(rf"\Q{phrase.rstrip('.')}\E" for phrase in placeholders),
        " ",
    )


def parse_follower_count(raw_count: Column) -> Column:
    """Parse a count such as ``532``, ``7.6k`` or ``3M``, truncated to an integer; return null for other formats."""
    multiplier = (
        when(raw_count.endswith("k"), 1_000)
        .when(raw_count.endswith("M"), 1_000_000)
        .otherwise(1)
    )
    # Use decimal arithmetic because 8.2 * 1000 is just under 8200 in binary floating point.
    amount = rtrim(raw_count, lit("kM")).try_cast("decimal(12, 3)")
    return when(
        raw_count.rlike(_FOLLOWER_COUNT_PATTERN), (amount * multiplier).cast("bigint")
    )


def parse_tag_list(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase tags in first-seen order. Never returns null."""
    tags = transform(
        split(lower(coalesce(tag_list, lit(""))), ","), lambda tag: trim(tag)
    )
    return array_distinct(array_remove(tags, ""))


def tokenize_words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase alphanumeric words. Never returns null."""
    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
    return transform(words, lambda word: lower(word))


def extract_post_terms(with_tags: bool) -> Column:
    """Return the distinct words in a post's title and description, optionally with its tags prefixed by ``#``."""
    text = lower(concat_ws(" ", "title", "description"))
    terms = array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    if not with_tags:
        return terms
    return concat(
        terms,
        transform(parse_tag_list(col("tag_list")), lambda tag: concat(lit("#"), tag)),
    )


def extract_media_host(url: Column) -> Column:
    """Return the lowercase host of an HTTP or HTTPS URL, or null if there is none."""
    return nullif(lower(regexp_extract(url, r"\Ahttps?://([^/]*)", 1)), lit(""))
