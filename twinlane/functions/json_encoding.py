"""Message serialization. The wire format is ASCII JSON with one space after each comma and colon."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    to_json,
    transform,
    translate,
    when,
)

from twinlane.functions.json_tokens import STRING_BODY_PATTERN

_OPTIONS = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
_NEXT_SEPARATOR_PATTERN = rf'\G(?:"{STRING_BODY_PATTERN}"|[^",:]++)*+[,:]'

# Serialized JSON never contains raw control characters, so one is a safe placeholder for an escaped backslash.
_ESCAPED_BACKSLASH, _STAND_IN = "\\\\", "\x01"


def to_ascii_json(record: Column) -> Column:
    """Serialize a struct to JSON in field order, with explicit nulls and lowercase ``\\uxxxx`` escapes."""
    spaced_json = regexp_replace(
        to_json(record, _OPTIONS), _NEXT_SEPARATOR_PATTERN, "$0 "
    )
    return _lower_case_escapes(replace(spaced_json, lit("\x7f"), lit("\\u007f")))


def _lower_case_escapes(text: Column) -> Column:
    def lowercase_hex_digits(segment: Column, index: Column) -> Column:
        hex_digits = translate(left(segment, lit(4)), "ABCDEF", "abcdef")
        return when(index == 0, segment).otherwise(
            concat(hex_digits, substr(segment, lit(5)))
        )

    segments = split(replace(text, lit(_ESCAPED_BACKSLASH), lit(_STAND_IN)), r"\\u")
    normalized_json = array_join(transform(segments, lowercase_hex_digits), "\\u")
    return replace(normalized_json, lit(_STAND_IN), lit(_ESCAPED_BACKSLASH))
