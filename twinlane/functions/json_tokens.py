"""Strict JSON object parsing that preserves the JSON type of each value.

``from_json`` alone is not enough for validation: it parses ``"7"`` and ``7`` to the same string, ignores
anything after the closing brace and normalizes ``1.10`` to ``1.1``. These expressions preprocess the text so
that a single ``from_json`` call returns a *token* for every value:

* a string becomes a marker (one space) followed by its unescaped characters;
* a JSON null or a missing key becomes null;
* any other value becomes its JSON text, which never starts with a space. Nested strings still carry the marker
  (see ``json_text``).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRING_MARKER = " "
_MEMBER_MAP_TYPE = MapType(StringType(), StringType())
MAX_PARSER_LIMITS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_OPTIONS = {
    **MAX_PARSER_LIMITS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'

# The parser rejects keys longer than 50,000 UTF-16 code units, and this limit is not configurable.
_LONG_NAME_THRESHOLD = 25_000

# Patterns for nested values, mapped to placeholders with the same inferred Spark type. Excludes empty strings,
# which Spark infers as null, and integers that may overflow 64 bits, whose type depends on their digits.
_VALUE_PLACEHOLDERS = {
    rf'(?!"{_STRING_MARKER}")"{STRING_BODY_PATTERN}"': f'"{_STRING_MARKER}x"',
    r"-?[1-8]?[0-9]{1,18}": "1",
    r"-?[0-9]++[.eE][0-9eE+-]++": "1.5",
}


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _parse(text: Column, element_type: DataType) -> Column:
    # Once escaped quotes are rewritten as Unicode escapes, every quote delimits a string. A space after an
    # opening quote marks the string, and a space after a closing quote is just whitespace.
    escaped_json = _replace(_replace(text, "\\\\", "\\u005c"), '\\"', "\\u0022")
    marked_json = _replace(escaped_json, '"', '"' + _STRING_MARKER)
    marked_json = _expand_long_names(marked_json, text)
    # The "end" sentinel is reached only without trailing content. Its key has no marker, so input cannot spoof it.
    wrapped_json = concat(lit('{"items":['), marked_json, lit(',{"end":1}]}'))
    # Spark keeps parsing after some syntax errors and only reports them in the corrupt-record column.
    return from_json(
        wrapped_json,
        StructType().add("items", ArrayType(element_type)).add("corrupt", StringType()),
        _STRICT_OPTIONS,
    )


def _expand_long_names(marked_json: Column, text: Column) -> Column:
    """Rewrite long-key members from ``" long": 1`` to ``"name": " long", "value": 1``; the new keys have no marker."""
    # Each match is anchored to the end of the previous one and skips whole strings, so it never starts inside one.
    long_key_pattern = rf'"(?=[^"]{{{_LONG_NAME_THRESHOLD}}})[^"]*+"\s*+:'
    next_long_key_pattern = (
        rf'\G((?:[^"]++|(?!{long_key_pattern})"[^"]*+")*+)("[^"]*+")\s*+:'
    )
    expanded_json = regexp_replace(
        marked_json, next_long_key_pattern, '$1"name":$2,"value":'
    )
    return when(octet_length(text) > _LONG_NAME_THRESHOLD, expanded_json).otherwise(
        marked_json
    )


def _get_item(parsed: Column, index: int) -> Column:
    return get(parsed["items"], index)


def parse_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields of ``text`` for use with ``is_object`` and ``field_tokens``."""
    fields = [_STRING_MARKER + name for name in field_names] + ["end"]
    return _parse(
        text, StructType([StructField(name, StringType()) for name in fields])
    )


def parse_members(text: Column) -> Column:
    """Parse all top-level members of ``text`` for use with ``is_object`` and ``member_tokens``."""
    return _parse(text, _MEMBER_MAP_TYPE)


def is_object(parsed: Column) -> Column:
    """Check whether the parsed text was exactly one strictly valid JSON object."""
    return (
        parsed["corrupt"].isNull()
        & _get_item(parsed, 0).isNotNull()
        & _get_item(parsed, 1)["end"].isNotNull()
    )


def field_tokens(parsed: Column, field_names: Sequence[str]) -> Column:
    """Return a struct with one token per field, keeping the last value for duplicate keys."""
    json_object = _get_item(parsed, 0)
    return struct(
        *[json_object[_STRING_MARKER + name].alias(name) for name in field_names]
    )


def member_tokens(parsed: Column) -> Column:
    """Return an array of ``(name, token)`` structs, keeping the last value for duplicate keys."""
    json_object = _get_item(parsed, 0)
    keys = map_keys(json_object)
    entries = map_entries(json_object)
    can_skip_dedup = (size(array_distinct(keys)) == size(keys)) & ~array_contains(
        keys, "value"
    )
    unique_entries = when(can_skip_dedup, entries).otherwise(
        transform(array(entries), _deduplicate_members)[0]
    )
    return transform(
        unique_entries,
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("name"), entry["value"].alias("token")
        ),
    )


def _deduplicate_members(entries: Column) -> Column:
    """Reassemble expanded long-key members, then sort by key and position and keep the last entry per key."""

    def to_indexed_entry(entry: Column, index: Column) -> Column:
        key = when(entry["key"] == "value", get(entries, index - 1)["value"]).otherwise(
            entry["key"]
        )
        return struct(
            key.alias("key"), index.alias("place"), entry["value"].alias("value")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        last_entries = F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                get(sorted_entries, index + 1)["key"]
            ),
        )
        return transform(
            last_entries,
            lambda entry: struct(
                entry["key"].alias("key"), entry["value"].alias("value")
            ),
        )

    indexed_entries = F.filter(
        transform(entries, to_indexed_entry), lambda entry: entry["key"] != "name"
    )
    return transform(array(sort_array(indexed_entries)), keep_last_per_key)[0]


def is_string(token: Column) -> Column:
    return token.startswith(_STRING_MARKER)


def is_number(token: Column) -> Column:
    return ~F.ascii(token).isin(*map(ord, _STRING_MARKER + "[{tf"))


def is_integer(token: Column, quoted: bool = False) -> Column:
    """Check whether the token is ASCII digits with an optional minus sign; ``quoted`` also accepts string tokens."""
    return token.rlike(r"\A ?-?[0-9]+\z" if quoted else r"\A-?[0-9]+\z")


def json_type(token: Column) -> Column:
    return (
        when(token.isNull(), "null")
        .when(is_string(token), "string")
        .when(is_number(token), "number")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("boolean")
    )


def string_value(token: Column) -> Column:
    """Return the value of a string token, or null for any other token."""
    return when(is_string(token), substr(token, lit(2)))


def integer_value(
    token: Column, data_type: DataType | str = "int", quoted: bool = False
) -> Column:
    """Cast an integer token to ``data_type``; return null on overflow or for any other token."""
    return when(is_integer(token, quoted), token.try_cast(data_type))


def number_value(token: Column, data_type: DataType | str = "double") -> Column:
    """Cast a number token to ``data_type``; return null for any other token."""
    # The parser rewrites a number that overflows a double as "Infinity", including the quotes.
    return when(is_number(token), btrim(token, lit('"')).try_cast(data_type))


def item_count(token: Column) -> Column:
    """Count an array's elements or an object's distinct keys; return null for any other token."""
    return when(token.startswith("["), json_array_length(token)).when(
        token.startswith("{"), size(array_distinct(json_object_keys(token)))
    )


def json_text(token: Column) -> Column:
    """Convert a non-string token to plain JSON by stripping the markers from nested strings."""
    return regexp_replace(token, rf'"{_STRING_MARKER}?({STRING_BODY_PATTERN}")', '"$1')


def mask_values(token: Column) -> Column:
    """Replace values at every depth with same-type placeholders, so tokens with the same structure compare equal."""
    masked_token = token
    for pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        # Each match is anchored to the end of the previous one and skips whole strings and numbers. Keys are not masked.
        value_pattern = rf"{pattern}(?=\s*+[,\]}}])"
        next_value_pattern = rf'\G(?<kept>(?:(?!{value_pattern})(?:"{STRING_BODY_PATTERN}"|[\w.+-]++|[^"]))*+){value_pattern}'
        masked_token = regexp_replace(
            masked_token, next_value_pattern, "${kept}" + placeholder
        )
    return (
        when(is_string(token), _STRING_MARKER)
        .when(integer_value(token, "bigint").isNotNull(), "1")
        .when(is_number(token), "1.5")
        .otherwise(masked_token)
    )


def text_value(token: Column, key: Column, text: Column) -> Column:
    """Return a string token's value, or any other value as written in the JSON object ``text``, ignoring whitespace.

    Only values the parser may have normalized are re-extracted from the text, so typical rows incur no extra cost.
    Values stay normalized if the object has a member nested over 1,000 levels deep or a key over 50,000 characters.
    """
    return (
        when(is_string(token), substr(token, lit(2)))
        .when(token.isNull() | token.rlike(r"\A(?:-?[1-9][0-9]*|true|false)\z"), token)
        .when((token == "0") & ~text.contains("-0"), token)
        .otherwise(coalesce(_extract_raw_value(text, key), json_text(token)))
    )


def _extract_raw_value(text: Column, key: Column) -> Column:
    # Double-escape the escape sequences and quote the numbers so the parser does not normalize them.
    escaped_json = regexp_replace(text, r'(\\["\\])|\\(.)', r"\\\\$1$2")
    quoted_json = regexp_replace(
        escaped_json, rf'"({STRING_BODY_PATTERN})"|(-?[0-9][0-9.eE+-]*+)', '"$2 $1"'
    )
    entries = map_entries(from_json(quoted_json, _MEMBER_MAP_TYPE, MAX_PARSER_LIMITS))
    matching_entries = F.filter(
        entries, lambda entry: substr(entry["key"], lit(2)) == key
    )
    value = rtrim(try_element_at(matching_entries, lit(-1))["value"])
    unquoted_value = regexp_replace(
        value, rf'(") ({STRING_BODY_PATTERN}")|"([^" ]++) "', "$1$2$3"
    )
    # Parse the value as a single-quoted string to remove the extra level of escaping.
    return get_json_object(
        concat(lit("'"), _replace(unquoted_value, "'", "\\u0027"), lit("'")), "$"
    )
