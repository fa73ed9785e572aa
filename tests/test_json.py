"""Test JSON parsing and encoding against Python's json module. All inputs, including malformed ones, are synthetic."""

import json
import random
import re
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tests.samples import make_df, make_message, make_payload
from twinlane.operators.messages import decode_messages, encode_messages, explode_fields
from twinlane.operators.parsing import STATUS_COL, decode_records, with_is_json_object
from twinlane.operators.validation import validate_records
from twinlane.plans.topic import queries
from twinlane.sources.datasets import load

NUMBERS = [
    "0",
    "-0",
    "7",
    "-12",
    "1.10",
    "1e2",
    "12345678.5",
    "1E-400",
    "-1e400",
    "9" * 1200,
]
STRINGS = [
    *map(
        json.dumps, ["", " ", "7", "true", "[1]", '"', "\\", '\\"', "café 🌿\n", "it's"]
    ),
    '"é🌿\\/"',
    '"\\u0022 x"',
]
NESTED = [
    "[]",
    "{}",
    "[1.0, [2e0, {}]]",
    f"[{', '.join(STRINGS)}]",
    '{"b": 1, "\\u0061": "1 ", "b": -0.0}',
]
VALUES = ["true", "false", "null", *NUMBERS, *STRINGS, *NESTED]


def parse_strict_object(text):
    """Parse text as a strict JSON object, returning None if it is not one."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def generate_mutated_json(count):
    rng = random.Random(5)
    tokens = [
        *"{}[]\",:\\ \n\t\x00'-.e01/",
        "NaN",
        "Infinity",
        "\N{BOM}",
        "\xa0",
        "//",
        ',{"end":1}]',
        "\\u12",
        "\x0c",
    ]
    for _ in range(count):
        text = '{"a": %s, "b":%s}' % (rng.choice(VALUES), rng.choice(VALUES))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos] + rng.choice(["", *tokens]) + text[pos + rng.randrange(2) :]
            )
        yield text


def test_accepts_only_strict_json_objects(spark):
    invalid_texts = [
        None,
        "",
        " ",
        "null",
        "7",
        '"x"',
        "[]",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"end":1}]',
        "{1:2}",
    ]
    texts = [*invalid_texts, "{}", " {}\r\n", *generate_mutated_json(30_000)]
    df = make_df(spark, list(enumerate(texts)), "id int, text string")
    expected = [(text, parse_strict_object(text) is not None) for text in texts]
    assert 0.2 < sum(is_object for _, is_object in expected) / len(texts) < 0.8

    assert_rows_equal(with_is_json_object(df, col("text")).drop("id"), expected)
    decoded = decode_records(df, col("text"), StructType.fromDDL("a string, b int"))
    assert_rows_equal(decoded.select("text", col(STATUS_COL) != "corrupt"), expected)


def test_explode_fields_matches_python_json(spark):
    def describe_value(value):
        kind = {
            str: "string",
            float: "number",
            bool: "boolean",
            list: "array",
            dict: "object",
        }.get(type(value), "null")
        text = (
            value
            if kind == "string"
            else json.dumps(value) if kind == "boolean" else None
        )
        # Unpaired surrogates cannot be encoded as UTF-8, so Spark replaces them with "?".
        text = text and text.encode(errors="replace").decode()
        return (
            kind,
            text,
            value if kind == "number" else None,
            len(value) if kind in ("array", "object") else None,
        )

    texts = [
        '{"a": 1, "": 2, "a": null, "\\u0061": "last", "end": 3}',
        "{}",
        *generate_mutated_json(10_000),
    ]
    expected = []
    for offset, text in enumerate(texts):
        members = parse_strict_object(text)
        if members is None:
            expected.append((0, offset, None, "unreadable", None, None, None))
        else:
            expected += [
                (0, offset, name, *describe_value(value))
                for name, value in members.items()
            ]
    assert_rows_equal(
        explode_fields(
            make_df(
                spark,
                [make_message(*pair) for pair in enumerate(texts)],
                "topic_messages",
            )
        ),
        expected,
    )


def test_validation_accepts_oversized_extra_fields(spark):
    long_name = "é:" * 30_000
    extra_fields = [
        '"deep": ' + "[" * 5000 + "]" * 5000,
        f'"{long_name}" : {{"{long_name}": 1}}',
        '"n": ' + "9" * 150_000,
    ]
    bodies = [f"{make_payload(7, title=1.5)[:-1]}, {field}}}" for field in extra_fields]
    texts = [*bodies, *(body[:-2] + ",}" for body in bodies)]
    validated = validate_records(
        make_df(spark, list(enumerate(texts)), "id int, body string"), col("body")
    )
    assert_rows_equal(
        validated.filter("is_valid").select("id", "index", "title"),
        [(n, 7, "1.5") for n in range(3)],
    )


def test_explode_fields_handles_oversized_names_and_values(spark):
    long_name = "n" * 60_000
    text = f'{{"name": "a", "value": ":", "{long_name}": 1, "text": "{long_name}", "{long_name}": "last"}}'
    fields = explode_fields(
        make_df(spark, [make_message(0, text)], "topic_messages")
    ).select("field_name", "text_value")
    assert dict(fields.collect()) == json.loads(text)


def test_duplicate_key_does_not_slow_down_wide_object_parsing(spark):
    def measure_runtime(last_key):
        text = "{%s}" % ",".join(
            f'"n{key}": {i}' for i, key in enumerate([*range(60_000), last_key])
        )
        fields = explode_fields(
            make_df(spark, [make_message(0, text)], "topic_messages")
        )
        start = time.perf_counter()
        assert_rows_equal(
            fields.filter(f"field_name = 'n{last_key}'").select("number_value"),
            [(60_000.0,)],
        )
        return time.perf_counter() - start

    baseline_seconds = measure_runtime(-1)
    assert measure_runtime(5) < 5 * baseline_seconds + 5


def test_string_fields_preserve_non_string_literals(spark):
    def expected_string(value):
        if value.startswith('"') or value == "null":
            return json.loads(value)
        return re.sub(r'("(?:[^"\\]|\\.)*")|\s', r"\1", value)

    rows = [(value, '{"a": 2.50, "x": "-0", "a" : %s }' % value) for value in VALUES]
    df = make_df(spark, rows, "value string, text string")
    decoded = decode_records(df, col("text"), StructType.fromDDL("a string"))
    assert_rows_equal(
        decoded.select("value", "a"),
        [(value, expected_string(value)) for value in VALUES],
    )


@pytest.mark.parametrize("quoted", [False, True])
def test_integer_fields_accept_only_in_range_integers(spark, quoted):
    unquoted_ints = {"7": 7, "-0": 0, "2147483647": 2**31 - 1, "-2147483648": -(2**31)}
    quoted_ints = {'"7"': 7, '"-007"': -7}
    invalid = [
        "2147483648",
        "7.0",
        "7e0",
        '" 7"',
        '"7\\n"',
        '"+7"',
        '"٧"',
        '""',
        "true",
        "[7]",
    ]
    expected = {
        **dict.fromkeys([*invalid, *quoted_ints]),
        **unquoted_ints,
        **(quoted_ints if quoted else {}),
    }
    df = make_df(
        spark,
        [(value, '{"n": %s, "N": 1}' % value) for value in expected],
        "value string, text string",
    )
    decoded = decode_records(df, col("text"), StructType.fromDDL("n int"), quoted)
    assert_rows_equal(
        decoded.select("value", "n", STATUS_COL),
        [
            (value, n, "mismatch" if n is None else "ok")
            for value, n in expected.items()
        ],
    )


def test_decode_supports_scalar_types_and_rejects_nested_types(spark):
    df = make_df(
        spark,
        [('{"x": 1.5, "ok": true}',), ('{"x": "1.5", "ok": 1}',), ("{}",)],
        "text string",
    )
    decoded = decode_records(
        df, col("text"), StructType.fromDDL("x double, ok boolean")
    )
    assert_rows_equal(
        decoded.drop("text"),
        [(1.5, True, "ok"), (None, None, "mismatch"), (None, None, "ok")],
    )
    with pytest.raises(TypeError, match="x must be"):
        decode_records(df, col("text"), StructType.fromDDL("x array<int>"))


edge_case_text = st.text(
    st.sampled_from('\\u"ABEF,: /\x01\x7f') | st.characters(codec="utf-8")
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | edge_case_text, st.none() | st.integers(-(2**63), 2**63 - 1)
        ),
        min_size=60,
    )
)
def test_encoding_matches_python_json_and_round_trips(spark, records):
    records = [*records, ("\\uABCD \\\\é", 0), ('","n":', 1)]
    encoded = encode_messages(
        make_df(spark, records, "text string, n bigint"), ["text", "n"]
    )
    assert_rows_equal(
        encoded, [(json.dumps({"text": text, "n": n}).encode(),) for text, n in records]
    )
    assert_rows_equal(
        decode_messages(encoded, StructType.fromDDL("text string, n bigint")).drop(
            "msg_value"
        ),
        records,
    )
