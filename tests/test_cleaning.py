"""Tests for record-level validation and cleaning. The malformed bodies are synthetic."""

import json

from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.samples import make_df, make_payload, make_post
from twinlane.operators.cleaning import CleaningRules, clean
from twinlane.operators.validation import get_primary_reason, validate_records
from twinlane.record import PLACEHOLDERS, SERVING_COLUMNS, TEXT_FIELDS
from twinlane.sources.datasets import load


def test_validation_lists_all_errors_in_field_order(spark):
    wrong_case_post = {
        ("Index" if name == "index" else name): value
        for name, value in make_post().items()
    }
    cases = [
        (make_payload(extra=[1], title="", description=PLACEHOLDERS[1]), [], None),
        (make_payload("7", title=5), [], None),
        (json.dumps(wrong_case_post), ["index:missing"], "missing"),
        (make_payload(2**31), ["index:range"], "type"),
        (make_payload("9" * 40), ["index:range"], "type"),
        (
            make_payload(1.0, category=True, title=None),
            ["category:type", "index:type", "title:missing"],
            "missing",
        ),
        (
            make_payload(tag_list=["a"], downloaded="yes"),
            ["tag_list:type", "downloaded:type"],
            "type",
        ),
        (make_payload() + " x", ["body:malformed"], "malformed"),
        (None, ["body:malformed"], "malformed"),
    ]
    validated_df = validate_records(
        make_df(spark, [case[:1] for case in cases], "body string"), col("body")
    )
    assert_rows_equal(
        validated_df.select("body", "errors", get_primary_reason(col("errors"))), cases
    )
    assert_rows_equal(
        validated_df.filter("is_valid").select("index", "title"), [(1, ""), (7, "5")]
    )


def test_every_placeholder_is_nulled_in_every_text_field(spark):
    records = [
        make_post(**dict.fromkeys(TEXT_FIELDS, placeholder))
        for placeholder in PLACEHOLDERS
    ]
    cleaned_df = clean(make_df(spark, records, "raw_posts"))
    assert cleaned_df.columns == list(SERVING_COLUMNS)
    assert_rows_equal(
        cleaned_df.select(*TEXT_FIELDS),
        [(None,) * len(TEXT_FIELDS)] * len(PLACEHOLDERS),
    )


def test_preserves_inexact_placeholder_matches_and_empty_strings(spark):
    titles = [
        "",
        "user info error",
        "User Info Error ",
        "Image src error",
        "see: No Title Data Available",
    ]
    cleaned_df = clean(
        make_df(spark, [make_post(title=title) for title in titles], "raw_posts")
    )
    assert_rows_equal(cleaned_df.select("title"), [(title,) for title in titles])


def test_int32_overflow_becomes_null_instead_of_wrapping(spark):
    records = [
        make_post(2**31 - 1, downloaded=2**31),
        make_post(2**32 + 7, downloaded=-(2**31)),
    ]
    cleaned_df = clean(make_df(spark, records, "raw_posts"))
    assert_rows_equal(
        cleaned_df.select("id_index", "downloaded"),
        [(2**31 - 1, None), (None, -(2**31))],
    )


def test_applies_custom_cleaning_rules(spark):
    rules = CleaningRules(
        ["n/a"], ["a"], {"n": "number"}, {"number": "tinyint"}, ["number", "b", "a"]
    )
    cleaned_df = clean(
        make_df(
            spark,
            [("n/a", "n/a", 300, 0), ("x", "y", 3, 0)],
            "a string, b string, n int, z int",
        ),
        rules,
    )
    assert cleaned_df.dtypes == [
        ("number", "tinyint"),
        ("b", "string"),
        ("a", "string"),
    ]
    assert_rows_equal(cleaned_df, [(None, "n/a", None), (3, "y", "x")])
