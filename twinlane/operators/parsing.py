"""Parse JSON strings into columns, with or without a declared schema. No rows are dropped or shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, isnull, lit, when, zip_with
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from twinlane.functions import json_tokens as tokens
from twinlane.record import POST_SCHEMA

FIELDS_COL = "_fields"
MEMBERS_COL = "_members"
STATUS_COL = "_status"

_PARSED_COL = "_parsed"
_TEXTS_COL = "_texts"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every downstream filter that references it. Generator
    output is never inlined, and filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def with_json_fields(
    df: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add ``FIELDS_COL``, a struct of one token per field name, or null if ``text`` is not a single JSON object."""
    parsed = col(_PARSED_COL)
    fields = when(tokens.is_object(parsed), tokens.field_tokens(parsed, field_names))
    df = df.withColumn(_PARSED_COL, tokens.parse_fields(text, field_names))
    return with_column_evaluated_once(df, FIELDS_COL, fields).drop(_PARSED_COL)


def with_json_members(df: DataFrame, text: Column) -> DataFrame:
    """Add ``MEMBERS_COL``, an array of all ``(name, token)`` pairs, or null if ``text`` is not a single JSON object."""
    parsed = col(_PARSED_COL)
    members = when(tokens.is_object(parsed), tokens.member_tokens(parsed))
    df = df.withColumn(_PARSED_COL, tokens.parse_members(text))
    return with_column_evaluated_once(df, MEMBERS_COL, members).drop(_PARSED_COL)


def with_is_json_object(df: DataFrame, text: Column) -> DataFrame:
    """Add an ``is_object`` flag indicating whether ``text`` is exactly one strictly valid JSON object."""
    return with_column_evaluated_once(
        df, _PARSED_COL, tokens.parse_fields(text, [])
    ).select(*df.columns, tokens.is_object(col(_PARSED_COL)).alias("is_object"))


def with_typed_columns(
    df: DataFrame, text: Column, schema: StructType, quoted_integers: bool
) -> DataFrame:
    """Add a typed column for each ``schema`` field. Requires ``FIELDS_COL`` parsed from ``text``."""
    fields = col(FIELDS_COL)
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    string_values = zip_with(
        array(*[fields[name] for name in string_columns]),
        lit(string_columns),
        lambda token, name: tokens.text_value(token, name, text),
    )

    def extract_value(field: StructField) -> Column:
        if field.name in string_columns:
            return get(_TEXTS_COL, string_columns.index(field.name))
        return parse_scalar(fields[field.name], field, quoted_integers)

    typed_columns = {field.name: extract_value(field) for field in schema}
    return (
        df.withColumn(_TEXTS_COL, string_values)
        .withColumns(typed_columns)
        .drop(_TEXTS_COL)
    )


def parse_scalar(
    token: Column, field: StructField, quoted_integers: bool = False
) -> Column:
    """Parse ``token`` as the numeric or boolean type of ``field``, returning null on type mismatch or overflow."""
    if isinstance(field.dataType, IntegralType):
        return tokens.integer_value(token, field.dataType, quoted_integers)
    if isinstance(field.dataType, NumericType):
        return tokens.number_value(token, field.dataType)
    if isinstance(field.dataType, BooleanType):
        return when(token.isin("true", "false"), token == "true")
    raise TypeError(
        f"{field.name} must be text, a number or a boolean, not {field.dataType.simpleString()}"
    )


def decode_records(
    df: DataFrame,
    text: Column,
    schema: StructType = POST_SCHEMA,
    quoted_integers: bool = False,
) -> DataFrame:
    """Parse the JSON object in ``text``, adding a column per ``schema`` field and ``STATUS_COL``.

    Field names are case-sensitive. Unknown fields are ignored and missing fields are null. String fields accept
    any value as its JSON text. Other fields are null on type mismatch or overflow, which sets the status to
    ``mismatch``. If ``text`` is not a single JSON object, all fields are null and the status is ``corrupt``.
    Otherwise the status is ``ok``.
    """
    decoded = with_typed_columns(
        with_json_fields(df, text, schema.names), text, schema, quoted_integers
    )
    fields = col(FIELDS_COL)
    status = when(fields.isNull(), "corrupt")
    for field in schema:
        if not isinstance(field.dataType, StringType):
            status = status.when(
                fields[field.name].isNotNull() & isnull(field.name), "mismatch"
            )
    return decoded.withColumn(STATUS_COL, status.otherwise("ok")).drop(FIELDS_COL)
