"""Validate JSON strings against a schema in which every field is required."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    exists,
    lit,
    size,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from twinlane.functions import json_tokens as tokens
from twinlane.operators.parsing import (
    FIELDS_COL,
    with_column_evaluated_once,
    with_json_fields,
    with_typed_columns,
)
from twinlane.record import POST_SCHEMA

MALFORMED_BODY_ERROR = "body:malformed"


def validate_records(
    df: DataFrame, json_col: Column, schema: StructType = POST_SCHEMA
) -> DataFrame:
    """Add ``is_valid``, ``errors``, the typed fields of ``schema`` and their raw tokens in ``FIELDS_COL``.

    ``errors`` lists ``field:reason`` in schema order. The reason is ``missing`` for an absent or null field,
    ``type`` for a type mismatch and ``range`` for an integer overflow. String fields accept numbers and
    integer fields accept quoted digits. Input that is not exactly one strict JSON object gets the single
    error ``MALFORMED_BODY_ERROR``.
    """
    fields = col(FIELDS_COL)
    field_errors = array_compact(
        array(*[_get_field_error(field, fields[field.name]) for field in schema])
    )
    errors = when(fields.isNull(), lit([MALFORMED_BODY_ERROR])).otherwise(field_errors)
    validated_df = with_column_evaluated_once(
        with_json_fields(df, json_col, schema.names), "errors", errors
    )
    return with_typed_columns(
        validated_df.withColumn("is_valid", size("errors") == 0),
        json_col,
        schema,
        quoted_integers=True,
    )


def _get_field_error(field: StructField, token: Column) -> Column:
    error = when(token.isNull(), f"{field.name}:missing")
    if isinstance(field.dataType, StringType):
        return error.when(
            ~(tokens.is_string(token) | tokens.is_number(token)), f"{field.name}:type"
        )
    if isinstance(field.dataType, IntegralType):
        error = error.when(~tokens.is_integer(token, quoted=True), f"{field.name}:type")
        return error.when(
            token.try_cast(field.dataType).isNull(), f"{field.name}:range"
        )
    raise TypeError(
        f"{field.name} must be text or an integer, not {field.dataType.simpleString()}"
    )


def get_primary_reason(errors: Column) -> Column:
    """Return the highest-priority reason (``malformed``, ``missing``, then ``type``), or null if there are no errors."""
    return (
        when(array_contains(errors, MALFORMED_BODY_ERROR), "malformed")
        .when(exists(errors, lambda error: error.endswith(":missing")), "missing")
        .when(size(errors) > 0, "type")
    )
