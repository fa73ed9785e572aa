"""Serialize records to topic payloads and deserialize them. Works on both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from twinlane.functions import json_tokens as tokens
from twinlane.functions.json_encoding import to_ascii_json
from twinlane.operators.cleaning import clean
from twinlane.operators.parsing import (
    MEMBERS_COL,
    STATUS_COL,
    decode_records,
    with_json_members,
)
from twinlane.record import POST_FIELDS, POST_SCHEMA

POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Messages have no key, so a post's messages span partitions and cannot be ordered by offset alone.
MESSAGE_ORDER = ("msg_time", "msg_partition", "msg_offset")


def decode_payload_text() -> Column:
    """Decode ``msg_value`` as a string, or return null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def get_payload_size() -> Column:
    return length("msg_value").cast("bigint")


def encode_messages(
    records: DataFrame,
    fields: Sequence[str] = POST_FIELDS,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Select the ``keep`` columns and serialize ``fields``, in order, as ASCII JSON in ``msg_value``."""
    return records.select(
        *keep, to_ascii_json(struct(*fields)).cast("binary").alias("msg_value")
    )


def decode_messages(messages: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Add a column per ``schema`` field. Rows whose payload is not a UTF-8 JSON object are kept with null fields."""
    return decode_records(messages, decode_payload_text(), schema).drop(STATUS_COL)


def decode_and_clean_posts(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode and clean every message, returning the ``keep`` columns and the serving columns."""
    return clean(decode_messages(messages), keep=keep)


def explode_fields(messages: DataFrame) -> DataFrame:
    """Decode without a schema, returning one row per message and top-level field with its JSON type and value.

    A payload that is not a UTF-8 JSON object produces a single row of type ``unreadable``.
    """
    fallback_members = array(lit(None).cast("struct<name: string, token: string>"))
    members = with_json_members(messages, decode_payload_text()).select(
        *POSITION_COLUMNS, inline(coalesce(MEMBERS_COL, fallback_members))
    )
    token = col("token")
    return members.select(
        *POSITION_COLUMNS,
        col("name").alias("field_name"),
        when(isnull("name"), "unreadable")
        .otherwise(tokens.json_type(token))
        .alias("json_type"),
        when(token.isin("true", "false"), token)
        .otherwise(tokens.string_value(token))
        .alias("text_value"),
        tokens.number_value(token).alias("number_value"),
        tokens.item_count(token).alias("n_items"),
    )
