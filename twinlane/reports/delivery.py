"""Delivery audits that reconcile requests with topic messages, and topic messages with lake files."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    min_by,
    nullif,
    sha2,
    size,
    struct,
    when,
)

from twinlane.functions import json_tokens as tokens
from twinlane.functions.times import MINUTE, seconds_between, to_utc_date
from twinlane.operators.joins import first_match
from twinlane.operators.messages import (
    MESSAGE_ORDER,
    POSITION_COLUMNS,
    decode_payload_text,
)
from twinlane.operators.parsing import FIELDS_COL, with_json_fields
from twinlane.operators.validation import validate_records
from twinlane.sources.scratch import materialize


def get_request_validation_results(requests: DataFrame) -> DataFrame:
    """Return each request's validation result and a comma-separated list of its errors."""
    validated = validate_records(requests, col("body"))
    return validated.select(
        "request_id", "is_valid", array_join("errors", ",").alias("errors")
    )


def rejection_reasons(requests: DataFrame) -> DataFrame:
    """Return rejected request counts and the earliest request's ID per UTC day and validation error.

    ``n_only_error`` counts requests with no other error, showing which sender-side fix would unblock the most.
    """
    return (
        validate_records(requests, col("body"))
        .withColumn("error", explode("errors"))
        .groupBy(to_utc_date("received_at").alias("request_day"), "error")
        .agg(
            count("*").alias("n_requests"),
            count_if(size("errors") == 1).alias("n_only_error"),
            min_by("request_id", struct("received_at", "request_id")).alias(
                "first_request_id"
            ),
        )
    )


def match_requests_to_messages(
    requests: DataFrame, messages: DataFrame, within: timedelta = MINUTE
) -> DataFrame:
    """Match each valid request to the first message with the same ``unique_id`` at most ``within`` after it.

    The endpoint responds without waiting for the topic write, so an accepted request can be silently lost.
    """
    valid_requests = validate_records(requests, col("body")).filter("is_valid")
    unique_id = tokens.string_value(col(FIELDS_COL)["unique_id"]).alias("unique_id")
    keyed_messages = with_json_fields(
        messages, decode_payload_text(), ["unique_id"]
    ).select(unique_id, *MESSAGE_ORDER)
    matched = first_match(
        materialize(
            valid_requests.select("request_id", "received_at", "unique_id"), "requests"
        ),
        materialize(keyed_messages, "messages"),
        "unique_id",
        "received_at",
        MESSAGE_ORDER,
        within=within,
    )
    latency = seconds_between("received_at", "msg_time").alias("latency_seconds")
    return matched.select(
        "request_id",
        isnotnull("msg_time").alias("delivered"),
        *POSITION_COLUMNS,
        latency
    )


def rejected_request_recovery(requests: DataFrame) -> DataFrame:
    """Match each rejected request to the first later valid request with the same ``unique_id``, if any."""
    unvalidated_id = nullif(tokens.string_value(col(FIELDS_COL)["unique_id"]), lit(""))
    unique_id = (
        when(col("is_valid"), col("unique_id"))
        .otherwise(unvalidated_id)
        .alias("unique_id")
    )
    validated = validate_records(requests, col("body"))
    validated = materialize(
        validated.select("request_id", "received_at", "is_valid", unique_id), "requests"
    )
    valid_requests = validated.filter("is_valid").withColumnsRenamed(
        {"request_id": "recovered_by", "received_at": "recovered_at"}
    )
    matched = first_match(
        validated.filter("NOT is_valid"),
        valid_requests,
        "unique_id",
        "received_at",
        ["recovered_at", "recovered_by"],
        strictly_later=True,
    )
    wait_seconds = seconds_between("received_at", "recovered_at").alias("wait_seconds")
    return matched.select("request_id", "unique_id", "recovered_by", wait_seconds)


def landing_audit(messages: DataFrame, uploads: DataFrame) -> DataFrame:
    """Find payloads whose message count differs from their lake file count. Digests are shuffled, not payloads."""
    message_digests = messages.filter(isnotnull("msg_value")).select(
        sha2("msg_value", 256).alias("digest"), "msg_time"
    )
    file_digests = uploads.select(sha2("content", 256).alias("digest"), "file_path")
    n_messages = count("msg_time")
    n_files = count("file_path")
    status = (
        when(n_files == 0, "not_landed")
        .when(n_messages == 0, "orphan")
        .when(n_files < n_messages, "too_few")
        .when(n_files > n_messages, "too_many")
    )
    return (
        message_digests.unionByName(file_digests, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            status.alias("status"),
            n_messages.alias("n_messages"),
            n_files.alias("n_files"),
            F.min("msg_time").alias("first_msg_time"),
            F.min("file_path").alias("first_file_path"),
        )
        .filter(isnotnull("status"))
    )
