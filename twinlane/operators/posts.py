"""Prepare posts for serving from lake payloads and archived records, and separate out rejected rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from twinlane.operators.cleaning import cast_columns, clean
from twinlane.operators.parsing import STATUS_COL, decode_records
from twinlane.operators.ranking import get_latest_by_key
from twinlane.record import RECORD_ORDER, SERVING_COLUMNS, SERVING_KEY


def validate_payloads(payloads: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Decode and clean lake payloads. Invalid rows get a rejection ``reason`` and retain their raw ``content``."""
    decoded = decode_records(payloads, col("content"), quoted_integers=True)
    is_key_null = isnull(SERVING_KEY)
    reason = when(col(STATUS_COL) == "corrupt", "corrupt").when(is_key_null, "no_key")
    return clean(
        decoded,
        keep=[
            *keep,
            reason.alias("reason"),
            when(is_key_null, col("content")).alias("content"),
        ],
    )


def split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``validate_payloads`` into valid posts and rejected rows."""
    valid_posts = validated.filter(isnull("reason")).drop("reason", "content")
    return valid_posts, validated.filter(isnotnull("reason")).drop(*SERVING_COLUMNS)


def get_posts_with_valid_key(records: DataFrame, key_type: str = "int") -> DataFrame:
    """Return cleaned archived records with a valid 32-bit key. Set ``key_type`` if a table needs a wider type."""
    posts = clean(records, keep=RECORD_ORDER).filter(isnotnull(SERVING_KEY))
    return cast_columns(posts, {SERVING_KEY: key_type})


def get_records_with_invalid_key(records: DataFrame) -> DataFrame:
    """Return the archived records that ``get_posts_with_valid_key`` filters out, unchanged."""
    return records.filter(col("index").try_cast("int").isNull())


def get_latest_posts(records: DataFrame, key_type: str = "int") -> DataFrame:
    """Return the serving columns of the latest archived record for each post with a valid key."""
    return get_latest_by_key(
        get_posts_with_valid_key(records, key_type), [SERVING_KEY], RECORD_ORDER
    ).select(*SERVING_COLUMNS)
