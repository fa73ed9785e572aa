"""Helpers for building small test tables. All posts, addresses and corrupted payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinlane.record import POST_FIELDS
from twinlane.sources.datasets import SCHEMAS

MICROSECOND = timedelta(microseconds=1)


def at(iso_timestamp, **offset):
    return datetime.fromisoformat(iso_timestamp).replace(
        tzinfo=timezone.utc
    ) + timedelta(**offset)


def make_post(index=1, **overrides):
    return {
        **{name: f"some {name}" for name in POST_FIELDS},
        "index": index,
        "downloaded": 1,
        **overrides,
    }


def make_payload(index=1, **overrides):
    return json.dumps(make_post(index, **overrides))


def make_message(offset, value, partition=0, time=at("2024-01-22")):
    value = value.encode() if isinstance(value, str) else value
    return offset, partition, "posts", time, 0, None, value


def _to_arrow_table(rows, schema):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))
