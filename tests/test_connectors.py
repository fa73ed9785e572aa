"""Tests for Kafka and Cassandra up to the connector call, and for JDBC against an in-process Derby database."""

import json
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal
from tests.samples import at, make_df, make_message
from twinlane.record import SERVING_SCHEMA
from twinlane.sources.cassandra import CassandraTable
from twinlane.sources.datasets import load
from twinlane.sources.jdbc import CONF_PREFIX, JdbcTable
from twinlane.sources.kafka import KafkaTopic, from_kafka_rows
from twinlane.sources.topic import RANGE_SCHEMA
from twinlane.streaming.speed import build_speed_lane


@pytest.fixture
def saves(monkeypatch):
    """Stub ``DataFrameWriter.save`` and record each call as ``(df, options)``."""
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((writer._df, options)),
    )
    return calls


@pytest.fixture
def database_url(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_kafka_round_trip_preserves_message_time_and_sequence(spark, saves):
    messages = [(at("2024-01-22", microseconds=1), 2**40, b"payload")]
    KafkaTopic(spark, "broker.example:9092", "posts").publish(
        make_df(
            spark, messages, "msg_time timestamp, msg_sequence bigint, msg_value binary"
        )
    )
    [(published_df, options)] = saves
    assert published_df.columns == ["value", "headers"]
    assert (options["format"], options["topic"]) == ("kafka", "posts")
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"

    kafka_timestamp = at("2024-02-02")
    kafka_metadata = dict(
        key=None,
        topic="posts",
        partition=3,
        offset=9,
        timestamp=kafka_timestamp,
        timestampType=0,
    )
    received_df = published_df.withColumns(
        {name: lit(value) for name, value in kafka_metadata.items()}
    )
    columns = ["msg_time", "msg_sequence", "msg_value"]
    assert_rows_equal(from_kafka_rows(received_df).select(*columns), messages)
    no_headers_df = received_df.withColumn(
        "headers", lit(None).cast(published_df.schema["headers"].dataType)
    )
    assert_rows_equal(
        from_kafka_rows(no_headers_df).select(*columns),
        [(kafka_timestamp, None, b"payload")],
    )


def test_kafka_copy_preserves_partition_and_offset_order(spark, saves):
    messages = [make_message(offset, str(offset), partition=2) for offset in (9, 3, 5)]
    KafkaTopic(spark, "broker.example:9092", "again").copy_in(
        make_df(spark, messages, "topic_messages")
    )
    assert [(row.partition, row.value) for row in saves[0][0].collect()] == [
        (2, b"3"),
        (2, b"5"),
        (2, b"9"),
    ]


def test_converts_offset_ranges_to_kafka_options(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "posts")
    options = topic.range_options(
        make_df(spark, [(0, 5, 2**33), (1, 7, 7)], RANGE_SCHEMA)
    )
    assert {name: json.loads(value) for name, value in options.items()} == {
        "assign": {"posts": [0]},
        "startingOffsets": {"posts": {"0": 5}},
        "endingOffsets": {"posts": {"0": 2**33}},
    }
    assert topic.read(make_df(spark, [(1, 7, 7)], RANGE_SCHEMA)).collect() == []


def test_cassandra_upsert_uses_append_mode(spark, saves):
    CassandraTable(spark, "social", "posts", {"ttl": "60"}).upsert(spark.range(1))
    connector = "org.apache.spark.sql.cassandra"
    assert saves[0][1] == dict(
        format=connector, mode="append", keyspace="social", table="posts", ttl="60"
    )


def test_cassandra_table_creation_uses_connector_catalog(spark):
    with pytest.raises(
        Exception, match="Cannot find catalog plugin class.*CassandraCatalog"
    ):
        CassandraTable(spark.newSession(), "social", "posts").declare(
            SERVING_SCHEMA, ["id_index"]
        )


def test_jdbc_replace_rewrites_rows_duplicated_by_task_retry(
    spark, database_url, monkeypatch
):
    original_save = JdbcTable._save
    duplicate_dfs = [spark.range(2)]
    monkeypatch.setattr(
        JdbcTable,
        "_save",
        lambda table, df, mode: original_save(
            table, df.union(duplicate_dfs.pop()) if duplicate_dfs else df, mode
        ),
    )
    table = JdbcTable(spark, database_url, "numbers")
    table.replace(spark.range(4))
    assert_rows_equal(table.read(), spark.range(4))


def test_jdbc_replace_preserves_existing_rows_on_failure(
    spark, database_url, monkeypatch
):
    table = JdbcTable(spark, database_url, "numbers")
    original_transaction = JdbcTable._transaction
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(10, 90).selectExpr(
                "if(id < 80, id, raise_error('made-up failure')) AS id"
            )
        )
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(
            JdbcTable,
            "_transaction",
            lambda table, *statements: original_transaction(
                table, *statements, "made-up failure"
            ),
        )
        table.replace(spark.range(10, 90))
    assert_rows_equal(table.read(), spark.range(2))
    table.replace(
        spark.range(9).groupBy("id").count().filter("count > 1").select("id").distinct()
    )
    assert table.read().isEmpty()


def test_jdbc_labelled_append_is_idempotent_and_atomic(
    spark, database_url, monkeypatch
):
    table = JdbcTable(spark, database_url, "numbers")
    original_transaction = JdbcTable._transaction
    table.append(spark.range(2), "first")
    with monkeypatch.context() as patch, pytest.raises(Py4JJavaError):
        patch.setattr(
            JdbcTable,
            "_transaction",
            lambda table, *statements: original_transaction(
                table, *statements, "made-up failure"
            ),
        )
        table.append(spark.range(2, 5), "second")
    assert_rows_equal(table.read(), spark.range(2))

    for label in ("second", "second", "first"):
        table.append(spark.range(2, 5), label)
    assert_rows_equal(table.read(), spark.range(5))


def test_jdbc_table_reads_spark_conf_and_hides_password_in_repr(
    spark, set_conf, database_url
):
    with pytest.raises(ValueError, match="jdbc.url"):
        JdbcTable.from_settings(spark)
    # Dummy credentials for this test.
    for name, value in dict(
        url=database_url, table="numbers", mode="append", user="app", password="made-up"
    ).items():
        set_conf(CONF_PREFIX + name, value)
    table = JdbcTable.from_settings(spark)
    assert table.options == {
        "user": "app",
        "password": "made-up",
    } and "made-up" not in repr(table)
    table.write(spark.range(1))
    table.write(spark.range(1))
    assert table.read().count() == 2
