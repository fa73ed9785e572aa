"""Kafka topic source and sink. Requires the ``spark-sql-kafka-0-10`` package."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from twinlane.sources.topic import (
    EARLIEST,
    MESSAGE_SCHEMA,
    Topic,
    validate_start_position,
    create_offset_ranges_df,
)

# Spark's Kafka sink cannot set a record's timestamp, so the producer timestamp goes in a header, like the sequence.
_TIME_HEADER = "sent-micros"
_SEQUENCE_HEADER = "sequence"

_CLIENT_PACKAGE = "org.apache.kafka"
_BYTE_ARRAY_DESERIALIZER = (
    f"{_CLIENT_PACKAGE}.common.serialization.ByteArrayDeserializer"
)
_DESERIALIZERS = {
    "key.deserializer": _BYTE_ARRAY_DESERIALIZER,
    "value.deserializer": _BYTE_ARRAY_DESERIALIZER,
}


def _encode_numeric_header(name: str, value: Column) -> Column:
    return struct(
        lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
    )


def _decode_numeric_header(name: str) -> Column:
    first_match = get(F.filter("headers", lambda header: header["key"] == name), 0)
    return first_match["value"].cast("string").try_cast("bigint")


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("msg_partition"),
        "topic",
        coalesce(
            timestamp_micros(_decode_numeric_header(_TIME_HEADER)), "timestamp"
        ).alias("msg_time"),
        col("timestampType").alias("msg_time_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        _decode_numeric_header(_SEQUENCE_HEADER).alias("msg_sequence"),
    )


def to_kafka_rows(
    messages: DataFrame, sequence_col: str, *extra_columns: Column
) -> DataFrame:
    """Convert messages to unkeyed rows for Spark's Kafka sink, taking sequence numbers from ``sequence_col``."""
    headers = array(
        _encode_numeric_header(_TIME_HEADER, unix_micros("msg_time")),
        _encode_numeric_header(_SEQUENCE_HEADER, col(sequence_col)),
    )
    return messages.select(
        col("msg_value").alias("value"), headers.alias("headers"), *extra_columns
    )


class KafkaTopic(Topic):
    """A Kafka topic. ``options``, such as ``kafka.security.protocol``, are passed to the connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.address = f"kafka://{bootstrap_servers}/{name}"
        self.options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "includeHeaders": "true",
            **(options or {}),
        }

    def read(self, ranges: DataFrame | None = None) -> DataFrame:
        read_options = (
            {"subscribe": self.name} if ranges is None else self.range_options(ranges)
        )
        if not read_options:
            return self.spark.createDataFrame([], MESSAGE_SCHEMA)
        return from_kafka_rows(
            self.spark.read.load(format="kafka", **self.options, **read_options)
        )

    def extent(self) -> DataFrame:
        """Fetch each partition's offset range from the brokers, so that planning a run reads no messages."""
        jvm = self.spark._jvm
        settings = {
            key.removeprefix("kafka."): self.options[key]
            for key in self.options
            if key.startswith("kafka.")
        }
        consumer = getattr(jvm, f"{_CLIENT_PACKAGE}.clients.consumer.KafkaConsumer")(
            {**settings, **_DESERIALIZERS}
        )
        try:
            topic_partition = getattr(jvm, f"{_CLIENT_PACKAGE}.common.TopicPartition")
            partitions = [
                topic_partition(self.name, info.partition())
                for info in consumer.partitionsFor(self.name)
            ]
            starts = consumer.beginningOffsets(partitions)
            ends = consumer.endOffsets(partitions)
            ranges = [
                (partition.partition(), starts[partition], ends[partition])
                for partition in partitions
            ]
        finally:
            consumer.close()
        return create_offset_ranges_df(self.spark, ranges)

    def range_options(self, ranges: DataFrame) -> dict[str, str]:
        """Convert non-empty offset ranges to the connector's JSON options, with one entry per partition."""
        rows = (
            ranges.filter(col("start_offset") < col("end_offset"))
            .orderBy("msg_partition")
            .collect()
        )
        options = {
            "assign": [row.msg_partition for row in rows],
            "startingOffsets": {row.msg_partition: row.start_offset for row in rows},
            "endingOffsets": {row.msg_partition: row.end_offset for row in rows},
        }
        return {
            option: json.dumps({self.name: value})
            for option, value in options.items()
            if rows
        }

    def stream(self, checkpoint: str, start: str = EARLIEST) -> DataFrame:
        options = {
            **self.options,
            "subscribe": self.name,
            "startingOffsets": validate_start_position(start),
        }
        return from_kafka_rows(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, label: str = "") -> None:
        self._send(to_kafka_rows(messages, "msg_sequence"))

    def copy_in(self, messages: DataFrame, label: str = "") -> None:
        # The broker assigns offsets in arrival order, so preserving order requires a single writer per partition.
        sorted_df = messages.repartition("msg_partition").sortWithinPartitions(
            "msg_partition", "msg_offset"
        )
        self._send(
            to_kafka_rows(
                sorted_df,
                "msg_offset",
                col("msg_partition").cast("int").alias("partition"),
            )
        )

    def _send(self, kafka_df: DataFrame) -> None:
        kafka_df.write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )
