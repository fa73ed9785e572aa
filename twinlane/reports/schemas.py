"""Payload inspection, schema inference and schema drift reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from twinlane.functions import json_tokens as tokens
from twinlane.functions.times import to_utc_date
from twinlane.operators.inference import infer_field_types
from twinlane.operators.messages import decode_payload_text
from twinlane.operators.parsing import (
    MEMBERS_COL,
    STATUS_COL,
    decode_records,
    with_json_members,
)
from twinlane.operators.sequences import window_by_text, with_running_aggregates
from twinlane.record import POST_FIELDS, POST_SCHEMA
from twinlane.sources.scratch import materialize


def read_with_schema(
    payloads: DataFrame, schema: StructType = POST_SCHEMA
) -> DataFrame:
    """Parse lake uploads with ``schema``. Corrupt or mistyped records are kept, with their payload in ``raw_text``."""
    status = col(STATUS_COL)
    return decode_records(payloads, col("content"), schema).select(
        "file_path",
        status.alias("status"),
        *schema.names,
        when(status != "ok", col("content")).alias("raw_text"),
    )


def read_as_text(
    payloads: DataFrame, keep: Sequence[str], field_names: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Extract ``field_names`` as raw strings, along with the ``keep`` columns and each JSON object's field count."""
    members = col(MEMBERS_COL)
    content = col("content")

    def extract_text(member: Column) -> Column:
        return when(
            member["name"].isin(*field_names),
            tokens.text_value(member["token"], member["name"], content),
        )

    return (
        with_json_members(payloads, content)
        .withColumn(
            "texts", map_from_arrays(members["name"], transform(members, extract_text))
        )
        .select(
            *keep,
            size("texts").alias("n_fields"),
            *[col("texts")[name].alias(name) for name in field_names],
        )
    )


def infer_fields(payloads: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type for each top-level JSON field in the lake, numbering fields in name order."""
    fields = materialize(
        infer_field_types(with_json_members(payloads, col("content"))), "fields"
    )
    return with_running_aggregates(
        fields, window_by_text("field_name"), n_before=("sum", lit(1))
    ).select(
        "field_name",
        (col("n_before") + 1).cast("int").alias("field_no"),
        "inferred_type",
        col("n_values").alias("n_files"),
    )


def profile_column_completeness(
    table: DataFrame, lineage_columns: Sequence[str], expected_types: Mapping[str, str]
) -> DataFrame:
    """Return the ``lineage_columns``, non-null column count and expected columns for each ``read_json_lake`` row.

    ``expected_types`` maps column names to types. A column that is missing or has a different type is returned as
    all nulls, except that integers can be widened to doubles or strings.
    """
    fields = table.schema.fields[1:]
    # Reference columns by position, since Spark cannot distinguish names that differ only in case.
    positional_names = {field.name: f"_{i}" for i, field in enumerate(fields)}
    actual_types = {field.name: field.dataType.simpleString() for field in fields}

    def cast_or_null(name: str, target_type: str) -> Column:
        is_compatible = (
            actual_types.get(name) == target_type
            or actual_types.get(name) == "bigint"
            and target_type in ("double", "string")
        )
        return (
            (col(positional_names[name]) if is_compatible else lit(None))
            .cast(target_type)
            .alias(name)
        )

    non_null_flags = array(lit(False), *map(isnotnull, positional_names.values()))
    return table.toDF("_from", *positional_names.values()).select(
        *[f"_from.{name}" for name in lineage_columns],
        lit(len(fields)).alias("n_columns"),
        size(array_remove(non_null_flags, False)).alias("n_filled"),
        *[
            cast_or_null(name, target_type)
            for name, target_type in expected_types.items()
        ],
    )


def schema_drift(messages: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Count JSON objects with each unknown, missing or mistyped field per UTC day, and flag new findings."""
    # Append a null finding to every object. Its count gives the daily total without parsing the topic twice.
    findings = array_append(_detect_field_drift(col(MEMBERS_COL), schema), lit(None))
    counts = (
        with_json_members(messages, decode_payload_text())
        .filter(isnotnull(MEMBERS_COL))
        .select(to_utc_date("msg_time").alias("msg_day"), inline(findings))
        .groupBy("msg_day", "field_name", "finding")
        .agg(count("*").alias("n_messages"))
    )
    # Sender-defined field names are unbounded, so salt each day's findings and replicate its total to every salt.
    n_salts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    field_salt = array(pmod(F.hash("field_name"), lit(n_salts)))
    salt = explode(
        when(isnull("finding"), sequence(lit(0), lit(n_salts - 1))).otherwise(
            field_salt
        )
    )
    day_total = F.max("n_messages").over(Window.partitionBy("msg_day", "salt"))
    first_day = F.min("msg_day").over(Window.partitionBy("field_name", "finding"))
    return (
        counts.withColumn("salt", salt)
        .withColumns(
            {
                "day_share": col("n_messages") / day_total,
                "is_new": col("msg_day") == first_day,
            }
        )
        .filter(isnotnull("finding"))
        .drop("salt")
    )


def _detect_field_drift(members: Column, schema: StructType) -> Column:
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]

    def build_finding(name: Column, drift_type: Column) -> Column:
        return struct(name.alias("field_name"), drift_type.alias("finding"))

    def classify_member(member: Column) -> Column:
        name, token = member["name"], member["token"]
        drift_type = when(~name.isin(schema.names), "unknown").when(
            token.isNull(), "missing"
        )
        drift_type = drift_type.when(
            name.isin(string_fields) & ~tokens.is_string(token), "type"
        )
        for field in schema:
            if field.name not in string_fields:
                drift_type = drift_type.when(
                    (name == field.name)
                    & tokens.integer_value(token, field.dataType).isNull(),
                    "type",
                )
        return build_finding(name, drift_type)

    member_findings = F.filter(
        transform(members, classify_member),
        lambda result: result["finding"].isNotNull(),
    )
    missing_fields = array_except(lit(schema.names), members["name"])
    return concat(
        member_findings,
        transform(missing_fields, lambda name: build_finding(name, lit("missing"))),
    )
