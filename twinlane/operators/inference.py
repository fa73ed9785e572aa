"""Schema inference and typed column extraction for JSON objects without a declared schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    format_string,
    from_json,
    inline,
    lit,
    map_from_arrays,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from twinlane.functions import json_tokens as tokens
from twinlane.operators.parsing import (
    MEMBERS_COL,
    parse_scalar,
    with_column_evaluated_once,
)
from twinlane.sources.scratch import cached

MAX_COLUMNS = 10_000

_VALUES_COL = "_values"
_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "array": ArrayType(StringType()),
    "struct": StructType(),
}


def infer_field_types(df: DataFrame) -> DataFrame:
    """Return ``field_name``, ``inferred_type`` and ``n_values`` (non-null count) for each field in ``MEMBERS_COL``.

    The type is bigint if all non-null values are 64-bit integers, or else double if they are all numeric. It is
    boolean, array or struct if they all have that type, and falls back to string otherwise.
    """
    token = col("token")
    value_type = when(
        tokens.integer_value(token, "bigint").isNotNull(), "bigint"
    ).otherwise(tokens.json_type(token))
    observed_types = array_join(
        sort_array(collect_set(nullif("kind", lit("null")))), ","
    )
    inferred_type = (
        when(observed_types.isin("bigint", "boolean", "array"), observed_types)
        .when(observed_types.isin("number", "bigint,number"), "double")
        .when(observed_types == "object", "struct")
        .otherwise("string")
    )
    non_null_count = F.sum(when(col("kind") != "null", col("count")).otherwise(0))
    return (
        df.select(inline(MEMBERS_COL))
        .groupBy(col("name").alias("field_name"), value_type.alias("kind"))
        .count()
        .groupBy("field_name")
        .agg(inferred_type.alias("inferred_type"), non_null_count.alias("n_values"))
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer a schema from all rows using ``infer_field_types``. Fields are case-sensitive and sorted by name.

    Scans the input once. Raises ValueError if there are more than ``MAX_COLUMNS`` distinct field names, as the
    resulting table would be too wide.
    """
    with cached(_build_type_examples(df)) as examples_df:
        fields = sorted(
            infer_field_types(examples_df)
            .select("field_name", "inferred_type")
            .take(MAX_COLUMNS + 1)
        )
        if len(fields) > MAX_COLUMNS:
            raise ValueError(
                f"the objects have more than {MAX_COLUMNS} different names; declare a schema"
            )
        nested_types = _infer_nested_types(
            examples_df,
            [name for name, dtype in fields if dtype in ("array", "struct")],
        )
    return StructType(
        [
            StructField(name, nested_types.get(name, _SPARK_TYPES[dtype]))
            for name, dtype in fields
        ]
    )


def project_to_schema(
    df: DataFrame, text: Column, schema: StructType, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by one typed column for each field in ``schema``.

    ``df`` must contain ``MEMBERS_COL`` parsed from ``text``. String columns accept any value as its JSON text.
    In other columns, a type mismatch produces null.
    """
    members = col(MEMBERS_COL)
    string_field_names = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]

    def extract_member_value(member: Column) -> Column:
        name, token = member["name"], member["token"]
        return when(
            name.isin(string_field_names), tokens.text_value(token, name, text)
        ).otherwise(token)

    values_by_name = map_from_arrays(
        members["name"], transform(members, extract_member_value)
    )
    columns = [
        _cast_to_field_type(col(_VALUES_COL)[field.name], field).alias(field.name)
        for field in schema
    ]
    return with_column_evaluated_once(df, _VALUES_COL, values_by_name).select(
        *keep, *columns
    )


def _cast_to_field_type(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return value
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        has_expected_type = value.startswith(
            "[" if isinstance(field.dataType, ArrayType) else "{"
        )
        return when(
            has_expected_type,
            from_json(
                tokens.json_text(value), field.dataType, tokens.MAX_PARSER_LIMITS
            ),
        )
    return parse_scalar(value, field)


def _build_type_examples(df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` to one example object per field name and value shape, preserving the inferred schema."""
    # Group nulls as the string "null", because a null grouping key makes every task allocate a second hash map.
    null_sentinel = lit("null")
    masked_token = coalesce(tokens.mask_values(col("token")), null_sentinel)
    examples_df = (
        df.select(inline(MEMBERS_COL))
        .select("name", masked_token.alias("token"))
        .distinct()
    )
    return examples_df.select(
        array(struct("name", nullif("token", null_sentinel).alias("token"))).alias(
            MEMBERS_COL
        )
    )


def _infer_nested_types(df: DataFrame, names: Sequence[str]) -> dict[str, DataType]:
    """Infer the types of the fields in ``names`` by running Spark's JSON schema inference on all their values.

    The values stay in the JVM as a ``Dataset[String]``.
    """
    if not names:
        return {}
    spark = df.sparkSession
    field_position = array_position(lit(list(names)), col("name"))
    members_df = df.select(inline(MEMBERS_COL)).filter(field_position > 0)
    wrapped_df = members_df.select(
        format_string('{"%d": %s}', field_position - 1, tokens.json_text(col("token")))
    )
    json_dataset = getattr(wrapped_df._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    inferred_schema = DataFrame(
        spark._jsparkSession.read().json(json_dataset), spark
    ).schema
    return {
        names[int(field.name)]: field.dataType
        for field in inferred_schema
        if field.name.isdigit()
    }
