"""Column helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, transform


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any columns with the same names.

    The struct is passed through ``explode`` so that a downstream filter on a field does not re-evaluate it.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    temp_col = "_result"
    while temp_col in map(str.lower, df.columns):
        temp_col = f"_{temp_col}"
    exploded_df = df.select("*", explode(array(struct_col)).alias(temp_col)).drop(
        *field_names
    )
    return exploded_df.select("*", f"{temp_col}.*").drop(temp_col)


def unwrap_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct of input columns. Other top-level columns override fields with the same names."""
    result_cols = df.drop("row").columns
    return df.withColumn("row", col("row").dropFields(*result_cols)).select(
        "row.*", *result_cols
    )
