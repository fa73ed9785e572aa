"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def parse_tags(post):
    return list(
        dict.fromkeys(
            filter(
                None,
                (tag.strip(" ").lower() for tag in (post["tag_list"] or "").split(",")),
            )
        )
    )


def _collect_if_dataframe(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to sorted tuples, with timestamp columns in UTC."""
    result = _collect_if_dataframe(result)
    if isinstance(result, pa.Table):
        columns = [
            (
                column.cast(pa.timestamp("us", "UTC"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for column in result.columns
        ]
        result = zip(*[column.to_pylist() for column in columns])
    return sorted(map(tuple, result), key=_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-15)
    return left == right


def assert_rows_equal(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
