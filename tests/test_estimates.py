"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, when

from tests.compare import to_sorted_rows
from twinlane.plans.archive import queries
from twinlane.reports.estimates import estimate_hot_keys


def assert_hot_key_estimates(estimates, exact_counts):
    n_rows = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count > 0.002 * n_rows} <= {
        row[0] for row in estimates
    }
    for key, approx_rows, total_rows in estimates:
        assert (
            exact_counts[key] >= 0.001 * n_rows
            and abs(approx_rows - exact_counts[key]) <= 0.001 * n_rows
            and total_rows == n_rows
        )


def test_estimates_hot_keys_near_thresholds_with_many_cold_keys_and_partitions(spark):
    row_id = col("id")
    borderline_hot_key = floor(row_id / 801)
    borderline_cold_key = 1000 + floor((row_id - 80_100) / 399)
    records_df = spark.range(400_000).select(
        when(row_id < 80_100, borderline_hot_key)
        .when(row_id < 120_000, borderline_cold_key)
        .otherwise(row_id)
        .alias("index")
    )
    exact_counts = Counter(records_df.toArrow()["index"].to_pylist())
    assert_hot_key_estimates(
        to_sorted_rows(estimate_hot_keys(records_df.repartition(300))), exact_counts
    )


@pytest.mark.parametrize("share", [0, 0.00001, 1.5])
def test_rejects_share_outside_supported_range(spark, share):
    with pytest.raises(ValueError, match="share"):
        estimate_hot_keys(spark.range(1).toDF("index"), share)
