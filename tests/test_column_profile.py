"""Tests that column profiles count duplicate rows once, regardless of their values. All records are synthetic."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.samples import make_df
from twinlane.reports import quality


def profile_of(name, values):
    counts = Counter(value for value in values if value is not None)
    length_bounds = [agg_fn(map(len, counts), default=None) for agg_fn in (min, max)]
    most_common = min(
        counts.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
    )
    return (
        name,
        values.count(None),
        counts[""],
        len(counts),
        *length_bounds,
        *most_common,
    )


def assert_profile(spark, rows):
    column_names = [f"c{n}" for n in range(1, len(rows[0]))]
    records_df = make_df(
        spark,
        rows,
        ", ".join(["record_id bigint", *[f"{name} string" for name in column_names]]),
    )
    _, *column_values = zip(*set(rows))
    assert_rows_equal(
        quality.column_profile(records_df, column_names),
        map(profile_of, column_names, column_values),
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            [(1, "a")] * 5 + [(2, "b"), (3, "b")], id="leader only by its copies"
        ),
        pytest.param([(1, "b"), (1, "b"), (2, "a")], id="tie once copies are gone"),
        pytest.param([(1, "a"), (1, "a"), (2, "b"), (3, "b")], id="tie only by copies"),
        pytest.param([(1, "🌿"), (2, "～")], id="tie without copies"),
        pytest.param(
            [(1, "b"), (2, "c")] * 2 + [(3, "a"), (4, "d"), (5, None)],
            id="unique but for copies",
        ),
        pytest.param(
            [(1, "b"), (1, "b"), (2, "c"), (3, "c"), (4, ""), (5, "d")],
            id="unique but for one pair",
        ),
        pytest.param(
            [(1, "", None), (1, "", None), (2, "", None), (3, "a", None)],
            id="empty leader and only nulls",
        ),
        pytest.param([(None, "a"), (None, "a"), (None, "b"), (1, "b")], id="null ids"),
        pytest.param(
            [(1, "b", "x", None), (1, "b", None, "x")] + [(2, "a", None, None)] * 3,
            id="one id for two rows",
        ),
    ],
)
def test_profile_handles_duplicates_ties_and_nulls(spark, rows):
    assert_profile(spark, rows)


def test_profile_handles_near_ties_in_low_and_high_cardinality_columns(spark):
    assert_profile(
        spark,
        [
            (n, f"u{n % 24}", f"u{n // 2}", f"u{n}")
            for n in [1, 24, *range(1, 24 * 1001)]
        ],
    )


@pytest.mark.parametrize("max_rare_count", [0, 1000])
@pytest.mark.parametrize("leaders", [1, 16])
def test_profile_matches_reference_on_random_columns_with_varying_skew(
    spark, monkeypatch, leaders, max_rare_count
):
    monkeypatch.setattr(quality, "_LEADERS", leaders)
    monkeypatch.setattr(quality, "_MAX_RARE_COUNT", max_rare_count)
    rng = random.Random(0)
    values = [None, "", "a", "B", "é", "long " * 9]
    weights_by_column = [[rng.random() ** 3 for _ in values] for _ in range(20)]
    rows = [
        (
            rng.randrange(30),
            *[rng.choices(values, weights)[0] for weights in weights_by_column],
        )
        for _ in range(40)
    ]
    assert_profile(spark, rows + rng.choices(rows[:5], k=12))
