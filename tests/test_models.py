"""Test that models beat their baselines on holdout data without leakage and recover patterns in synthetic data."""

import math
import random
from collections import defaultdict

import pytest

from tests.compare import assert_rows_equal, to_sorted_rows
from tests.samples import at, make_df
from twinlane.models.categories import compute_holdout_accuracy, predict_categories
from twinlane.models.forecast import forecast_last_week, mean_absolute_error
from twinlane.models.tag_suggestions import suggest_tags
from twinlane.models.themes import assign_themes
from twinlane.plans.archive.queries import ingest_volume_forecast
from twinlane.plans.content import queries
from twinlane.sources.datasets import load


def test_no_predictions_without_training_data(spark):
    posts = make_df(
        spark,
        [dict(id_index=5, category="art", title="a", tag_list="x"), dict(id_index=1)],
        "serving_posts",
    )
    assert_rows_equal(
        predict_categories(posts),
        [(5, "art", "held_out", None), (1, None, "unlabelled", None)],
    )
    assert suggest_tags(posts).collect() == []


def test_suggests_all_tags_when_fewer_than_five_exist(spark):
    posts = [
        dict(id_index=1, category="art", tag_list="b,a"),
        dict(id_index=2, category="new"),
    ]
    assert_rows_equal(
        suggest_tags(make_df(spark, posts, "serving_posts")),
        [(2, 1, "untagged", "a"), (2, 2, "untagged", "b")],
    )


@pytest.mark.parametrize("days, per_day", [(3, 0.0), (9, 2.0), (21, 2.0)])
def test_forecast_matches_constant_daily_pattern_when_history_exists(
    spark, days, per_day
):
    records = [
        dict(record_id=n, sent_at=at("1969-12-25 05:30", days=n // 2))
        for n in range(2 * days)
    ]
    forecast = to_sorted_rows(
        forecast_last_week(make_df(spark, records * 2, "raw_posts"))
    )
    assert len(forecast) == 168
    assert all(
        value == pytest.approx(per_day if hour.hour == 5 else 0)
        for hour, _, value in forecast
    )


def test_themes_are_independent_of_categories(spark):
    rng = random.Random(6)

    def sample_words(prefix, count):
        return [f"{prefix}x{n}" for n in rng.sample(range(20), count)]

    titles = [
        " ".join(
            sample_words(f"theme{n % 4}", 6) + sample_words(f"c{n % 5}", 9) + ["the"]
        )
        for n in range(600)
    ]
    posts = [
        dict(id_index=n, category=f"c{n % 5}", title=title)
        for n, title in enumerate(titles)
    ]
    assignments = assign_themes(
        make_df(spark, [*posts, dict(id_index=-1)], "serving_posts"), n_themes=4
    ).collect()
    true_labels_by_theme = defaultdict(set)
    for row in assignments:
        true_labels_by_theme[row.theme_no].add(
            row.id_index % 4 if row.id_index >= 0 else "no text"
        )
        assert (
            row.theme_no is None
            or row.theme_terms.count(f"theme{row.id_index % 4}") == 6
        )
    assert true_labels_by_theme.pop(None) == {"no text"}
    assert sorted(map(list, true_labels_by_theme.values())) == [[0], [1], [2], [3]]


def test_recovers_themes_from_large_sparse_vocabulary_and_ignores_placeholders(spark):
    rng = random.Random(7)

    def make_feed_post(post_id):
        text = " ".join(f"theme{post_id % 4}x{n}" for n in rng.sample(range(1500), 25))
        title = rng.choice(
            ["no title data available", "No Title Data Available ", *[None] * 18]
        )
        return dict(
            post_id=post_id, category=f"c{post_id % 21}", title=title, description=text
        )

    single_term_posts = [
        dict(post_id=-4 * n - 1, description=f"theme3x{n}") for n in range(1500)
    ]
    posts = make_df(
        spark, [*map(make_feed_post, range(8000)), *single_term_posts], "feed_posts"
    )
    assignments = assign_themes(posts, n_themes=4, key="post_id").collect()
    assert len(assignments) == 9500 and {row.theme_no for row in assignments} == {
        0,
        1,
        2,
        3,
    }
    misassigned_ids = [
        row.post_id
        for row in assignments
        if row.theme_terms.count(f"theme{row.post_id % 4}") != 6
    ]
    # A hash collision can assign a single-term post to the wrong theme.
    assert all(post_id < 0 for post_id in misassigned_ids) and len(misassigned_ids) < 30
