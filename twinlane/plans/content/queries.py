"""Analytics queries and ML models over the stored posts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinlane.models import categories, themes
from twinlane.models.tag_suggestions import compute_holdout_hit_rate, suggest_tags
from twinlane.plans.outputs import write_table
from twinlane.reports import content, identity, tags
from twinlane.sources.datasets import load
from twinlane.sources.scratch import materialize

_log = logging.getLogger(__name__)


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, videos, downloads, complete posts and distinct images per category.

    Implemented in SQL as an example of an ad hoc query against the serving table.
    """
    return content.category_overview(load(spark, data_dir, "serving_posts"))


def category_media_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of post and download counts by category and media type; ``grain`` is the aggregation level.

    A single result populates a pivot table, including its subtotals and grand total.
    """
    return content.category_media_totals(load(spark, data_dir, "serving_posts"))


def typed_posts_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the posts with numeric follower counts, tag arrays and boolean flags.

    This saves analysts from each writing their own parsing logic.
    """
    return write_table(
        content.cast_post_columns(load(spark, data_dir, "serving_posts")), target
    ).read()


def follower_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, 90th percentile and maximum follower count per category.

    Unparseable counts are reported rather than imputed.
    """
    return content.follower_stats(load(spark, data_dir, "serving_posts"))


def top_posts_by_followers(
    spark: SparkSession, data_dir: str, per_category: int = 10
) -> DataFrame:
    """Rank the posts in each category by follower count.

    Used to select featured posts.
    """
    return content.top_posts_by_followers(
        load(spark, data_dir, "serving_posts"), per_category
    )


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending posts and distinct images not yet downloaded for each media host.

    The crawl is sized per host because each host has its own rate limit.
    """
    return content.download_backlog(load(spark, data_dir, "serving_posts"))


def post_keyword_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = ("winter", "ideas")
) -> DataFrame:
    """Return posts that contain all ``words`` across their title and description, with match counts.

    Matching is whole-word and case-insensitive. The counts can be used for ranking.
    """
    return content.keyword_search(load(spark, data_dir, "serving_posts"), words)


def top_tags_by_category(
    spark: SparkSession, data_dir: str, per_category: int = 10
) -> DataFrame:
    """Rank the tags in each category by post count.

    Shows which subjects a category covers in practice.
    """
    return tags.top_tags_by_category(
        load(spark, data_dir, "serving_posts"), per_category
    )


def tag_pairs(spark: SparkSession, data_dir: str, min_posts: int = 2) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_posts`` posts, with their lift.

    A high lift suggests a synonym or a related tag.
    """
    return tags.tag_pairs(load(spark, data_dir, "serving_posts"), min_posts)


def tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's PageRank and degree in the tag co-occurrence graph.

    Favours tags that connect subjects over those that are only frequent within one.
    """
    return tags.tag_rank(load(spark, data_dir, "serving_posts"))


def post_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with the minimum key and the size of its duplicate cluster.

    Clusters are connected components of posts linked by a shared unique ID or image URL.
    """
    return identity.identity_clusters(load(spark, data_dir, "serving_posts"))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each unlabelled or held-out post from its text.

    Logs the holdout accuracy to show how reliable the predictions are.
    """
    predictions_df = materialize(
        categories.predict_categories(load(spark, data_dir, "serving_posts")),
        "categories",
    )
    _log.info(
        "held-out accuracy of the categories: %s",
        categories.compute_holdout_accuracy(predictions_df),
    )
    return predictions_df


def tag_suggestions(spark: SparkSession, data_dir: str, per_post: int = 5) -> DataFrame:
    """Suggest ``per_post`` ranked tags for each untagged or held-out post.

    Logs the hit rate: the fraction of held-out posts whose suggestions include one of their actual tags.
    """
    posts_df = load(spark, data_dir, "serving_posts")
    suggestions_df = suggest_tags(posts_df, per_post)
    _log.info(
        "held-out hit rate of the suggested tags: %s",
        compute_holdout_hit_rate(suggestions_df, posts_df),
    )
    return suggestions_df


def post_themes(spark: SparkSession, data_dir: str, n_themes: int = 12) -> DataFrame:
    """Return each post with its theme and the terms that label that theme.

    Themes are learned from terms that are not specific to one category, so they offer another way to browse.
    """
    return themes.assign_themes(load(spark, data_dir, "serving_posts"), n_themes)


def feed_themes(spark: SparkSession, data_dir: str, n_themes: int = 12) -> DataFrame:
    """Return each home feed post with its theme and the terms that label that theme.

    Equivalent to ``post_themes`` for the raw feed, which has a much larger vocabulary.
    """
    return themes.assign_themes(
        load(spark, data_dir, "feed_posts"), n_themes, key="post_id"
    )
