"""Content and audience reports for stored posts. Categories are not normalized, and null categories are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    lower,
    replace,
    size,
    when,
    zeroifnull,
)

from twinlane.functions.posts import (
    parse_follower_count,
    extract_media_host,
    parse_tag_list,
    tokenize_words,
)
from twinlane.operators.joins import null_safe_left_join
from twinlane.operators.quantiles import median, quantile, compute_cumulative_counts
from twinlane.operators.ranking import top_n_per_group
from twinlane.record import SERVING_KEY
from twinlane.sources.catalog import query_table

CATEGORY_OVERVIEW_SQL = """
SELECT
    category,
    count(*) AS n_posts,
    count(*) / (SELECT count(*) FROM serving_posts) AS post_share,
    count_if(is_image_or_video = 'video') AS n_videos,
    count_if(downloaded = 1) AS n_downloaded,
    count(title, description, follower_count, tag_list, image_src) AS n_complete,
    count(DISTINCT nullif(image_src, '')) AS n_images
FROM serving_posts
GROUP BY category
"""


def category_overview(posts: DataFrame) -> DataFrame:
    """Run ``CATEGORY_OVERVIEW_SQL`` with ``posts`` as the view ``serving_posts``."""
    return query_table(posts.sparkSession, CATEGORY_OVERVIEW_SQL, serving_posts=posts)


def category_media_totals(posts: DataFrame) -> DataFrame:
    """Compute a cube over category and media type, pre-aggregating to avoid expanding each post into four rows."""
    grain = get(lit(["both", "category", "media", "total"]), grouping_id().cast("int"))
    return (
        posts.groupBy("category", "is_image_or_video")
        .agg(
            count("*").alias("n_posts"),
            count_if(col("downloaded") == 1).alias("n_downloaded"),
        )
        .cube("category", "is_image_or_video")
        .agg(
            grain.alias("grain"),
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_downloaded").alias("n_downloaded"),
        )
        .select("grain", "category", "is_image_or_video", "n_posts", "n_downloaded")
        .withColumn("download_rate", col("n_downloaded") / col("n_posts"))
    )


def cast_post_columns(posts: DataFrame) -> DataFrame:
    """Convert follower counts to numbers, tags to arrays and flags to booleans. Unparseable values become null."""
    media_type = lower("is_image_or_video")
    downloaded = col("downloaded")
    return posts.select(
        SERVING_KEY,
        "category",
        parse_follower_count(col("follower_count")).alias("followers"),
        parse_tag_list(col("tag_list")).alias("tags"),
        when(media_type.isin("image", "video"), media_type == "video").alias(
            "is_video"
        ),
        when(downloaded.isin(0, 1), downloaded == 1).alias("is_downloaded"),
    )


def follower_stats(posts: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum of parseable follower counts per category."""
    # Sum as decimal to stay exact without overflowing a 64-bit integer.
    total_followers = F.sum(col("value").cast("decimal(18, 0)") * col("n_equal"))
    category_stats = (
        compute_cumulative_counts(
            posts, ["category"], parse_follower_count(col("follower_count"))
        )
        .groupBy("category")
        .agg(
            F.sum("n_equal").alias("n_readable"),
            (total_followers.cast("double") / F.sum("n_equal")).alias("mean_followers"),
            median().alias("median_followers"),
            quantile(90).alias("p90_followers"),
            F.max("value").alias("max_followers"),
        )
    )
    n_readable = zeroifnull("n_readable")
    return null_safe_left_join(
        posts.groupBy("category").count(), category_stats, ["category"]
    ).select(
        "category",
        n_readable.alias("n_readable"),
        (col("count") - n_readable).alias("n_unreadable"),
        "mean_followers",
        "median_followers",
        "p90_followers",
        "max_followers",
    )


def top_posts_by_followers(posts: DataFrame, per_category: int = 10) -> DataFrame:
    """Return the top posts by follower count in each category."""
    parsed_posts = posts.select(
        "category",
        SERVING_KEY,
        "title",
        parse_follower_count(col("follower_count")).alias("followers"),
    )
    top_posts = top_n_per_group(
        parsed_posts.filter(isnotnull("followers")),
        ["category"],
        [desc("followers"), SERVING_KEY],
        per_category,
    )
    return top_posts.select("category", "place", SERVING_KEY, "title", "followers")


def download_backlog(posts: DataFrame) -> DataFrame:
    """Summarize pending downloads per host. ``n_to_fetch`` counts distinct pending images no post has downloaded."""
    is_pending = col("downloaded") == 0
    image_stats = posts.groupBy("image_src").agg(
        count("*").alias("n_posts"),
        count_if(is_pending).alias("n_pending"),
        count_if(col("downloaded") == 1).alias("n_done"),
        F.min(when(is_pending, col("written_at"))).alias("oldest_pending_at"),
    )
    return (
        image_stats.groupBy(extract_media_host(col("image_src")).alias("host"))
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_pending").alias("n_pending"),
            F.sum(col("n_posts") - col("n_pending") - col("n_done")).alias("n_unclear"),
            count_if((col("n_pending") > 0) & (col("n_done") == 0)).alias("n_to_fetch"),
            F.min("oldest_pending_at").alias("oldest_pending_at"),
        )
        .filter(isnotnull("host"))
    )


def keyword_search(posts: DataFrame, search_words: Sequence[str]) -> DataFrame:
    """Return posts that contain every search word as a whole word in the title or description."""
    keywords = sorted({word.lower() for word in search_words})
    if not keywords:
        raise ValueError("give at least one search word")

    def count_hits(column_name: str) -> Column:
        return size(
            F.filter(tokenize_words(col(column_name)), lambda word: word.isin(keywords))
        ).alias(f"{column_name}_hits")

    combined_text = concat_ws(" ", "title", "description")
    # Prefilter by substring to avoid tokenizing most posts. Normalize sigma, whose lowercase form is context-dependent.
    normalized_text = replace(lower(combined_text), lit("ς"), lit("σ"))
    for word in keywords:
        posts = posts.filter(normalized_text.contains(word.replace("ς", "σ")))
    matched_posts = posts.filter(
        size(array_except(lit(keywords), tokenize_words(combined_text))) == 0
    )
    return matched_posts.select(
        SERVING_KEY, "category", "title", count_hits("title"), count_hits("description")
    )
