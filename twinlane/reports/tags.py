"""Tag usage reports. Tag case, order and duplicates within a post are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    size,
    unix_date,
    zeroifnull,
)

from twinlane.functions.posts import parse_tag_list, null_if_placeholder
from twinlane.functions.times import to_utc_date, week_start
from twinlane.operators.baskets import (
    count_items,
    count_neighbors,
    count_cooccurrences,
    deduplicate_baskets,
)
from twinlane.operators.graphs import page_rank
from twinlane.operators.joins import null_safe_left_join, skew_aware_left_join
from twinlane.operators.parsing import with_column_evaluated_once
from twinlane.operators.ranking import top_n_per_group
from twinlane.record import SERVING_KEY
from twinlane.sources.scratch import materialize


def top_tags_by_category(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most used tags in each category, with the share of the category's posts that have each tag."""
    post_tags = posts.select(
        "category", explode(parse_tag_list(col("tag_list"))).alias("tag")
    )
    tag_counts = post_tags.groupBy("category", "tag").agg(count("*").alias("n_posts"))
    top_tags = top_n_per_group(
        tag_counts, ["category"], [desc("n_posts"), "tag"], top_n
    )
    return null_safe_left_join(
        top_tags, posts.groupBy("category").count(), ["category"]
    ).select(
        "category",
        "place",
        "tag",
        "n_posts",
        (col("n_posts") / col("count")).alias("category_share"),
    )


def trending_tags(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's top tags by increase in distinct posts over the previous calendar week."""
    weekly_counts = (
        records.filter(isnotnull("index"))
        .select(
            "index", week_start(to_utc_date("sent_at")).alias("week_start"), "tag_list"
        )
        .withColumn(
            "tag", explode(parse_tag_list(null_if_placeholder(col("tag_list"))))
        )
        .groupBy("week_start", "tag")
        .agg(count_distinct("index").alias("n_posts"))
    )
    previous_week_window = (
        Window.partitionBy("tag").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    rising_tags = (
        weekly_counts.withColumn(
            "n_before", zeroifnull(F.max("n_posts").over(previous_week_window))
        )
        .withColumn("rise", col("n_posts") - col("n_before"))
        .filter(col("rise") > 0)
    )
    top_tags = top_n_per_group(
        rising_tags, ["week_start"], [desc("rise"), "tag"], top_n
    )
    return top_tags.select("week_start", "place", "tag", "n_posts", "n_before", "rise")


def _build_tag_baskets(posts: DataFrame) -> DataFrame:
    baskets = with_column_evaluated_once(
        posts, "items", parse_tag_list(col("tag_list"))
    ).filter(size("items") > 0)
    return materialize(
        deduplicate_baskets(baskets.withColumnRenamed(SERVING_KEY, "basket")),
        "tag-lists",
    )


def tag_pairs(posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_posts`` posts, with their lift."""
    baskets = _build_tag_baskets(posts)
    tag_counts = materialize(
        count_items(baskets).filter(col("n") >= min_posts), "tag-counts"
    )
    pairs = materialize(
        count_cooccurrences(baskets, tag_counts, min_posts), "tag-pairs"
    ).toDF("tag_a", "tag_b", "n_both")
    for tag_col, count_col in (("tag_a", "n_a"), ("tag_b", "n_b")):
        pairs = skew_aware_left_join(
            pairs,
            tag_counts.toDF(tag_col, count_col),
            [tag_col],
            spread_by=["tag_a", "tag_b"],
        )
    count_product = col("n_a").cast("double") * col("n_b")
    n_tagged = baskets.agg(F.sum("copies")).scalar()
    return pairs.withColumn(
        "lift", col("n_both").cast("double") * n_tagged / count_product
    )


def tag_rank(
    posts: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each tag's PageRank and degree in the tag co-occurrence graph."""
    baskets = _build_tag_baskets(posts)
    groups = baskets.select(
        col("basket").alias("group"), size("items").alias("size"), "copies", "items"
    )
    memberships = groups.withColumn("node", explode("items")).drop("items")
    scores = page_rank(memberships, iterations, damping).toDF("tag", "score")
    return count_neighbors(baskets).toDF("tag", "n_links").join(scores, "tag")
