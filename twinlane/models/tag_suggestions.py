"""Tag suggestions for untagged posts.

Suggestions use both a post's stated category and the category inferred from its text, because stated categories
are often missing or wrong. A tag's score is the sum of its relative frequencies in the two categories.
Tags are ranked once per (stated, inferred) pair rather than once per post.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from twinlane.functions.posts import extract_post_terms, parse_tag_list
from twinlane.models.categories import SCORE_SCALE, TermVotes
from twinlane.models.holdout import HELD_OUT, is_training_row
from twinlane.operators.joins import skew_aware_left_join
from twinlane.operators.parsing import with_column_evaluated_once
from twinlane.operators.ranking import top_n_per_group
from twinlane.record import SERVING_KEY
from twinlane.sources.scratch import materialize

_CATEGORY_COLUMNS = ("stated", "inferred")

# Pseudo-count added to each category's post count to down-weight very small categories.
_SMOOTHING = 20

# Tags below this relative frequency within a category are treated as noise.
_MIN_SHARE = 0.005


def suggest_tags(posts: DataFrame, tags_per_post: int = 5) -> DataFrame:
    """Suggest ``tags_per_post`` tags for each untagged post and each holdout post used for evaluation."""
    post_features = with_column_evaluated_once(
        posts, "tags", parse_tag_list(col("tag_list"))
    ).select(
        SERVING_KEY,
        coalesce("category", lit("")).alias("stated"),
        when(size("tags") == 0, "untagged")
        .when(~is_training_row(), HELD_OUT)
        .alias("role"),
        extract_post_terms(with_tags=False).alias("terms"),
        "tags",
    )
    training = post_features.filter(isnull("role"))
    classifier = TermVotes.fit(
        training.filter(col("stated") != "").withColumnRenamed("stated", "label")
    )
    targets = classifier.predict(
        post_features.filter(isnotnull("role")).drop("tags")
    ).withColumnRenamed("label", "inferred")
    targets = materialize(targets, "tag-targets")
    ranked = _rank_tags(
        targets.select(*_CATEGORY_COLUMNS).distinct(), training, tags_per_post
    )
    suggestions = skew_aware_left_join(
        targets, ranked, _CATEGORY_COLUMNS, spread_by=[SERVING_KEY]
    ).filter(isnotnull("tag"))
    return suggestions.select(SERVING_KEY, "place", "role", "tag")


def _rank_tags(category_pairs: DataFrame, training: DataFrame, n: int) -> DataFrame:
    posts = training.withColumnRenamed("stated", "subject")
    tag_counts = materialize(
        posts.withColumn("tag", explode("tags")).groupBy("subject", "tag").count(),
        "tag-uses",
    )
    category_sizes = posts.groupBy("subject").agg(count("*").alias("size"))
    share = col("count") / (col("size") + _SMOOTHING)
    category_scores = (
        skew_aware_left_join(tag_counts, category_sizes, ["subject"], spread_by=["tag"])
        .filter(share >= _MIN_SHARE)
        .select("subject", "tag", (share * SCORE_SCALE).cast("bigint").alias("score"))
    )
    # Pad short lists with the most frequent tags overall, added under a null subject with the lowest scores.
    fallback_tags = top_n_per_group(
        tag_counts.groupBy("tag").agg(F.sum("count").alias("count")),
        [],
        [desc("count"), "tag"],
        n,
    )
    scores = category_scores.unionByName(
        fallback_tags.select("tag", (n - col("place")).alias("score")),
        allowMissingColumns=True,
    )

    exploded_pairs = category_pairs.withColumn(
        "subject", explode(array(*_CATEGORY_COLUMNS, lit(None)))
    )
    total_scores = (
        skew_aware_left_join(
            exploded_pairs, scores, ["subject"], spread_by=_CATEGORY_COLUMNS
        )
        .filter(isnotnull("tag"))
        .groupBy(*_CATEGORY_COLUMNS, "tag")
        .agg(F.sum("score").alias("score"))
    )
    return materialize(
        top_n_per_group(
            total_scores, _CATEGORY_COLUMNS, [desc("score"), "tag"], n
        ).drop("score"),
        "ranked-tags",
    )


def compute_holdout_hit_rate(suggestions: DataFrame, posts: DataFrame) -> float | None:
    """Return the fraction of holdout posts with at least one correct suggestion, or None if the holdout is empty."""
    holdout = suggestions.filter(col("role") == HELD_OUT)
    suggested_tags = holdout.groupBy(SERVING_KEY).agg(
        collect_list("tag").alias("offered")
    )
    is_hit = arrays_overlap("offered", parse_tag_list(col("tag_list")))
    return (
        suggested_tags.join(posts, SERVING_KEY).agg(avg(is_hit.cast("int"))).first()[0]
    )
