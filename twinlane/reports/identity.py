"""Duplicate detection for stored posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from twinlane.operators.graphs import connected_components
from twinlane.operators.joins import skew_aware_left_join
from twinlane.record import SERVING_KEY


def identity_clusters(posts: DataFrame) -> DataFrame:
    """Cluster posts into connected components linked by shared unique IDs or image URLs."""
    unique_id = col("unique_id")
    image_url = col("image_src")
    match_keys = array(
        when(unique_id != "", concat(lit("id "), unique_id)),
        when(image_url.startswith("http"), image_url),
    )
    memberships = posts.select(
        col(SERVING_KEY).alias("node"), explode(match_keys).alias("group")
    )
    components = connected_components(memberships.filter(isnotnull("group"))).toDF(
        SERVING_KEY, "cluster_id"
    )

    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_posts = skew_aware_left_join(
        components, cluster_sizes, ["cluster_id"], spread_by=[SERVING_KEY]
    ).unionByName(cluster_sizes.withColumn(SERVING_KEY, col("cluster_id")))
    return (
        posts.select(SERVING_KEY)
        .join(clustered_posts, SERVING_KEY, "left")
        .withColumn("cluster_id", coalesce("cluster_id", SERVING_KEY))
        .fillna({"cluster_size": 1})
    )
