"""Cluster posts into themes that span the existing categories."""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    explode_outer,
    isnotnull,
    lit,
    log,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from twinlane.functions.posts import extract_post_terms, remove_placeholders
from twinlane.operators.joins import skew_aware_left_join
from twinlane.operators.ranking import top_n_per_group
from twinlane.record import SERVING_KEY
from twinlane.sources.scratch import materialize

# A candidate term must occur in enough posts to learn from, but not so many that it acts as a stop word. It must
# not be concentrated in one category either, since it would only reproduce that category.
_MIN_POSTS = 5
_MAX_POST_SHARE = 0.15
_MAX_CATEGORY_SHARE = 0.5

_CLUSTERS_PER_THEME = 2.6
_TERMS_PER_THEME_LABEL = 6


def assign_themes(
    posts: DataFrame,
    n_themes: int = 12,
    key: str = SERVING_KEY,
    n_features: int = 1 << 15,
    max_iterations: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Return one row per post with its ``theme_no`` and the theme's top-weighted terms in ``theme_terms``.

    Posts are clustered by cosine distance on TF-IDF vectors of their cross-category terms. Bisecting k-means
    produces more clusters than themes so that small themes get their own, and the most similar clusters are then
    merged. Placeholders and their near matches are ignored, and posts without candidate terms get a null theme.

    The vocabulary is not capped: candidate terms stay in a DataFrame and are hashed into vectors of size
    ``n_features``, so the model size depends on the parameters rather than the data.
    """
    cleaned_text = {
        name: remove_placeholders(col(name))
        for name in ("title", "description", "tag_list")
    }
    terms = explode_outer(extract_post_terms(with_tags=True)).alias("term")
    post_terms = posts.withColumns(cleaned_text).select(key, "category", terms)
    candidates = materialize(
        _select_cross_category_terms(post_terms, posts.count()), "theme-terms"
    )
    documents = (
        skew_aware_left_join(post_terms, candidates, ["term"], spread_by=[key])
        .groupBy(key, "category")
        .agg(collect_list(when(isnotnull("rarity"), col("term"))).alias("terms"))
    )
    documents = materialize(documents, "theme-posts")
    has_terms = size("terms") > 0
    null_theme_columns = {
        "theme_no": lit(None).cast("int"),
        "theme_terms": lit(None).cast("string"),
    }
    unassigned = (
        documents.filter(~has_terms).drop("terms").withColumns(null_theme_columns)
    )
    if candidates.isEmpty():
        return unassigned

    hashed = HashingTF(
        numFeatures=n_features, inputCol="terms", outputCol="counts"
    ).transform(documents)
    tfidf = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(hashed)
        .transform(hashed.filter(has_terms))
    )
    vectors = (
        Normalizer(inputCol="weights", outputCol="features")
        .transform(tfidf)
        .drop("counts", "weights")
    )
    n_clusters = round(n_themes * _CLUSTERS_PER_THEME)
    kmeans = BisectingKMeans(
        k=n_clusters, maxIter=max_iterations, seed=seed, distanceMeasure="cosine"
    )
    clustered = materialize(
        kmeans.setPredictionCol("cluster").fit(vectors).transform(vectors),
        "theme-clusters",
    )
    assigned = clustered.withColumn(
        "theme_no", _merge_clusters_into_themes(clustered, n_themes)
    )
    labeled = assigned.join(
        broadcast(_build_theme_labels(assigned, candidates)), "theme_no"
    )
    return labeled.select(unassigned.columns).unionByName(unassigned)


def _select_cross_category_terms(post_terms: DataFrame, n_posts: int) -> DataFrame:
    """Return all candidate terms with their inverse document frequency as ``rarity``."""
    doc_freq = col("n")
    return (
        post_terms.filter(isnotnull("term"))
        .groupBy("term", "category")
        .count()
        .groupBy("term")
        .agg(
            F.sum("count").alias("n"),
            F.max(when(isnotnull("category"), col("count"))).alias("in_one"),
        )
        .filter(
            doc_freq.between(_MIN_POSTS, _MAX_POST_SHARE * n_posts)
            & (zeroifnull("in_one") <= _MAX_CATEGORY_SHARE * doc_freq)
        )
        .select("term", log(n_posts / doc_freq).alias("rarity"))
    )


def _merge_clusters_into_themes(clustered: DataFrame, n_themes: int) -> Column:
    """Greedily merge the cluster pair with the smallest cohesion loss until at most ``n_themes`` remain.

    Clusters are compared by the square roots of their weights, so a shared vocabulary outweighs a single dominant
    term. Only one fixed-size sum vector per cluster is collected to the driver.
    """
    cluster_totals = sorted(
        clustered.groupBy("cluster").agg(Summarizer.sum(col("features"))).collect()
    )
    feature_sums = np.array([total.toArray() for _, total in cluster_totals])
    profiles = np.sqrt(feature_sums * feature_sums.sum(axis=1, keepdims=True))
    gram_matrix = profiles @ profiles.T

    def cohesion(group: list[int]) -> float:
        return np.sqrt(gram_matrix[np.ix_(group, group)].sum())

    groups = [[idx] for idx in range(len(cluster_totals))]
    while len(groups) > n_themes:
        target, source = min(
            combinations(groups, 2),
            key=lambda pair: sum(map(cohesion, pair)) - cohesion(pair[0] + pair[1]),
        )
        groups.remove(source)
        target += source
    cluster_to_theme = {
        cluster_totals[idx].cluster: theme
        for theme, group in enumerate(groups)
        for idx in group
    }
    return map_from_arrays(
        lit(list(cluster_to_theme)), lit(list(cluster_to_theme.values()))
    )[col("cluster")]


def _build_theme_labels(assigned: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per theme, labeled with its top terms by TF-IDF weight."""
    term_counts = (
        assigned.select("theme_no", explode("terms").alias("term"))
        .groupBy("theme_no", "term")
        .count()
    )
    weight = col("count") * col("rarity")
    top_terms = top_n_per_group(
        term_counts.join(candidates, "term"),
        ["theme_no"],
        [weight.desc(), "term"],
        _TERMS_PER_THEME_LABEL,
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("theme_no").agg(
        array_join(sorted_terms, ", ").alias("theme_terms")
    )
