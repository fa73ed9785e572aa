"""Predict post categories from text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from twinlane.functions.posts import extract_post_terms
from twinlane.models.holdout import HELD_OUT, is_training_row
from twinlane.operators.joins import skew_aware_left_join
from twinlane.record import SERVING_KEY
from twinlane.sources.scratch import materialize

# Scores are fixed-point integers (millionths), so their sums do not depend on row order.
SCORE_SCALE = 1_000_000

# Pseudo-count of uninformative posts added for each term, which shrinks the votes of rare terms.
_SMOOTHING = 4

# Votes below this threshold are noise. A term's votes sum to less than 1, so it keeps fewer than ten labels.
_MIN_VOTE = 0.1


@dataclass(frozen=True)
class TermVotes:
    """A sparse linear classifier whose weights are a table of ``(term, label, vote)``.

    A vote measures how far a label's frequency among posts containing the term exceeds its prior. Storing the
    weights as a table means there is no limit on the number of terms or labels.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> "TermVotes":
        """Fit the model on rows with an array of distinct ``terms`` and a ``label``."""
        priors_df = train_df.groupBy("label").agg(
            (count("*") / max(train_df.count(), 1)).alias("prior")
        )
        counts_df = (
            train_df.select(explode("terms").alias("term"), "label")
            .groupBy("term", "label")
            .count()
        )
        doc_frequency = F.sum("count").over(Window.partitionBy("term"))
        vote = (col("count") - doc_frequency * col("prior")) / (
            doc_frequency + _SMOOTHING
        )
        votes_df = (
            skew_aware_left_join(
                materialize(counts_df, "term-counts"),
                priors_df,
                ["label"],
                spread_by=["term"],
            )
            .select("term", "label", (vote * SCORE_SCALE).cast("bigint").alias("vote"))
            .filter(col("vote") >= _MIN_VOTE * SCORE_SCALE)
        )
        return cls(materialize(votes_df, "term-votes"))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Replace each post's ``terms`` with the highest-scoring ``label``, or null if no label has any votes."""
        passthrough_cols = [name for name in posts.columns if name != "terms"]
        terms_df = posts.select(*passthrough_cols, explode_outer("terms").alias("term"))
        return (
            skew_aware_left_join(
                terms_df, self.votes, ["term"], spread_by=[SERVING_KEY]
            )
            .groupBy(*passthrough_cols, "label")
            .agg(zeroifnull(F.sum("vote")).alias("votes"))
            .groupBy(*passthrough_cols)
            .agg(min_by("label", struct(-col("votes"), "label")).alias("label"))
        )


def predict_categories(posts: DataFrame) -> DataFrame:
    """Predict a category for every unlabelled post and for the held-out posts used to evaluate the model."""
    is_labelled = coalesce(col("category") != "", lit(False))
    features_df = posts.select(
        SERVING_KEY, "category", extract_post_terms(with_tags=True).alias("terms")
    )
    train_df = features_df.filter(is_labelled & is_training_row()).withColumnRenamed(
        "category", "label"
    )
    majority_label_df = (
        train_df.groupBy("label")
        .count()
        .agg(min_by("label", struct(-col("count"), "label")))
    )
    predictions_df = TermVotes.fit(train_df).predict(
        features_df.filter(~(is_labelled & is_training_row()))
    )
    return predictions_df.select(
        SERVING_KEY,
        "category",
        when(is_labelled, HELD_OUT).otherwise("unlabelled").alias("role"),
        coalesce("label", majority_label_df.scalar()).alias("predicted_category"),
    )


def compute_holdout_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the fraction of held-out posts classified correctly, or None if the holdout set is empty."""
    is_correct = col("predicted_category").eqNullSafe(col("category"))
    return (
        predictions_df.filter(col("role") == HELD_OUT)
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )
