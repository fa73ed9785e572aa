"""Deterministic train/holdout split for posts."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from twinlane.record import SERVING_KEY

HELD_OUT = "held_out"

_HOLDOUT_MODULUS = 5


def is_training_row() -> Column:
    """Return a predicate that is false for every fifth key. Splitting by key keeps the split stable across runs."""
    return col(SERVING_KEY) % _HOLDOUT_MODULUS != 0
