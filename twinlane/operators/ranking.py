"""Select the latest row per key, the top N rows per group, or the first N rows overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` for each key, preserving null values.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of skew.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_newest")
    )
    return latest.select(*key, "_newest.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Each group is pruned before it is shuffled to a single task. Up to the window group limit threshold, Spark
    does this automatically on the map side. For larger ``n``, salted subgroups are ranked first.
    """

    def select_top_n(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(col("place") <= n)

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = select_top_n(df, *group_by, salt)
    return select_top_n(df, *group_by)


def take_batch(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows, or all rows if there are fewer, with a 0-based row number in ``place``.

    Intended for small batches: each task keeps its local top ``n``, and a single task numbers the final rows.
    """
    batch = df.orderBy(*order_by).limit(max(n, 0))
    return batch.withColumn("place", F.row_number().over(Window.orderBy(*order_by)) - 1)
