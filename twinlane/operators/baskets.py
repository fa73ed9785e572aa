"""Item co-occurrence counts over the ``(basket, items, copies)`` rows produced by ``deduplicate_baskets``.

No self-join is needed: pairs are generated within each row and partially aggregated before the shuffle.
Baskets larger than one tile are pruned of items too rare to affect the result, then split into tiles that are
distributed across the cluster. No row expands into more than ``tile_size * tile_size`` pairs, and the counts
remain exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from twinlane.operators.joins import skew_aware_left_join

TILE_SIZE = 32


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate ``(basket, items)`` rows by item set, counting ``copies``. Items must be unique per basket."""
    by_itemset = baskets.groupBy(sort_array("items").alias("items"))
    return by_itemset.agg(F.min("basket").alias("basket"), count("*").alias("copies"))


def count_items(baskets: DataFrame) -> DataFrame:
    """Return ``(item, n)``, where ``n`` is the number of baskets containing the item."""
    return (
        baskets.withColumn("item", explode("items"))
        .groupBy("item")
        .agg(F.sum("copies").alias("n"))
    )


def count_cooccurrences(
    baskets: DataFrame,
    item_counts: DataFrame,
    min_count: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(item_a, item_b, n_both)`` for pairs ``a < b`` that co-occur in at least ``min_count`` baskets."""
    frequent_items = _explode_large_baskets(baskets, item_counts, tile_size).filter(
        col("n") >= min_count
    )
    return _count_pairs(baskets, frequent_items, tile_size).filter(
        col("n_both") >= min_count
    )


def count_neighbors(baskets: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return ``(item, n_partners)``: the number of distinct co-occurring items, for each item that has any.

    An item found only in a single large basket co-occurs exactly once with each other item in that basket, so
    its contribution is computed without generating pairs.
    """
    large_basket_items = _explode_large_baskets(
        baskets, count_items(baskets.withColumn("copies", lit(1))), tile_size
    )
    is_singleton = col("n") == 1
    window = Window.partitionBy("basket")
    n_singleton_pairs = when(is_singleton, count("*").over(window) - 1).otherwise(
        count_if(is_singleton).over(window)
    )
    return (
        _count_pairs(baskets, large_basket_items.filter(~is_singleton), tile_size)
        .select(
            explode(array("item_a", "item_b")).alias("item"), lit(1).alias("partners")
        )
        .unionByName(
            large_basket_items.select("item", n_singleton_pairs.alias("partners"))
        )
        .groupBy("item")
        .agg(F.sum("partners").alias("n_partners"))
    )


def _explode_large_baskets(
    baskets: DataFrame, item_counts: DataFrame, tile_size: int
) -> DataFrame:
    basket_items = baskets.filter(size("items") > tile_size).select(
        "basket", "copies", explode("items").alias("item")
    )
    return skew_aware_left_join(
        basket_items, item_counts, ["item"], spread_by=["basket"]
    )


def _count_pairs(
    baskets: DataFrame, large_basket_items: DataFrame, tile_size: int
) -> DataFrame:
    """Count item pairs, using all items for small baskets and only ``large_basket_items`` for large ones."""
    small_baskets = baskets.filter(size("items") <= tile_size).select(
        col("items").alias("firsts"), col("items").alias("seconds"), "copies"
    )
    large_baskets = large_basket_items.groupBy("basket", "copies").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return (
        small_baskets.unionByName(_split_into_tiles(large_baskets, tile_size))
        .select(explode("firsts").alias("item_a"), "seconds", "copies")
        .select("item_a", explode("seconds").alias("item_b"), "copies")
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("n_both"))
    )


def _split_into_tiles(baskets: DataFrame, tile_size: int) -> DataFrame:
    def explode_tile_starts(items_col: str) -> Column:
        return explode(sequence(lit(1), size(items_col), lit(tile_size)))

    tile_items = F.slice("items", "at", tile_size)
    remaining_items = F.slice("items", "at", size("items"))
    return (
        baskets.withColumn("at", explode_tile_starts("items"))
        .select(tile_items.alias("firsts"), remaining_items.alias("rest"), "copies")
        .repartition(
            int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "rest"
        )
        .withColumn("at", explode_tile_starts("rest"))
        .select("firsts", F.slice("rest", "at", tile_size).alias("seconds"), "copies")
    )
