"""Shard rows by weighted rendezvous hashing over a tree of regions, racks and shards, using built-in Spark functions.

At each level, every child gets an exponentially distributed score derived from a hash of the row's key and the
child's name, with the child's weight as the rate. The row goes to the child with the lowest score. Each child is
therefore selected with probability proportional to its weight, and its score is independent of its siblings. When
weights change, rows only move into subtrees that gained weight or out of subtrees that lost weight.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    crc32,
    elt,
    explode,
    least,
    length,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from twinlane.llm.columns import text_or_empty
from twinlane.operators.sequences import BucketedWindowSpec, with_running_aggregates

_LEVELS = ("region", "rack", "number")
_COPIES_PER_RUN = 10_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order.

    If the last region is full, adding a shard creates a new region, and rows only move to the new shard.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``, which may be null. Only children along the selected path are scored."""
    if len({shard.number for shard in tree}) < len(tree) or not all(
        shard.weight >= 0 for shard in tree
    ):
        raise ValueError("shards need distinct numbers and weights of 0 or more")
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards:
        raise ValueError("at least one shard needs a positive weight")
    return _select_shard(key.cast("string"), active_shards, _LEVELS)


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add or overwrite the ``shard`` column without a shuffle. Rows with equal keys, including null, share a shard."""
    return docs.withColumn("shard", shard_for_key(col(key), tree))


def build_shard_manifest(
    docs: DataFrame, tree: Sequence[Shard], slice_bits: int = 12
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row.

    ``size`` is the text's length in UTF-8 bytes plus one separator; a null text is treated as empty. ``slot`` is a
    contiguous, zero-based index within the shard, ordered by row hash so that the order is pseudorandom and
    independent of input order. Duplicate rows get consecutive slots, null ids are treated like any other id, other
    columns are ignored, and an empty table produces an empty manifest.

    No task processes a whole shard: slots are computed in ``2 ** slice_bits`` buckets per shard, and duplicate rows
    are aggregated to a count and exploded again at the end. The text column is never shuffled.
    """
    text = text_or_empty("text").cast("binary")
    size = length(text).cast("long") + 1
    metadata_df = docs.select(
        "doc_id", size.alias("size"), crc32(text).alias("text_crc32")
    )
    entry_cols = metadata_df.columns
    entries_df = assign_shards(
        metadata_df.groupBy(*entry_cols).count(), tree
    ).withColumn("place", xxhash64(*entry_cols))

    window_spec = BucketedWindowSpec(
        ["shard"], ["place", *entry_cols], shiftright("place", 64 - slice_bits)
    )
    offsets_df = with_running_aggregates(
        entries_df, window_spec, first=("sum", col("count"))
    )
    last_slot = col("first") + col("count") - 1
    runs_df = offsets_df.withColumn(
        "run", explode(sequence("first", last_slot, lit(_COPIES_PER_RUN)))
    )
    slots = sequence("run", least(col("run") + _COPIES_PER_RUN - 1, last_slot))
    return runs_df.repartition("shard", "run").select(
        *entry_cols, "shard", explode(slots).alias("slot")
    )


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet to new ``path/shard=N`` partitions. Spark splits large shards across tasks."""
    assign_shards(docs, tree, key).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _select_shard(
    key: Column, shards: Sequence[Shard], levels: Sequence[str]
) -> Column:
    if not levels:
        return lit(shards[0].number)
    children = defaultdict(list)
    for shard in sorted(shards, key=lambda shard: shard.number):
        children[f"{levels[0]} {getattr(shard, levels[0])}"].append(shard)
    subtree_exprs = [
        _select_shard(key, child_shards, levels[1:])
        for child_shards in children.values()
    ]
    if len(subtree_exprs) == 1:
        return subtree_exprs[0]
    scores = array(
        *[
            _rendezvous_score(key, name, child_shards)
            for name, child_shards in children.items()
        ]
    )
    # Unlike array indexing, ``elt`` evaluates only the selected subtree.
    return elt(
        array_position(scores, array_min(scores)).cast("int"), *subtree_exprs
    ).cast("int")


def _rendezvous_score(key: Column, name: str, shards: Sequence[Shard]) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(name), key), 11) + 1) / float(1 << 53)
    return -log(uniform) / sum(shard.weight for shard in shards)
