"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents whose signatures match in a band share a bucket. Two passes avoid materializing every pair in a bucket:

1. Compare each member with the bucket's pivot, the document with the lowest id. This connects most of a
   near-duplicate group in linear time, regardless of its size.
2. In buckets that still span multiple components, compare the members outside the largest component (by weight) with
   all other members. Every candidate pair is therefore either compared or already connected, with no cap applied.

Both passes operate on cells of bounded size (``candidate_cells``). Cells initially carry only signatures; text is
joined in for the documents that remain after pruning. Buckets and exact duplicates are counted with partial
aggregation. The joins back to their members shuffle both sides so adaptive query execution can split skewed partitions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from twinlane.llm.candidate_cells import confirmed_links, map_cells, with_survivors
from twinlane.llm.components import find_connected_components
from twinlane.llm.minhash import MinHash
from twinlane.llm.tasks import map_values, to_valid_utf8
from twinlane.operators.joins import null_safe_left_join
from twinlane.sources.scratch import materialize

BLOCK_BYTES = 3 << 20
MAX_BROADCAST_IDS = 2_000_000

# Fixed overhead added to each document's text size, so blocks are bounded by document count as well as by bytes.
_DOCUMENT_BYTES = 6 << 10
# Splitting pivot comparisons replicates only the pivot, so pivot blocks are smaller by this factor to balance load.
_PIVOT_BLOCKS_PER_BLOCK = 8


def find_near_duplicates(
    docs_df: DataFrame, minhash: MinHash | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to the
    ``minhash`` threshold (by default 0.8, with five-word shingles). Each connected component forms a group, and its
    lowest id is kept. Links are verified against the full text, so there are no false positives.

    Only ``doc_id`` and ``text`` are read. Null, empty or whitespace-only text has no shingles and is never linked.
    Rows with the same id are treated as one document; if their texts differ, the one with the greatest SHA-256 is
    used. Rows with a null id are excluded, and empty input yields an empty result.
    """
    minhash = minhash or MinHash()
    sketches_df = _compute_sketches(docs_df, minhash)
    component_id = coalesce("root", "doc_id")
    return sketches_df.join(
        _find_duplicate_groups(docs_df, sketches_df, minhash, block_bytes),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, minhash: MinHash | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per document kept by ``find_near_duplicates``, plus all null-id rows, with columns unchanged."""
    minhash = minhash or MinHash()
    sketches_df = _compute_sketches(docs_df, minhash)
    dropped_ids_df = _find_duplicate_groups(
        docs_df, sketches_df, minhash, block_bytes
    ).select("doc_id")
    repeated_ids_df = sketches_df.filter(col("n_rows") > 1).select("doc_id")

    rows_df = docs_df.select("doc_id", struct("*").alias("row"))
    passthrough_df = _filter_by_ids(
        rows_df, dropped_ids_df.union(repeated_ids_df), "anti"
    )
    if repeated_ids_df.isEmpty():
        return passthrough_df.select("row.*")
    versions_df = _filter_by_ids(
        rows_df, repeated_ids_df.join(dropped_ids_df, "doc_id", "anti"), "semi"
    )
    deduplicated_df = versions_df.groupBy("doc_id").agg(
        max_by("row", _digest(to_valid_utf8("row.text"))).alias("row")
    )
    return passthrough_df.union(deduplicated_df).select("row.*")


def _compute_sketches(docs_df: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = map_values(
        docs_df.sparkSession,
        minhash.sketch,
        to_valid_utf8("text"),
        "n_shingles bigint, signature binary",
    )
    weight = octet_length(to_valid_utf8("text")).cast("long") + _DOCUMENT_BYTES
    version = struct(
        _digest(to_valid_utf8("text")).alias("digest"),
        weight.alias("weight"),
        sketch.alias("sketch"),
    )
    versions_df = docs_df.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), version.alias("version")
    )
    deduplicated_df = versions_df.groupBy("doc_id").agg(
        F.max("version").alias("version"), count("*").alias("n_rows")
    )
    flattened_df = deduplicated_df.select(
        "doc_id", "n_rows", "version.digest", "version.weight", "version.sketch.*"
    )
    return materialize(flattened_df, "sketches")


def _find_duplicate_groups(
    docs_df: DataFrame, sketches_df: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return ``(doc_id, root)`` for every document except the one with the lowest id in each group."""
    non_empty_df = sketches_df.filter(col("n_shingles") > 0)
    exact_links_df = _link_exact_duplicates(non_empty_df)
    unique_sketches_df = _filter_by_ids(
        non_empty_df, exact_links_df.select(col("node").alias("doc_id")), "anti"
    )
    members_df = _build_bucket_members(
        unique_sketches_df, minhash, max(block_bytes // _PIVOT_BLOCKS_PER_BLOCK, 1)
    )

    candidate_ids_df = materialize(
        members_df.select(explode(array("doc_id", "pivot")).alias("doc_id")).distinct(),
        "ids",
    )
    signatures_df = _filter_by_ids(sketches_df, candidate_ids_df, "semi").select(
        "doc_id", "digest", "n_shingles", "signature"
    )
    texts_df = _filter_by_ids(
        docs_df.select("doc_id", to_valid_utf8("text").alias("text")),
        candidate_ids_df,
        "semi",
    )
    texts_df = materialize(
        texts_df.distinct().withColumn("digest", _digest(col("text"))), "texts"
    )

    def find_verified_links(cells_df: DataFrame) -> DataFrame:
        with_signatures_df = cells_df.join(signatures_df, "doc_id")
        pruned_df = map_cells(
            with_signatures_df,
            partial(with_survivors, minhash),
            with_signatures_df.schema,
        )
        with_texts_df = pruned_df.join(texts_df, ["doc_id", "digest"])
        return map_cells(
            with_texts_df, partial(confirmed_links, minhash), "node bigint, root bigint"
        )

    components_df = find_connected_components(
        find_verified_links(_build_pivot_cells(members_df))
    )
    remaining_links_df = find_verified_links(
        _build_remaining_cells(members_df, components_df, block_bytes)
    )
    return find_connected_components(
        components_df.union(remaining_links_df).union(exact_links_df)
    ).withColumnRenamed("node", "doc_id")


def _link_exact_duplicates(sketches_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` links from each exact duplicate to the lowest document id with the same text."""
    digest_groups_df = sketches_df.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("size")
    )
    joined_df = null_safe_left_join(
        sketches_df.select("doc_id", "digest"),
        digest_groups_df.filter(col("size") > 1),
        ["digest"],
    )
    return materialize(
        joined_df.filter(col("root") < col("doc_id")).selectExpr(
            "doc_id AS node", "root"
        ),
        "copies",
    )


def _build_bucket_members(
    sketches_df: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return the non-pivot members of each LSH bucket, with its ``pivot`` (lowest id) and block count (``blocks``)."""
    bucket_keys = [
        xxhash64(
            lit(band), substring("signature", band * minhash.rows + 1, minhash.rows)
        )
        for band in range(minhash.bands)
    ]
    memberships_df = sketches_df.select(
        "doc_id", "weight", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets_df = memberships_df.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"),
        count("*").alias("size"),
        ceil(F.sum("weight") / block_bytes).alias("blocks"),
    )
    candidate_buckets_df = materialize(
        buckets_df.filter(col("size") > 1).drop("size"), "buckets"
    )
    return materialize(
        memberships_df.join(candidate_buckets_df, "bucket").filter(
            col("doc_id") != col("pivot")
        ),
        "members",
    )


def _build_pivot_cells(members_df: DataFrame) -> DataFrame:
    """Build cells that each pair a pivot (block -1) with one block of the documents that share a bucket with it."""
    pivot_pairs_df = members_df.groupBy("pivot", "doc_id").agg(
        F.max("blocks").alias("blocks")
    )
    assigned_df = pivot_pairs_df.select(
        "pivot", "doc_id", _assign_block("blocks").alias("high")
    )
    cell_members_df = assigned_df.select(
        "pivot", "high", explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    block_expr = "if(doc_id = pivot, -1, high) AS block"
    return cell_members_df.selectExpr(
        "pivot AS bucket",
        "0 AS band",
        "-1 AS low",
        "high",
        block_expr,
        "doc_id",
        "doc_id AS label",
    )


def _build_remaining_cells(
    members_df: DataFrame, components_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Build cells covering the pairs in each bucket that are not yet connected.

    Members outside the bucket's largest component (by weight) are assigned to the first blocks. These are paired with
    each other and with the largest component's blocks. Pairs within the largest component need no comparison.
    """
    labelled_df = members_df.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "bucket", "band", "doc_id", "weight", coalesce("root", "doc_id").alias("label")
    )
    component_weights_df = labelled_df.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets_df = component_weights_df.groupBy("bucket").agg(
        max_by("label", "weight").alias("heaviest"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("outer"),
        ceil(F.max("weight") / block_bytes).alias("inner"),
    )
    unresolved_buckets_df = materialize(buckets_df.filter(col("outer") > 0), "buckets")

    in_largest_component = col("label") == col("heaviest")
    n_outer_blocks = col("outer")
    block = when(
        in_largest_component, n_outer_blocks + _assign_block("inner")
    ).otherwise(_assign_block("outer"))
    partner_blocks = sequence(
        lit(0),
        when(in_largest_component, n_outer_blocks).otherwise(
            n_outer_blocks + col("inner")
        )
        - 1,
    )
    assigned_df = labelled_df.join(unresolved_buckets_df, "bucket").select(
        "*", block.alias("block"), explode(partner_blocks).alias("partner")
    )
    return assigned_df.selectExpr(
        "bucket",
        "band",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "doc_id",
        "label",
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(block_count_col))


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16)


def _filter_by_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``, using a broadcast join up to ``MAX_BROADCAST_IDS`` ids and a shuffle join otherwise."""
    return rows.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )
