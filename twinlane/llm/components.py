"""Connected components of an edge list, optimized for graphs with many shallow clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnotnull, least, lit

from twinlane.llm.tasks import distribute_library
from twinlane.operators.joins import null_safe_left_join
from twinlane.sources.scratch import materialize

# Number of edges a task contracts at once; uses about 100 MB of memory.
_LINKS_PER_STEP = 1_000_000


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Given integer edges ``(node, root)``, return each ``node`` with the smallest ID in its component as ``root``.

    Root nodes have no row of their own. Each iteration partitions the edges by their larger endpoint and contracts
    them into stars within each task, so the edges of a huge cluster's hub never end up in one task. Between
    iterations, pointer jumping redirects each edge to its root's root. The loop ends when an iteration changes nothing.
    """
    distribute_library(edges_df.sparkSession)
    pointers_df = edges_df.select(
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
        lit(True).alias("moved"),
    )
    while True:
        df = pointers_df.repartition("node").sortWithinPartitions("node")
        stars_df = materialize(
            df.mapInArrow(_contract_batches, "node bigint, root bigint, moved boolean"),
            "links",
        )
        if stars_df.filter("moved").isEmpty():
            return stars_df.drop("moved")
        parents_df = (
            stars_df.groupBy("node")
            .agg(F.min("root").alias("next"))
            .withColumnRenamed("node", "root")
        )
        pointers_df = null_safe_left_join(stars_df, parents_df, ["root"]).select(
            "node",
            coalesce("next", "root").alias("root"),
            isnotnull("next").alias("moved"),
        )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, num_edges = [], 0
    for batch in batches:
        buffered.append(batch)
        num_edges += len(batch)
        if num_edges >= _LINKS_PER_STEP:
            # The last node's edges may continue in the next batch and must be contracted together.
            edges = pa.concat_batches(buffered)
            nodes = edges["node"].to_numpy()
            last_start = int(np.searchsorted(nodes, nodes[-1]))
            yield _contract_edges(edges[:last_start])
            buffered = [edges[last_start:]]
            num_edges = num_edges - last_start
    if num_edges:
        yield _contract_edges(pa.concat_batches(buffered))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the smallest node reachable through ``edges``, which must be sorted by node."""
    nodes = edges["node"].to_numpy()
    ids, endpoints = np.unique(
        np.concatenate([nodes, edges["root"].to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    changed = edges["moved"].true_count > 0 or (nodes[1:] == nodes[:-1]).any()
    leaves = np.flatnonzero(ids[parent] != ids)
    return pa.record_batch(
        {
            "node": ids[leaves],
            "root": ids[parent[leaves]],
            "moved": np.full(len(leaves), changed),
        }
    )
