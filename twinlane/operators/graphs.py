"""Graph algorithms over ``(node, group)`` membership rows.

Nodes that share a group are adjacent. The full edge list is never built, since a group of ``k`` nodes has
about ``k * k / 2`` edges. This keeps the work linear in the number of memberships.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, lit

from twinlane.operators.joins import skew_aware_left_join
from twinlane.sources.scratch import cached, materialize

_HOPS_PER_PASS = 3


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component as ``root``.

    Expects materialized ``(node, group)`` rows. Root nodes are omitted from the result. Each iteration links every
    node to its smallest neighbor and contracts the resulting trees to their roots. The number of iterations is
    logarithmic regardless of path length, and each one processes only the remaining edges.
    """
    group_roots = memberships.groupBy("group").agg(
        F.min("node").alias("root"), count("*").alias("size")
    )
    multi_node_groups = group_roots.filter(col("size") > 1).drop("size")
    edges = skew_aware_left_join(
        memberships, multi_node_groups, ["group"], spread_by=["node"]
    ).select("node", "root")
    edges = materialize(edges.filter(col("root") < col("node")), "edges")

    root_mappings = []
    while not edges.isEmpty():
        roots = _compress_paths(edges.groupBy("node").agg(F.min("root").alias("root")))
        root_mappings.append(roots)
        # Deduplicate between the two relabeling steps, since salting cannot spread identical edges.
        partly_relabeled = (
            _relabel_endpoint(edges, "node", roots).select("node", "root").distinct()
        )
        relabeled = _relabel_endpoint(partly_relabeled, "root", roots).filter(
            col("node") != col("root")
        )
        oriented = relabeled.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        edges = materialize(oriented.distinct(), "edges")
    if len(root_mappings) > 1:
        return _compress_paths(reduce(DataFrame.unionByName, root_mappings))
    return root_mappings[0] if root_mappings else edges


def _relabel_endpoint(edges: DataFrame, endpoint: str, parents: DataFrame) -> DataFrame:
    """Replace one endpoint of each ``(node, root)`` edge with its parent, if any, and flag changes in ``moved``."""
    targets = parents.select(col("node").alias(endpoint), col("root").alias("target"))
    return (
        skew_aware_left_join(edges, targets, [endpoint], spread_by=["node", "root"])
        .withColumns(
            {endpoint: coalesce("target", endpoint), "moved": isnotnull("target")}
        )
        .drop("target")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node in a forest directly at its root. Each pass divides the depth by ``_HOPS_PER_PASS + 1``."""
    parents = materialize(parents, "pointers")
    while True:
        ancestors = parents
        for _ in range(_HOPS_PER_PASS):
            ancestors = _relabel_endpoint(ancestors, "root", parents)
        parents = materialize(ancestors, "pointers")
        if parents.filter("moved").isEmpty():
            return parents.drop("moved")


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each non-isolated node's PageRank ``score`` from distinct ``(node, group, size, copies)`` rows.

    An edge's weight is the number of groups its nodes share. A node therefore receives from each group the sum of
    all members' contributions per unit weight, minus its own. ``size`` is the group's member count, and ``copies``
    is the number of identical groups it represents. Each group must fit in a single task.
    """
    linked = memberships.filter(col("size") > 1)
    weighted_degree = F.sum((col("size") - 1) * col("copies")).alias("weight")
    # Partition by group once, so memberships are not reshuffled as long as the scores can be broadcast.
    with cached(linked.repartition("group").sortWithinPartitions("group")) as by_group:
        nodes = materialize(by_group.groupBy("node").agg(weighted_degree), "nodes")
        uniform_score = 1 / max(nodes.count(), 1)
        scores = nodes.withColumn("score", lit(uniform_score))
        for _ in range(iterations):
            outgoing = scores.select(
                "node", (col("score") / col("weight")).alias("sent")
            )
            incoming = skew_aware_left_join(
                by_group, outgoing, ["node"], spread_by=["group"]
            ).withColumn(
                "received",
                F.sum("sent").over(Window.partitionBy("group")) - col("sent"),
            )
            score = (1 - damping) * uniform_score + damping * F.sum(
                col("received") * col("copies")
            )
            scores = materialize(
                incoming.groupBy("node").agg(weighted_degree, score.alias("score")),
                "scores",
            )
    return scores.drop("weight")
