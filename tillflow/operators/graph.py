"""Graph algorithms built on joins and aggregations. Lineage is truncated by writing to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ordered import group_sum, with_window_columns
from tillflow.workspace import materialize

_CHECKPOINT_INTERVAL = 10

# Broadcast the scores of up to this many nodes when the edge count is higher, to avoid shuffling the edges.
_MAX_BROADCAST_NODES = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
    is logarithmic in the longest path, and no step increases the edge count.
    """
    node = F.col("node")
    root = F.col("root")
    min_root = F.col("least")

    def with_min_root(edges: DataFrame, join_key: str) -> DataFrame:
        # Unlike a window, an aggregate and a join let Spark split a high-degree node's edges across tasks.
        return edges.join(
            materialize(
                edges.groupBy(node.alias(join_key)).agg(F.min(root).alias("least"))
            ),
            join_key,
            "left",
        )

    edges = materialize(
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        # Large-star step: connect each node's larger neighbours to its smallest neighbour.
        edges = materialize(
            with_min_root(edges, "root").select(
                node, F.coalesce(min_root, root).alias("root")
            )
        )
        # Small-star step: connect each node and its smaller neighbours to the smallest of them.
        edges = materialize(
            with_min_root(edges, "node")
            .select(
                F.when(root == min_root, node).otherwise(root).alias("node"),
                min_root.alias("root"),
            )
            .distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one root, and no root has a root of its own."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return degrees.filter("has_root AND links > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``edges`` with ``source``, ``target`` and ``weight``.

    Dangling nodes (no outgoing edges) distribute their score uniformly. Their total is tracked by a
    virtual node with a null ID, so each iteration is a single join and sum with no global aggregate.
    """
    node_count = nodes.count()
    transitions = _build_transition_edges(nodes, edges, 1 / max(node_count, 1), damping)
    should_broadcast = node_count <= _MAX_BROADCAST_NODES < transitions.count()
    virtual_out_edges = transitions.filter(F.isnull("source"))
    scores = virtual_out_edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("share").alias("score")
    )
    for iteration in range(1, iterations + 1):
        if should_broadcast:
            scores = F.broadcast(scores)
        scores = (
            transitions.join(scores, F.col("source").eqNullSafe(F.col("node")))
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.sum(F.col("base") + damping * F.col("share") * F.col("score")).alias(
                    "score"
                )
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.filter(F.isnotnull("node"))


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, uniform_share: float, damping: float
) -> DataFrame:
    """Build edges with a transition probability (``share``) and a constant teleport term (``base``).

    The virtual node has an edge to every node, which also carries the teleport term. Contributions to
    dangling nodes are copied to the virtual node, so its score always equals the sum of theirs.
    """
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)
    normalized_edges = with_window_columns(
        edges, ["source"], ["target"], total=group_sum(F.col("weight"))
    ).select(
        "source",
        "target",
        (F.col("weight") / F.col("total")).alias("share"),
        F.lit(0.0).alias("base"),
    )
    transitions = normalized_edges.union(
        nodes.select(
            virtual_node,
            "node",
            F.lit(uniform_share),
            F.lit((1 - damping) * uniform_share),
        )
    )
    sources = edges.select(F.col("source").alias("target")).distinct()
    virtual_in_edges = (
        transitions.join(sources, "target", "left_anti")
        .groupBy("source")
        .agg(virtual_node, F.sum("share"), F.sum("base"))
    )
    # A zero-weight self-loop keeps the virtual node in every iteration even if it has no other incoming edges.
    self_loop = nodes.sparkSession.range(1).select(
        virtual_node, virtual_node, F.lit(0.0), F.lit(0.0)
    )
    return materialize(transitions.union(virtual_in_edges).union(self_loop))
