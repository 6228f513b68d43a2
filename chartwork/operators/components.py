"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize


def cluster_by_shared_values(
    rows: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Cluster members that are transitively connected by shared values of ``value_col``.

    Returns ``member_col`` and ``component``, the id of a representative member. Members that share no
    value are omitted. All members with the same value are linked to a single hub, so the edge count
    is linear rather than quadratic, even for a value shared by millions.
    """
    hubs_df = rows.groupBy(value_col).agg(
        F.min(member_col).alias("_hub"), F.max(member_col).alias("_last")
    )
    joined_df = lookup_join(rows, hubs_df.filter("_hub <> _last"), value_col, "inner")
    edges = joined_df.select(col(member_col).alias("a"), col("_hub").alias("b"))
    return connected_components(edges).withColumnRenamed("node", member_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of each ``node`` linked to another node by an ``a``-``b`` edge.

    Each iteration merges nodes into a nearby node and rewrites the edges, which shrinks the graph by a
    constant factor on average. Even a single long chain takes only O(log n) iterations.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mapping_df = materialize(_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping_df)
        for endpoint in ("a", "b"):
            joined_df = lookup_join(
                edges, mapping_df.withColumnRenamed("node", endpoint), endpoint, "inner"
            )
            edges = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _normalize_edges(edges)
    labels_df = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping_df in reversed(mappings):
        resolved_df = lookup_join(
            mapping_df, labels_df.toDF("component", "_final"), "component"
        )
        labels_df = resolved_df.select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    canonical_df = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct())


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-rank neighbour or that neighbour's min-rank neighbour, whichever is lower.

    Nodes are ranked by a hash that is reseeded every iteration, so no id ordering is pathological. The
    second hop maps all nodes of a star to the same target, regardless of the centre's rank.
    """

    def hash_rank(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("lot"), col(node_col).alias("id")
        )

    adjacency_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbour_df = adjacency_df.groupBy("node").agg(
        F.min(hash_rank("neighbour"))["id"].alias("first")
    )
    two_hop_df = lookup_join(
        min_neighbour_df, min_neighbour_df.toDF("first", "second"), "first"
    )
    return two_hop_df.select(
        "node", least(hash_rank("first"), hash_rank("second"))["id"].alias("component")
    )
