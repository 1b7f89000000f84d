"""Connected components: group nodes that are linked directly or transitively.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and in practice the number of iterations
is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from starmart.operators.joins import with_group_aggregates
from starmart.storage import ScratchDir


def link_by_shared_values(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each id (``node``) to the minimum id (``parent``) with the same ``keys``.

    This gives the same components as linking every pair, with at most one edge per row.
    """
    nodes = df.select(col(id_col).alias("node"), *keys)
    bounds = [F.min("node").alias("parent"), F.max("node").alias("last")]
    edges = with_group_aggregates(
        nodes, keys, bounds, spread_by="node", having="parent < last"
    )
    return edges.filter("node <> parent").select("node", "parent")


def connected_components(
    nodes: DataFrame, edges: DataFrame, group_col: str
) -> DataFrame:
    """Label each node with its component's minimum id (``group_col``) and ``group_size``.

    Args:
        nodes: Single-column DataFrame of distinct ids.
        edges: Undirected id pairs in the columns ``node`` and ``parent``.
    """
    [id_col] = nodes.columns
    stars = collapse_to_stars(edges).toDF(id_col, group_col)
    size = (count("*") + 1).alias("group_size")
    leaves = with_group_aggregates(stars, [group_col], [size], spread_by=id_col)
    roots = stars.groupBy(group_col).agg(size).withColumn(id_col, col(group_col))
    labelled = nodes.join(leaves.unionByName(roots), id_col, "left")
    return labelled.withColumn(group_col, coalesce(group_col, id_col)).fillna(
        {"group_size": 1}
    )


def collapse_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each node points directly to the minimum node of its component."""
    oriented_edges = edges.filter("node <> parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    scratch = ScratchDir(edges.sparkSession)
    current_edges = scratch.store(oriented_edges.distinct())
    while not _are_stars(current_edges):
        previous_scratch = scratch
        scratch = ScratchDir(edges.sparkSession)
        current_edges = scratch.store(_small_star(_large_star(current_edges)))
        previous_scratch.close()
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    neighbours = edges.selectExpr(
        "stack(2, parent, node, node, parent) AS (centre, node)"
    )
    min_agg = [F.min("node").alias("least")]
    with_min = with_group_aggregates(
        neighbours, ["centre"], min_agg, "node", "least < centre", "left"
    )
    redirected = with_min.filter("node > centre").selectExpr(
        "node", "coalesce(least, centre) AS parent"
    )
    return redirected.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    bounds = [F.min("parent").alias("least"), F.max("parent").alias("last")]
    parents = with_group_aggregates(
        edges, ["node"], bounds, "parent", "least < last", "left"
    )
    edge_exprs = [
        "if(parent > least, parent, node) AS node",
        "coalesce(least, parent) AS parent",
    ]
    return parents.selectExpr(*edge_exprs).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    node_stats = endpoints.groupBy("id").agg(
        bool_or("has_parent").alias("below"), count("*").alias("links")
    )
    return node_stats.filter("below AND links > 1").isEmpty()
