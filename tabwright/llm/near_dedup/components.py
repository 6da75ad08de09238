"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic even for long chains, and no step collects a node's
adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.relations import with_group_aggregates
from tabwright.runtime import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbor)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and all its neighbors."""
    aggregates = {"least": F.min(F.least("node", "neighbor"))}
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbor", aggregates
    )
    return edges_with_min.filter("neighbor > node").selectExpr(
        "neighbor AS high", "least AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    edges_with_min = with_group_aggregates(
        edges, "high", "low", {"least": F.min("low")}
    )
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("neighbor").alias("least")
    )
    return degrees.filter("degree > 1 AND least < node").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ``doc_id`` in a two-column edge list.

    The ``component_id`` is the smallest id in the component. That node itself has no output row.
    """
    id_pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        id_pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")
