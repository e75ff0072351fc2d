"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from marketlens.operators.keyed import aggregate, join_lookup_table
from marketlens.workspace import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. The number of iterations grows with
    the logarithm of a component's size, not with its diameter.
    """
    current_edges = materialise(
        edges.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialise(_apply_small_star(_apply_large_star(current_edges)))
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    nodes = aggregate(
        endpoints, ["node"], is_tangled="count(*) > 1 AND bool_or(is_leaf)"
    )
    return nodes.filter("is_tangled").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], lowest="min(root)")


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    rewired = join_lookup_table(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    return rewired.distinct()


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup_table(edges, _find_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
