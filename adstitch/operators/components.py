"""Connected components by star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink
geometrically, and a node's neighbours are only ever aggregated to their minimum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.operators.skew import find_hot_keys, lookup
from adstitch.sources.outputs import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its component, given edges (`node`, `parent`) with `parent < node`.

    The minimum nodes (roots) have no output row of their own.
    """
    edges = materialize(edges.distinct())
    max_edges = edges.count()  # Upper bound: neither step adds edges
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges, max_edges))
        edges = materialize(_small_star(edges, max_edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, has_child)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("sum(parents) + max(has_child) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _with_min_parent(edges: DataFrame, endpoint: str, max_edges: int) -> DataFrame:
    """Add `least`, the minimum parent of each edge's `endpoint`, or null if it has no parent."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", endpoint)
    )
    return lookup(
        edges,
        min_parents,
        "left",
        key=endpoint,
        hot=find_hot_keys(edges, endpoint, max_edges),
    )


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if smaller."""
    joined = _with_min_parent(edges, "parent", max_edges)
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = _with_min_parent(edges, "node", max_edges)
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()
