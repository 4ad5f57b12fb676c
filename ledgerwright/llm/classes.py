"""Duplicate clusters, computed as the connected components of a graph with numeric node ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ledgerwright.operators.graph import connected_components
from ledgerwright.sources.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping of each ``node`` in the edges (``src``, ``dst``) to its root (``leader``)."""
    edges = materialize(edges.select("src", "dst"), "links")
    if edges.isEmpty():
        return edges.toDF("node", "leader")
    return materialize(connected_components(edges, []), "leaders")


def with_component_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's component root as ``leader``. An isolated node is its own root."""
    return nodes.join(roots, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
