"""Iterative graph reachability over links between units, using a few joins per iteration.

A graph is an edge list with ``scope`` columns, ``src`` and ``dst``; each scope is an independent graph.
Both operators contract paths instead of traversing them. Connected components takes about log n iterations for a chain
of n edges, as does the nearest-root search while the chain is narrow. Where ancestor counts keep growing, shortcutting
is limited by an edge budget, and each iteration then advances by the shortcut length reached so far. Edges are only
aggregated or joined, never collected per node, so high-degree nodes are safe. Each iteration is materialized to the
shared directory. Sort keys start with a hash because Spark sorts by the leading column and scope has low cardinality.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from ledgerwright.operators.joins import join_summary
from ledgerwright.sources.workspace import materialize, make_unique_path

# Bypassing a node multiplies its outgoing edges. These limits bound that growth and never affect the result.
LINK_GROWTH = 4
MIN_LINK_BUDGET = 100_000
MAX_SKIPPED_DEGREE = 64

# Exceeds any shortest path. Edge lengths within cycles double on every iteration and are dropped at this limit.
_IMPOSSIBLE_LENGTH = 2**60


def _compute_node_stats(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute each unsettled node's ``best`` edge from a root, shortest other incoming edge, and in- and out-degree."""
    endpoints = links.selectExpr(
        "*", "stack(2, dst, true, src, false) AS (node, inward)"
    ).where("inward OR NOT from_root")
    return endpoints.groupBy(F.hash("node").alias("_order"), *scope, "node").agg(
        expr("min(if(inward AND from_root, struct(length, src), NULL)) AS best"),
        expr("min(if(inward AND NOT from_root, length, NULL)) AS open_length"),
        expr("count_if(inward) AS links_in"),
        expr("count_if(NOT inward) AS links_out"),
    )


def _plan_iteration(node_stats: DataFrame, edge_budget: int) -> tuple[int | None, int]:
    """Return the distance to the nearest unsettled node and the maximum in-degree that can be bypassed within budget."""
    by_degree = node_stats.groupBy(
        least("links_in", lit(MAX_SKIPPED_DEGREE + 1)).alias("degree")
    ).agg(
        expr("min(best.length) AS nearest"),
        expr("sum(links_in) AS links"),
        expr("sum(links_out) AS onward"),
    )
    degree_stats = sorted(by_degree.collect())
    links = sum(row.links for row in degree_stats)
    max_bypass_degree = 1
    for row in degree_stats:
        links += (row.degree - 1) * row.onward
        if links <= edge_budget and row.degree <= MAX_SKIPPED_DEGREE:
            max_bypass_degree = max(max_bypass_degree, row.degree)
    return (
        min(
            (row.nearest for row in degree_stats if row.nearest is not None),
            default=None,
        ),
        max_bypass_degree,
    )


def _is_settled(min_distance: int) -> str:
    """Return a SQL predicate for nodes whose best edge from a root is shorter than any path via their other edges."""
    return f"(best IS NOT NULL AND (open_length IS NULL OR best.length < {min_distance} + open_length))"


def _incoming_edges(
    links: DataFrame, nodes: DataFrame, scope: Sequence[str], max_bypass_degree: int
) -> DataFrame:
    """Return the edges into ``nodes``, flagged as ``skipped`` where the destination can be bypassed."""
    destinations = nodes.selectExpr(
        *scope,
        "node AS dst",
        f"links_in <= {max_bypass_degree} AND links_out > 0 AS skipped",
    )
    return join_summary(links, destinations, [*scope, "dst"])


def _bypass_nodes(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge out of a ``skipped`` node with a shortcut from each of that node's predecessors."""
    predecessors = links.where("skipped")
    predecessors = predecessors.selectExpr(
        *scope,
        "dst AS src",
        "src AS origin",
        "length AS distance",
        "from_root AS at_root",
    )
    return join_summary(links, predecessors, [*scope, "src"], "left").selectExpr(
        *scope,
        "coalesce(origin, src) AS src",
        "dst",
        "length + coalesce(distance, 0) AS length",
        "coalesce(at_root, from_root) AS from_root",
    )


def _collapse_settled_nodes(
    links: DataFrame, settled: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Rewire edges out of settled nodes, which no longer have incoming edges, to start at their root.

    Keeps only the shortest of any parallel edges, and only the best edge from any root to each node.
    """
    rewired = (
        join_summary(
            links, settled.withColumnRenamed("node", "src"), [*scope, "src"], "left"
        )
        .selectExpr(
            *scope,
            "coalesce(origin, src) AS src",
            "dst",
            "length + coalesce(distance, 0) AS length",
            "from_root OR origin IS NOT NULL AS from_root",
        )
        .where(f"src <> dst AND length < {_IMPOSSIBLE_LENGTH}")
    )
    grouped_edges = rewired.groupBy(
        F.hash("dst"), *scope, "dst", "from_root", expr("if(from_root, NULL, src)")
    )
    return grouped_edges.agg(expr("min(struct(length, src)) AS best")).select(
        *scope, "dst", "from_root", "best.*"
    )


def find_nearest_roots(
    nodes: DataFrame, links: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the nearest root (``origin``) and its ``distance`` for each ``node`` reachable from a root.

    A root is a member of ``nodes`` with no incoming edges. Each edge must have a positive ``length``.
    Ties are broken by the smallest root ID.
    """
    spark = links.sparkSession
    settled_dir = make_unique_path(links.sparkSession, "settled")
    edge_budget = max(LINK_GROWTH * links.count(), MIN_LINK_BUDGET)
    roots = join_summary(
        nodes, links.selectExpr(*scope, "dst AS node"), [*scope, "node"], "left_anti"
    )
    settled = roots.selectExpr(
        *scope, "node", "node AS origin", "0L AS distance", "true AS leads_on"
    )
    links = links.withColumn("from_root", lit(False))
    reader = spark.read.schema(settled.schema)
    for iteration in count():
        settled.write.parquet(f"{settled_dir}/{iteration}")
        links = materialize(
            _collapse_settled_nodes(
                links,
                reader.parquet(f"{settled_dir}/{iteration}").where("leads_on"),
                scope,
            ),
            "links",
        )
        node_stats = materialize(_compute_node_stats(links, scope), "nodes")
        min_distance, max_bypass_degree = _plan_iteration(node_stats, edge_budget)
        if min_distance is None:
            return reader.parquet(
                *(f"{settled_dir}/{i}" for i in range(iteration + 1))
            ).drop("leads_on")
        is_settled = _is_settled(min_distance)
        settled = node_stats.where(is_settled).selectExpr(
            *scope,
            "node",
            "best.src AS origin",
            "best.length AS distance",
            "links_out > 0 AS leads_on",
        )
        unsettled = node_stats.where(f"NOT {is_settled}")
        links = _bypass_nodes(
            materialize(
                _incoming_edges(links, unsettled, scope, max_bypass_degree), "unsettled"
            ),
            scope,
        )


def _choose_representatives(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Assign each node a representative (``leader``): the node with the lowest hash among itself and its neighbours.

    Ordering by node ID would shrink a chain of consecutive stock numbers by only one node per iteration.
    """
    adjacency = links.selectExpr(
        *scope, "stack(2, src, dst, dst, src) AS (node, other)"
    )
    return (
        adjacency.groupBy(F.hash("node"), *scope, "node")
        .agg(expr("min(struct(xxhash64(other) AS turn, other AS node)) AS neighbour"))
        .selectExpr(
            *scope,
            "node",
            "least(neighbour, struct(xxhash64(node) AS turn, node)).node AS leader",
        )
    )


def _contract_graph(
    links: DataFrame, representatives: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Map edge endpoints to their representatives, dropping self-loops and duplicate edges."""
    src_mapped = join_summary(
        links,
        representatives.selectExpr(*scope, "node AS src", "leader AS one"),
        [*scope, "src"],
    )
    return (
        join_summary(
            src_mapped,
            representatives.selectExpr(*scope, "node AS dst", "leader AS other"),
            [*scope, "dst"],
        )
        .where("one <> other")
        .selectExpr(*scope, "least(one, other) AS src", "greatest(one, other) AS dst")
        .distinct()
    )


def connected_components(links: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` in the edge list with a ``leader`` that identifies its connected component."""
    levels = []
    while not levels or not links.isEmpty():
        levels.append(materialize(_choose_representatives(links, scope), "leaders"))
        links = materialize(_contract_graph(links, levels[-1], scope), "links")

    components = levels.pop()
    for level in reversed(levels):
        parent_labels = components.selectExpr(*scope, "node AS leader", "leader AS top")
        components = join_summary(
            level, parent_labels, [*scope, "leader"], "left"
        ).selectExpr(*scope, "node", "coalesce(top, leader) AS leader")
    return components
