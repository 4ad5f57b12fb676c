import heapq
from collections import defaultdict
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import array, explode

from ledgerwright.analytics.deals import build_trade_edges
from ledgerwright.operators import graph

SCOPE = ["company"]


def generate_random_edges(seed, num_nodes=300, links=330):
    rng = Random(seed)
    random_edges = [
        (rng.choice("AB"), *map(str, rng.sample(range(num_nodes), 2)))
        for _ in range(2 * links)
    ]
    cycle_edges = [
        ("A", f"loop{index}", f"loop{(index + 1) % 3}") for index in range(3)
    ]
    return [(*edge, rng.choice([1, 2, 2])) for edge in random_edges + cycle_edges]


def create_edges_df(spark, links):
    return spark.createDataFrame(
        links, "company string, src string, dst string, length bigint"
    ).coalesce(1)


def get_distinct_nodes(links):
    return links.select(
        "company", explode(array("src", "dst")).alias("node")
    ).distinct()


@pytest.fixture
def passes(monkeypatch):
    """Return a function that counts a graph operator's iterations by the number of edge tables it materializes."""
    materialize_spy = Mock(wraps=graph.materialize)
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return lambda: sum(
        call.args[1] == "links" for call in materialize_spy.call_args_list
    )


@pytest.mark.parametrize(("seed", "budget"), [(1, 100_000), (2, 100_000), (2, 0)])
def test_nearest_roots_match_dijkstra(spark, monkeypatch, seed, budget):
    monkeypatch.setattr(graph, "MIN_LINK_BUDGET", budget)
    monkeypatch.setattr(graph, "LINK_GROWTH", 0)
    edges = generate_random_edges(seed)
    adjacency = defaultdict(list)
    for company, src, dst, length in edges:
        adjacency[company, src].append((dst, length))
    dst_nodes = {(company, dst) for company, _, dst, _ in edges}
    queue = sorted(
        (0, node, company, node) for company, node in adjacency.keys() - dst_nodes
    )
    expected = {}
    while queue:
        distance, root, company, node = heapq.heappop(queue)
        if (company, node) not in expected:
            expected[company, node] = (root, distance)
            for dst, length in adjacency[company, node]:
                heapq.heappush(queue, (distance + length, root, company, dst))

    actual = graph.find_nearest_roots(
        get_distinct_nodes(create_edges_df(spark, edges)),
        create_edges_df(spark, edges),
        SCOPE,
    ).collect()
    assert len(actual) == len(expected)
    assert {
        (row.company, row.node): (row.origin, row.distance) for row in actual
    } == expected


def test_connected_components_match_naive_union_find(spark):
    edges = generate_random_edges(3, links=170)
    component_by_node = {}
    for company, src, dst, _ in edges:
        merged = frozenset().union(
            *(
                component_by_node.get((company, node), {(company, node)})
                for node in (src, dst)
            )
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for row in graph.connected_components(
        create_edges_df(spark, edges), SCOPE
    ).collect():
        actual[row.company, row.leader].append((row.company, row.node))
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(component_by_node.values()))
    )


@pytest.fixture
def long_chain(spark):
    return spark.range(1000).selectExpr(
        "'A' AS company",
        "lpad(id, 4, '0') AS src",
        "lpad(id + 1, 4, '0') AS dst",
        "1L AS length",
    )


def test_nearest_roots_converge_quickly_on_long_chain(long_chain, passes):
    actual = graph.find_nearest_roots(
        get_distinct_nodes(long_chain), long_chain, SCOPE
    ).collect()
    assert sorted((row.origin, int(row.node), row.distance) for row in actual) == [
        ("0000", n, n) for n in range(1001)
    ]
    assert passes() <= 12


@pytest.mark.parametrize(
    "predecessors",
    [
        lambda node: [node // 2 * 2 - 2, node // 2 * 2 - 1],
        lambda node: [node - 2, node - 1],
    ],
    ids=["ladder", "braid"],
)
def test_nearest_roots_converge_quickly_with_two_predecessors_per_node(
    spark, passes, predecessors
):
    edges = create_edges_df(
        spark,
        [
            ("A", str(src), str(dst), 1)
            for dst in range(2, 130)
            for src in predecessors(dst)
        ],
    )
    actual = graph.find_nearest_roots(get_distinct_nodes(edges), edges, SCOPE).collect()
    assert sorted((int(row.node), row.distance) for row in actual) == [
        (node, node // 2) for node in range(130)
    ]
    assert passes() <= 10


def test_connected_components_converge_quickly_on_long_chain(long_chain, passes):
    actual = graph.connected_components(long_chain, SCOPE).collect()
    assert len(actual) == 1001 and len({row.leader for row in actual}) == 1
    assert passes() <= 14


def test_fleet_deal_has_one_edge_per_line_not_per_pair(spark):
    deal_lines = spark.range(2000).selectExpr(
        *(
            "'01' AS company",
            "'01' AS division",
            "'01' AS branch",
            "'1' AS invoice",
            "1 AS segment",
        ),
        *(
            "if(id % 2 = 0, 'T', 'L') AS line_type",
            "int(id) AS seq",
            "string(id) AS stock_no",
        ),
    )
    assert build_trade_edges(deal_lines).count() == 2000
