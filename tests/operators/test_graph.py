from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from starmill.operators.graph import (
    connected_components,
    greedy_leaders,
    lazy_greedy_leaders,
)
from tests.support.brute_force import (
    find_connected_components,
    assign_leaders,
    shortest_first,
)


@pytest.fixture(scope="module")
def links():
    """Return an edge list combining a long chain, a star and a random graph."""
    rng = Random(2)
    nodes = ["".join(rng.choices("abcé𝐀Ａ", k=rng.randint(1, 5))) for _ in range(200)]
    pairs = [
        *pairwise(f"chain {number:03}" for number in range(150)),
        *[("hub", f"spoke {number}") for number in range(100)],
        *[rng.sample(nodes, 2) for _ in range(220)],
    ]
    return sorted(
        {
            tuple(sorted(pair, key=shortest_first))
            for pair in pairs
            if pair[0] != pair[1]
        }
    )


@pytest.fixture(params=["in one part", "in several parts"])
def edges(request, spark, links, configure):
    if request.param == "in several parts":
        configure(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "4",
            }
        )
    return spark.createDataFrame(links, "earlier string, later string")


def test_greedy_leaders_match_sequential_reference(edges, links):
    leaders = assign_leaders({node for link in links for node in link}, links)
    assert dict(greedy_leaders(edges).collect()) == {
        node: leader for node, leader in leaders.items() if node != leader
    }


def test_greedy_leaders_handle_chain_and_hub_spanning_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    links = list(pairwise("az"[length % 2] * length for length in range(1, 9)))
    links += [
        link
        for number in range(60)
        for link in [(f"m{number:02}", f"n{number:02}"), (f"n{number:02}", "n hub")]
    ]
    leaders = assign_leaders({node for link in links for node in link}, links)
    result = greedy_leaders(
        spark.createDataFrame(links, "earlier string, later string")
    )
    assert dict(result.collect()) == {
        node: leader for node, leader in leaders.items() if node != leader
    }


def test_connected_components_match_flood_fill(edges, links):
    components = defaultdict(list)
    for node, component in connected_components(edges).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_connected_components(links))
    )


def test_lazy_greedy_leaders_resolve_clique_exactly_from_few_edges(spark):
    clique = [f"clique {number:03}" for number in range(300)]
    sparse_nodes = [f"loner {number}" for number in range(5)]
    # "out" becomes the leader of the first two clique nodes, so expanding only those two is not enough.
    links = [
        *combinations(clique, 2),
        ("out", clique[0]),
        ("out", clique[1]),
        (sparse_nodes[3], sparse_nodes[4]),
    ]
    edges = spark.createDataFrame(links, "earlier string, later string")
    expanded_counts = []

    def get_outgoing_edges(source_nodes):
        expanded_counts.append(source_nodes.count())
        return edges.join(source_nodes.toDF("earlier"), "earlier", "semi")

    nodes = spark.createDataFrame(
        [(node,) for node in ["out", *clique, *sparse_nodes]], "text string"
    )
    assignments = lazy_greedy_leaders(
        nodes,
        nodes.filter("text != 'out'").selectExpr("left(text, 1) AS key", "text"),
        get_outgoing_edges,
    )

    leaders = assign_leaders(["out", *clique, *sparse_nodes], links)
    assert dict(assignments.collect()) == {
        node: leader for node, leader in leaders.items() if node != leader
    }
    assert sum(expanded_counts) < 50


def test_graph_without_edges(spark):
    edges = spark.createDataFrame([], "earlier string, later string")
    assert greedy_leaders(edges).isEmpty() and connected_components(edges).isEmpty()
