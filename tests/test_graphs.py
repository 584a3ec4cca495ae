"""Tests for graph operators against brute-force results, and for extraction of their crew input data."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reelstar.operators.graphs import (
    connected_components,
    distances,
    page_rank,
    prepared_graph,
)
from reelstar.plans.crew.credits import (
    DIRECTORS_PER_TASK,
    extract_directors,
    build_collaboration_edges,
    extract_crews,
)
from reelstar.plans.crew.networks import find_networks
from reelstar.tables import RAW_DETAIL
from tests.support import at, make_dataframe, member, rows


def make_edges() -> list[tuple[int, int]]:
    """Build the edge list for the test graph.

    It contains a hub with an attached path, a random subgraph, a long chain with shuffled
    node IDs, an isolated pair, duplicate edges and a self-loop.
    """
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(500, spoke) for spoke in range(100, 400)]
    edges += [(node, node + 1) for node in range(399, 410)]
    edges += [(rng.randrange(90, 130), rng.randrange(90, 130)) for _ in range(60)]
    return [
        *edges,
        *zip(chain, chain[1:]),
        (-3, 2**40),
        (2**40, -3),
        (-3, 2**40),
        (7, 7),
    ]


EDGES = make_edges()


@pytest.fixture(scope="module")
def neighbours() -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in EDGES:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(sorted(adjacency.items()))


@pytest.fixture(scope="module")
def links(spark):
    return make_dataframe(spark, "node bigint, neighbour bigint", EDGES)


@pytest.fixture(scope="module")
def graph(links):
    with prepared_graph(links, shard_size=25) as prepared:
        yield prepared


def compute_hop_distances(
    source: int, neighbours: dict[int, set[int]]
) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def test_connected_components_are_labelled_by_min_node_id(links, neighbours):
    assert rows(connected_components(links)) == [
        (node, min(compute_hop_distances(node, neighbours))) for node in neighbours
    ]


def test_hub_adjacency_list_is_sharded_across_rows(graph):
    assert max(len(shard) for (shard,) in rows(graph.lists, "neighbours")) < 50


def test_page_rank_is_within_tolerance_of_exact_solution(graph, neighbours):
    transition_matrix = np.array(
        [
            [(node in adjacent) / len(adjacent) for adjacent in neighbours.values()]
            for node in neighbours
        ]
    )
    exact_scores = np.linalg.solve(
        np.eye(len(transition_matrix)) - 0.85 * transition_matrix,
        np.full(len(transition_matrix), 0.15),
    )
    nodes, degrees, scores = zip(*rows(page_rank(graph)))
    assert dict(zip(nodes, degrees)) == {
        node: len(adjacent) for node, adjacent in neighbours.items()
    }
    assert scores == pytest.approx(exact_scores, rel=0.005)


def test_distances_match_bfs_and_use_min_predecessor_id(spark, graph, neighbours):
    hops = compute_hop_distances(110, neighbours)
    expected = [
        (
            node,
            hops.get(node),
            min(
                (pred for pred in adjacent if node in hops and hops[pred] < hops[node]),
                default=None,
            ),
        )
        for node, adjacent in neighbours.items()
    ]
    assert (
        rows(distances(graph, make_dataframe(spark, "node bigint", [(110,)])))
        == expected
    )


def test_extract_directors_uses_latest_document_with_crew(landing):
    landing.movie(at(1), 1, member(1), after=9999)
    landing.movie(
        at(2),
        1,
        member(None),
        member(9, name=None),
        None,
        member(5, "Writer"),
        member(3),
        member(9),
    )
    landing.respond(RAW_DETAIL, at(3), 1, {"credits": {"crew": None}})
    landing.movie(at(1), 2, member(1))
    landing.movie(at(2), 2)
    assert rows(extract_directors(landing.feed().detail)) == [
        (1, 3, 2, "Person 3"),
        (1, 9, 1, None),
    ]


def test_collaboration_edges_originate_only_from_directors(landing):
    director_ids = range(100, 102 + DIRECTORS_PER_TASK)
    landing.movie(
        at(1),
        1,
        member(3),
        member(3, "Writer"),
        member(4, "Writer"),
        member(5, "Editor"),
        member(None),
    )
    landing.movie(at(1), 2, member(6, "Writer"), member(7, "Writer"), member(None))
    landing.movie(at(1), 3, member(8))
    landing.movie(at(1), 4, *map(member, director_ids))
    crews_df = extract_crews(landing.feed().detail)
    assert rows(build_collaboration_edges(crews_df)) == [
        (3, 4),
        (3, 5),
        *((src, dst) for src in director_ids for dst in director_ids if src != dst),
    ]
    assert rows(find_networks(crews_df)) == [
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
        *((node, 100, len(director_ids)) for node in director_ids),
    ]
