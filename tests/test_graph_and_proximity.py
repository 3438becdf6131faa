"""Test graph and proximity operators against brute force, with edges and points spread over many partitions."""

import itertools
import math
import random

import pytest

from milepost.operators.graph import (
    symmetrize_edges,
    connected_components,
    shortest_paths,
    find_tree_roots,
)
from milepost.operators.proximity import cluster_points, join_within_distance
from tests.support import (
    LARGE_INPUT_CONF,
    configured,
    brute_force_components,
    make_df,
    great_circle_km,
    group_by_label,
    sorted_rows,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.mark.parametrize("edges_per_task", [0, 30, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, edges_per_task):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)),
        (5000, 5000),
        (0, 1),
    ]
    labels = sorted_rows(
        connected_components(
            make_df(spark, edges, "node bigint, neighbour bigint"), edges_per_task
        )
    )
    assert len(labels) == len(dict(labels))
    assert group_by_label(labels) == brute_force_components(
        itertools.chain(*edges), edges
    )


def test_shortest_paths_minimize_length_and_hop_count_independently(spark):
    rng = random.Random(3)
    edges = [
        *((node, node + 1, 1, node // 10) for node in range(30)),
        (0, 30, 500, 0),
        (90, 91, 1, 0),
    ]
    edges += [
        (rng.randrange(40), rng.randrange(40), rng.randrange(5, 50), rng.randrange(8))
        for _ in range(25)
    ]

    def bellman_ford(edge_cost) -> dict[int, int]:
        min_costs = {0: 0}
        for _, (a, b, length, _) in itertools.product(range(45), edges):
            for src, dst in ((a, b), (b, a)):
                if src in min_costs:
                    min_costs[dst] = min(
                        min_costs.get(dst, math.inf), min_costs[src] + edge_cost(length)
                    )
        return min_costs

    lengths = bellman_ford(lambda length: length)
    hop_counts = bellman_ford(lambda _: 1)
    graph = symmetrize_edges(
        make_df(spark, edges, "node int, neighbour int, length int, region int")
    )
    actual = shortest_paths(graph, make_df(spark, [(0,)], "node int"))
    assert sorted_rows(actual) == [
        (node, lengths[node], hop_counts[node]) for node in sorted(lengths)
    ]


def test_find_tree_roots_handles_deep_chains_and_cycles(spark):
    chain = [(1, node, node - 1) for node in range(40)]
    cyclic_graph = [
        (2, 0, 0),
        (2, 1, 2),
        (2, 2, 3),
        (2, 3, 1),
        (2, 4, 3),
        (2, 5, None),
        (2, 6, 5),
        (2, 7, 39),
    ]
    actual = sorted_rows(
        find_tree_roots(
            make_df(spark, chain + cyclic_graph, "feed int, node int, parent int"),
            "feed",
        )
    )
    assert actual[:40] == [(1, node, 0, node) for node in range(40)]
    assert actual[40:] == [
        *((2, node, None, None) for node in range(5)),
        (2, 5, 5, 0),
        (2, 6, 5, 1),
        (2, 7, 7, 0),
    ]


def random_grid_points(count: int, spread: int, seed: int) -> list[tuple[int, int]]:
    """Generate random grid points around a town, across the antimeridian and near the North Pole."""
    rng = random.Random(seed)

    def jitter(centre: int) -> int:
        return centre + rng.randint(-spread, spread)

    def sample_each_region() -> list[tuple[int, int]]:
        antimeridian_lon = (jitter(3_600_000) % 3_600_000) - 1_800_000
        polar_point = (900_000 - abs(jitter(0)), rng.randint(-1_800_000, 1_800_000))
        return [
            (jitter(480_000), jitter(20_000)),
            (jitter(-170_000), antimeridian_lon),
            polar_point,
        ]

    return sorted({point for _ in range(count) for point in sample_each_region()})


def degrees(point: tuple[int, int]) -> tuple[float, float]:
    return point[0] / 10_000, point[1] / 10_000


def test_distance_join_returns_each_matching_pair_once(spark):
    left, right = (
        list(map(degrees, random_grid_points(60, 8000, seed))) for seed in (4, 5)
    )
    actual = join_within_distance(
        make_df(spark, left, "a double, b double"),
        ("a", "b"),
        make_df(spark, right, "c double, d double"),
        ("c", "d"),
        30,
    )
    assert sorted_rows(actual.drop("km")) == sorted(
        (*p, *q) for p in left for q in right if great_circle_km(p, q) <= 30
    )


def test_clusters_match_connected_components_of_proximity_graph(spark):
    points = random_grid_points(200, 70, seed=6)
    edges = [
        (p, q)
        for p, q in itertools.combinations(points, 2)
        if great_circle_km(degrees(p), degrees(q)) <= 0.1
    ]
    clustered = sorted_rows(
        cluster_points(make_df(spark, points * 2, "lat_e4 int, lon_e4 int"), 0.1)
    )
    assert len(clustered) == len(points)
    assert group_by_label(
        ((lat, lon), cluster) for lat, lon, cluster in clustered
    ) == brute_force_components(points, edges)
