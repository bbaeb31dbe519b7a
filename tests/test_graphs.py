"""Tests comparing graph and spatial operators with brute-force results, at small and large block sizes."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from kerbside.network import reach
from kerbside.operators.components import EDGES_PER_BLOCK_SETTING, connected_components
from kerbside.operators.graphs import Graph, cheapest_paths
from kerbside.operators.spatial import find_nearest_neighbours, build_proximity_edges
from kerbside.session import defaulting
from tests.support import assert_rows, make_df, to_tuples

POINTS_SCHEMA = "id string, latitude double, longitude double"


def override_edges_per_block(spark, n_edges: int):
    return defaulting(spark, {EDGES_PER_BLOCK_SETTING: str(n_edges)})


def find_connected_components(edges) -> list[tuple[str, str, int]]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def random_edges(seed: int, n_nodes: int, n_edges: int) -> list[tuple[str, str, int]]:
    """Generate distinct edges with small weights so that path costs tie. About a third share one source node."""
    rng = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(n_nodes)]
    pairs = {
        (rng.choice([nodes[0], *rng.sample(nodes, 2)]), rng.choice(nodes))
        for _ in range(n_edges)
    }
    return [(src, dst, rng.randint(1, 3)) for src, dst in sorted(pairs) if src != dst]


def to_adjacency_matrix(edges) -> tuple[list[str], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        matrix[nodes.index(src), nodes.index(dst)] = weight
    return nodes, matrix


def all_pairs_shortest_distances(lengths: np.ndarray) -> np.ndarray:
    distance = np.where(lengths > 0, lengths, np.inf)
    np.fill_diagonal(distance, 0)
    for via in range(len(distance)):
        distance = np.minimum(distance, distance[:, [via]] + distance[[via]])
    return distance


def exact_page_rank(edges) -> dict[str, float]:
    nodes, weights = to_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix, np.full(len(nodes), 0.15)
            ),
        )
    )


def exact_betweenness(edges) -> dict[str, float]:
    nodes, lengths = to_adjacency_matrix(edges)
    distance = all_pairs_shortest_distances(lengths)
    n_paths = np.eye(len(nodes))
    for origin, row in enumerate(distance):
        for node in np.argsort(row)[1 : np.isfinite(row).sum()]:
            n_paths[origin, node] = n_paths[
                origin, (lengths[:, node] > 0) & (row + lengths[:, node] == row[node])
            ].sum()
    scores = {}
    for via, node in enumerate(nodes):
        on_shortest_path = distance[:, [via]] + distance[[via]] == distance
        path_fractions = (
            on_shortest_path
            * n_paths[:, [via]]
            * n_paths[[via]]
            / np.maximum(n_paths, 1)
        )
        path_fractions[via], path_fractions[:, via] = 0, 0
        scores[node] = path_fractions.sum()
    return scores


@pytest.mark.parametrize("edges_per_block", [150, 10**6])
def test_connected_components_of_long_paths_star_and_isolated_nodes(
    spark, edges_per_block
):
    ordered = [f"p{i:03d}" for i in range(300)]
    shuffled = random.Random(1).sample([f"q{i}" for i in range(300)], 300)
    edges = [
        *zip(ordered, ordered[1:]),
        *zip(shuffled, shuffled[1:]),
        *((f"leaf{n}", "star") for n in range(300)),
    ]
    edges += [
        ("", ""),
        ("alone", "alone"),
        ("\U0001f68c", "\uff5e"),
        ("\uff5e", "\U0001f68c"),
    ]
    with override_edges_per_block(spark, edges_per_block):
        assert_rows(
            connected_components(make_df(spark, "a string, b string", edges)),
            find_connected_components(edges),
        )


@pytest.mark.parametrize("edges_per_block", [20, 10**6])
def test_cheapest_paths_with_ties_between_origins(spark, edges_per_block):
    edges = random_edges(2, 50, 140)
    nodes, lengths = to_adjacency_matrix(edges)
    distance = all_pairs_shortest_distances(lengths)
    seeds = nodes[3:30:5]
    nearest_seed = {
        node: min((distance[nodes.index(seed), i], seed) for seed in seeds)
        for i, node in enumerate(nodes)
    }
    with override_edges_per_block(spark, edges_per_block):
        result_df = cheapest_paths(
            make_df(spark, "src string, dst string, length long", edges),
            make_df(
                spark,
                "node string, cost long, origin string",
                [(seed, 0, seed) for seed in [*seeds, "apart"]],
            ),
        )
    reachable = [
        (node, int(cost), origin)
        for node, (cost, origin) in nearest_seed.items()
        if math.isfinite(cost)
    ]
    assert_rows(result_df.drop("layer"), [*reachable, ("apart", 0, "apart")])


def test_edge_time_window_allows_waiting_but_not_late_arrival(spark):
    edges = [
        ("a", "b", 5, 10, 10),
        ("b", "missed", 1, 14, 14),
        ("b", "c", 5, 15, 15),
        ("a", "c", 30, 0, 0),
    ]
    result_df = cheapest_paths(
        make_df(
            spark, "src string, dst string, length long, opens long, closes long", edges
        ),
        make_df(spark, "node string, cost long", [("a", 0)]),
    )
    assert_rows(result_df.select("node", "cost"), [("a", 0), ("b", 15), ("c", 20)])


@pytest.mark.parametrize("edges_per_block", [1, 10**6])
def test_cheapest_paths_is_empty_without_seeds(spark, edges_per_block):
    edges_df = make_df(
        spark, "src string, dst string, length long", [("a", "b", 1), ("b", "c", 1)]
    )
    with override_edges_per_block(spark, edges_per_block):
        assert (
            cheapest_paths(
                edges_df, make_df(spark, "node string, cost long", [])
            ).collect()
            == []
        )


def exact_betweenness_by_source(edges) -> Counter:
    """Compute exact betweenness with Brandes' algorithm, for graphs too large for `exact_betweenness`."""
    out_edges, scores = defaultdict(list), Counter()
    for src, dst, length in edges:
        out_edges[src].append((dst, length))
    for origin in list(out_edges):
        costs = {}
        n_paths = Counter({origin: 1})
        predecessors = defaultdict(list)
        queue = [(0, origin, origin)]
        while queue:
            cost, node, previous = heapq.heappop(queue)
            if node not in costs:
                costs[node] = cost
                for dst, length in out_edges[node]:
                    heapq.heappush(queue, (cost + length, dst, node))
            if cost == costs[node] and node != origin:
                n_paths[node] += n_paths[previous]
                predecessors[node].append(previous)
        dependencies = Counter()
        for node in reversed(costs):
            for previous in predecessors[node]:
                dependencies[previous] += (
                    n_paths[previous] / n_paths[node] * (1 + dependencies[node])
                )
        scores.update(
            {
                node: dependency
                for node, dependency in dependencies.items()
                if node != origin
            }
        )
    return scores


@pytest.mark.parametrize(
    "spelling", [lambda n: f"{n:03d}", lambda n: hashlib.md5(bytes([n])).hexdigest()]
)
def test_long_path_converges_in_about_one_step_per_block_regardless_of_node_ids(
    spark, spelling
):
    stops = [spelling(n) for n in range(161)]
    edges_df = make_df(
        spark,
        "src string, dst string, length long",
        [(*pair, 1) for pair in pairwise(stops)],
    )
    with override_edges_per_block(spark, 20), patch.object(
        Graph, "_step", autospec=True, side_effect=Graph._step
    ) as step_spy:
        result_df = cheapest_paths(
            edges_df, make_df(spark, "node string, cost long", [(stops[0], 0)])
        )
    assert_rows(result_df.select("cost", "node"), enumerate(stops))
    assert 8 <= step_spy.call_count <= 15


def haversine_metres(point_a: tuple, point_b: tuple) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = point_a[1:], point_b[1:]
    sin_half_dlat = math.sin(math.radians(lat_b - lat_a) / 2)
    sin_half_dlon = math.sin(math.radians(lon_b - lon_a) / 2)
    cos_lat_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    return (
        2
        * 6371000
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )


@pytest.fixture(scope="module")
def points() -> list[tuple[str, float, float]]:
    """Generate coincident points, dense clusters about 200 m apart, a sparse area, and polar and antimeridian cases."""
    rng = random.Random(5)

    def make_cluster(
        n: int, latitude: float, longitude: float, spread_deg: float
    ) -> list[tuple[float, float]]:
        return [
            (
                latitude + rng.uniform(0, spread_deg),
                longitude + rng.uniform(0, spread_deg),
            )
            for _ in range(n)
        ]

    positions = (
        make_cluster(100, 51.5, 0.0, 0)
        + make_cluster(80, 51.5001, 0.0, 1e-7)
        + make_cluster(100, 51.49, -0.01, 0.03)
    )
    for lon, lat_gap in enumerate([0.00170, 0.00178, 0.00179, 0.00181]):
        positions += make_cluster(30, 40.0, lon, 0.0002) + make_cluster(
            30, 40.0002 + lat_gap, lon, 0.0002
        )
    positions += [
        (90 - rng.uniform(0, 0.004), rng.uniform(-180, 180)) for _ in range(20)
    ]
    positions += [(-16.5, 179.9995), (-16.5, -179.9993), (-16.5, 180.0), (12.0, 12.0)]
    rng.shuffle(positions)
    return [(f"p{i}", *position) for i, position in enumerate(positions)]


@pytest.mark.parametrize("crowded", [4, 10**6])
def test_nearest_neighbours(spark, points, crowded):
    expected = []
    for point in points:
        neighbours = sorted(
            (haversine_metres(point, other), other[0])
            for other in points
            if other is not point
        )
        expected += [
            (point[0], rank, other, metres)
            for rank, (metres, other) in enumerate(neighbours[:3], 1)
            if metres <= 400
        ]
    assert_rows(
        find_nearest_neighbours(
            make_df(spark, POINTS_SCHEMA, points), 3, 400.0, crowded
        ),
        expected,
    )


@pytest.mark.parametrize("crowded", [2, 10**6])
def test_proximity_edges_are_sparse_and_preserve_connected_components(
    spark, points, crowded
):
    close_pairs = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if haversine_metres(a, b) <= 200
    ]
    edges = to_tuples(
        build_proximity_edges(make_df(spark, POINTS_SCHEMA, points), 200.0, crowded)
    )
    assert len(edges) < 2 * len(points) < len(close_pairs) / 10
    assert sorted(find_connected_components(edges)) == sorted(
        find_connected_components(
            close_pairs + [(point[0], point[0]) for point in points]
        )
    )
