"""Tests for connected components, PageRank, fleet discovery and hotspot detection."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from kerbside.cluster.skew import BROADCAST_LIMIT, HEAVY_KEY_ROWS
from kerbside.operators import graphs
from kerbside.operators.fleets import discover_fleets
from kerbside.operators.grid import find_hotspots
from kerbside.sources.tables import create_small_df
from tests.builders import ride, rides
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(("chain", "broadcast_limit"), [(1000, 2**27), (12, 0)])
def test_connected_components_of_chain_star_and_pair(
    spark, configure, chain, broadcast_limit
):
    configure(BROADCAST_LIMIT, broadcast_limit)
    configure(HEAVY_KEY_ROWS, 50)
    edges = [
        *pairwise(range(chain)),
        *((5000, leaf) for leaf in range(5001, 5400)),
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in graphs.connected_components(
        create_small_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(range(chain)),
        list(range(5000, 5400)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_page_rank_with_dangling_nodes_disconnected_components_and_cycles(spark):
    rng = random.Random(7)
    edge_weights = {
        (rng.randrange(20), rng.randrange(25)): rng.randint(1, 9) for _ in range(60)
    }
    edge_weights |= {(30, 30): 2, (31, 32): 1, (32, 31): 5, (0, 31): 1}
    nodes = sorted({node for edge in edge_weights for node in edge})
    adjacency = np.array([[edge_weights.get((a, b), 0) for b in nodes] for a in nodes])
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0,
        0.85 * adjacency / np.maximum(out_weights, 1) + 0.15 / len(nodes),
        1 / len(nodes),
    )
    scores = np.linalg.matrix_power(transitions, 1024)[0]
    rows = [(*edge, weight) for edge, weight in edge_weights.items()]
    edges_df = create_small_df(spark, rows, "source int, target int, weight long")
    assert_same_rows(
        graphs.page_rank(edges_df),
        zip(nodes, out_weights.ravel().tolist(), scores.tolist()),
        tolerance=1e-10,
    )


def test_fleets_group_vehicles_with_shared_drivers(spark):
    assignments = [
        ("x", "b"),
        ("x", "b"),
        ("x", "c"),
        ("y", "c"),
        ("y", "B"),
        ("w", "b"),
        ("z", "alone"),
        ("v", "alone"),
    ]
    rides_df = rides(
        spark,
        [
            ride(hack_license=driver, medallion=vehicle)
            for driver, vehicle in assignments
        ],
    )
    assert_same_rows(
        discover_fleets(rides_df),
        [*((m, "B", 3, 3, 6) for m in "Bbc"), ("alone", "alone", 1, 2, 2)],
    )


def test_hotspots_connect_diagonally_but_not_through_sparse_cells(spark):
    pickups_by_cell = {(-1, 5): 2, (0, 4): 3, (1, 4): 1, (2, 4): 2}
    rows = [
        ride(pickup_longitude=(x + 0.5) / 500, pickup_latitude=(y + 0.5) / 500)
        for (x, y), count in pickups_by_cell.items()
        for _ in range(count)
    ]
    assert_same_rows(
        find_hotspots(rides(spark, rows)),
        [(-1, 5, 2, -1, 5, 2, 5), (0, 4, 3, -1, 5, 2, 5), (2, 4, 2, 2, 4, 1, 2)],
    )
