"""Test graph algorithms against simple reference implementations."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np

from skyledger.operators import graphs, places
from skyledger.plans import network
from skyledger.scratch import get_checkpoint_dir
from tests.support import (
    assert_same_rows,
    event,
    create_df,
    select,
    collect_sorted_tuples,
)


def create_edges_df(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return spark.createDataFrame(
        rows, "source bigint, target bigint, weight bigint"
    ).checkpoint()


def reference_page_rank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transition_matrix[nodes.index(source), nodes.index(target)] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix
    return dict(zip(nodes, scores.tolist()))


def test_finds_roots_of_long_chain_and_wide_tree(spark):
    forest = [(node, node - 1) for node in range(1, 70)] + [
        (node, 100) for node in range(101, 200)
    ]
    actual = graphs.roots(spark.createDataFrame(forest, "node bigint, parent bigint"))
    assert_same_rows(actual, [(node, 0 if node < 100 else 100) for node, _ in forest])


def test_finds_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((150, node) for node in range(100, 150)),
        (201, 202),
        (202, 200),
        (200, 201),
        (9, 9),
    ]
    actual = graphs.connected_components(create_edges_df(spark, Counter(edges)))
    assert_same_rows(
        actual,
        {(node, node // 100 * 100) for edge in edges for node in edge if node % 100},
    )


def test_page_rank_handles_cycles_and_dangling_nodes(spark):
    rng = Random(2)
    weights = Counter((rng.randrange(20), rng.randrange(25)) for _ in range(120))
    assert_same_rows(
        graphs.page_rank(create_edges_df(spark, weights)),
        reference_page_rank(weights).items(),
    )


def test_iterative_algorithms_clean_up_intermediate_checkpoints(spark):
    edges = create_edges_df(spark, Counter(pairwise(range(15))))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.glob("skyledger-*"))
    graphs.page_rank(edges)
    graphs.hop_counts(edges, spark.range(12, 13).toDF("node"))
    assert len(set(checkpoint_dir.glob("skyledger-*")) - paths_before) == 2


def test_hop_counts_use_shortest_directed_paths(spark):
    edges = create_edges_df(
        spark, Counter([*pairwise(range(10)), (1, 6), (9, 0), (20, 0), (21, 22)])
    )
    actual = graphs.hop_counts(edges, spark.range(1).toDF("node"))
    assert dict(collect_sorted_tuples(actual)) == dict(
        enumerate([0, 1, 2, 3, 4, 5, 2, 3, 4, 5])
    ) | dict.fromkeys([20, 21, 22])


def test_hub_rank(spark, data_dir):
    trips = [
        list(row.values())
        for row in select(data_dir, "SELECT COLUMNS('_cell') FROM completed_trips")
    ]
    edges = [
        (tuple(cells[:2]), tuple(cells[2:]))
        for cells in trips
        if cells[:2] != cells[2:]
    ]
    departures, arrivals = (Counter(endpoints) for endpoints in zip(*edges))
    scores = reference_page_rank(Counter(edges))
    expected = [
        (*cell, departures[cell], arrivals[cell], score)
        for cell, score in scores.items()
    ]
    assert_same_rows(network.hub_rank(spark, data_dir), expected)


def test_ground_site_can_span_multiple_tiles(spark):
    zigzag_cells = {(abs(step % 8 - 4) - 2, step) for step in range(-600, 600)}
    rows = [
        event(offset, latitude=lat_cell / 128, longitude=lon_cell / 128, on_ground=True)
        for offset, (lat_cell, lon_cell) in enumerate([*zigzag_cells, (0, 602)])
    ]
    sites = (
        places.ground_sites(create_df(spark, rows))
        .select("site_lat_cell", "site_lon_cell", "site_cells")
        .distinct()
    )
    assert_same_rows(sites, [(*min(zigzag_cells), len(zigzag_cells)), (0, 602, 1)])
