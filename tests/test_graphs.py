"""Tests for graph operators, the linear solver and nearest neighbour search against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from rosterlake.operators.graph import (
    components_by_shared_value,
    longest_paths,
    page_rank,
)
from rosterlake.operators.nearest import find_nearest_neighbours
from rosterlake.plans.networks.trades import trade_network_rank
from tests.support import run_named_query


def exact_page_rank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[nodes.index(target), nodes.index(source)] = weight
    matrix[:, matrix.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    chain = random.Random(1).sample(range(-50, 450), 500)
    node_values = [
        (node, index + step) for index, node in enumerate(chain) for step in (0, 1)
    ]
    node_values += [(node, -1) for node in range(1000, 1300)] * 2
    node_values += [(2000, -2), (2001, None), (2002, None)]
    components_df = components_by_shared_value(
        spark.createDataFrame(node_values, "node bigint, value int")
    )
    assert sorted(components_df.collect()) == [
        *[(node, -50) for node in range(-50, 450)],
        *[(node, 1000) for node in range(1000, 1300)],
    ]


@pytest.mark.parametrize("size, reach, most_parents", [(600, 1, 1), (60, 25, 3)])
def test_longest_paths(spark, size, reach, most_parents):
    rng = random.Random(2)
    names = [f"n{number}" for number in rng.sample(range(size), size)]
    edges, expected = set(), {}
    for index, node in enumerate(names):
        candidates = names[index - reach : index] if index >= reach else []
        parents = (
            rng.choices(candidates, k=rng.randint(1, most_parents))
            if candidates
            else []
        )
        edges.update((node, parent) for parent in parents)
        negated_depth, root = min(
            (expected[parent] for parent in parents), default=(0, node)
        )
        expected[node] = (negated_depth - 1, root)

    paths_df = longest_paths(
        spark.createDataFrame([(name,) for name in names], "node string"),
        spark.createDataFrame(sorted(edges), "node string, parent string"),
    )
    assert {row.node: (-row.depth, row.root) for row in paths_df.collect()} == expected


def test_page_rank_handles_cycle_hub_and_dangling_nodes(spark):
    weights = {(node, (node + 1) % 12): 1 for node in range(12)}
    weights |= {(node, 0): node for node in range(20, 60)} | {(20, 70): 3, (71, 72): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight bigint")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        exact_page_rank(weights), rel=0.001
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_trade_network_rank(request, spark, data):
    data_dir = request.getfixturevalue(data)
    holders, transfers = {}, []
    rows = run_named_query(data_dir, "valid_transactions")
    for row in sorted(
        rows, key=lambda row: (row["transaction_time"], row["transaction_id"])
    ):
        edge = holders.get(row["fantasy_id"]), row["team_id"]
        if (
            row["transaction_type"] == "move"
            and None not in edge
            and edge[0] != edge[1]
        ):
            transfers.append(edge)
        holders[row["fantasy_id"]] = row["holder"]

    teams = trade_network_rank(spark, data_dir).collect()
    out_degree, in_degree = map(Counter, zip(*transfers))
    assert {team.team_id: team.score for team in teams} == pytest.approx(
        exact_page_rank(Counter(transfers)), rel=0.001
    )
    assert sum(team.score for team in teams) == pytest.approx(1)
    for team in teams:
        assert (team.players_in, team.players_out) == (
            in_degree[team.team_id],
            out_degree[team.team_id],
        )


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    groups = {
        1: np.vstack([rng.normal(size=(500, 3)), np.zeros((300, 3)), [[1e6, 0, 0]]]),
        2: rng.integers(0, 4, size=(300, 3)).astype(float),
        3: rng.normal(size=(3, 3)),
        4: rng.normal(size=(1, 3)),
    }
    points, expected = [], {}
    for group, vectors in groups.items():
        for id_, vector in enumerate(vectors):
            points.append((group, id_, vector.tolist()))
            distances = np.linalg.norm(vectors - vector, axis=1)
            neighbours = [
                neighbour
                for neighbour in distances.argsort(kind="stable")
                if neighbour != id_
            ]
            for rank, neighbour in enumerate(neighbours[:5], start=1):
                expected[group, id_, rank, neighbour] = distances[neighbour]

    points_df = spark.createDataFrame(
        points, "group bigint, id bigint, vector array<double>"
    )
    actual = find_nearest_neighbours(
        points_df, count=5, cell_size=32, max_visits=len(points)
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:4]: row.distance for row in actual} == pytest.approx(expected)


def test_approximate_neighbour_search_has_high_recall_in_nine_dimensions(spark):
    vectors = np.random.default_rng(1).normal(size=(8000, 9))
    rows = [(0, id_, vector) for id_, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(
        rows, "group bigint, id bigint, vector array<double>"
    )
    actual = (
        find_nearest_neighbours(points_df, count=5, cell_size=128)
        .filter("id < 400")
        .collect()
    )
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors[:400]
    ]
    assert len(actual) == 5 * 400
    assert (
        np.mean([row.distance <= kth_distances[row.id] + 1e-9 for row in actual]) >= 0.9
    )
