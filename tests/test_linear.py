"""Tests that the solver replicates only high-degree nodes across blocks and stays accurate."""

import numpy as np
import pytest
from pyspark.sql.functions import countDistinct, lit

from rosterlake.operators import linear

HUBS, NODES, WEIGHT = 3, 80, 0.01


def test_solver_replicates_only_hubs_and_matches_exact_solution(spark, monkeypatch):
    monkeypatch.setattr(linear, "_LARGEST_BLOCK", 100)
    matrix = np.zeros((NODES, NODES))
    matrix[:HUBS, HUBS:] = matrix[HUBS:, :HUBS] = WEIGHT
    edges_df = spark.createDataFrame(
        [(source, target, WEIGHT) for target, source in np.argwhere(matrix).tolist()],
        "source bigint, target bigint, weight double",
    )
    nodes_df = spark.range(NODES).selectExpr(
        "id AS node", "double(id) AS base", "1d AS gain"
    )

    blocks = linear._partition_edges(nodes_df, edges_df)
    replica_counts = dict(
        blocks.routes.groupBy("node").agg(countDistinct("block")).collect()
    )
    assert replica_counts == {node: 5 if node < HUBS else 1 for node in range(NODES)}

    expected = np.linalg.solve(np.eye(NODES) - matrix, np.arange(NODES))
    actual = dict(linear.solve_fixed_point(nodes_df, edges_df, lit(1e-5)).collect())
    assert actual == pytest.approx(dict(enumerate(expected)), abs=1e-4)
