"""Solve large sparse linear systems, with the matrix and all vectors stored as DataFrames."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterlake.operators.joins import lookup
from rosterlake.sources.scratch import Scratch, materialize, materialize_with_metrics

_STEPS_PER_PASS = 10
_MAX_PASSES = 100

# Approximate minimum and maximum edges per block. Within these bounds, use one block per core.
_MIN_BLOCK_SIZE = 20_000
_LARGEST_BLOCK = 2_000_000


class _EdgeBlocks(NamedTuple):
    """Edges (``links``) in ``size`` blocks, with a node-to-block routing table (``routes``)."""

    links: DataFrame
    routes: DataFrame
    size: int


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: Column
) -> DataFrame:
    """Solve ``value = base + sum(weight * source value)`` over the incoming edges of each ``node``.

    ``nodes`` has ``node``, ``base`` and ``gain``, the factor that converts the node's residual into
    a bound on the solution error. ``edges`` has ``source``, ``target`` and ``weight``. Iteration
    stops once that bound is within ``tolerance``, which may be an aggregate over ``value``.

    Each pass propagates the residual along the edges for several steps, then takes the combination
    of those steps that minimises the residual (reduced rank extrapolation). Only their inner
    products are collected to the driver. Edges stay in their blocks throughout a pass, so a step
    shuffles one value per node and block rather than one per edge.
    """
    state = materialize(
        nodes.selectExpr("node", "gain", "0d AS value", "base AS residual")
    )
    if state.isEmpty():
        return state.select("node", "value")
    blocks = _partition_edges(state, edges)
    scratch = Scratch(nodes.sparkSession)
    for _ in range(_MAX_PASSES):
        state = _run_solver_pass(state, blocks, scratch)
        scratch.release(keep_last=1)
        if state.agg(expr("max(gain * abs(residual))") <= tolerance).first()[0]:
            return state.select("node", "value")
    raise ArithmeticError(f"the system did not converge in {_MAX_PASSES} passes")


def _partition_edges(nodes: DataFrame, edges: DataFrame) -> _EdgeBlocks:
    """Partition edges by their lower-degree endpoint, so only high-degree nodes are replicated.

    Every node also gets a zero-weight self-loop, flagged ``keeps``, to retain earlier residuals.
    """
    endpoints = edges.selectExpr("explode(array(source, target)) AS node")
    degrees, metrics = materialize_with_metrics(
        endpoints.groupBy("node").count(), edges=expr("coalesce(sum(count), 0) div 2")
    )
    num_edges = metrics["edges"]
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        min(num_edges // _MIN_BLOCK_SIZE + 1, cores), num_edges // _LARGEST_BLOCK + 1
    )
    for endpoint in ("source", "target"):
        edges = lookup(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), [endpoint])

    def block_sql(node_sql: str) -> str:
        return f"int(pmod(xxhash64({node_sql}), {num_blocks})) AS block"

    lower_degree_node = (
        "if((source_degree, source) < (target_degree, target), source, target)"
    )
    edge_links = edges.selectExpr(
        block_sql(lower_degree_node),
        "source AS node",
        "false AS keeps",
        "target",
        "weight",
    )
    self_loops = nodes.selectExpr(
        block_sql("node"), "node", "true AS keeps", "node AS target", "0d AS weight"
    )
    links = materialize(
        edge_links.unionByName(self_loops).repartitionById(num_blocks, "block")
    )
    return _EdgeBlocks(
        links,
        materialize(links.select("block", "node", "keeps").distinct()),
        num_blocks,
    )


def _propagate_residuals(
    residuals: DataFrame, blocks: _EdgeBlocks, name: str
) -> DataFrame:
    """Propagate the latest residual along the edges and append the result as column ``name``."""
    residual_cols = residuals.columns[1:]
    messages = blocks.routes.join(residuals.hint("shuffle_hash"), "node").selectExpr(
        *blocks.routes.columns,
        f"if(keeps, 0d, {residual_cols[-1]}) AS residual",
        *[f"if(keeps, {col}, NULL) AS {col}" for col in residual_cols],
    )
    links, messages = (
        df.repartitionById(blocks.size, "block") for df in (blocks.links, messages)
    )
    return (
        links.join(messages.hint("shuffle_hash"), blocks.routes.columns)
        .groupBy(expr("target AS node"))
        .agg(
            *[F.max(col).alias(col) for col in residual_cols],
            expr(f"sum(weight * residual) AS {name}"),
        )
    )


def _run_solver_pass(
    state: DataFrame, blocks: _EdgeBlocks, scratch: Scratch
) -> DataFrame:
    """Run one pass of fixed-point steps and extrapolate from them.

    Each step adds the residual to the value and propagates it to get the next residual.
    """
    names = [f"r{step}" for step in range(_STEPS_PER_PASS + 1)]
    residuals = state.selectExpr("node", f"residual AS {names[0]}")
    for name in names[1:]:
        residuals = _propagate_residuals(residuals, blocks, name)
    joined = state.drop("residual").join(residuals, "node")
    products = ", ".join(
        f"sum(gain * {min(a, b)} * {max(a, b)})" for a in names for b in names
    )
    materialized, metrics = scratch.measured(joined, gram=expr(f"array({products})"))
    coeffs = _min_norm_coefficients(
        np.reshape(metrics["gram"], (len(names), len(names)))
    )
    return materialized.selectExpr(
        "node",
        "gain",
        f"value + {_linear_combination_sql(1 - np.cumsum(coeffs), names)} AS value",
        f"{_linear_combination_sql(coeffs, names)} AS residual",
    )


def _min_norm_coefficients(gram: np.ndarray) -> np.ndarray:
    """Return the coefficients, summing to 1, of the minimum-norm combination for a Gram matrix.

    If the combination barely improves on the first vector's norm, select the last vector instead,
    since plain fixed-point iteration converges.
    """
    identity = np.eye(len(gram))
    coeffs = np.linalg.solve(
        gram + 1e-13 * np.trace(gram) * identity, np.ones(len(gram))
    )
    coeffs /= coeffs.sum()
    return coeffs if coeffs @ gram @ coeffs < 0.95 * gram[0, 0] else identity[-1]


def _linear_combination_sql(coeffs: np.ndarray, names: list[str]) -> str:
    return " + ".join(f"{coeff:.17e} * {name}" for coeff, name in zip(coeffs, names))
