"""Graph algorithms built on iterative joins. Each pass is materialized to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from rosterlake.operators.joins import lookup
from rosterlake.operators.linear import solve_fixed_point
from rosterlake.sources.scratch import Scratch, materialize

_EDGES_PER_PASS = 8


def components_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Find the connected components of ``node`` ids linked transitively by a shared ``value``.

    Returns ``node`` and ``component`` (the component's minimum node id) for every node that shares
    a value. Each node is linked only to the minimum node for a value, avoiding all-pairs edges.
    """
    min_nodes = node_values.groupBy("value").agg(expr("min(node) AS low"))
    edges = lookup(node_values, min_nodes, ["value"], "inner").filter("node > low")
    return connected_components(edges.selectExpr("node AS high", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node id.

    Edges must satisfy ``high > low``. Alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond", which shorten paths geometrically and never
    increase the edge count.
    """
    scratch = Scratch(edges.sparkSession)
    while True:
        edges = scratch.materialize(edges.distinct())
        scratch.release(keep_last=1)
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, low) AS (node, neighbour)"
        )
        labels = adjacency.groupBy("node").agg(
            expr("min(neighbour) AS component"), expr("count(*) AS degree")
        )
        if labels.filter("component < node AND degree > 1").isEmpty():
            return labels.drop("degree")
        large_star = lookup(
            edges, labels.selectExpr("node AS low", "component"), ["low"], "inner"
        )
        min_labels = large_star.groupBy("high").agg(expr("min(component) AS lowest"))
        edges = lookup(large_star, min_labels, ["high"], "inner").selectExpr(
            "if(component = lowest, high, component) AS high", "lowest AS low"
        )


def longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the longest path of ``parent`` edges ending at each ``node`` of a DAG.

    ``depth`` is the path's node count and ``root`` is its first node, the smallest in case of a tie.
    Each pass extends all paths by a few edges, then prepends the best path ending at each path's
    root (pointer jumping), so the number of passes is logarithmic in the path length.
    """
    links = materialize(
        edges.selectExpr("parent AS node", "node AS target", "1 AS hops").union(
            nodes.selectExpr("node", "node AS target", "0 AS hops")
        )
    )
    paths = nodes.selectExpr("node", "1 AS depth", "node AS root")
    scratch = Scratch(nodes.sparkSession)
    while True:
        for _ in range(_EDGES_PER_PASS):
            paths = _extend_paths(paths, links)
        paths, metrics = scratch.measured(paths, moved=count_if("moved"))
        scratch.release(keep_last=1)
        if not metrics["moved"]:
            return paths.drop("moved")
        jumps_sql = (
            "stack(2, root, node, depth - 1, node, node, 0) AS (start, target, hops)"
        )
        paths = _extend_paths(paths, paths.selectExpr(jumps_sql).toDF(*links.columns))


def page_rank(
    edges: DataFrame, damping: float = 0.85, rel_tol: float = 0.001
) -> DataFrame:
    """Compute a PageRank ``score`` per ``node`` from ``source``, ``target``, ``weight`` edges.

    Scores sum to 1, and each has a relative error of at most ``rel_tol``. Dangling nodes distribute
    their score over all nodes. This only rescales the solution, so it is omitted from the iteration
    and accounted for by the final normalisation.
    """
    out_weights = edges.groupBy("source").agg(expr("sum(weight) AS given"))
    transitions = lookup(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping}d * weight / given AS weight"
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    solution = solve_fixed_point(
        nodes.selectExpr("node", "1d AS base", "1d AS gain"),
        transitions,
        tolerance=lit(rel_tol / (2 + rel_tol)),
    )
    total = solution.agg(F.sum("value")).first()[0] or 1.0
    return solution.select("node", (col("value") / total).alias("score"))


def _extend_paths(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Extend each path along its outgoing links and keep the longest path per target."""
    candidate = "struct(-depth - hops AS shortfall, root)"
    return (
        lookup(links, paths, ["node"], "inner")
        .groupBy(expr("target AS node"))
        .agg(
            expr(f"min({candidate}) AS best"),
            expr(f"min(if(hops = 0, {candidate}, NULL)) AS own"),
        )
        .selectExpr(
            "node", "-best.shortfall AS depth", "best.root", "best != own AS moved"
        )
    )
