"""k-nearest-neighbour search within groups, without all-pairs comparison.

A k-d tree built from a bounded sample partitions each group's space into cells of about a thousand
points. Searching a point's own cell gives an upper bound on the distance to its neighbours, and the
nearest few cells within that radius are then searched. The work per point is therefore independent
of group size, and the result is exact unless more than ``max_visits`` cells lie within the radius.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import top_n_per_key
from rosterlake.sources.scratch import materialize

# Gives about 95% recall on two million normally distributed points in nine dimensions.
MAX_VISITS = 16

_SAMPLES_PER_CELL = 16
_MAX_SAMPLES = 1 << 20
_DISTANCES_PER_BLOCK = 1 << 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One entry per tree level, holding the split axis and split value of each node.
Tree = list[tuple[np.ndarray, np.ndarray]]


def find_nearest_neighbours(
    points: DataFrame, count: int, cell_size: int = 1024, max_visits: int = MAX_VISITS
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours within its group, excluding the point itself.

    ``points`` has integer ``group`` and ``id`` columns and a ``vector``. The result has ``group``,
    ``id``, ``place``, ``neighbour`` and the Euclidean ``distance``, with ties broken by the lower
    id. At most ``max_visits`` cells are searched per point.
    """
    points = materialize(points)
    # Among duplicate vectors, only the lowest ids can be neighbours, and one search covers all.
    candidates = top_n_per_key(points, ["group", "vector"], ["id"], count + 1)
    trees = _build_trees(candidates, points.count(), cell_size)
    matches = _search_cells(candidates, trees, count + 1, max_visits)

    closest = (
        top_n_per_key(
            matches, ["group", "vector"], ["distance", "neighbour"], count + 1
        )
        .groupBy("group", "vector")
        .agg(expr("sort_array(collect_list(struct(distance, neighbour))) AS closest"))
    )
    neighbours_sql = (
        f"slice(filter(closest, other -> other.neighbour != id), 1, {count})"
    )
    return (
        lookup(points, closest, ["group", "vector"])
        .selectExpr("group", "id", f"posexplode({neighbours_sql}) AS (index, other)")
        .selectExpr(
            "group", "id", "index + 1 AS place", "other.neighbour", "other.distance"
        )
    )


def _build_trees(points: DataFrame, num_points: int, cell_size: int) -> dict[int, Tree]:
    fraction = min(
        1.0, _SAMPLES_PER_CELL / cell_size, _MAX_SAMPLES / max(num_points, 1)
    )
    sample = points.select("group", "vector").sample(fraction, seed=0).toPandas()
    return {
        group: _build_tree(np.stack(rows["vector"]))
        for group, rows in sample.groupby("group")
    }


def _search_cells(
    candidates: DataFrame, trees: dict[int, Tree], count: int, max_visits: int
) -> DataFrame:
    """Find each distinct vector's ``count`` nearest candidates in every cell searched for it."""

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("group"):
                yield _assign_to_cells(
                    rows, trees.get(group, []), np.full(len(rows), -1.0), 1
                )

    def plan_visits(cell_points: pd.DataFrame) -> pd.DataFrame:
        queries = cell_points[cell_points["place"] == 1]
        radii = np.full(len(queries), np.inf)
        if len(cell_points) >= count:
            radii = _nearest_in_cell(queries, cell_points, count)[1][:, -1]
        return _assign_to_cells(
            queries, trees.get(cell_points["group"].iloc[0], []), radii, max_visits
        )

    def search_cell(queries: pd.DataFrame, cell_points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or cell_points.empty:
            return pd.DataFrame()
        ids, distances = _nearest_in_cell(queries, cell_points, count)
        repeated = queries[["group", "vector"]].iloc[
            np.arange(len(queries)).repeat(ids.shape[1])
        ]
        return repeated.assign(neighbour=ids.ravel(), distance=distances.ravel())

    def group_by_cell(df: DataFrame) -> GroupedData:
        # Cells are small but CPU-intensive, so their partitions must not be coalesced.
        num_cells = max(sum(2 ** len(tree) for tree in trees.values()), 1)
        num_partitions = min(
            num_cells, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartition(num_partitions, "group", "cell").groupBy("group", "cell")

    cell_schema = (
        "group bigint, id bigint, vector array<double>, place int, cell bigint"
    )
    cell_points = group_by_cell(
        materialize(candidates.mapInPandas(assign_cells, cell_schema))
    )
    visits = group_by_cell(cell_points.applyInPandas(plan_visits, cell_schema))
    return visits.cogroup(cell_points).applyInPandas(
        search_cell,
        "group bigint, vector array<double>, neighbour bigint, distance double",
    )


def _build_tree(sample: np.ndarray) -> Tree:
    """Build a k-d tree by median splits on the highest-variance axis, down to one leaf per cell."""
    tree, parts = [], [sample]
    while len(parts[0]) > _SAMPLES_PER_CELL:
        axes = [part.var(axis=0).argmax() for part in parts]
        parts = [
            half
            for part, axis in zip(parts, axes)
            for half in np.array_split(part[part[:, axis].argsort()], 2)
        ]
        splits = [upper[0, axis] for upper, axis in zip(parts[1::2], axes)]
        tree.append((np.array(axes), np.array(splits)))
    return tree


def _assign_to_cells(
    points: pd.DataFrame, tree: Tree, radii: np.ndarray, max_cells: int
) -> pd.DataFrame:
    """Assign each point to its own cell, then to the nearest cells within its search radius.

    Returns one row per point and ``cell``, with at most ``max_cells`` rows per point.
    """
    vectors = np.stack(points["vector"])
    rows = np.arange(len(points))
    cells = np.zeros(len(points), dtype=np.int64)
    gaps = np.zeros_like(vectors)
    for axes, splits in tree:
        offsets = vectors[rows, axes[cells]] - splits[cells]
        far_gaps = gaps.copy()
        far_gaps[np.arange(len(rows)), axes[cells]] = offsets
        far_in_radius = np.linalg.norm(far_gaps, axis=1) <= radii[rows] * (1 + 1e-9)
        near_cells = 2 * cells + (offsets >= 0)
        rows = np.concatenate([rows, rows[far_in_radius]])
        cells = np.concatenate([near_cells, near_cells[far_in_radius] ^ 1])
        gaps = np.concatenate([gaps, far_gaps[far_in_radius]])
        order = np.lexsort((np.linalg.norm(gaps, axis=1), rows))
        selected = order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < max_cells
        ]
        rows = rows[selected]
        cells = cells[selected]
        gaps = gaps[selected]
    return points.iloc[rows].assign(cell=cells)


def _nearest_in_cell(
    queries: pd.DataFrame, cell_points: pd.DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each query's nearest points in one cell, nearest first."""
    cell_points = cell_points.sort_values("id")
    query_vecs = np.stack(queries["vector"])
    cell_vecs = np.stack(cell_points["vector"])
    nearest = np.empty((len(query_vecs), min(count, len(cell_vecs))), dtype=np.int64)
    distances = np.empty(nearest.shape)
    num_blocks = len(query_vecs) * len(cell_vecs) // _DISTANCES_PER_BLOCK + 1
    for block in np.array_split(np.arange(len(query_vecs)), num_blocks):
        pairwise = np.sqrt(
            sum(
                np.subtract.outer(a, b) ** 2
                for a, b in zip(query_vecs[block].T, cell_vecs.T)
            )
        )
        for rank in range(nearest.shape[1]):
            min_index = np.arange(len(block)), pairwise.argmin(axis=1)
            nearest[block, rank], distances[block, rank] = (
                min_index[1],
                pairwise[min_index],
            )
            pairwise[min_index] = np.inf
    return cell_points["id"].to_numpy()[nearest], distances
