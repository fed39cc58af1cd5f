"""Optimal weekly pitching rotation for each team, in hindsight.

The limit on outs makes this a knapsack problem, so greedy selection can be suboptimal. It is
solved exactly with dynamic programming: iterate over the pitchers, keeping only the best rotation
for each combination of starter count, reliever count and outs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from rosterlake.functions.dates import week_start
from rosterlake.functions.scoring import is_valid_innings, innings_to_outs
from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import top_n_per_key
from rosterlake.operators.shaping import computed_once
from rosterlake.plans.common.directory import player_positions
from rosterlake.plans.common.log import lines_with_holder
from rosterlake.sources.catalog import Catalog
from rosterlake.sources.parallelism import ensure_parallelism
from rosterlake.sources.scratch import materialize

_TEAM_WEEK = ["team_id", "week_start"]
_INNINGS = "pitching_innings_pitched"
_EMPTY_PLAYER_IDS = "array()::array<bigint>"


def optimize_rotations(
    lines: DataFrame,
    player_universe: DataFrame,
    starters: int,
    relievers: int,
    max_outs: int,
) -> DataFrame:
    """Compute the full roster's pitching points and the optimal rotation, per team and week."""
    weekly_stats = materialize(
        lines.filter(is_valid_innings(_INNINGS))
        .filter(f"{_INNINGS} >= 0 AND team_id IS NOT NULL")
        .groupBy("team_id", week_start("game_time").alias("week_start"), "player_id")
        .agg(
            expr("sum(pitching_points) AS points"),
            F.sum(innings_to_outs(_INNINGS)).alias("outs"),
        )
    )
    roster_totals = weekly_stats.groupBy(*_TEAM_WEEK).agg(
        expr("count(*) AS pitchers"),
        expr("sum(points)::decimal(28, 4) AS roster_points"),
    )
    roles = (
        player_positions(player_universe)
        .filter("position_code IN ('SP', 'RP')")
        .groupBy("player_id")
        .agg(expr("sort_array(collect_set(position_code)) AS roles"))
    )
    eligible = weekly_stats.filter(f"points > 0 AND outs <= {max_outs}")
    candidates = lookup(eligible, roles, ["player_id"], "inner")
    # Only the top N pitchers with the same roles and outs can be used, which bounds the array size.
    group_keys = [*_TEAM_WEEK, "roles", "outs"]
    order_by = [desc("points"), "player_id"]
    best_rotations = (
        top_n_per_key(
            ensure_parallelism(candidates, *_TEAM_WEEK),
            group_keys,
            order_by,
            starters + relievers,
        )
        .groupBy(*_TEAM_WEEK)
        .agg(
            expr(
                "sort_array(collect_list(struct(player_id, roles, outs, points))) AS pitchers"
            )
        )
        .transform(
            computed_once,
            "best",
            _select_best_rotation("pitchers", starters, relievers, max_outs),
        )
        .drop("pitchers")
    )
    return roster_totals.join(best_rotations, _TEAM_WEEK, "left").selectExpr(
        *roster_totals.columns,
        "coalesce(-best.shortfall, 0)::decimal(28, 4) AS best_points",
        "coalesce(best.outs, 0) AS best_outs",
        f"coalesce(best.starter_ids, {_EMPTY_PLAYER_IDS}) AS starter_ids",
        f"coalesce(best.reliever_ids, {_EMPTY_PLAYER_IDS}) AS reliever_ids",
    )


def best_weekly_rotation(
    spark: SparkSession,
    data_dir: str,
    starters: int = 2,
    relievers: int = 2,
    max_outs: int = 54,
    *,
    lake_dir: str | None = None,
) -> DataFrame:
    """Find each team's highest-scoring pitching rotation per week, subject to a limit on outs."""
    catalog = Catalog(spark, data_dir, lake_dir)
    lines = lines_with_holder(catalog)
    player_universe = catalog.read("player_universe")
    return optimize_rotations(lines, player_universe, starters, relievers, max_outs)


def _select_best_rotation(
    pitchers_col: str, starters: int, relievers: int, max_outs: int
) -> Column:
    """Select the optimal rotation. Points are negated in ``shortfall`` so the best sorts first."""

    def extend_rotations(role: str, ids_field: str, max_slots: int) -> str:
        id_arrays = {name: f"r.{name}" for name in ("starter_ids", "reliever_ids")}
        id_arrays[ids_field] = f"array_append(r.{ids_field}, next.player_id)"
        within_limits = (
            f"size(r.{ids_field}) < {max_slots} AND r.outs + next.outs <= {max_outs}"
        )
        return f"""transform(
            filter(rotations, r -> array_contains(next.roles, '{role}') AND {within_limits}),
            r -> struct(
                (r.shortfall - next.points)::decimal(28, 4) AS shortfall,
                r.outs + next.outs AS outs,
                {", ".join(f"{value} AS {name}" for name, value in id_arrays.items())}
            )
        )"""

    extensions = extend_rotations("SP", "starter_ids", starters), extend_rotations(
        "RP", "reliever_ids", relievers
    )
    state_key = "struct(size(r.starter_ids), size(r.reliever_ids), r.outs) AS use"
    sorted_by_state = f"sort_array(transform(concat(rotations, {', '.join(extensions)}), r -> struct({state_key}, r)))"
    best_per_state = "sorted -> filter(sorted, (each, at) -> NOT (each.use <=> get(sorted, at - 1).use))"
    empty_id_fields = (
        f"{_EMPTY_PLAYER_IDS} AS starter_ids, {_EMPTY_PLAYER_IDS} AS reliever_ids"
    )
    return expr(f"""array_min(aggregate(
            {pitchers_col},
            array(struct(0::decimal(28, 4) AS shortfall, 0L AS outs, {empty_id_fields})),
            (rotations, next) -> transform(array({sorted_by_state}), {best_per_state})[0].r
        ))""")
