"""Optimal weekly batting lineup for each team, in hindsight.

The feasible player sets form a matroid, so greedily adding players in descending order of points
and skipping infeasible additions is optimal. By Hall's theorem, a set is feasible if no subset of
positions has more players restricted to it than it has slots, including the utility slot.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from rosterlake.functions.dates import week_start
from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import top_n_per_key
from rosterlake.plans.common.directory import player_positions
from rosterlake.plans.common.log import lines_with_holder
from rosterlake.sources.catalog import Catalog
from rosterlake.sources.parallelism import ensure_parallelism
from rosterlake.sources.scratch import materialize

# Lineup slots per position, plus utility slots that any batter can fill.
POSITION_SLOTS = {"C": 1, "1B": 1, "2B": 1, "3B": 1, "SS": 1, "OF": 3}
UTILITY_SLOTS = 1
LINEUP_SIZE = sum(POSITION_SLOTS.values()) + UTILITY_SLOTS

_TEAM_WEEK = ["team_id", "week_start"]


def optimize_lineups(lines: DataFrame, player_universe: DataFrame) -> DataFrame:
    """Compute batting points for the full roster and the optimal lineup, per team and week."""
    weekly_points = materialize(
        lines.filter("has_batted AND team_id IS NOT NULL")
        .groupBy("team_id", week_start("game_time").alias("week_start"), "player_id")
        .agg(expr("sum(batting_points) AS points"))
    )
    roster_totals = weekly_points.groupBy(*_TEAM_WEEK).agg(
        expr("count(*) AS batters"),
        expr("sum(points)::decimal(28, 4) AS roster_points"),
    )
    position_masks = _build_position_masks(player_universe)
    candidates = lookup(
        weekly_points.filter("points > 0"), position_masks, ["player_id"]
    ).fillna({"mask": 0})
    candidates = ensure_parallelism(candidates, *_TEAM_WEEK)
    # Only the top LINEUP_SIZE players per position mask can start, which bounds the array size.
    best_lineups = (
        top_n_per_key(candidates, [*_TEAM_WEEK, "mask"], [desc("points")], LINEUP_SIZE)
        .groupBy(*_TEAM_WEEK)
        .agg(
            expr("sort_array(collect_list(struct(points, mask)), false) AS candidates")
        )
        .select(
            *_TEAM_WEEK, _compute_best_lineup_points("candidates").alias("best_points")
        )
    )
    return roster_totals.join(best_lineups, _TEAM_WEEK, "left").fillna(
        {"best_points": 0}
    )


def best_weekly_lineup(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find the maximum batting points each team's lineup could have scored each week."""
    catalog = Catalog(spark, data_dir, lake_dir)
    return optimize_lineups(lines_with_holder(catalog), catalog.read("player_universe"))


def _build_position_masks(player_universe: DataFrame) -> DataFrame:
    """Encode each player's eligible lineup positions as a bitmask in ``mask``."""
    bit_map_args = ", ".join(
        f"'{code}', {1 << index}" for index, code in enumerate(POSITION_SLOTS)
    )
    by_player = player_positions(player_universe).groupBy("player_id")
    return by_player.agg(expr(f"bit_or(map({bit_map_args})[position_code]) AS mask"))


def _compute_best_lineup_points(candidates_col: str) -> Column:
    """Greedily fill a lineup and sum its points, tracking capacity for each position subset."""
    slot_counts = list(POSITION_SLOTS.values())
    capacities = tuple(
        UTILITY_SLOTS
        + sum(count for index, count in enumerate(slot_counts) if subset >> index & 1)
        for subset in range(1 << len(slot_counts))
    )
    remaining_capacity = (
        "transform(lineup.room, (free, group) -> free - int((next.mask & ~group) = 0))"
    )
    return expr(f"""aggregate(
            {candidates_col},
            struct(0::decimal(28, 4) AS points, array{capacities} AS room),
            (lineup, next) -> if(
                array_min({remaining_capacity}) < 0,
                lineup,
                struct((lineup.points + next.points)::decimal(28, 4) AS points, {remaining_capacity} AS room)
            ),
            lineup -> lineup.points
        )""")
