"""The league's scoring rules."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rosterlake.functions.text import parse_thousandths, thousandths_sql


class Stat(NamedTuple):
    """A scoring stat: its box score column, points per unit and output column name."""

    column: str
    weight: Decimal
    points_column: str


# League scoring weights. Innings are scored as plain decimals: 6.1 earns 30.5 points.
BATTING = (
    Stat("batting_at_bats", Decimal("-1.0"), "ab_points"),
    Stat("batting_hits", Decimal("5.6"), "h_points"),
    Stat("batting_doubles", Decimal("2.9"), "doubles_points"),
    Stat("batting_triples", Decimal("5.7"), "triples_points"),
    Stat("batting_home_runs", Decimal("9.4"), "home_runs_points"),
    Stat("batting_base_on_balls", Decimal("3.0"), "walks_points"),
    Stat("batting_hit_by_pitch", Decimal("3.0"), "hits_by_pitch_points"),
    Stat("batting_stolen_bases", Decimal("1.9"), "stolen_bases_points"),
    Stat("batting_caught_stealing", Decimal("-2.8"), "caught_stealing_points"),
)
PITCHING = (
    Stat("pitching_innings_pitched", Decimal("5.0"), "innings_pitched_points"),
    Stat("pitching_strike_outs", Decimal("2.0"), "strikeouts_points"),
    Stat("pitching_base_on_balls", Decimal("-3.0"), "walks_pitched_points"),
    Stat("pitching_hit_batsmen", Decimal("-3.0"), "hit_batsmen_points"),
    Stat("pitching_home_runs", Decimal("-13.0"), "home_runs_allowed_points"),
    Stat("pitching_saves", Decimal("5.0"), "saves_points"),
    Stat("pitching_holds", Decimal("4.0"), "holds_points"),
)
STATS = BATTING + PITCHING
STAT_COLUMNS = tuple(stat.column for stat in STATS)
POINTS_COLUMNS = tuple(stat.points_column for stat in STATS)
WEIGHTS = {stat.column: stat.weight for stat in STATS}


def with_points(df: DataFrame) -> DataFrame:
    """Parse the string stat columns as decimals and add batting, pitching and total points.

    Unparseable stats become null and score zero. Stats are scaled by 1000 and weights by 10, so
    the sums are exact integers and need no decimal arithmetic on each term.
    """
    stat_exprs = {
        stat.column: f"{_to_decimal_sql(_stat_thousandths_sql(stat), 3)} AS {stat.column}"
        for stat in STATS
    }
    return (
        df.withColumn("_stats", parse_thousandths(STAT_COLUMNS))
        .selectExpr(
            "*",
            f"{_weighted_sum_sql(BATTING)} AS _batting",
            f"{_weighted_sum_sql(PITCHING)} AS _pitching",
        )
        .selectExpr(
            *[stat_exprs.get(name, name) for name in df.columns],
            f"{_to_decimal_sql('_batting', 4)} AS batting_points",
            f"{_to_decimal_sql('_pitching', 4)} AS pitching_points",
            f"{_to_decimal_sql('_batting + _pitching', 4)} AS total_points",
        )
    )


def with_points_per_stat(df: DataFrame, total: str | None = None) -> DataFrame:
    """Add one points column per stat, null where the stat is unparseable. Stats remain strings.

    ``total`` names an optional column for their sum, computed with integer arithmetic. Each stat
    has its own expression because Spark uses codegen for those but interprets array transforms.
    """
    stats_by_alias = {f"_{stat.points_column}": stat for stat in STATS}
    weighted_exprs = [
        f"{thousandths_sql(s.column)} * {_weight_in_tenths(s)} AS {name}"
        for name, s in stats_by_alias.items()
    ]
    points_exprs = [
        f"if({name} = 0, {_to_decimal_sql('0', 4)}, {_to_decimal_sql(name, 4)}) AS {stat.points_column}"
        for name, stat in stats_by_alias.items()
    ]
    if total:
        total_expr = " + ".join(f"coalesce({name}, 0)" for name in stats_by_alias)
        points_exprs.append(f"{_to_decimal_sql(total_expr, 4)} AS {total}")
    return df.selectExpr("*", *weighted_exprs).selectExpr(*df.columns, *points_exprs)


def is_valid_innings(innings: str) -> Column:
    """Check that decimal innings end in .0, .1 or .2, the only fractions that represent outs."""
    return expr(f"abs({innings}) % 1 IN (0, 0.1, 0.2)")


def innings_to_outs(innings: str) -> Column:
    """Convert decimal innings to outs: 6.1 is six and a third innings, or 19 outs."""
    return expr(f"cast({innings} AS bigint) * 3 + cast({innings} % 1 * 10 AS bigint)")


def _stat_thousandths_sql(stat: Stat) -> str:
    return f"get(_stats, {STATS.index(stat)})"


def _weight_in_tenths(stat: Stat) -> int:
    return int(stat.weight * 10)


def _weighted_sum_sql(stats: Sequence[Stat]) -> str:
    return " + ".join(
        f"coalesce({_stat_thousandths_sql(stat)}, 0) * {_weight_in_tenths(stat)}"
        for stat in stats
    )


def _to_decimal_sql(integer_expr: str, scale: int) -> str:
    return (
        f"cast(({integer_expr}) * {Decimal(1).scaleb(-scale)} AS decimal(18, {scale}))"
    )
