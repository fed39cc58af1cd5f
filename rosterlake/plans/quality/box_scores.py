"""Box score quality checks: invalid lines, missing games and stat corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlake.functions.scoring import STAT_COLUMNS, STATS
from rosterlake.functions.text import (
    NULL_MARKERS,
    parse_decimal,
    parse_thousandths,
    parse_timestamp,
)
from rosterlake.plans.common.lines import LINE_KEY
from rosterlake.plans.common.schedule import current_entries
from rosterlake.sources.catalog import read_source, read_sources
from rosterlake.sources.lake import Lake

# Partitioned by verdict; the two partitions serve as the accepted and quarantine tables.
VALIDATED_TABLE = "stage/validated_box_score"


def with_failure_reasons(lines: DataFrame) -> DataFrame:
    """Add ``reasons``, the validation rules each line fails. A null stat does not fail a rule."""
    stat_exprs = {
        name: f"get(thousandths, {index})" for index, name in enumerate(STAT_COLUMNS)
    }
    raw_stats = f"array({', '.join(STAT_COLUMNS)})"
    is_malformed = f"(text, number) -> number IS NULL AND text NOT IN {NULL_MARKERS}"
    rules = {
        "bad_date": "game_time IS NULL",
        "bad_innings": "abs({pitching_innings_pitched}) % 1000 NOT IN (0, 100, 200)",
        "bad_number": f"array_contains(zip_with({raw_stats}, thousandths, {is_malformed}), true)",
        "extra_bases_over_hits": (
            "{batting_doubles} + {batting_triples} + {batting_home_runs} > {batting_hits}"
        ),
        "hits_over_at_bats": "{batting_hits} > {batting_at_bats}",
        "negative_stat": "array_min(thousandths) < 0",
        "no_player": "player_id IS NULL",
    }
    reason_exprs = ", ".join(
        f"if({condition.format(**stat_exprs)}, '{rule}', NULL)"
        for rule, condition in rules.items()
    )
    parsed_df = lines.withColumns(
        {
            "thousandths": parse_thousandths(STAT_COLUMNS),
            "game_time": parse_timestamp("game_date"),
        }
    )
    return parsed_df.selectExpr(
        *lines.columns, f"array_compact(array({reason_exprs})) AS reasons"
    )


def compute_game_coverage(game_schedule: DataFrame, box_score: DataFrame) -> DataFrame:
    """Return one row per game in either table, with its expected and actual load dates."""
    scheduled_games = current_entries(
        game_schedule.dropna(subset="game_pk")
    ).selectExpr("game_pk", "status", "date_add(partition_key, 1) AS due_day")
    loaded_games = (
        box_score.groupBy("game_pk", "load_time")
        .agg(expr("count(DISTINCT line_id) AS lines"))
        .groupBy("game_pk")
        .agg(
            expr("sum(lines) AS lines"),
            expr("count(*) AS loads"),
            expr("date(min(load_time)) AS first_load_day"),
        )
    )
    return scheduled_games.join(loaded_games, "game_pk", "full").selectExpr(
        "game_pk",
        "if(due_day IS NULL, 'unscheduled', if(loads IS NULL, 'missing', 'loaded')) AS coverage",
        "status",
        "due_day",
        "coalesce(lines, 0) AS line_count",
        "coalesce(loads, 0) AS load_count",
        "first_load_day",
        "datediff(first_load_day, due_day) AS days_late",
    )


def find_stat_corrections(box_score: DataFrame) -> DataFrame:
    """Return one row per game, player and stat that differs between the first and latest loads."""
    stats_expr = f"struct({', '.join(STAT_COLUMNS)})"
    changed_lines = (
        box_score.filter("player_id IS NOT NULL")
        .groupBy(*LINE_KEY)
        .agg(
            # Bitwise NOT reverses the sort order, so min picks the first load's highest line_id.
            expr(f"min(struct(load_time, ~line_id, {stats_expr} AS stats)) AS old"),
            expr(f"max(struct(load_time, line_id, {stats_expr} AS stats)) AS new"),
        )
        .filter("old.load_time < new.load_time AND old.stats != new.stats")
    )
    stack_args = ", ".join(
        f"'{s.column}', {s.weight}::decimal(4, 1), old.stats.{s.column}, new.stats.{s.column}"
        for s in STATS
    )
    points_change_expr = "(coalesce(new_value, 0) - coalesce(old_value, 0)) * weight"
    return (
        changed_lines.selectExpr(
            *LINE_KEY,
            "new.load_time AS corrected_at",
            f"stack({len(STATS)}, {stack_args}) AS (stat_name, weight, old_value, new_value)",
        )
        .withColumns({name: parse_decimal(name) for name in ("old_value", "new_value")})
        .filter("NOT (old_value <=> new_value)")
        .selectExpr(
            *LINE_KEY,
            "stat_name",
            "old_value",
            "new_value",
            f"cast({points_change_expr} AS decimal(18, 4)) AS points_change",
            "corrected_at",
        )
    )


def box_score_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the accepted and quarantine tables in one pass and return the quarantined lines."""
    lines = read_source(spark, data_dir, "box_score", lake_dir).distinct()
    validated_df = with_failure_reasons(lines).withColumn(
        "verdict", expr("if(size(reasons) = 0, 'accepted', 'quarantined')")
    )
    lake = Lake(spark, lake_dir)
    # Rows are already evenly distributed, so each task writes to both tables without a shuffle.
    writer = validated_df.write.partitionBy("verdict").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(lake.path(VALIDATED_TABLE), mode="overwrite")
    quarantined_df = lake.read(VALIDATED_TABLE, validated_df.schema).filter(
        "verdict = 'quarantined'"
    )
    return quarantined_df.select("line_id", *LINE_KEY, "partition_key", "reasons")


def box_score_coverage(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report each game as loaded, missing or unscheduled, along with its load delay."""
    sources = read_sources(
        spark, data_dir, "game_schedule", "box_score", lake_dir=lake_dir
    )
    return compute_game_coverage(*sources)


def stat_corrections(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report stats changed by reloads and the effect of each change on the player's points."""
    return find_stat_corrections(read_source(spark, data_dir, "box_score", lake_dir))
