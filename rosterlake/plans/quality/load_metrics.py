"""Exact and approximate volume metrics for the daily box score loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, expr

from rosterlake.functions.dates import ALL_DAYS, DayRange, month_start
from rosterlake.operators.describe import SAMPLE_ROWS
from rosterlake.operators.latest import top_n_per_key
from rosterlake.operators.shaping import union_by_name
from rosterlake.sources.catalog import read_source
from rosterlake.sources.lake import Lake

METRICS_TABLE = "refined/daily_load_metrics"
SKETCH_TABLE = "refined/daily_load_sketches"

_COUNT_COLUMNS = {
    "line_count": "line_id",
    "player_count": "player_id",
    "game_count": "game_pk",
}

# HLL sketches with 2 ** 14 registers use at most 16 KiB and have a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_EXPRESSIONS = {
    "players": "player_id",
    "games": "game_pk",
    "player_games": "string(game_pk) || '/' || string(player_id)",
}


def compute_daily_metrics(box_score: DataFrame) -> DataFrame:
    """Compute exact counts and a sample of line IDs for each daily partition.

    Each ID column is aggregated separately, so no task holds full rows or multiple ID sets.
    """
    totals = box_score.groupBy("partition_key").agg(
        expr("count(*) AS row_count"),
        expr("count_if(player_id IS NULL) AS null_player_rows"),
        expr("count_if(date(load_time) > partition_key) AS late_rows"),
        expr("max(load_time) AS last_load_time"),
    )
    bitmaps = {
        name: _build_id_bitmaps(box_score, column)
        for name, column in _COUNT_COLUMNS.items()
    }
    distinct_counts = (
        union_by_name(
            df.withColumn(name, bit_count("bits")) for name, df in bitmaps.items()
        )
        .groupBy("partition_key")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in bitmaps])
    )
    return (
        totals.join(distinct_counts, "partition_key")
        .join(_sample_smallest_ids(bitmaps["line_count"]), "partition_key")
        .selectExpr(
            "partition_key",
            "row_count",
            "row_count - line_count AS repeated_rows",
            "player_count",
            "game_count",
            "null_player_rows",
            "late_rows",
            "last_load_time",
            "ids AS sample_line_ids",
        )
    )


def build_daily_sketches(box_score: DataFrame) -> DataFrame:
    """Build daily row counts and mergeable HLL sketches of players, games and player-games."""
    return box_score.groupBy("partition_key").agg(
        expr("count(*) AS row_count"),
        *[
            expr(f"hll_sketch_agg({expression}, {_SKETCH_BITS}) AS {name}")
            for name, expression in _SKETCH_EXPRESSIONS.items()
        ],
    )


def daily_load_metrics(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Upsert load metrics for the daily box score partitions; a rerun replaces that day's row."""
    lines = read_source(spark, data_dir, "box_score", lake_dir).filter(
        days.covers("partition_key")
    )
    return _upsert_days(
        Lake(spark, lake_dir), METRICS_TABLE, compute_daily_metrics(lines)
    )


def approx_load_counts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Estimate distinct players, games and player-games per month and overall (null month).

    Only box scores within ``days`` are read; all other days use their stored sketches.
    """
    lines = read_source(spark, data_dir, "box_score", lake_dir).filter(
        days.covers("partition_key")
    )
    sketches = _upsert_days(
        Lake(spark, lake_dir), SKETCH_TABLE, build_daily_sketches(lines)
    )
    agg_exprs = [
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *[
            expr(f"hll_sketch_estimate(hll_union_agg({n})) AS approx_{n}")
            for n in _SKETCH_EXPRESSIONS
        ],
    ]
    monthly = sketches.groupBy(month_start("partition_key").alias("month")).agg(
        *agg_exprs
    )
    return monthly.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def _build_id_bitmaps(box_score: DataFrame, column: str) -> DataFrame:
    """Encode each day's distinct IDs as 64-bit words; bit ``n`` represents ID ``64 * word + n``."""
    by_word = box_score.groupBy(
        "partition_key", expr(f"shiftright({column}, 6) AS word")
    )
    return by_word.agg(expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS bits"))


def _sample_smallest_ids(bitmaps: DataFrame) -> DataFrame:
    ids_expr = "transform(filter(sequence(0, 63), n -> getbit(bits, n) = 1), n -> 64 * word + n)"
    return (
        top_n_per_key(bitmaps, ["partition_key"], ["word"], SAMPLE_ROWS)
        .groupBy("partition_key")
        .agg(
            expr(
                f"slice(sort_array(flatten(collect_list({ids_expr}))), 1, {SAMPLE_ROWS}) AS ids"
            )
        )
    )


def _upsert_days(lake: Lake, table_name: str, df: DataFrame) -> DataFrame:
    table = lake.keyed(table_name, ["partition_key"], df.schema)
    table.upsert(df)
    return table.read()
