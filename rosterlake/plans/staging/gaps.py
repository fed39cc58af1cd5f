"""Gap detection for daily partitions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import explode, expr, lead, lit

from rosterlake.functions.dates import CALENDAR, CALENDAR_START
from rosterlake.operators.shaping import union_by_name
from rosterlake.sources.catalog import read_source


def find_date_gaps(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's missing date ranges, up to the latest date loaded in any dataset."""
    loaded_dates = union_by_name(
        df.filter(CALENDAR.covers("partition_key")).select(
            lit(name).alias("dataset"), expr("partition_key AS day")
        )
        for name, df in datasets.items()
    ).distinct()
    sentinel_dates = (
        loaded_dates.agg(expr("max(day) AS last_day"))
        .selectExpr(f"explode(array(DATE '{CALENDAR_START}' - 1, last_day + 1)) AS day")
        .withColumn("dataset", explode(lit(list(datasets))))
    )
    next_day = lead("day").over(Window.partitionBy("dataset").orderBy("day"))
    return (
        loaded_dates.unionByName(sentinel_dates)
        .withColumn("next_day", next_day)
        .selectExpr(
            "dataset",
            "day + 1 AS gap_start",
            "next_day - 1 AS gap_end",
            "datediff(next_day, day) - 1 AS day_count",
        )
        .filter("day_count > 0")
    )


def partition_gap_report(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """List date ranges with missing schedule or box score partitions, for planning backfills."""
    table_names = ("game_schedule", "box_score")
    return find_date_gaps(
        {name: read_source(spark, data_dir, name, lake_dir) for name in table_names}
    )
