"""Feed audits: JSON key usage and daily response health."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, transform

from rosterlake.functions.names import api_name, csv_name
from rosterlake.functions.payloads import parse_json_objects
from rosterlake.operators.records import parse_csv_records, json_records
from rosterlake.operators.shaping import union_by_name
from rosterlake.sources.catalog import Catalog, read_source
from rosterlake.sources.parallelism import ensure_parallelism
from rosterlake.sources.scratch import materialize

AUDITED_FEEDS = ("schedule_replies", "box_replies", "transaction_replies")


def count_key_usage(responses: DataFrame) -> DataFrame:
    """Count JSON objects per ``source_name`` and raw key, pre-aggregating by their key lists."""
    key_list_counts = (
        ensure_parallelism(responses)
        .select(
            "source_name",
            "fetched_at",
            explode(parse_json_objects("body")).alias("object"),
        )
        .groupBy("source_name", expr("map_keys(object) AS keys"))
        .agg(
            expr("count(*) AS objects"),
            expr("min(fetched_at) AS earliest"),
            expr("max(fetched_at) AS latest"),
        )
    )
    return (
        key_list_counts.withColumn("names", transform("keys", api_name))
        .withColumn("raw_name", explode("keys"))
        .withColumn("api_name", api_name(col("raw_name")))
        .withColumn("csv_name", csv_name(col("raw_name")))
        .groupBy("source_name", "raw_name", "api_name", "csv_name")
        .agg(
            expr("sum(objects) AS object_count"),
            expr("min(earliest) AS first_fetched_at"),
            expr("max(latest) AS last_fetched_at"),
            expr(
                "bool_or(size(names) - size(array_remove(names, api_name)) > 1) AS clashes"
            ),
        )
    )


def classify_replies(catalog: Catalog) -> DataFrame:
    """Derive each response's ``outcome`` and ``records`` count using its feed's parsing rules."""
    parsers = {
        "schedule_replies": partial(json_records, normalise_keys=True),
        "box_replies": partial(json_records, normalise_keys=True),
        "transaction_replies": partial(json_records, normalise_keys=False),
        "game_type_replies": partial(json_records, normalise_keys=False),
    }
    json_outcomes = [
        parse(catalog.read(name)).selectExpr(
            f"'{name}' AS source_name",
            "fetched_at",
            "if(position = 1, 'usable', problem) AS outcome",
            "bigint(position IS NOT NULL) AS records",
        )
        for name, parse in parsers.items()
    ]
    return union_by_name(
        [*json_outcomes, _classify_exports(catalog.read("universe_exports"))]
    )


def count_daily_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per feed and day, from each feed's first day to the latest day of any feed."""
    prefixes = {
        "usable": "usable",
        "empty": "empty",
        "failed": "failed",
        "clashing_keys": "clashing",
    }
    count_exprs = [
        f"count_if(outcome = '{outcome}') AS {prefix}_replies"
        for outcome, prefix in prefixes.items()
    ]
    by_day = outcomes.groupBy("source_name", expr("date(fetched_at) AS fetch_day"))
    counts = materialize(
        by_day.agg(*map(expr, [*count_exprs, "sum(records) AS records"]))
    )
    last_day = lit(counts.agg(F.max("fetch_day")).first()[0]).cast("date")
    date_spine = (
        counts.groupBy("source_name")
        .agg(F.min("fetch_day").alias("first_day"))
        .select(
            "source_name", explode(sequence("first_day", last_day)).alias("fetch_day")
        )
    )
    return date_spine.join(counts, ["source_name", "fetch_day"], "left").fillna(0)


def column_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw key's API and CSV names, first and last fetch times, and name collisions."""
    return count_key_usage(_read_audited_replies(spark, data_dir))


def reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, empty, failed and key-collision responses per feed and day to detect outages.

    Days on which a feed has no responses are zero-filled.
    """
    return count_daily_outcomes(classify_replies(Catalog(spark, data_dir)))


def _classify_exports(exports: DataFrame) -> DataFrame:
    """Classify CSV exports. An export fails if its text is null or it has only rejected records."""
    valid_count = expr("count_if(problem IS NULL) AS records")
    export_counts = exports.selectExpr(
        "export_id", "fetched_at", "csv_text IS NULL AS is_missing"
    ).join(
        parse_csv_records(exports).groupBy("export_id").agg(valid_count),
        "export_id",
        "left",
    )
    outcome_expr = """CASE
        WHEN records > 0 THEN 'usable'
        WHEN records = 0 OR is_missing THEN 'failed'
        ELSE 'empty'
    END"""
    return export_counts.selectExpr(
        "'universe_exports' AS source_name",
        "fetched_at",
        f"{outcome_expr} AS outcome",
        "records",
    )


def _read_audited_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(
        read_source(spark, data_dir, name).withColumn("source_name", lit(name))
        for name in AUDITED_FEEDS
    )
