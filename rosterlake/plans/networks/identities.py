"""Entity resolution for team and player ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, concat, explode, expr, lit

from rosterlake.functions.text import null_if_marker
from rosterlake.operators.graph import components_by_shared_value
from rosterlake.operators.joins import lookup
from rosterlake.plans.models.cleaned import team_names
from rosterlake.sources.catalog import read_source
from rosterlake.sources.scratch import materialize

EXTERNAL_ID_COLUMNS = ("pro_id", "fg_id", "fg_minor_id")


def resolve_franchises(transactions: DataFrame) -> DataFrame:
    """Assign each team id to a connected component of teams linked by shared names."""
    names = materialize(
        team_names(transactions).dropna(subset="team_id").toDF("node", "value")
    )
    components = _with_component(names, components_by_shared_value(names))
    component_stats = components.groupBy("component").agg(
        expr("count(DISTINCT node) AS team_count"),
        expr("count(DISTINCT value) AS name_count"),
    )
    return lookup(
        components.drop("value").distinct(), component_stats, ["component"]
    ).selectExpr("node AS team_id", "component AS group_id", "team_count", "name_count")


def resolve_player_identities(player_universe: DataFrame) -> DataFrame:
    """Map each fantasy id to a person id. External ids match only within the same column."""
    listings = player_universe.dropna(subset="fantasy_id").withColumnRenamed(
        "fantasy_id", "node"
    )
    prefixed_ids = [
        concat(lit(f"{name}:"), null_if_marker(f"string({name})"))
        for name in EXTERNAL_ID_COLUMNS
    ]
    external_ids = listings.select(
        "node", explode(array(*prefixed_ids)).alias("value")
    ).dropna()
    nodes = listings.groupBy("node").agg(expr("min(pro_id) AS pro_id"))
    components = _with_component(nodes, components_by_shared_value(external_ids))
    component_stats = components.groupBy("component").agg(
        expr("count(*) AS listing_count"), expr("min(pro_id) AS person_pro_id")
    )
    return lookup(components, component_stats, ["component"]).selectExpr(
        "node AS fantasy_id", "component AS person_id", "listing_count", "person_pro_id"
    )


def franchise_groups(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Group team ids linked transitively by shared names, which are ambiguous in the ledger."""
    return resolve_franchises(
        read_source(spark, data_dir, "league_transactions", lake_dir)
    )


def player_identity_groups(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Group directory listings for the same person by matching external ids transitively."""
    return resolve_player_identities(
        read_source(spark, data_dir, "player_universe", lake_dir)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` column, defaulting to the node's own id for isolated nodes."""
    joined_df = lookup(df, components, ["node"])
    return joined_df.withColumn("component", coalesce("component", "node"))
