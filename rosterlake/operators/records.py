"""Parse fetched payloads into one row per record and expand record fields into columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, map_filter, transform

from rosterlake.functions.names import api_name, csv_name
from rosterlake.functions.payloads import parse_csv_line, parse_json_objects
from rosterlake.functions.text import NULL_MARKERS
from rosterlake.operators.shaping import computed_once
from rosterlake.sources.parallelism import ensure_parallelism

OVERFLOW_COLUMN = "other_fields"


def json_records(replies: DataFrame, normalise_keys: bool) -> DataFrame:
    """Explode each JSON ``body`` into records with a 1-based ``position`` and a ``fields`` map.

    A response with no records yields one row with a null position. Its ``problem`` is 'failed' if
    the body is not an array of flat objects, 'empty' if the array is empty, or 'clashing_keys' if
    two keys in one object normalise to the same name. ``clashing_names`` lists those collisions.
    """
    parsed = computed_once(
        ensure_parallelism(replies), "objects", parse_json_objects("body")
    )
    if normalise_keys:
        parsed = _with_normalised_keys(parsed)
    else:
        parsed = parsed.withColumn(
            "clashing_names", expr("cast(array() AS array<string>)")
        )
    problem_sql = """CASE
        WHEN size(clashing_names) > 0 THEN 'clashing_keys'
        WHEN objects IS NULL THEN 'failed'
        WHEN size(objects) = 0 THEN 'empty'
    END"""
    exploded = parsed.withColumn("problem", expr(problem_sql)).selectExpr(
        *[name for name in replies.columns if name != "body"],
        "problem",
        "clashing_names",
        "posexplode_outer(objects) AS (position, fields)",
    )
    return exploded.withColumn("position", expr("position + 1"))


def parse_csv_records(exports: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per non-empty ``line`` after the header.

    ``position`` is 1-based. ``fields`` maps normalised headers to cell values, keeping the first of
    any duplicate headers and converting null markers to null. Malformed lines have null ``fields``
    and a ``problem`` of 'unclosed_quote' or 'too_many_fields'.
    """
    passthrough_columns = [name for name in exports.columns if name != "csv_text"]
    lines = (
        ensure_parallelism(exports)
        .withColumn("lines", expr(r"array_remove(split(csv_text, r'\r?\n'), '')"))
        .transform(
            computed_once, "names", transform(parse_csv_line("get(lines, 0)"), csv_name)
        )
        .selectExpr(
            *passthrough_columns, "names", "posexplode_outer(lines) AS (position, line)"
        )
    )
    problem_sql = """CASE
        WHEN cells IS NULL OR names IS NULL THEN 'unclosed_quote'
        WHEN size(cells) > size(names) THEN 'too_many_fields'
    END"""
    cells_sql = "transform(array_distinct(names), n -> get(cells, int(array_position(names, n)) - 1))"
    values_sql = (
        f"transform({cells_sql}, cell -> if(cell IN {NULL_MARKERS}, NULL, cell))"
    )
    fields_sql = f"if(problem IS NULL, map_from_arrays(array_distinct(names), {values_sql}), NULL)"
    return (
        lines.filter("position > 0")
        .transform(computed_once, "cells", parse_csv_line("line"))
        .withColumn("problem", expr(problem_sql))
        .selectExpr(
            *passthrough_columns,
            "position",
            "line",
            "problem",
            f"{fields_sql} AS fields",
        )
    )


def expand_fields(df: DataFrame, used: Collection[str]) -> DataFrame:
    """Replace the ``fields`` map with one string column per key that is not in ``used``.

    Keys that are empty or collide with another column name go into the ``other_fields`` map.
    """
    keys_df = df.selectExpr("explode_outer(map_keys(fields)) AS key")
    extra_keys_df = keys_df.filter(~col("key").isin(*used)).distinct().orderBy("key")
    extra_keys = [row.key for row in extra_keys_df.collect()]

    passthrough_columns = [name for name in df.columns if name != "fields"]
    reserved_names = {"", OVERFLOW_COLUMN, *passthrough_columns}
    expanded_keys = []
    for key in extra_keys:
        if key.lower() not in reserved_names:
            reserved_names.add(key.lower())
            expanded_keys.append(key)

    columns = [col("fields")[key].alias(key) for key in expanded_keys]
    if len(expanded_keys) < len(extra_keys):
        overflow = map_filter("fields", lambda key, _: ~key.isin(*used, *expanded_keys))
        columns.append(overflow.alias(OVERFLOW_COLUMN))
    return df.select(*passthrough_columns, *columns)


def _with_normalised_keys(parsed: DataFrame) -> DataFrame:
    """Normalise the keys in ``objects``, computing the new names once per distinct key list."""
    duplicates_sql = (
        "names -> filter(names, (name, index) -> array_position(names, name) <= index)"
    )
    collisions_sql = f"array_distinct(flatten(transform(name_lists, {duplicates_sql})))"
    names_sql = "element_at(name_lists, int(array_position(key_lists, map_keys(o))))"
    renamed_sql = (
        f"transform(objects, o -> map_from_arrays({names_sql}, map_values(o)))"
    )
    key_lists = expr("array_distinct(transform(objects, o -> map_keys(o)))")
    name_lists = transform("key_lists", lambda keys: transform(keys, api_name))
    return (
        parsed.transform(computed_once, "key_lists", key_lists)
        .transform(computed_once, "name_lists", name_lists)
        .withColumn("clashing_names", expr(collisions_sql))
        .withColumn(
            "objects", expr(f"if(size(clashing_names) = 0, {renamed_sql}, NULL)")
        )
    )
