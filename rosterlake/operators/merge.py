"""Merge and upsert operations for tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.operators.joins import lookup
from rosterlake.sources.scratch import materialize

UPDATE_IF_CHANGED = "NOT (new <=> old)"


def update_if_newer(*version_cols: str) -> str:
    """Build a SQL update condition requiring the new row to have higher ``version_cols``."""
    new, old = (
        ", ".join(f"{side}.{name}" for name in version_cols) for side in ("new", "old")
    )
    return f"struct({new}) > struct({old})"


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_condition: str,
    delete_absent: bool = False,
) -> DataFrame:
    """Return the rows a merge changes, with ``merge_action`` 'inserted', 'updated' or 'deleted'.

    ``update_condition`` is a SQL predicate on the structs ``new`` and ``old``; the result includes
    ``old``. Target rows missing from the source are deleted only if ``delete_absent`` is set. Keys
    must be unique and non-null.
    """
    values_sql = (
        f"struct({', '.join(name for name in target.columns if name not in keys)})"
    )
    new = source.selectExpr(*keys, f"{values_sql} AS new")
    old = target.selectExpr(*keys, f"{values_sql} AS old")
    if delete_absent:
        joined = new.join(old, list(keys), "full")
    else:
        # A left join cannot broadcast a small source, so semi-join first to filter the target
        # instead of shuffling all of it.
        matched = old.join(source.select(*keys), list(keys), "left_semi")
        joined = new.join(matched, list(keys), "left")
    action_sql = f"""CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN {update_condition} THEN 'updated'
    END"""
    changes = joined.selectExpr(*keys, "new.*", "old", f"{action_sql} AS merge_action")
    return changes.filter("merge_action IS NOT NULL")


def with_merge_action(
    merged: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``merge_action`` to each row of a merged table, using 'kept' for unchanged rows."""
    joined = merged.join(changes.select(*keys, "merge_action"), list(keys), "left")
    return joined.fillna({"merge_action": "kept"})


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all source rows plus the target rows whose keys are not in the source.

    The source keys are materialized first so that Spark knows their size and, if they are small
    enough to broadcast, avoids shuffling the target.
    """
    unmatched = lookup(
        target, materialize(source.select(*keys).distinct()), keys, "left_anti"
    )
    return unmatched.unionByName(source, allowMissingColumns=True)
