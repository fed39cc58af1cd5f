"""Test helpers for building source rows and comparing Spark results with expected rows."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from rosterlake import plain_sql
from rosterlake.sources.lake import Lake
from rosterlake.sources.schemas import SCHEMAS


def make_line(line_id, game_pk=1, player_id=1, day=date(2024, 4, 1), **values):
    """Build a box score row for a game on ``day``, loaded at 23:00 that day."""
    return {
        "line_id": line_id,
        "game_pk": game_pk,
        "player_id": player_id,
        "game_date": f"{day}T17:00:00Z",
        "partition_key": day,
        "load_time": datetime(day.year, day.month, day.day, 23),
        **values,
    }


def make_entry(entry_id, game_pk=1, day=date(2024, 4, 1), **values):
    """Build a schedule row for a game on ``day``, loaded at 06:00 that day."""
    return {
        "entry_id": entry_id,
        "game_pk": game_pk,
        "game_date": f"{day}T17:00:00Z",
        "partition_key": day,
        "load_time": datetime(day.year, day.month, day.day, 6),
        **values,
    }


def make_transaction(
    transaction_id, day, kind="add", player_id=1, team_id=1, salary=1, **values
):
    """Build a transaction log row timestamped at noon UTC on ``day``."""
    return {
        "transaction_id": transaction_id,
        "transaction_date": f"{day}T12:00:00.000Z",
        "transaction_type": kind,
        "player_id": player_id,
        "team_id": team_id,
        "salary": salary,
        **values,
    }


def make_reply(reply_id, *records, hour=6, **values):
    """Build an API response row whose body is a JSON array of ``records``."""
    fetched_at = datetime(2024, 6, 1, hour)
    return {
        "reply_id": reply_id,
        "fetched_at": fetched_at,
        "body": json.dumps(records),
        **values,
    }


def make_game(game_pk, day, **values):
    """Build a game record in the schedule API response format."""
    return {"gamePk": game_pk, "gameDate": f"{day}T17:00:00Z", **values}


def write_partially_corrupt_file(path, table_name, rows):
    """Write a Parquet file and deliberately corrupt row group 1; the footer and group 0 stay valid."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(table, path, row_group_size=len(rows) // 2, use_dictionary=False)
    chunk = pq.read_metadata(path).row_group(1).column(5)
    with open(path, "r+b") as file:
        file.seek(chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_sources(data_dir, **tables):
    """Write all source tables to ``data_dir``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the source tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{pattern}'")
        return pa.table(connection.sql(sql))


def run_named_query(data_dir, query_name):
    """Run a named ``plain_sql`` query and return its rows as dicts."""
    return run_sql(data_dir, plain_sql.build_query(query_name)).to_pylist()


def collect_row_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(_as_tuples(table))


def collect_sorted_rows(df, *columns):
    """Collect the given columns as sorted tuples, converting decimals to floats."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]


def assert_same_table(actual, expected):
    """Assert that Arrow tables have equal column names, types and rows, within float tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = Counter(_as_tuples(actual))
    expected_rows = Counter(_as_tuples(expected))
    extra_rows, missing_rows = (
        sorted(rows.elements(), key=_without_floats)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert extra_rows == [tuple(map(_approx_if_float, row)) for row in missing_rows]


def read_logged_steps(spark, lake_dir):
    """Return the status and logged metadata of each step in the run log."""
    rows = Lake(spark, lake_dir).run_log().collect()
    return {row.step: {"status": row.status, **json.loads(row.facts)} for row in rows}


def fail(*_):
    raise RuntimeError("stopped")


def get_data_file_mtimes(directory):
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _as_tuples(table):
    for row in table.to_pylist():
        yield tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )


def _without_floats(row):
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
