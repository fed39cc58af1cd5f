"""Tests for string parsers, column name normalization and date helpers. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col

from rosterlake.functions import dates, text
from rosterlake.functions.dates import DayRange
from rosterlake.functions.names import api_name, csv_name
from rosterlake.functions.scoring import STAT_COLUMNS, with_points
from rosterlake.plans.quality.profiles import cast_to_inferred_types


def evaluate_column(spark, values, column):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", column).collect())


def test_parse_timestamp(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    expected = {
        "2024-03-10T02:30:00": new_york_dst_gap,
        "2024-03-10 02:30:00+00:00": new_york_dst_gap,
        "2024-03-10T02:30:00.000Z": new_york_dst_gap,
        "2024-02-29T00:00:00.5Z": datetime(2024, 2, 29, microsecond=500000),
        "2023-02-29T00:00:00Z": None,
        "2024-03-10T24:00:00Z": None,
        "2024-03-10T23:59:60Z": None,
        "2024-03-10T02:30:00.1234567Z": None,
        "2024-03-10T02:30:00+01:00": None,
        "2024-03-10T02:30:00Z\n": None,
        "0000-01-01T00:00:00Z": None,
        "2024-03-10": None,
        None: None,
    }
    assert evaluate_column(spark, expected, text.parse_timestamp("value")) == expected


def test_parse_log_timestamp_accepts_only_one_format(spark):
    expected = {
        "2024-04-01T17:05:00.1Z": datetime(2024, 4, 1, 17, 5, 0, 100000),
        "2024-04-01T17:05:00Z": None,
        "2024-04-01 17:05:00.1Z": None,
        "2024-04-01T17:05:00.1": None,
    }
    assert (
        evaluate_column(spark, expected, text.parse_log_timestamp("value")) == expected
    )


def test_decimal_and_thousandths_parsers_agree(spark):
    valid = [
        "0",
        "9",
        "3.0",
        " -1 ",
        "6.1",
        "0.007",
        "999999999.999",
        "-999999999.999",
        "007",
    ]
    invalid = [
        "",
        " ",
        "-",
        "/",
        ":",
        "+1",
        "1.",
        ".5",
        "1.2345",
        "1234567890",
        "1e2",
        "\t1",
        "٣",
    ]
    expected = {
        **{value: Decimal(value) for value in valid},
        **dict.fromkeys([*invalid, None]),
    }
    assert evaluate_column(spark, expected, text.parse_decimal("value")) == expected
    assert evaluate_column(spark, expected, text.parse_thousandths(["value"])[0]) == {
        value: None if number is None else number * 1000
        for value, number in expected.items()
    }


def test_parse_ids_and_dollars(spark):
    ids = {
        "007": 7,
        "9" * 18: int("9" * 18),
        "1" * 19: None,
        "-1": None,
        " 1": None,
        "1.0": None,
    }
    assert evaluate_column(spark, ids, text.parse_id("value")) == ids
    amounts = {
        "12": 12,
        "$12": 12,
        "$": None,
        "12$": None,
        "$$1": None,
        "1234567890": None,
    }
    assert evaluate_column(spark, amounts, text.parse_dollars("value")) == amounts


def test_iso_timestamp_round_trip(spark):
    values = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.120000",
        "0001-01-01T00:00:00.000001",
    ]
    formatted = evaluate_column(
        spark, values, text.format_iso_timestamp("cast(value AS timestamp_ntz)")
    )
    assert list(formatted.values()) == values


def test_column_name_normalization(spark):
    expected = {
        "gamePk": ["game_pk", "gamepk"],
        "teams.away.team.id": ["teamsawayteamid", "teams_away_team_id"],
        "2B": ["_b", "_2b"],
        "#2_x": ["_x", "_2_x"],
        "x__y": ["x_y", "x__y"],
        "home Runs": ["homeruns", "home_runs"],
        "FG MinorID": ["fgminor_id", "fg_minorid"],
        "Position(s)": ["positions", "position_s_"],
        "Año": ["ao", "año"],
        "": ["", ""],
    }
    normalized_names = array(api_name(col("value")), csv_name(col("value")))
    assert evaluate_column(spark, expected, normalized_names) == expected


def test_two_way_game_scores_batting_and_pitching_points(spark):
    stats = dict.fromkeys(STAT_COLUMNS, "nan") | {
        "batting_at_bats": "4",
        "batting_hits": "2.0",
        "batting_home_runs": "1",
        "pitching_innings_pitched": "6.1",
        "pitching_home_runs": "1",
    }
    scored = with_points(spark.createDataFrame([stats])).first()
    assert scored.batting_points == Decimal("16.6")
    assert scored.pitching_points == Decimal("17.5")
    assert scored.total_points == Decimal("34.1")
    assert (scored.batting_hits, scored.batting_triples) == (2, None)


def test_calendar_buckets_ignore_session_time_zone(spark):
    timestamp_sql = "TIMESTAMP_NTZ '2024-03-10 02:30:00'"
    buckets_df = spark.range(1).select(
        dates.hour_start(timestamp_sql),
        dates.week_start(timestamp_sql),
        dates.month_start(timestamp_sql),
    )
    assert tuple(buckets_df.first()) == (
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
        date(2024, 3, 1),
    )


def test_day_ranges():
    day = DayRange.single(date(2024, 2, 10))
    assert day.whole_months() == DayRange(date(2024, 2, 1), date(2024, 2, 29))
    assert DayRange(last=date(2024, 3, 1)).shifted(-1) == DayRange(
        last=date(2024, 2, 29)
    )
    with pytest.raises(ValueError):
        DayRange(date(2024, 2, 2), date(2024, 2, 1))


def test_string_columns_are_cast_to_inferred_types(spark):
    rows = [(f"{n}.0", f"{n}.5", "2024-04-01T17:00:00Z", "R", n) for n in range(200)]
    rows += [("junk", "nan", "TBD", "None", 200), ("1.5", None, None, "3", 201)]
    typed_df = cast_to_inferred_types(
        spark.createDataFrame(rows, ["whole", "part", "time", "code", "id"])
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "decimal(18,3)",
        "timestamp_ntz",
        "string",
        "bigint",
        "string",
    ]
    assert [tuple(row) for row in typed_df.filter("id >= 199").collect()] == [
        (199, Decimal("199.5"), datetime(2024, 4, 1, 17), "R", 199, None),
        (None, None, None, None, 200, '{"whole":"junk","time":"TBD"}'),
        (None, None, None, "3", 201, '{"whole":"1.5"}'),
    ]
