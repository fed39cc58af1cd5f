"""Declared schemas of the source tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rosterlake.functions.scoring import STAT_COLUMNS

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "box_score": _struct(
        line_id=_ID,
        game_pk=_ID,
        player_id=_ID,
        game_date=_STRING,
        **dict.fromkeys(STAT_COLUMNS, _STRING),
        scorer_note=_STRING,
        partition_key=_DATE,
        load_time=_TIMESTAMP,
    ),
    "game_schedule": _struct(
        entry_id=_ID,
        game_pk=_ID,
        game_date=_STRING,
        game_type=_STRING,
        season=_STRING,
        game_number=_STRING,
        status=_STRING,
        venue_id=_ID,
        partition_key=_DATE,
        load_time=_TIMESTAMP,
    ),
    "league_transactions": _struct(
        transaction_id=_ID,
        transaction_date=_STRING,
        transaction_type=_STRING,
        player_id=_ID,
        player_name=_STRING,
        team_id=_ID,
        team_name=_STRING,
        from_team=_STRING,
        salary=_INT,
        trade_id=_STRING,
        auction_id=_STRING,
    ),
    "player_universe": _struct(
        fantasy_id=_ID,
        full_name=_STRING,
        fg_id=_STRING,
        fg_minor_id=_STRING,
        pro_id=_ID,
        birthday=_STRING,
        positions=_STRING,
        load_time=_TIMESTAMP,
    ),
    "player_search": _struct(
        playerid=_ID,
        result_list=_STRING,
        teamid=_ID,
        teamname=_STRING,
        playername=_STRING,
        positions=_STRING,
        noteicon=_STRING,
        onwatchlist=_BOOLEAN,
        ondraftwatchlist=_BOOLEAN,
        cost=_INT,
        cappenalty=_INT,
        proteam=_STRING,
        votedoff=_BOOLEAN,
        ownershippct=_DOUBLE,
        ownershipchanges=_DOUBLE,
        newsicon=_STRING,
        ondlhtml=_STRING,
        onrestrictedlist=_BOOLEAN,
        averagesalary=_DOUBLE,
        mediansalary=_DOUBLE,
        points=_DOUBLE,
        pointsrate=_DOUBLE,
        batting=_struct(games=_INT, at_bats=_INT, hits=_INT, home_runs=_INT),
        pitching=_struct(games=_INT, outs=_INT, strike_outs=_INT, saves=_INT),
    ),
    "schedule_replies": _struct(
        reply_id=_ID, request_date=_DATE, fetched_at=_TIMESTAMP, body=_STRING
    ),
    "box_replies": _struct(
        reply_id=_ID, game_pk=_ID, fetched_at=_TIMESTAMP, body=_STRING
    ),
    "transaction_replies": _struct(reply_id=_ID, fetched_at=_TIMESTAMP, body=_STRING),
    "universe_exports": _struct(export_id=_ID, fetched_at=_TIMESTAMP, csv_text=_STRING),
    "game_type_replies": _struct(reply_id=_ID, fetched_at=_TIMESTAMP, body=_STRING),
    "scoring_schemes": _struct(scheme=_STRING, stat=_STRING, weight=DecimalType(4, 1)),
}
