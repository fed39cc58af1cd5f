"""Generate small source tables with many ties, nulls, duplicates and boundary values.

All test data here, including the malformed text, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from rosterlake.functions.scoring import STAT_COLUMNS

# A timestamp in New York's daylight saving gap, others exactly 30, 60 and 90 days from it, and
# month, year and calendar boundaries.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
TIMESTAMPS = [
    *[
        DST_GAP_TIME + timedelta(days=days)
        for days in (-90, -60, -30, -2, -1, 0, 1, 2, 30)
    ],
    DST_GAP_TIME + timedelta(hours=1),
    DST_GAP_TIME + timedelta(days=30, microseconds=-1),
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2020, 1, 1),
    datetime(2023, 12, 2),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29, 12, 0, 0, 120000),
    datetime(2024, 3, 1),
]
BAD_TIMES = [
    None,
    "NaT",
    "2023-02-29T12:00:00.0Z",
    "2024-03-01T24:00:00.0Z",
    " 2024-03-01T12:00:00.0Z",
    "2024-03-01T12:00:00.0Z\n",
    "2024-03-01T12:00:00+01:00",
]
STAT_TEXTS = [
    None,
    "",
    "nan",
    "0",
    "3.0",
    " 2 ",
    "-1",
    "6.1",
    "0.25",
    "999999999.999",
    "1e2",
    "-",
]
TRANSACTION_TYPES = [
    "add",
    "add (C)",
    "cut",
    "cut (C)",
    "move",
    "move",
    "increase",
    "increase",
    "Add",
    None,
]
TEAM_NAMES = [
    "Otters",
    "otters",
    "Otters ",
    "Newts",
    "Ñus",
    "Larks",
    "Moths",
    "Voles",
    "FA",
    "",
    None,
]
POSITIONS = ["C", "C/1B", " 2b / SS", "OF/", "OF/OF", "SP", "3B/OF", "", "nan", None]
PRO_IDS = [-3, *range(100, 108), None]
FANTASY_IDS = [*range(10), None]
FAILED_BODIES = [
    None,
    "",
    "[]",
    '[{"gamePk": 1',
    '{"code": 503}',
    "[1]",
    '[{"a": {"b": 1}}]',
]


def generate_edge_case_tables(seed):
    draw = random.Random(seed)
    builders = {
        "box_score": (_random_box_line, 900),
        "game_schedule": (_random_schedule_entry, 150),
        "league_transactions": (_random_log_row, 300),
        "player_universe": (_random_player_listing, 24),
        "player_search": (_random_search_row, 20),
    }
    tables = {}
    for name, (build_row, num_rows) in builders.items():
        rows = [build_row(draw, index) for index in range(num_rows)]
        tables[name] = rows + draw.choices(rows, k=num_rows // 5)
        draw.shuffle(tables[name])
    return {
        **tables,
        "schedule_replies": [
            _random_schedule_reply(draw, index) for index in range(30)
        ],
        "box_replies": [_random_box_reply(draw, index) for index in range(40)],
        "transaction_replies": [_random_log_page(draw, index) for index in range(12)],
        "universe_exports": [_random_export(draw, index) for index in range(14)],
        "game_type_replies": [
            _random_reply(
                draw,
                index,
                [{"id": "R", "description": index}, {"ID": "x"}, {"id": "R"}],
            )
            for index in range(4)
        ],
        "scoring_schemes": [
            {"scheme": "hits", "stat": "batting_hits", "weight": Decimal("999.9")},
            {"scheme": "hits", "stat": "pitching_saves", "weight": Decimal("-0.1")},
            {"scheme": "unknown", "stat": "Batting_Hits", "weight": Decimal("1.0")},
        ],
    }


def _random_time_text(draw):
    timestamp = draw.choice(TIMESTAMPS)
    valid_times = [
        timestamp.isoformat(),
        f"{timestamp.isoformat()}Z",
        f"{timestamp}+00:00",
    ]
    return draw.choice(BAD_TIMES if draw.random() < 0.1 else valid_times)


def _random_log_time(draw):
    timestamp = draw.choice(
        [*TIMESTAMPS, *TIMESTAMPS, datetime(1901, 1, 1), datetime(1899, 5, 5)]
    )
    text = f"{timestamp.isoformat(timespec='microseconds')}Z"
    return (
        draw.choice([*BAD_TIMES, "2024-03-01T12:00:00Z"])
        if draw.random() < 0.06
        else text
    )


def _random_stats(draw):
    return {
        name: draw.choice(STAT_TEXTS if draw.random() < 0.3 else ["1", "2"])
        for name in STAT_COLUMNS
    }


def _random_box_line(draw, index):
    return {
        "line_id": (index - 400) << 18,
        "game_pk": draw.randrange(50),
        "player_id": 100 if draw.random() < 0.3 else draw.choice(PRO_IDS),
        "game_date": _random_time_text(draw),
        **_random_stats(draw),
        "scorer_note": draw.choice([None, None, "NULL", "rain"]),
        "partition_key": draw.choice(TIMESTAMPS).date(),
        "load_time": draw.choice(TIMESTAMPS),
    }


def _random_schedule_entry(draw, index):
    return {
        "entry_id": index - 20,
        "game_pk": draw.choice([None, *range(5, 60)]),
        "game_date": _random_time_text(draw),
        "game_type": draw.choice(["R", "r", "None", None]),
        "season": draw.choice(["2023", "2024", "", None]),
        "game_number": draw.choice(["1", "2", None]),
        "status": draw.choice(["Final", "nan", None]),
        "venue_id": draw.choice([-1, 100, 101, 102, None]),
        "partition_key": draw.choice(TIMESTAMPS).date(),
        "load_time": draw.choice(TIMESTAMPS),
    }


def _random_log_row(draw, index):
    team_id = draw.choice([*range(8), None])
    return {
        "transaction_id": index << 18,
        "transaction_date": _random_log_time(draw),
        "transaction_type": draw.choice(TRANSACTION_TYPES),
        "player_id": 0 if draw.random() < 0.35 else draw.choice(FANTASY_IDS),
        "player_name": draw.choice(["Ann", "Ánn", None]),
        "team_id": team_id,
        "team_name": (
            draw.choice(TEAM_NAMES)
            if draw.random() < 0.04
            else TEAM_NAMES[team_id or 0]
        ),
        "from_team": (
            draw.choice([*TEAM_NAMES, "Nobody"]) if draw.random() < 0.3 else None
        ),
        "salary": draw.choice([None, 0, 1, 2, 3, 40, 70, -5, -(2**31), 2**31 - 1]),
        "trade_id": draw.choice(
            [None, "t1", f"T{draw.randrange(40)}", f"T{draw.randrange(40)}"]
        ),
        "auction_id": draw.choice([None, "A"]),
    }


def _random_player_listing(draw, index):
    return {
        "fantasy_id": 0 if index == 0 else draw.choice([*FANTASY_IDS, *range(20, 26)]),
        "full_name": draw.choice(["Ann", "Bo", None]),
        "fg_id": draw.choice([None, "nan", "", "101", f"f{index // 2}"]),
        "fg_minor_id": draw.choice([None, None, "N/A", "f1", f"m{index}"]),
        "pro_id": 100 if index == 0 else draw.choice([*PRO_IDS, None, None, None]),
        "birthday": draw.choice(
            ["1996-02-29", "1995-03-10", "2030-01-01", "1995-02-29", None]
        ),
        "positions": draw.choice(POSITIONS),
        "load_time": draw.choice(TIMESTAMPS),
    }


def _random_search_row(draw, _):
    return {
        "playerid": draw.choice([*FANTASY_IDS, 99]),
        "result_list": draw.choice(["batter", "Batter", None]),
        "teamid": draw.choice([0, 1, 2, None]),
        "positions": draw.choice(POSITIONS),
        "cost": draw.choice([1, 2, None]),
        "averagesalary": draw.choice([1.5, 50.0, None]),
        "batting": draw.choice([None, {"games": 1, "hits": None}]),
    }


def _random_reply(draw, index, records):
    body = json.dumps(records, indent=draw.choice([None, 1]))
    return {
        "reply_id": index,
        "fetched_at": draw.choice(TIMESTAMPS[4:7]),
        "body": draw.choice(FAILED_BODIES) if draw.random() < 0.2 else body,
    }


def _random_schedule_reply(draw, index):
    timestamp = draw.choice(TIMESTAMPS[::2])
    game_ids = [None, "07", -1, *range(70)]
    games = [
        {
            draw.choice(["gamePk", "GamePk", "game__pk"]): draw.choice(game_ids),
            "gameDate": draw.choice(
                [f"{timestamp.isoformat()}Z", f"{timestamp}", _random_time_text(draw)]
            ),
            "season": draw.choice([2024, "2024", True, None]),
            draw.choice(
                ["status", "loadTime", "Season" if index % 9 == 0 else "#"]
            ): "Final",
        }
        for _ in range(5)
    ]
    return {**_random_reply(draw, index, games), "request_date": timestamp.date()}


def _random_box_reply(draw, index):
    lines = [
        {
            "playerId": draw.choice(PRO_IDS),
            **_random_stats(draw),
            draw.choice(["2B", "3B", "gamePk"]): 1,
        }
        for _ in range(3)
    ]
    lines.append({"2B": 1, "3B": 0} if index % 7 == 0 else {})
    return {**_random_reply(draw, index, lines), "game_pk": draw.randrange(30)}


def _random_log_page(draw, index):
    rows = [
        {
            "transaction_id": draw.choice([None, *range(0, 380, 10)]),
            "Date": _random_log_time(draw),
            "Transaction Type": draw.choice(TRANSACTION_TYPES),
            "player_id": draw.choice([1, 2, 3, 20, None]),
            "team_id": draw.choice([1, "2", 2.5, None]),
            "Team Name": draw.choice(TEAM_NAMES),
            draw.choice(["Salary", "Salary", "salary"]): draw.choice(
                [3, "$12", "$", "1$", -1]
            ),
        }
        for _ in range(5)
    ]
    for row in rows:
        row["transaction_id"] = row["transaction_id"] and row["transaction_id"] << 18
    return _random_reply(draw, index, rows)


def _random_export(draw, index):
    header = draw.choice(
        [
            "Fantasy ID,Full Name,Positions",
            '"FANTASY-ID",full  name,Full Name,40-Man',
            "Pro ID,x,y",
        ]
    )
    names = [
        "Ann",
        "Ann",
        "Ann",
        '"Lee, ""Al"""',
        '"nan"',
        " Bo ",
        'O"Day',
        '"open',
        "a,b,c,d",
    ]
    records = [
        f"{draw.choice([1, 2, '02', 3, 4, 'x', ''])},{draw.choice(names)}{draw.choice(['', ',C'])}"
        for _ in range(6)
    ]
    csv_text = draw.choice(["\n", "\r\n"]).join(["", header, *records, "", " ", ""])
    return {
        "export_id": index,
        "fetched_at": TIMESTAMPS[index % 5],
        "csv_text": [None, "", header][index] if index < 3 else csv_text,
    }
