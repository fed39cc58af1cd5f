"""Tests for JSON and CSV payload parsing. The malformed payloads are synthetic."""

import csv
import io
import json
import random

from rosterlake.functions.payloads import parse_json_objects
from rosterlake.operators.records import parse_csv_records, json_records, expand_fields


def make_replies(spark, *bodies):
    return spark.createDataFrame(
        list(enumerate(bodies)), "reply_id bigint, body string"
    )


def parse_bodies(spark, *bodies):
    return [
        row[0]
        for row in make_replies(spark, *bodies)
        .select(parse_json_objects("body"))
        .collect()
    ]


def test_json_values_preserve_original_text(spark):
    body = r' [{"a": 1.50, "b": -0, "c": 1E+2, "d": true, "e": null, "f": "x\": 1, é"}, {}] '
    expected = {
        "a": "1.50",
        "b": "-0",
        "c": "1E+2",
        "d": "true",
        "e": None,
        "f": 'x": 1, é',
    }
    assert parse_bodies(spark, body, "[]") == [[expected, {}], []]


def test_duplicate_json_keys_keep_last_value(spark):
    assert parse_bodies(spark, '[{"a": 1, "b": 2, "a": 3, "b": null}]') == [
        [{"a": "3", "b": None}]
    ]


def test_only_valid_arrays_of_flat_objects_are_parsed(spark):
    bodies = [
        '[{"a": 1}] x',
        '[{"a": 1},]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": [1]}]',
        '[{"a": "line\nbreak"}]',
        '[{"a": 1}, null]',
        '{"a": 1}',
        "",
        None,
    ]
    assert parse_bodies(spark, *bodies) == [None] * len(bodies)


def test_large_payload_is_parsed_without_truncation(spark):
    objects = [{"gamePk": index, "note": '"\\' * 3} for index in range(20_000)]
    objects.append({"note": "\n" * 100_000})
    records_df = json_records(
        make_replies(spark, json.dumps(objects)), normalise_keys=True
    )
    stats_df = records_df.selectExpr(
        "max(position)", "count(fields.game_pk)", "max(length(fields.note))"
    )
    assert tuple(stats_df.first()) == (20_001, 20_000, 100_000)


def test_normalised_key_collisions_are_detected_per_object(spark):
    bodies = ['[{"2B": 1}, {"3B": 2}]', '[{"x": 1}, {"2B": 1, "3B": 2}]', "[]", "oops"]
    rows = json_records(make_replies(spark, *bodies), normalise_keys=True).collect()
    assert [(row.reply_id, row.position, row.problem, row.fields) for row in rows] == [
        (0, 1, None, {"_b": "1"}),
        (0, 2, None, {"_b": "2"}),
        (1, None, "clashing_keys", None),
        (2, None, "empty", None),
        (3, None, "failed", None),
    ]
    assert rows[2].clashing_names == ["_b"]


def test_fields_with_invalid_or_conflicting_names_are_kept_in_map(spark):
    fields = {"": 0, "Note": 1, "a.b": 2, "note": 3, "reply_id": 4, "used": 5, "z": 6}
    records_df = json_records(
        make_replies(spark, json.dumps([fields])), normalise_keys=False
    )
    assert expand_fields(
        records_df.select("reply_id", "fields"), used=["used"]
    ).first().asDict() == {
        "reply_id": 0,
        "Note": "1",
        "a.b": "2",
        "z": "6",
        "other_fields": {"": "0", "note": "3", "reply_id": "4"},
    }


def test_all_keys_expand_to_columns_in_wide_schema(spark):
    objects = [{f"a{n:03}": n for n in range(600)}, {"day_night": "day"}]
    records_df = json_records(
        make_replies(spark, json.dumps(objects)), normalise_keys=False
    )
    expanded_df = expand_fields(records_df.select("fields"), used=["used"])
    assert len(expanded_df.columns) == 601
    assert [row.day_night for row in expanded_df.select("day_night").collect()] == [
        None,
        "day",
    ]


def test_csv_parser_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('ab ,"é\\', k=4)) for _ in range(3)] for _ in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["A", "B b", "3"], *records])
    rows = parse_csv_records(
        spark.createDataFrame([(buffer.getvalue(),)], "csv_text string")
    ).collect()
    assert [row.fields for row in rows] == [
        dict(zip(["a", "b_b", "_3"], record)) for record in records
    ]


def test_csv_parser_pads_short_records_and_rejects_malformed_records(spark):
    csv_text = 'id,Name,NAME\n\n1\r\n2,"N/A",second\n3,a,b,c\n4,"open\n5, x ,'
    rows = parse_csv_records(
        spark.createDataFrame([(csv_text,)], "csv_text string")
    ).collect()
    assert [(row.position, row.problem, row.fields) for row in rows] == [
        (1, None, {"id": "1", "name": None}),
        (2, None, {"id": "2", "name": None}),
        (3, "too_many_fields", None),
        (4, "unclosed_quote", None),
        (5, None, {"id": "5", "name": " x "}),
    ]
