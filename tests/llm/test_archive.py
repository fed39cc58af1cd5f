"""Exact round-trip tests for WARC files and the content-addressed archive.

All pages, records and corrupted inputs are synthetic.
"""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime
from itertools import product

import pytest

from rosterlake.llm.archive import Archive, build_capture_index
from rosterlake.llm.warc import (
    build_page_records,
    read_warc,
    serialize_record,
    write_warc,
)
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import collect_row_multiset

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "file string, position long, head binary, payload binary"
NOON = datetime(2024, 5, 1, 12)
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0"


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def record(block, *fields):
    header_lines = [b"WARC/1.0", *fields, b"content-length:  %d" % len(block)]
    return b"\r\n".join(header_lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_archive(spark, base_dir, pages, **options):
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    write_warc(build_page_records(pages_df, NOON, **options), f"{base_dir}/warc")
    archive = Archive(spark, f"{base_dir}/archive")
    archive.store(read_warc(spark, f"{base_dir}/warc"))
    return archive


def test_page_round_trip_deduplicates_payloads(spark, tmp_path):
    long_text = generate_prose(1, 200_000)
    pages = [
        (1, "http://a.example/", WARC_LIKE_PAYLOAD),
        (3, "http://b.example/\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
        (None, None, WARC_LIKE_PAYLOAD),
        (4, None, None),
        (5, "http://c.example/", ""),
        *[(6, "http://d.example/", long_text)] * 2,
    ]
    archive = make_archive(spark, tmp_path, pages)
    size_and_digest = len(WARC_LIKE_PAYLOAD.encode()), digest(WARC_LIKE_PAYLOAD)
    assert collect_row_multiset(
        build_capture_index(archive.records()).drop("url", "record_id")
    ) == {
        (1, *size_and_digest, "revisit", 3): 1,
        (3, *size_and_digest, "response", None): 1,
        (None, *size_and_digest, "revisit", 3): 1,
        (4, 0, digest(""), "revisit", 5): 1,
        (5, 0, digest(""), "response", None): 1,
        (6, len(long_text), digest(long_text), "response", None): 2,
    }
    assert archive.payloads().count() == 3
    assert collect_row_multiset(archive.heads(), "digest_agrees") == {
        (True,): 4,
        (None,): 3,
    }


def test_small_payloads_do_not_produce_revisit_records(spark):
    pages_df = spark.createDataFrame(
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGE_SCHEMA
    )
    index_df = build_capture_index(
        build_page_records(pages_df, NOON, min_revisit_bytes=3)
    )
    references = dict(index_df.select("page_id", "refers_to").collect())
    assert references == {0: None, 1: None, 2: 3, 3: None}


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        build_capture_index(make_archive(spark, tmp_path, []).records()).collect() == []
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages = [(1, "u", "small"), (2, "v", "a" * (1 << 24)), (3, "w", "last")]
    records_df = (
        build_page_records(spark.createDataFrame(pages, PAGE_SCHEMA), NOON)
        .orderBy("head")
        .coalesce(1)
    )
    write_warc(records_df, str(tmp_path / "warc"))
    (warc_path,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining_bytes = warc_path.read_bytes()
    members = []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining_bytes))
        remaining_bytes = decompressor.unused_data
    expected = [
        content for (content,) in records_df.select(serialize_record()).collect()
    ]
    assert list(filter(None, members)) == expected
    assert read_warc(spark, str(warc_path)).count() == 3


def test_external_warc_files_are_restored_byte_for_byte(spark, tmp_path):
    content_type_header = b"Content-Type: application/http"
    body = bytes(range(256))
    originals = {
        "plain.warc": record(
            b"software: x", b"WARC-Type: warcinfo", b"X-Note: \xff\r\n folded"
        )
        + record(
            b"HTTP/1.0 200 OK\nDate: then\n\n" + body,
            b"WARC-Type: response",
            content_type_header,
        ),
        "whole.warc.gz": record(b"")
        + record(
            b"HTTP/1.1 200 OK\r\n\r\n" + body,
            b"WARC-Type: response",
            b"WARC-Payload-Digest: sha1:" + b"A" * 32,
            content_type_header,
        ),
    }
    (tmp_path / "in").mkdir()
    for name, content in originals.items():
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(content) if ".gz" in name else content
        )

    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store(read_warc(spark, str(tmp_path / "in")))
    restored = dict.fromkeys(originals, b"")
    sorted_df = archive.records().orderBy("position")
    for warc_path, content in sorted_df.select("file", serialize_record()).collect():
        restored[warc_path.rpartition("/")[2]] += content
    assert restored == originals
    payloads = sorted(row.payload for row in archive.payloads().collect())
    assert payloads == [b"", body, b"software: x"]
    assert archive.heads().filter("NOT digest_agrees").count() == 1


def test_incremental_store_adds_only_new_records_and_payloads(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    (tmp_path / "in").mkdir()
    for name, payloads in {
        "a": [b"old", b"old"],
        "b": [b"new", b"old", b"new"],
    }.items():
        (tmp_path / "in" / name).write_bytes(b"".join(map(record, payloads)))
        archive.store(read_warc(spark, str(tmp_path / "in")))
    assert collect_row_multiset(archive.payloads(), "payload") == {
        (b"old",): 1,
        (b"new",): 1,
    }
    assert collect_row_multiset(archive.records(), "payload") == {
        (b"old",): 3,
        (b"new",): 2,
    }


def test_deduplicates_payloads_for_duplicate_rows_and_null_locations(spark, tmp_path):
    rows = [
        *[("a", 0, b"head", b"twice")] * 2,
        (None, None, b"one", None),
        (None, None, None, b""),
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    conflicting_columns = [
        f"0 AS {name}" for name in ("address", "place", "count", "first")
    ]
    archive.store(
        spark.createDataFrame(rows, RECORD_SCHEMA).selectExpr("*", *conflicting_columns)
    )
    assert collect_row_multiset(archive.payloads(), "payload") == {
        (b"twice",): 1,
        (b"",): 1,
    }
    restored = collect_row_multiset(archive.records(), "head", "payload")
    assert restored == {(b"head", b"twice"): 2, (b"one", b""): 1, (None, b""): 1}


def test_verifies_declared_digests_across_algorithms_and_encodings(spark, tmp_path):
    expected = {b"md5:" + hashlib.md5(b"body").hexdigest().encode(): None}
    for algorithm, payload in product(
        ("sha1", "sha256", "SHA-256"), (b"body", b"other")
    ):
        raw_digest = hashlib.new(algorithm.lower().replace("-", ""), payload).digest()
        for encoded in (
            raw_digest.hex().encode(),
            base64.b32encode(raw_digest),
            base64.b32encode(raw_digest).strip(b"="),
        ):
            expected[b"%s:%s" % (algorithm.encode(), encoded)] = payload == b"body"
    rows = [
        (
            "a",
            position,
            record(
                b"", b"WARC-Type: resource", b"WARC-Payload-Digest: " + declared_digest
            ),
            b"body",
        )
        for position, declared_digest in enumerate(expected)
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store(spark.createDataFrame(rows, RECORD_SCHEMA))
    actual = [
        row.digest_agrees for row in archive.heads().orderBy("position").collect()
    ]
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    "content", [record(b"whole")[:-6], b"<html>", b"WARC/1.0\r\nA: b\r\n\r\n"]
)
def test_malformed_file_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc is not a sound WARC file"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("change", ["binary('altered')", "binary(NULL)"])
def test_corrupted_payload_raises_error(spark, tmp_path, monkeypatch, change):
    archive = make_archive(spark, tmp_path, [(1, "u", "sound")])
    corrupted_df = archive.payloads().selectExpr("address", f"{change} AS payload")
    monkeypatch.setattr(archive, "payloads", lambda: corrupted_df)
    with pytest.raises(Exception, match="no sound payload"):
        archive.records().collect()
