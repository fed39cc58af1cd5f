"""Build WARC 1.1 records from pages, and read and write WARC files.

A record is a row with two binary columns. ``head`` holds the raw WARC header and, for an HTTP
message, the raw HTTP header. ``payload`` holds the rest of the record's content block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    get,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

from rosterlake.llm.batches import with_arrow_columns
from rosterlake.llm.columns import bind_once, encode_utf8
from rosterlake.operators.joins import lookup
from rosterlake.sources import files
from rosterlake.sources.scratch import materialize

RECORD_END = b"\r\n\r\n"

# The RFC 4648 Base32 alphabet, and the digits that Spark's conv() uses for base 32.
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLOCK_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20


def build_page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record per row from ``page_id``, ``url`` and ``html``, ignoring other columns.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id, then URL, becomes a ``response`` and the others become ``revisit`` records that refer to it
    and have no payload. Nulls sort first, and duplicate rows produce duplicate records. Null html
    gives an empty payload, a null id omits ``Page-ID``, and a null URL becomes ``about:blank``.
    """
    fetches = (
        pages.select(
            "page_id", _target_uri().alias("uri"), encode_utf8("html").alias("payload")
        )
        .withColumn("address", unhex(sha2("payload", 256)))
        .select(struct("page_id", "uri").alias("page"), "address", "payload")
    )
    originals = materialize(
        fetches.filter(length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page").alias("original"), count("*").alias("fetches"))
        .filter("fetches > 1")
    )
    is_revisit = col("original").isNotNull() & (col("original") != col("page"))
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    date = lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page", date),
        "WARC-Date": date,
        "WARC-Target-URI": col("page.uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(payload),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    head = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    return lookup(fetches, originals, ["address"]).select(
        head.cast("binary").alias("head"), payload.alias("payload")
    )


def write_warc(records: DataFrame, path: str, level: int = 3) -> None:
    """Write records to ``.warc.gz`` files in a new directory, one gzip member per record.

    Uses Spark's text writer so that any Hadoop file system works and failed attempts leave no
    partial output. The writer appends a line separator to every row, so each member's trailing NUL
    byte is stripped and then restored by using NUL as the separator.
    """

    def compress(blocks: pa.Array) -> list[list[bytes]]:
        members = (gzip.compress(block, level, mtime=0) for block in blocks.to_pylist())
        empty_member = gzip.compress(b"", mtime=0)
        return [
            [
                (member + empty_member if member[-1] else member)[:-1]
                for member in members
            ]
        ]

    members = with_arrow_columns(records, compress, "member binary", serialize_record())
    members.select(col("member").cast("string")).write.text(path, "none", lineSep="\0")
    spark = records.sparkSession
    for name in files.list_child_names(spark, path):
        if name.endswith(".txt"):
            files.rename(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, with their source ``file`` and ``position``.

    Each task holds a raw file in memory and decompresses it record by record. A malformed or
    truncated record fails the job with the file name instead of being silently dropped.
    """
    raw_files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "file string, position long, head binary, payload binary"
    return raw_files.mapInArrow(_parse_files, schema)


def serialize_record() -> Column:
    """Serialize a record to its uncompressed WARC bytes."""
    parts = [coalesce(col(name), lit(b"")) for name in ("head", "payload")]
    return concat(*parts, lit(RECORD_END))


def header_field(name: str) -> Column:
    """Extract a WARC header field's value from ``head``, or null if the field is missing."""
    header = substring_index(col("head").cast("string"), "\r\n\r\n", 1)
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return get(regexp_extract_all(header, lit(pattern)), 0)


def sha1_base32(content: Column) -> Column:
    """Compute a SHA-1 digest in WARC format: 32 uppercase Base32 characters."""
    return hex_to_base32(sha1(content), 160)


def hex_to_base32(hex_digest: Column, bits: int) -> Column:
    """Convert a hex digest of the given bit length to uppercase, unpadded Base32."""
    starts = range(1, bits // 4 + 1, 10)

    def to_base32_digits(padded_hex: Column) -> Column:
        chunks = (substring(padded_hex, start, 10) for start in starts)
        return concat(*[lpad(conv(chunk, 16, 32), 8, "0") for chunk in chunks])

    digits = bind_once(rpad(hex_digest, 10 * len(starts), "0"), to_base32_digits)
    return translate(substring(digits, 1, -(-bits // 5)), _BASE32_DIGITS, _BASE32)


def _target_uri() -> Column:
    """Return the URL with CR and LF percent-encoded so they cannot terminate the header line."""
    uri = coalesce(col("url").cast("string"), lit("about:blank"))
    return replace(replace(uri, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))


def _record_id(page_col: str, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(concat(to_json(page_col), F.hex("address"), date))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for position, (head, payload) in enumerate(
                    _parse_records(content.as_buffer())
                ):
                    rows.append(
                        dict(file=path, position=position, head=head, payload=payload)
                    )
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, OSError) as error:
                raise ValueError(f"{path} is not a sound WARC file: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _parse_records(content: pa.Buffer) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload, using only Content-Length to find record boundaries."""
    compression = "gzip" if content[:2].to_pybytes() == _GZIP_MAGIC else None
    stream = io.BufferedReader(pa.input_stream(content, compression), 1 << 16)
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record does not start with the format's version")
        lines = [version_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _BLOCK_LENGTH.search(header)):
            raise ValueError("a record states no length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end at its stated length")
        blank_line = (
            _BLANK_LINE.search(block) if _HTTP_CONTENT_TYPE.search(header) else None
        )
        payload_start = blank_line.end() if blank_line else 0
        yield header + block[:payload_start], block[payload_start:]
