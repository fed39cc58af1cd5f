"""A content-addressed archive of WARC records.

``payloads`` stores deduplicated payloads keyed by SHA-256. ``heads`` stores each record's raw
header bytes, source file and position, and the content address of its payload. Joining the two
tables reconstructs the original records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    struct,
    substring_index,
    translate,
    unhex,
    upper,
    when,
)
from pyspark.sql.types import StructType

from rosterlake.llm.columns import bind_once
from rosterlake.llm.warc import hex_to_base32, header_field, sha1_base32
from rosterlake.operators.joins import lookup
from rosterlake.sources.lake import Lake
from rosterlake.sources.scratch import Scratch, materialize

_HEADERS_SCHEMA = (
    "file string, position long, head binary, address binary, digest_agrees boolean"
)
_PAYLOADS_SCHEMA = "address binary, payload binary"


class Archive:
    """A content-addressed WARC archive stored under one directory."""

    def __init__(self, spark: SparkSession, archive_dir: str):
        self.spark = spark
        self._lake = Lake(spark, archive_dir)

    def store(self, records_df: DataFrame) -> None:
        """Append records from ``read_warc``, skipping any (file, position) already archived.

        Addresses are computed from the payload bytes, never taken from a header. A record with an
        incorrect declared SHA-1 or SHA-256 is stored as is, with ``digest_agrees`` set to false.
        Identical records and duplicate rows are all kept and share one payload. Records with a
        null file or position are always appended, null payloads are treated as empty, and extra
        columns are ignored. Payloads are written before the headers that reference them, so an
        interrupted run is safe to retry.
        """
        payload = coalesce(col("payload"), lit(b""))
        hashed_df = records_df.select(
            "file",
            "position",
            "head",
            payload.alias("payload"),
            _content_address(payload).alias("address"),
        )
        location = struct("file", "position")
        with Scratch(self.spark) as scratch:
            checked_df = hashed_df.withColumn("digest_agrees", _digest_matches())
            headers_df = scratch.materialize(checked_df.drop("payload"))

            # Pick one occurrence of each duplicate payload without shuffling the payload bytes.
            existing_df = self.payloads().select("address", lit(None).alias("place"))
            duplicates_df, metrics = scratch.measured(
                headers_df.select("address", location.alias("place"))
                .union(existing_df)
                .groupBy("address", "place")
                .count()
                .groupBy("address")
                .agg(
                    expr("min(struct(place, count)) AS first"),
                    expr("sum(count) AS times"),
                )
                .filter("times > 1"),
                ties=expr("count_if(first.count > 1)"),
            )
            is_first = isnull("first") | (col("first.place") == location)
            new_payloads_df = lookup(hashed_df, duplicates_df, ["address"]).filter(
                is_first
            )
            if metrics["ties"]:
                new_payloads_df = new_payloads_df.dropDuplicates(["address"])
            self._append(new_payloads_df.select("address", "payload"), "payloads")
            self._append(
                headers_df.join(self.heads(), ["file", "position"], "left_anti"),
                "heads",
            )

    def heads(self) -> DataFrame:
        return self._lake.read("heads", StructType.fromDDL(_HEADERS_SCHEMA))

    def payloads(self) -> DataFrame:
        return self._lake.read("payloads", StructType.fromDDL(_PAYLOADS_SCHEMA))

    def records(self) -> DataFrame:
        """Return the stored records. Evaluation fails on a missing payload or hash mismatch."""
        is_valid = _content_address(col("payload")) == col("address")
        checked_df = self.payloads().withColumn("sound", is_valid)
        error_message = concat(
            lit("the archive has no sound payload "), F.hex("address")
        )
        payload = when(col("sound"), col("payload")).otherwise(
            raise_error(error_message)
        )
        return lookup(self.heads(), checked_df, ["address"]).select(
            "file", "position", "head", payload.alias("payload")
        )

    def _append(self, df: DataFrame, table_name: str) -> None:
        df.write.parquet(self._lake.path(table_name), mode="append", compression="zstd")


def build_capture_index(records_df: DataFrame) -> DataFrame:
    """Index each record's page id, type and URL with the size and SHA-1 of its full payload.

    Size and digest are computed from the payload bytes. A revisit record inherits both from the
    original record, whose page id becomes ``refers_to``. All three are null if the original is
    not in the input.
    """
    index_df = materialize(
        records_df.select(
            header_field("Page-ID").try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(col("payload")).alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals_df = index_df.filter(~is_revisit).selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits_df = index_df.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_df = lookup(revisits_df, originals_df.distinct(), ["original_id"])
    return resolved_df.unionByName(
        index_df.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "record_id",
    )


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _digest_matches() -> Column:
    """Check the payload against the digest declared in the WARC header.

    Returns null for revisits, whose payload is stored elsewhere, and for records with no declared
    SHA-1 or SHA-256.
    """

    def verify_digest(declared_digest: Column) -> Column:
        def matches_hash(hex_digest: Column, bits: int) -> Column:
            expected = substring_index(declared_digest, ":", -1)
            return bind_once(
                hex_digest,
                lambda actual: expected.isin(
                    upper(actual), hex_to_base32(actual, bits)
                ),
            )

        sha1_check = when(
            declared_digest.startswith("SHA1:"), matches_hash(sha1("payload"), 160)
        )
        return sha1_check.when(
            declared_digest.startswith("SHA256:"),
            matches_hash(sha2("payload", 256), 256),
        )

    declared_digest = translate(upper(header_field("WARC-Payload-Digest")), "-= \t", "")
    return when(
        header_field("WARC-Type") != "revisit",
        bind_once(declared_digest, verify_digest),
    )
