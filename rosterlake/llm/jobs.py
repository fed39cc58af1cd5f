"""Jobs that run each operator on a full table in a data directory, with production settings.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rosterlake.llm import pieces, pii, toxicity
from rosterlake.llm.archive import Archive, build_capture_index
from rosterlake.llm.columns import encode_utf8
from rosterlake.llm.decontamination import with_leaks
from rosterlake.llm.extraction import with_main_text
from rosterlake.llm.quality import with_quality_verdict, with_statistics
from rosterlake.llm.sharding import assign_shards, write_shards
from rosterlake.llm.simhash import with_duplicate_group
from rosterlake.llm.warc import build_page_records, read_warc, write_warc
from rosterlake.sources.parallelism import ensure_parallelism
from rosterlake.sources.scratch import Scratch, materialize, create_scratch_folder

SHARDS = 40
SEED = 1

# Placeholder: WARC records require a fetch timestamp, but the input pages have none.
UNKNOWN_FETCH_TIME = datetime(1970, 1, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC, store them in a content-addressed archive and index the restored records."""
    archive = Archive(spark, archive_dir or create_scratch_folder(spark))
    with Scratch(spark) as scratch:
        warc_dir = f"{scratch.folder()}/warc"
        write_warc(
            build_page_records(
                read_table(spark, data_dir, "pages"), UNKNOWN_FETCH_TIME
            ),
            warc_dir,
        )
        archive.store(read_warc(spark, warc_dir))
    return build_capture_index(archive.records())


def mixed_shards(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write documents to shards with equal row counts and data mixture, and return a manifest."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"), SHARDS, SEED)
    return write_shards(
        sharded_df, shard_dir or f"{create_scratch_folder(spark)}/shards"
    ).select(
        "doc_id",
        (length(encode_utf8()).cast("long") + 16).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(ensure_parallelism(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with merge dropout and report whether it decodes losslessly."""
    encoded_df = pieces.encode(_read_documents(spark, data_dir), seed=SEED)
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "lossless")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    grouped_df = with_duplicate_group(_read_documents(spark, data_dir))
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return grouped_df.select("doc_id", fingerprint, "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier test."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    stats_df = materialize(
        with_statistics(_read_documents(spark, data_dir)).drop("text")
    )
    verdicts_df = with_quality_verdict(stats_df)
    return verdicts_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its seed spans, and all its spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    count_cols = [
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS
    ]
    return pii.with_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *count_cols[:-1],
        sha2(serialize_spans(filter_spans(*pii.SEED_REGEXES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
        count_cols[-1],
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matched items and spans."""
    leaks_df = with_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% ``held_out`` labels."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


JOBS = {
    job.__name__: job
    for job in (
        archived_pages,
        mixed_shards,
        page_texts,
        dropout_tokens,
        near_duplicate_groups,
        quality_verdicts,
        personal_data_spans,
        benchmark_leaks,
        toxicity_scores,
    )
}
