"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
toxicity ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
including extra columns of any name. Every stage treats null text as empty, processes text without
truncation, allows nulls in other columns, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from rosterlake.llm import pieces, pii, toxicity
from rosterlake.llm.decontamination import drop_contaminated
from rosterlake.llm.jobs import SEED, read_table
from rosterlake.llm.simhash import drop_near_duplicates
from rosterlake.sources.scratch import Scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Identical texts get the same result. If either class has no labelled documents, all are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single copy of the row with the lowest id.

    Texts with no words form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Identical texts get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return pii.redact(docs).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ``n_tokens`` and ``lossless``.

    Duplicate rows get the same token ids. Existing columns with these names are overwritten.
    """
    return pieces.encode(docs, seed=SEED).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        scratch.release(keep_last=1)
    return docs
