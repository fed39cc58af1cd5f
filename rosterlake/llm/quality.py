"""Quality filtering with two fixed rules, followed by outlier detection per language and source.

Each text gets a feature vector of statistics, transformed to be approximately normal. The center
and covariance are estimated robustly for each language and source, so low-quality texts do not
widen the accepted range. A text is rejected if its Mahalanobis distance exceeds a threshold.
"""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

from rosterlake.llm import robust
from rosterlake.llm.batches import with_arrow_columns
from rosterlake.llm.columns import (
    left_join_by_key,
    group_key,
    unique_column_name,
    encode_utf8,
)
from rosterlake.operators.joins import lookup
from rosterlake.sources.scratch import Scratch, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION_AND_DIGITS = (string.punctuation + string.digits).encode()
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Maps each feature expression to its minimum standard deviation. Proportions use the arcsine
# square root transform to stabilize their variance. The floors reflect the effect of one stray
# symbol, heading or duplicate line on a short, otherwise clean text.
_FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_marks / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts named in ``STATISTICS``; they are all 0 for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts
    words covered by a repeated trigram. ``n_marks`` counts ASCII digits and punctuation.
    """

    def compute_batch(texts: pa.Array) -> list[tuple[int, ...]]:
        return list(zip(*map(_compute_statistics, texts.to_pylist())))

    return with_arrow_columns(
        docs,
        compute_batch,
        ", ".join(f"{name} long" for name in STATISTICS),
        encode_utf8(),
    )


def with_quality_verdict(
    stats_df: DataFrame, confidence: float = 0.9999, prior_rows: int = 50
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of ``with_statistics``.

    The input is read twice, so materialize it first, dropping the text column if it is not needed.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or too many repeated words. It then gets a null distance and is excluded from fitting.
    Any other text is kept if its distance from the estimate for its ``lang`` and ``source`` is at
    or below the threshold given by the chi-square quantile at ``confidence``.

    Feature vectors are deduplicated so that duplicate texts and rows cannot dominate a group. To
    stabilize small groups, each estimate is shrunk toward the language-level estimate, weighted as
    ``prior_rows`` additional rows. A null language or source is treated as a regular value.
    Existing output columns are overwritten, and empty input produces empty output.
    """
    is_repetitive_sql = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    base_failed = expr(f"n_words < {MIN_WORDS} OR {is_repetitive_sql}")
    group = group_key("lang", "source")
    features = stats_df.filter(~base_failed).select(
        group_key("lang").alias("language"),
        group.alias("group"),
        array(*map(expr, _FEATURE_STDDEV_FLOORS)).alias("vector"),
    )
    with Scratch(stats_df.sparkSession) as scratch:
        models = _fit_group_models(scratch.materialize(features.distinct()), prior_rows)

    model_col = unique_column_name(stats_df, "fit")
    model_lookup = models.select(
        col("group").alias("key"), struct("center", "whitening").alias(model_col)
    )
    squared_distance = robust.squared_mahalanobis_distance(
        list(_FEATURE_STDDEV_FLOORS), f"{model_col}.center", f"{model_col}.whitening"
    )
    max_distance = (
        robust.chi_square_quantile(confidence, len(_FEATURE_STDDEV_FLOORS)) ** 0.5
    )
    return (
        left_join_by_key(stats_df, group, model_lookup)
        .withColumns(
            {
                "base_failed": base_failed,
                "distance": when(~base_failed, sqrt(squared_distance)),
            }
        )
        .withColumn("kept", coalesce(col("distance") <= max_distance, lit(False)))
        .drop(model_col)
    )


def _fit_group_models(features: DataFrame, prior_rows: int) -> DataFrame:
    """Fit ``center`` and ``whitening`` per ``group``, with shrinkage toward the language prior."""
    both_levels = features.select(
        explode(array("language", "group")).alias("group"), "vector"
    )
    models = robust.minimum_covariance_determinant(
        both_levels, list(_FEATURE_STDDEV_FLOORS.values())
    )
    priors = models.selectExpr("group AS language", "struct(center, scatter) AS prior")
    weight = col("rows") / (col("rows") + prior_rows)

    def shrink_to_prior(name: str) -> Column:
        shrunk = zip_with(
            name,
            f"prior.{name}",
            lambda estimate, prior: prior + weight * (estimate - prior),
        )
        return shrunk.alias(name)

    group_models = features.select("language", "group").distinct().join(models, "group")
    with_priors = lookup(group_models, priors, ["language"])
    shrunk_models = with_priors.select(
        "group", shrink_to_prior("center"), shrink_to_prior("scatter")
    )
    return materialize(robust.with_whitening(shrunk_models).drop("scatter"))


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols, n_capitals, n_marks = (
        len(text) - len(text.translate(None, chars))
        for chars in (_SYMBOLS, _CAPITALS, _PUNCTUATION_AND_DIGITS)
    )
    word_chars = len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
    repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        *repeat_counts,
        len(lines),
        n_capitals,
        n_marks,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
