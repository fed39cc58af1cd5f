"""Compression-based toxicity classification using two Zstandard dictionaries.

One dictionary is trained on toxic text and the other on ordinary text. Each short sliding window of
a document is compressed with both. Bytes saved by the toxic dictionary above a calibrated threshold
count as evidence, which is discounted for length and mapped to a probability by a logistic curve.
The highest-scoring run of consecutive windows gets a separate, undiscounted probability, so
surrounding clean text cannot dilute a toxic passage. The score is the maximum of the two.

Toxic text consists mostly of ordinary words, so Zstandard's built-in, frequency-based trainer fills
both dictionaries with those words and any difference is noise. This module builds the dictionaries
from class-discriminative fragments instead. The ordinary dictionary also includes the benign
substrings of toxic fragments, so matching one of those substrings yields no savings.
"""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    ln,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlake.llm.batches import (
    SPACE,
    TextNormalizer,
    to_code_points,
    decode_utf8,
    sizes_to_offsets,
    with_arrow_columns,
)
from rosterlake.llm.columns import bind_once, unique_column_name, encode_utf8
from rosterlake.operators.joins import lookup
from rosterlake.operators.latest import top_n_per_key
from rosterlake.sources.scratch import Scratch

TOXICITY_THRESHOLD = 0.3

# Zstandard doesn't entropy-code literals in windows this short, so only matches affect the size.
_WINDOW_BYTES = 60
_STRIDE_BYTES = 46
_MIN_MATCH = 6
_MAX_FRAGMENT_LENGTH = 14

# Pads a short word and its two spaces to the minimum match length. Normalization never emits it.
_WORD_PAD_BYTE = ord("_")

# Keeps every window compressible. Incompressible windows are stored raw, which hides small savings.
_PADDING = bytes(20)

# Calibration search grid: bytes a window must save, and the length discount per window.
_THRESHOLDS = range(5)
_DISCOUNTS = (0, 0.001, 0.003, 0.01, 0.03, 0.1)

# A run spans a long paragraph and must stand out from the random matches in about 20,000 words.
_RUN_WINDOWS = 32
_LONG_TEXT_WINDOWS = 3000

_NUM_FOLDS = 4
_SHINGLE_WORDS = 5
_SHINGLE_HASHES = 3
_MIN_ENRICHMENT = 8
_MIN_LOG_LIKELIHOOD_RATIO = 8
_FRAGMENTS_PER_CLASS = 4000


class CompressionDictionaries(NamedTuple):
    """Raw content of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes = b""
    ordinary: bytes = b""

    def evidence(
        self, normalized_texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's total and best-run bytes saved above each threshold, and window count."""
        windows = [
            text[start : start + _WINDOW_BYTES] + _PADDING
            for text in normalized_texts
            for start in range(0, len(text), _STRIDE_BYTES)
        ]
        bytes_saved = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        window_counts = np.array(
            [-(-len(text) // _STRIDE_BYTES) for text in normalized_texts]
        )
        excess_savings = np.maximum(bytes_saved[:, None] - _THRESHOLDS, 0)
        offsets = sizes_to_offsets(window_counts)
        prefix_sums = np.pad(excess_savings.cumsum(axis=0), ((1, 0), (0, 0)))
        run_ends = np.minimum(
            np.arange(len(windows)) + _RUN_WINDOWS,
            np.repeat(offsets[1:], window_counts),
        )
        max_run_savings = np.maximum.reduceat(
            prefix_sums[run_ends] - prefix_sums[:-1], offsets[:-1]
        )
        return np.diff(prefix_sums[offsets], axis=0), max_run_savings, window_counts


class CalibrationCurve(NamedTuple):
    """Logistic curve that maps evidence to a probability. The default curve always returns 0."""

    threshold: int = 0
    discount: float = 0.0
    intercept: float = -np.inf
    slope: float = 0.0

    def chances(self, evidence: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        strength = _evidence_strength(
            evidence[:, self.threshold], window_counts, self.discount
        )
        return _sigmoid(self.intercept + self.slope * strength)


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and calibration curves. The default model scores every text 0."""

    dictionaries: CompressionDictionaries = CompressionDictionaries()
    whole: CalibrationCurve = CalibrationCurve()
    run: CalibrationCurve = CalibrationCurve()

    def scores(self, normalized_texts: list[bytes]) -> np.ndarray:
        doc_evidence, run_evidence, window_counts = self.dictionaries.evidence(
            normalized_texts
        )
        return np.maximum(
            self.whole.chances(doc_evidence, window_counts),
            self.run.chances(run_evidence, window_counts),
        )


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = 3000
) -> ToxicityModel:
    """Train a model on documents joined by ``doc_id`` to their ``toxic`` label (1 or 0).

    Up to ``max_examples`` documents per class are sampled by ID hash and used without truncation.
    Null IDs, texts and labels are skipped, an ID with conflicting labels is treated as toxic, and
    exact and near duplicates are reduced to one example. If either class has no examples, the
    returned model scores every text 0. Other columns are ignored.

    Calibration uses out-of-fold scores, from dictionaries trained without the scored example.
    """
    with Scratch(docs.sparkSession) as scratch:
        valid_labels, label_metrics = scratch.measured(
            labels.filter("int(toxic) IN (0, 1)")
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(expr("max(int(toxic)) AS toxic")),
            rate=avg("toxic"),
        )
        sample = _drop_near_duplicate_examples(
            _sample_examples(docs, valid_labels, max_examples), scratch
        )
        examples, sample_metrics = scratch.measured(sample, rate=avg("toxic"))
        if sample_metrics["rate"] in (None, 0, 1):
            return ToxicityModel()
        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            _score_fragments(examples, scratch), scratch
        )
        scored_examples = _cross_validate(examples, fold_dictionaries)
    return ToxicityModel(
        final_dictionaries, *_calibrate(scored_examples, label_metrics["rate"])
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that a text, or a passage in it, is toxic.

    The score depends only on the text, so identical texts score the same. Null and empty texts get
    the zero-evidence baseline score. Empty input gives empty output.
    """
    normalizer = TextNormalizer()

    def compute_scores(texts: pa.Array) -> list[np.ndarray]:
        return [model.scores(_normalize_texts(texts, normalizer))]

    return with_arrow_columns(
        docs, compute_scores, f"{output_col} double", encode_utf8()
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        with_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _normalize_texts(texts: pa.Array, normalizer: TextNormalizer) -> list[bytes]:
    """Normalize to lowercase words, surrounded by spaces and padded to the minimum match length."""
    normalized = (
        normalizer(to_code_points(f"{text} "))[0] for text in decode_utf8(texts)
    )
    return [
        _pad_short_words(b" " + code_points.tobytes().decode("utf-32-le").encode())
        for code_points in normalized
    ]


def _pad_short_words(text: bytes) -> bytes:
    text_bytes = np.frombuffer(text, np.uint8)
    space_indices = np.flatnonzero(text_bytes == SPACE)
    pad_lengths = np.maximum(_MIN_MATCH - 1 - np.diff(space_indices), 0)
    return np.insert(
        text_bytes, np.repeat(space_indices[1:], pad_lengths), _WORD_PAD_BYTE
    ).tobytes()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample each class into ``doc_id``, ``toxic``, normalized text (``folded``) and CV ``fold``."""
    sort_keys = xxhash64("doc_id"), "doc_id"
    toxic, ordinary = (
        labels.filter(f"toxic = {label}").orderBy(*sort_keys).limit(max_per_class)
        for label in (1, 0)
    )
    sampled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(toxic.union(ordinary)), "doc_id")
    )
    normalizer = TextNormalizer()
    return with_arrow_columns(
        top_n_per_key(sampled_docs, ["doc_id"], ["text"], 1),
        lambda texts: [_normalize_texts(texts, normalizer)],
        "folded string",
        encode_utf8(),
    ).selectExpr(
        "doc_id", "toxic", "folded", f"pmod(xxhash64(folded), {_NUM_FOLDS}) AS fold"
    )


def _drop_near_duplicate_examples(sample: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop near duplicates, which would make their rare words look typical of their class.

    Near duplicates usually share MinHash values, so an example is kept only if it has the smallest
    ``doc_id`` in its class for each of its MinHash values.
    """

    def compute_minhashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        shingles = transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )
        seeds = lit(list(range(_SHINGLE_HASHES)))
        return bind_once(
            shingles,
            lambda hashes: transform(
                seeds,
                lambda seed: array_min(transform(hashes, lambda h: xxhash64(seed, h))),
            ),
        )

    hashed_examples = scratch.materialize(
        sample.withColumn(
            "signatures", bind_once(split("folded", " "), compute_minhashes)
        )
    )
    signatures = hashed_examples.select(
        "doc_id", "toxic", explode("signatures").alias("signature")
    )
    min_doc_ids = signatures.groupBy("toxic", "signature").agg(
        F.min("doc_id").alias("first")
    )
    duplicates = lookup(signatures, min_doc_ids, ["toxic", "signature"]).filter(
        "doc_id != first"
    )
    return hashed_examples.drop("signatures").join(duplicates, "doc_id", "left_anti")


def _score_fragments(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each word fragment's class contrast with each fold held out, then on all examples."""
    fold_labels = list(product(range(_NUM_FOLDS + 1), (1, 0)))
    count_cols = [f"count_{fold}_{toxic}" for fold, toxic in fold_labels]
    word_counts, totals = scratch.measured(
        examples.selectExpr(
            "*", "explode(array_distinct(split(trim(folded), ' '))) AS word"
        )
        .groupBy(expr("concat(' ', word, ' ')"))
        .agg(
            *[
                expr(f"count_if(fold != {fold} AND toxic = {toxic})")
                for fold, toxic in fold_labels
            ]
        )
        .toDF("word", *count_cols),
        **{name: F.sum(name) for name in count_cols},
    )
    suffixes = regexp_extract_all("word", lit(f"(?=(.{{1,{_MAX_FRAGMENT_LENGTH}}}))"))
    contrasts = array(
        *[_class_contrast(fold, totals) for fold in range(_NUM_FOLDS + 1)]
    )
    return scratch.materialize(
        word_counts.select(explode(suffixes).alias("tail"), *count_cols)
        .selectExpr("*", "explode(sequence(1, length(tail))) AS chars")
        .withColumn("fragment", expr("left(tail, chars)"))
        .filter(octet_length("fragment") >= _MIN_MATCH)
        .groupBy("fragment")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .filter(f"{count_cols[-2]} + {count_cols[-1]} > 1")
        .select("fragment", inline(contrasts))
    )


def _class_contrast(fold: int, totals: dict[str, int]) -> Column:
    """Return a fragment's ``leaning`` (1 toxic, -1 ordinary, 0 neutral) and log-likelihood ratio."""
    count_cols = f"count_{fold}_1", f"count_{fold}_0"
    counts = [col(name) for name in count_cols]
    class_totals = [max(totals[name], 1) for name in count_cols]
    toxic_rate, ordinary_rate = (
        count / total for count, total in zip(counts, class_totals)
    )
    pooled_rate = (counts[0] + counts[1]) / sum(class_totals)
    terms = [
        when(count > 0, count * ln(rate / pooled_rate)).otherwise(0)
        for count, rate in zip(counts, (toxic_rate, ordinary_rate))
    ]
    polarity = (
        when(toxic_rate > _MIN_ENRICHMENT * ordinary_rate, 1)
        .when(ordinary_rate > _MIN_ENRICHMENT * toxic_rate, -1)
        .otherwise(0)
    )
    log_likelihood_ratio = (terms[0] + terms[1]).alias("ratio")
    return struct(
        lit(fold).alias("fold"), polarity.alias("leaning"), log_likelihood_ratio
    )


def _train_dictionaries(
    scored_fragments: DataFrame, scratch: Scratch
) -> list[CompressionDictionaries]:
    """Return one dictionary pair per held-out fold, followed by a pair trained on all examples."""
    significant = scored_fragments.filter(
        f"leaning != 0 AND ratio >= {_MIN_LOG_LIKELIHOOD_RATIO}"
    )
    sort_keys = [desc("ratio"), "fragment"]
    top_ranked = top_n_per_key(
        significant, ["fold", "leaning"], sort_keys, _FRAGMENTS_PER_CLASS
    )
    top_fragments = scratch.materialize(
        top_ranked.select("fold", "leaning", "fragment")
    )
    substrings = (
        top_fragments.filter("leaning = 1")
        .selectExpr("*", "explode(sequence(1, length(fragment))) AS first")
        .selectExpr("*", "explode(sequence(1, length(fragment) - first + 1)) AS chars")
        .selectExpr("fold", "substring(fragment, first, chars) AS fragment")
        .distinct()
    )
    benign_substrings = lookup(
        scored_fragments.filter("leaning != 1"),
        substrings,
        ["fold", "fragment"],
        "left_semi",
    )
    fragment_sets = {key: set() for key in product(range(_NUM_FOLDS + 1), (1, -1))}
    for row in top_fragments.union(
        benign_substrings.select("fold", lit(-1), "fragment")
    ).collect():
        fragment_sets[row.fold, row.leaning].add(row.fragment)
    return [
        CompressionDictionaries(
            _build_dictionary_content(fragment_sets[fold, 1]),
            _build_dictionary_content(fragment_sets[fold, -1]),
        )
        for fold in range(_NUM_FOLDS + 1)
    ]


def _build_dictionary_content(fragments: set[str]) -> bytes:
    """Build dictionary content covering every fragment, omitting redundant prefixes and suffixes."""
    substrings = {fragment[1:] for fragment in fragments} | {
        fragment[:-1] for fragment in fragments
    }
    return "".join(
        f"{fragment}\n" for fragment in sorted(fragments - substrings)
    ).encode()


def _compressed_sizes(windows: list[bytes], content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_MIN_MATCH,
        window_log=18,
        hash_log=17,
        chain_log=16,
        search_log=5,
    )
    # The last eight bytes of a dictionary are not indexed.
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\n" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _cross_validate(
    examples: DataFrame, dictionaries: list[CompressionDictionaries]
) -> pa.Table:
    """Return each example's label, window count and out-of-fold evidence."""

    def compute_evidence(texts: pa.Array, folds: pa.Array) -> list:
        doc_evidence, run_evidence = np.zeros(
            (2, len(texts), len(_THRESHOLDS)), np.int64
        )
        window_counts = np.zeros(len(texts), np.int64)
        for fold in folds.unique().to_pylist():
            in_fold = folds.to_numpy() == fold
            held_out = texts.filter(in_fold).to_pylist()
            doc_evidence[in_fold], run_evidence[in_fold], window_counts[in_fold] = (
                dictionaries[fold].evidence(held_out)
            )
        return [doc_evidence.tolist(), run_evidence.tolist(), window_counts]

    schema = "whole array<long>, run array<long>, windows long"
    scored_examples = with_arrow_columns(
        examples, compute_evidence, schema, encode_utf8("folded"), col("fold")
    )
    return (
        scored_examples.select("doc_id", "toxic", "whole", "run", "windows")
        .toArrow()
        .sort_by("doc_id")
    )


def _calibrate(
    scored_examples: pa.Table, toxic_rate: float
) -> tuple[CalibrationCurve, CalibrationCurve]:
    """Fit the document-level and run-level curves, reweighting classes to their true base rates.

    A long text has many runs that can score highly by chance. For the run-level curve, ordinary
    examples are therefore weighted as if each had as many windows as a long text.
    """
    labels = scored_examples["toxic"].to_numpy()
    window_counts = scored_examples["windows"].to_numpy()
    doc_evidence, run_evidence = (
        np.array(scored_examples[name].to_pylist()) for name in ("whole", "run")
    )
    sample_weights = np.where(
        labels, toxic_rate / labels.mean(), (1 - toxic_rate) / (1 - labels.mean())
    )
    length_factor = max(_LONG_TEXT_WINDOWS / window_counts[labels == 0].mean(), 1)
    return (
        _fit_best_curve(
            doc_evidence, window_counts, labels, sample_weights, _DISCOUNTS
        ),
        _fit_best_curve(
            run_evidence,
            window_counts,
            labels,
            np.where(labels, sample_weights, sample_weights * length_factor),
            (0,),
        ),
    )


def _fit_best_curve(
    evidence: np.ndarray,
    window_counts: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    discounts: tuple[float, ...],
) -> CalibrationCurve:
    """Grid-search thresholds and discounts for the logistic curve with the lowest log loss."""
    ridge = 0.05 * np.eye(2)
    fits = []
    for threshold, discount in product(_THRESHOLDS, discounts):
        strength = _evidence_strength(evidence[:, threshold], window_counts, discount)
        features = np.column_stack([np.ones(len(labels)), strength])
        coefs = np.zeros(2)
        for _ in range(25):
            probs = _sigmoid(features @ coefs)
            hessian = (
                features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
            )
            gradient = features.T @ (sample_weights * (probs - labels)) + ridge @ coefs
            coefs -= np.linalg.solve(hessian, gradient).clip(-2, 2)
        loss = sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ coefs))
        fits.append((loss, threshold, discount, *coefs.tolist()))
    return CalibrationCurve(*min(fits)[1:])


def _evidence_strength(
    evidence: np.ndarray, window_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Log-scale evidence, discounting by length as random matches accumulate. Zero always maps to 0."""
    return np.log1p(evidence / (1 + discount * window_counts))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
