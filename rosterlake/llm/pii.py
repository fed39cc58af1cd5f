"""Detect and redact personal data (PII) using only built-in Spark functions.

Four kinds are detected by regex and serve as seeds: email addresses, IP addresses, card numbers and
international phone numbers. The words around seeds become context patterns, such as "call me _".
Patterns and the values they match form a graph in which confidence propagates iteratively from
known values to patterns and on to new values, as in Snowball (Agichtein and Gravano). A value
matched by high-confidence patterns is labeled an ``identifier`` wherever it occurs, even though no
rule describes its format.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    decode,
    element_at,
    encode,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    lower,
    ltrim,
    nvl,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rtrim,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from rosterlake.llm.columns import (
    left_join_by_key,
    document_key,
    bind_once,
    prefix_scan,
    unique_column_name,
)
from rosterlake.operators.joins import lookup
from rosterlake.sources.scratch import Scratch, materialize

# Possessive quantifiers and lookbehinds keep Java's regex matching linear and prevent stack
# overflows on very long runs. They do not change what is matched.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"
KINDS = (*SEED_REGEXES, LEARNED_KIND)

# Keywords that precede an identifier. They are trusted as patterns from the start.
CONTEXT_KEYWORDS = (
    "password",
    "passwd",
    "token",
    "secret",
    "api key",
    "ssn",
    "iban",
    "passport number",
    "account number",
)

# A mention is a token containing a digit or an at sign, plus any following digit groups. Every
# seed regex match falls within a mention, so those regexes only need to run on mentions.
_TOKEN_CHARS = "A-Za-z0-9._%+@-"
_MENTION = (
    rf"(?<![{_TOKEN_CHARS}])(?:\((?=[0-9]++\)[ .-]?[0-9]))?[A-Za-z._%+-]*+"
    rf"(?:[0-9][ ().-]++(?=[0-9])|[{_TOKEN_CHARS}])++"
)
_WORD = r"\p{L}++"
_CONTEXT_CHARS = 64
_MAX_BROADCAST_PHRASES = 500_000
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for learning identifiers from context.

    A pattern must match at least ``min_support`` distinct known values and reach
    ``min_confidence``. Its confidence is the fraction of its phrase's occurrences in the corpus
    that are adjacent to known values, weighted by each value's confidence. A new value shorter than
    ``min_chars`` is ambiguous, so it is flagged only where a keyword in ``cues`` or a
    high-confidence pattern matches it.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_chars: int = 7
    cues: Sequence[str] = CONTEXT_KEYWORDS


def with_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and ``end`` of all personal data in each text.

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by start,
    then in ``KINDS`` order. Spans of different kinds may overlap.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows and rows
    without ids are processed normally. An existing ``spans`` column is overwritten, and empty input
    produces empty output.
    """
    joined = left_join_by_key(docs, document_key(), _spans_by_document(docs, bootstrap))
    return joined.withColumn("spans", coalesce("spans", array()))


def redact(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each ``with_personal_data`` span with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one placeholder using the first span's kind. Texts without
    spans (including nulls), all other columns and the row count are unchanged. Only texts that
    contain a mention go through the join.
    """
    text = col("text")
    spans_col = unique_column_name(docs, "spans")
    has_mention = coalesce(text.rlike("[0-9@]"), lit(False))

    doc_spans = _spans_by_document(docs, bootstrap).toDF("key", spans_col)
    masked_text = when(isnull(spans_col), text).otherwise(
        _mask_spans(text, col(spans_col))
    )
    redacted = left_join_by_key(
        docs.filter(has_mention), document_key(), doc_spans
    ).withColumn("text", masked_text)
    return redacted.drop(spans_col).union(docs.filter(~has_mention))


def _spans_by_document(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return the ``spans`` for each document ``key``, omitting documents without any."""
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.materialize(_extract_mentions(docs))
        known_values, patterns = _learn_values_and_patterns(
            docs, mentions, bootstrap, scratch
        )
        end = col("start") + length("value")
        learned_spans = array(_make_span(LEARNED_KIND, col("start"), end))
        is_learned = (size("seeds") == 0) & (col("belief") > 0)
        is_identifier = is_learned | _is_concatenated(bootstrap.min_chars)
        spans = when(is_identifier, concat("seeds", learned_spans)).otherwise(
            col("seeds")
        )
        sorted_spans_sql = "transform(sort_array(collect_list(span)), s -> struct(s.kind, s.start, s.end))"
        short_mentions = mentions.filter(~_can_propagate(bootstrap)).select(
            "key", learned_spans[0].alias("span"), inline("patterns")
        )
        pattern_matches = lookup(
            short_mentions, patterns, ["side", "phrase"], "left_semi"
        )
        context_matches = short_mentions.filter(
            _is_context_keyword(bootstrap)
        ).unionByName(pattern_matches)
        return materialize(
            lookup(mentions, known_values, ["value"])
            .select("key", explode(spans).alias("span"))
            .union(context_matches.select("key", "span"))
            .distinct()
            .groupBy("key")
            .agg(expr(sorted_spans_sql).alias("spans"))
        )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return each mention's doc ``key``, ``value``, ``start``, ``seeds`` spans and ``patterns``."""

    def find_seed_spans(kind: str) -> Column:
        def to_span(match: Column) -> Column:
            start = col("offset") + match.offset
            return _make_span(kind, start, start + length(match.token))

        matches = _find_regex_matches(col("token"), SEED_REGEXES[kind])
        return transform(
            F.filter(matches, lambda match: _is_valid(kind, match.token)), to_span
        )

    words_before = _extract_words(col("before"))
    words_after = _extract_words(col("after"))
    patterns = concat(
        bind_once(
            reverse(words_before), lambda words: _context_patterns("before", words)
        ),
        bind_once(words_after, lambda words: _context_patterns("after", words)),
    )
    left_trimmed = ltrim("token", lit(".-"))
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", inline_outer(_find_regex_matches(col("text"), _MENTION)))
        .filter("token IS NOT NULL")
        .select(
            "key",
            rtrim(left_trimmed, lit(".-")).alias("value"),
            (col("offset") + length("token") - length(left_trimmed)).alias("start"),
            concat(*map(find_seed_spans, SEED_REGEXES)).alias("seeds"),
            patterns.alias("patterns"),
        )
    )


def _find_regex_matches(text: Column, regex: str) -> Column:
    """Return each match as ``token``, with its ``offset`` and ``before`` and ``after`` context.

    Spark does not expose match positions, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(tokens: Column, gaps: Column) -> Column:
        lengths = transform(tokens, lambda token, i: length(gaps[i]) + length(token))
        return transform(
            prefix_scan(lengths, add),
            lambda end, i: struct(
                tokens[i].alias("token"),
                (end - length(tokens[i])).alias("offset"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches_if_any(tokens: Column) -> Column:
        matches = bind_once(
            split(text, regex), lambda gaps: locate_matches(tokens, gaps)
        )
        return when(size(tokens) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(regex), 0), locate_matches_if_any)


def _make_span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct whose field order defines the sort order."""
    order = lit(KINDS.index(kind)).alias("order")
    return struct(
        start.alias("start"), order, end.alias("end"), lit(kind).alias("kind")
    )


def _is_valid(kind: str, match: Column) -> Column:
    digits = regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        octets = split(match, r"\.")
        return forall(
            octets, lambda octet: nvl(octet.try_cast("int") <= 255, lit(False))
        )
    if kind == "card":
        return length(digits).between(14, 19) & (_luhn_sum(digits) % 10 == 0)
    if kind == "phone":
        return length(digits).between(10, 15)
    return lit(True)


def _is_concatenated(min_chars: int) -> Column:
    """Check whether a seed is concatenated with another value, so its regex misses one of them."""
    covered_chars = aggregate(
        "seeds", lit(0), lambda acc, span: acc + span.end - span.start
    )
    has_card = exists(
        split("value", " "),
        lambda part: part.rlike("^[0-9]+$") & _is_valid("card", part),
    )
    return ((covered_chars > 0) | has_card) & (
        length("value") - covered_chars >= min_chars
    )


def _luhn_sum(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("."), 0).cast(
        "array<int>"
    )
    weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return aggregate(weighted, lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int"))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _context_patterns(side: str, words_by_distance: Column) -> Column:
    """Return the adjacent unigram and bigram on one side, each as a ``phrase`` in reading order."""
    near = get(words_by_distance, 0)
    far = get(words_by_distance, 1)
    bigram = (
        concat(far, lit(" "), near) if side == "before" else concat(near, lit(" "), far)
    )
    return transform(
        array_compact(array(near, bigram)),
        lambda phrase: struct(lit(side).alias("side"), phrase.alias("phrase")),
    )


def _can_propagate(bootstrap: BootstrapConfig) -> Column:
    """Check whether a mention's value is distinctive enough to match regardless of context."""
    return (size("seeds") > 0) | (length("value") >= bootstrap.min_chars)


def _is_context_keyword(bootstrap: BootstrapConfig) -> Column:
    return (col("side") == "before") & col("phrase").isin(*bootstrap.cues)


def _learn_values_and_patterns(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each seed or learned ``value`` with its ``belief``, and the high-confidence patterns."""
    is_seed = size("seeds") > 0
    seeds = (
        mentions.filter(is_seed)
        .select("value", lit(1.0).alias("confidence"))
        .distinct()
    )
    edges = scratch.materialize(
        mentions.filter(_can_propagate(bootstrap))
        .select("value", inline("patterns"))
        .groupBy("side", "phrase", "value")
        .agg(count("*").alias("mentions"))
    )
    degrees = edges.groupBy("side", "phrase").count()
    candidate_patterns = degrees.filter(col("count") >= bootstrap.min_support)
    occurrences = _count_phrase_occurrences(
        docs, candidate_patterns.select("phrase").distinct(), scratch
    )
    trusted_values = seeds.union(
        edges.filter(_is_context_keyword(bootstrap)).select("value", lit(1.0))
    )

    def combine_confidences(evidence: DataFrame) -> tuple[DataFrame, dict]:
        belief = (1 - product(1 - col("confidence"))).alias("belief")
        return scratch.measured(
            evidence.groupBy("value").agg(belief), values=count("*")
        )

    known_values, metrics = combine_confidences(trusted_values)
    patterns = edges.limit(0)
    for _ in range(bootstrap.iterations):
        patterns = scratch.materialize(
            lookup(edges, known_values, ["value"], "inner")
            .groupBy("side", "phrase")
            .agg(count("*").alias("support"), expr("sum(belief * mentions) AS hits"))
            .filter(col("support") >= bootstrap.min_support)
            .join(occurrences, "phrase")
            .selectExpr("side", "phrase", "least(hits / occurrences, 1d) AS confidence")
            .filter(F.round("confidence", 9) >= bootstrap.min_confidence)
        )
        evidence = lookup(edges, patterns, ["side", "phrase"], "inner").select(
            "value", "confidence"
        )
        known_values, new_metrics = combine_confidences(trusted_values.union(evidence))
        if new_metrics == metrics:
            break
        metrics = new_metrics
    return known_values, patterns.select("side", "phrase")


def _count_phrase_occurrences(
    docs: DataFrame, phrases: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count each unigram or bigram ``phrase`` in the corpus, whether next to a value or not."""
    phrases, metrics = scratch.measured(phrases, count=count("*"))
    if not metrics["count"]:
        return phrases.withColumn("occurrences", lit(1))
    bigrams = bind_once(
        _extract_words(col("text")),
        lambda words: arrays_zip(words, F.slice(words, 2, size(words))),
    )
    ngrams = docs.select(inline_outer(bigrams).alias("word", "next")).selectExpr(
        "explode(array(word, concat(word, ' ', next))) AS phrase"
    )
    if metrics["count"] <= _MAX_BROADCAST_PHRASES:
        ngrams = ngrams.join(broadcast(phrases), "phrase", "left_semi")
    counts = ngrams.groupBy("phrase").agg(count("*").alias("occurrences"))
    return scratch.materialize(counts.join(phrases, "phrase", "left_semi"))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            gap = slice_text(max_ends[i], span.start)
            masked = concat(gap, lit("["), upper(span.kind), lit("]"))
            return when(span.start >= max_ends[i], masked)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    max_ends = prefix_scan(array_prepend(spans.end, 0), greatest)
    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(max_ends, lambda ends: build_masked_text(utf32, ends)),
    )
