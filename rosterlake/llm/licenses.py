"""Detect the license of every file in a set of repositories.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams, computed as a join on terms. A file without its own notice inherits the
license from the license file in its nearest ancestor folder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    ln,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rosterlake.llm.columns import (
    left_join_by_key,
    bind_once,
    unique_column_name,
    encode_utf8,
)
from rosterlake.llm.license_templates import TEMPLATES
from rosterlake.operators.joins import lookup
from rosterlake.operators.shaping import literal_table
from rosterlake.sources.scratch import Scratch, materialize

UNKNOWN = "NOASSERTION"
RESERVED = "LicenseRef-Reserved"

_MAX_TEMPLATE_CHARS = 2_000_000
_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.[0-9]+)?)?(\.(txt|md|rst|lesser|lib))?$"
_LEGAL_KEYWORDS = "(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain|released under"
_COMMENT_LINES = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) (?=\p{Lu})"
_PARAGRAPH_BREAK = r"\n[ \t\r#/*;%-]*+\n"


def with_license(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_path`` to rows of ``repo``, ``path``, ``text``.

    ``license_path`` is the source of the license: the file itself or the nearest ancestor license
    file. All three columns are null if there is no source. A license file that matches no template,
    including one with null or empty text, is ``UNKNOWN`` and overrides those higher in the tree.
    Notices are detected anywhere in a text, regardless of its length. Any license grant takes
    precedence over a bare "all rights reserved". Remaining candidates are ranked by highest
    similarity, then by license name and path.

    A null ``repo`` is treated as a separate repository. A file with a null ``path`` is excluded
    from inheritance in both directions. Duplicate rows get the same result, existing output
    columns are overwritten, and empty input produces empty output.
    """
    file_key = struct("repo", "path", xxhash64(encode_utf8()).alias("text_hash"))
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    with Scratch(files.sparkSession) as scratch:
        notices = scratch.materialize(
            files.select(
                file_key.alias("key"),
                _extract_notices(is_license_file).alias("notices"),
            )
            .select("key", explode_outer("notices").alias("text"))
            .filter("text IS NOT NULL")
            .withColumn("id", unhex(md5("text")))
        )
        similarities = _cosine_similarities(
            notices.select("id", "text").distinct(), templates, scratch
        )
        matches = similarities.filter(col("similarity") >= min_similarity)
        direct_findings = materialize(_best_findings(notices, matches))

    license_files = direct_findings.select("key.*", "finding").filter(is_license_file)
    inherited_findings = materialize(
        _find_nearest_license_files(files.select("repo", "path"), license_files)
    )
    direct_col = unique_column_name(files, "own")
    inherited_col = unique_column_name(files, "inherited")
    joined = left_join_by_key(
        files, file_key, direct_findings.withColumnRenamed("finding", direct_col)
    )
    joined = left_join_by_key(
        joined,
        _repo_folder_key(_folder_segments()),
        inherited_findings.withColumnRenamed("finding", inherited_col),
    )
    finding = when(
        col(direct_col).reserved, coalesce(inherited_col, direct_col)
    ).otherwise(coalesce(direct_col, inherited_col))
    columns = {"license": finding.license, "similarity": finding.similarity}
    return joined.withColumns({**columns, "license_path": finding.path}).drop(
        direct_col, inherited_col
    )


def _extract_notices(is_license_file: Column) -> Column:
    """Extract the sentences, paragraphs and comment blocks that contain legal keywords.

    For a license file, the full text is also included.
    """
    text = encode_utf8().cast("string")
    parts = concat(
        split(text, _SENTENCE_BREAK),
        split(text, _PARAGRAPH_BREAK),
        regexp_extract_all(text, lit(_COMMENT_LINES), 0),
    )
    notices = F.filter(array_distinct(parts), lambda part: part.rlike(_LEGAL_KEYWORDS))
    return array_union(
        when(text.rlike(_LEGAL_KEYWORDS), notices).otherwise(array()),
        when(is_license_file, array(text)).otherwise(array()),
    )


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the log-scaled ``frequency`` of each hashed ``term``, counting within each row."""

    def sorted_term_hashes(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = transform(next_words, lambda word, i: xxhash64(words[i], word))
        return sort_array(
            concat(transform(words, lambda word: xxhash64(word)), bigrams)
        )

    def count_terms(sorted_terms: Column) -> Column:
        def runs_to_frequencies(run_ends: Column) -> Column:
            def term_frequency(end: Column, i: Column) -> Column:
                count = end - coalesce(get(run_ends, i - 1), lit(-1))
                return struct(
                    sorted_terms[end].alias("term"), (1 + ln(count)).alias("frequency")
                )

            return transform(run_ends, term_frequency)

        def run_end_index(term: Column, i: Column) -> Column:
            return when(~term.eqNullSafe(get(sorted_terms, i + 1)), i)

        return bind_once(
            array_compact(transform(sorted_terms, run_end_index)), runs_to_frequencies
        )

    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]++"), 0)
    frequencies = texts.select(
        "id", inline_outer(bind_once(bind_once(words, sorted_term_hashes), count_terms))
    )
    return frequencies.filter("term IS NOT NULL")


def _cosine_similarities(
    texts: DataFrame, templates: Mapping[str, Sequence[str]], scratch: Scratch
) -> DataFrame:
    """Compute the cosine ``similarity`` of each text ``id`` to each template with a shared term.

    Document frequencies are counted over licenses, so a text's score is independent of the other
    texts. Out-of-vocabulary terms get the maximum IDF.
    """
    template_texts = [
        (name, text) for name, variants in templates.items() for text in variants
    ]
    if not 0 < sum(len(text) for _, text in template_texts) <= _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have from 1 to {_MAX_TEMPLATE_CHARS} characters in all"
        )
    template_rows = [(i, *template) for i, template in enumerate(template_texts)]
    templates_df = literal_table(
        texts.sparkSession, template_rows, "number int, license string, text string"
    )

    def idf(license_count: Column) -> Column:
        return 1 + ln(len(templates) / license_count)

    license_count = size(collect_set("id.license").over(Window.partitionBy("term")))
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("id")))
    postings = scratch.materialize(
        _term_frequencies(
            templates_df.select(struct("number", "license").alias("id"), "text")
        )
        .withColumn("rarity", idf(license_count))
        .withColumn("weight", col("frequency") * col("rarity"))
        .select("term", "rarity", "id.*", (col("weight") / norm).alias("unit"))
        .groupBy("term", "rarity")
        .agg(collect_list(struct("number", "license", "unit")).alias("uses"))
    )

    # Append a null posting to every term so the same aggregation yields the text's squared norm.
    weight = col("frequency") * coalesce("rarity", idf(lit(1)))
    padded_postings = array_append(coalesce("uses", array()), None)
    dot_products = (
        _term_frequencies(texts)
        .join(broadcast(postings), "term", "left")
        .select("id", weight.alias("weight"), inline(padded_postings))
        .groupBy("id", "number", "license")
        .agg(expr("sum(weight * coalesce(unit, weight)) AS total"))
    )
    squared_norm = F.max(when(isnull("number"), col("total"))).over(
        Window.partitionBy("id")
    )
    similarity = F.round(col("total") / sqrt(squared_norm), 6).alias("similarity")
    return dot_products.select("id", "license", similarity).filter(
        "license IS NOT NULL"
    )


def _best_findings(notices: DataFrame, matches: DataFrame) -> DataFrame:
    """Select the best ``finding`` for each file ``key``. Struct fields are in ranking order."""
    finding = struct(
        col("license").eqNullSafe(RESERVED).alias("reserved"),
        coalesce(1 - col("similarity"), lit(1.0)).alias("distance"),
        coalesce("license", lit(UNKNOWN)).alias("license"),
        col("key.path").alias("path"),
        "similarity",
    )
    return (
        lookup(notices.select("key", "id"), matches, ["id"])
        .filter(col("license").isNotNull() | col("key.path").rlike(_LICENSE_FILE))
        .groupBy("key")
        .agg(min_by(finding, struct(isnull("license"), finding)).alias("finding"))
    )


def _find_nearest_license_files(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the nearest license file's ``finding`` for each folder ``key`` that contains files."""
    folder_findings = license_files.groupBy(
        _repo_folder_key(_folder_segments()).alias("ancestor")
    ).agg(F.min("finding").alias("finding"))
    folders = (
        files.filter("path IS NOT NULL")
        .select("repo", _folder_segments().alias("folder"))
        .distinct()
    )
    depths = explode(sequence(lit(0), size("folder")))
    ancestors = folders.withColumn("depth", depths).select(
        _repo_folder_key(col("folder")).alias("key"),
        _repo_folder_key(F.slice("folder", 1, col("depth"))).alias("ancestor"),
        "depth",
    )
    ancestor_findings = lookup(ancestors, folder_findings, ["ancestor"], "inner")
    return ancestor_findings.groupBy("key").agg(
        max_by("finding", "depth").alias("finding")
    )


def _folder_segments() -> Column:
    """Split a file's path into folder names, starting at the root."""
    segments = split(regexp_replace("path", "(?<![^/])[^/]*+$", ""), "/")
    return F.filter(segments, lambda segment: ~segment.isin("", "."))


def _repo_folder_key(folder: Column) -> Column:
    return struct("repo", folder.alias("folder"))
