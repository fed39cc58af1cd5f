"""Benchmark decontamination: detect benchmark text in documents, including edited or partial copies.

A passage starts at every character of a benchmark item. By the q-gram lemma, a passage of ``n``
characters that occurs in a text with at most ``k`` edits shares at least ``n + 1 - (k + 1) q``
q-grams with it, all within ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted per
diagonal band in a sliding window over the item, and passages are aligned only where the count
reaches this bound (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters"). Adjacent passages are
pruned as a group if their overlap exceeds the edit budget. No step introduces false negatives.

The benchmark index is distributed to the executors to avoid shuffling the documents. A large
benchmark is split into bounded blocks, indexed in parallel, with one document scan per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from rosterlake.llm.batches import (
    TextNormalizer,
    to_code_points,
    decode_utf8,
    sizes_to_offsets,
    chunk_slices,
    concat_ranges,
    with_arrow_columns,
)
from rosterlake.llm.columns import (
    left_join_by_key,
    document_key,
    unique_column_name,
    encode_utf8,
)
from rosterlake.sources import files
from rosterlake.sources.scratch import Scratch, materialize, create_scratch_folder

_LEAKS_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12
_PREFILTER_BITS = 22
_BLOCKS_PER_PARTITION = 4

# Separates concatenated texts. It is outside the Unicode range, so no passage can contain it.
_SENTINEL_CODE_POINT = 0x110000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Lengths refer to normalized text (case-folded, no punctuation).

    Passages are ``passage_chars`` long and start at every character of an item; a shorter item is a
    single passage. Items under ``min_chars`` are too short to prove a leak and never match. A match
    may have ``error_rate`` edits per character, capped so that at least one q-gram stays intact.
    ``block_chars`` limits the index size and does not affect the result.
    """

    passage_chars: int = 80
    min_chars: int = 24
    error_rate: float = 0.1
    q: int = 8
    block_chars: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("expected 0 < q <= min_chars <= passage_chars")

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``leaks`` column locating passages from ``benchmark`` (``item_id``, ``text``).

    Each leak covers overlapping passage matches for one item and has the ``item_id``, ``start`` and
    exclusive ``end`` in code points, and minimum ``edits``. Leaks are sorted by these fields. Null
    or empty texts, or an empty benchmark, produce no leaks. Null items are skipped, repeated items
    are deduplicated, and ids may be null or duplicated in either input. Texts are never truncated.
    An existing ``leaks`` column is replaced.
    """
    return _find_leaks(docs, benchmark, config, "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows in which ``with_leaks`` finds no leaks, with their columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _find_leaks(docs, benchmark, config, leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig, name: str
) -> DataFrame:
    """Search the first index block inline, then materialize and join matches from the others."""

    def search_block(df: DataFrame, block: _IndexBlock) -> DataFrame:
        return with_arrow_columns(
            df, block.search, f"{name} {_LEAKS_SCHEMA}", encode_utf8()
        )

    blocks = _build_index_blocks(benchmark, config)
    if not blocks:
        return docs.withColumn(name, array().cast(_LEAKS_SCHEMA))
    result_df = search_block(docs, blocks[0])
    keyed_df = docs.select(document_key().alias("key"), "text")
    block_dfs = [
        materialize(
            search_block(keyed_df, block).select("key", explode(name).alias("leak"))
        )
        for block in blocks[1:]
    ]
    if block_dfs:
        extra_col = unique_column_name(result_df, "further")
        by_document = reduce(DataFrame.union, block_dfs).groupBy("key")
        extra_df = by_document.agg(collect_set("leak").alias(extra_col))
        all_leaks = concat(name, coalesce(extra_col, array()))
        result_df = (
            left_join_by_key(result_df, document_key(), extra_df)
            .withColumn(name, all_leaks)
            .drop(extra_col)
        )
    return result_df.withColumn(name, sort_array(array_distinct(name)))


@dataclass
class _IndexBlock:
    """Reference to a serialized index that each task loads lazily."""

    file_name: str

    @cached_property
    def index(self) -> "PassageIndex":
        with pq.ParquetFile(SparkFiles.get(self.file_name)) as index_file:
            return cloudpickle.loads(
                index_file.read(use_threads=False)["index"][0].as_buffer()
            )

    def search(self, texts: pa.Array) -> list:
        return [self.index.leaks(decode_utf8(texts))]


def _build_index_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> list[_IndexBlock]:
    """Index the benchmark in parallel and distribute one file per block to the executors.

    Items are hash-partitioned, and a task splits each partition into a few blocks at item boundaries.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = pa.Table.from_batches(list(batches))
        normalizer = TextNormalizer()
        for chunk in chunk_slices(partition["size"].to_numpy(), config.block_chars):
            items = zip(
                partition["item_id"][chunk].to_pylist(),
                decode_utf8(partition["text"][chunk]),
            )
            index = PassageIndex(list(items), config, normalizer)
            yield pa.record_batch({"index": [cloudpickle.dumps(index)]})

    spark = benchmark.sparkSession
    distinct_df = benchmark.select(
        col("item_id").cast("long"), encode_utf8().alias("text")
    ).distinct()
    with Scratch(spark) as scratch:
        sized_df = distinct_df.withColumn("size", length("text") + 1)
        items_df, metrics = scratch.measured(sized_df, size=F.sum("size"))
        if not metrics["size"]:
            return []
        num_partitions = -(
            -metrics["size"] // (_BLOCKS_PER_PARTITION * config.block_chars)
        )
        partitioned_df = items_df.withColumn(
            "share", pmod(xxhash64("item_id", "text"), lit(num_partitions))
        )
        indexes_df = partitioned_df.groupBy("share").applyInArrow(
            index_partition, "index binary"
        )
        index_dir = f"{create_scratch_folder(spark)}/indexes"
        indexes_df.write.option("maxRecordsPerFile", 1).parquet(index_dir)

    stored_df = spark.read.schema(indexes_df.schema).parquet(index_dir)
    file_names = sorted(
        row.file_name for row in stored_df.select("_metadata.file_name").collect()
    )
    for name in file_names:
        spark.sparkContext.addFile(files.qualify_path(spark, f"{index_dir}/{name}"))
    return [_IndexBlock(name) for name in file_names]


class PassageIndex:
    """Inverted index from q-grams to their positions in a block of concatenated benchmark items."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        config: LeakSearchConfig,
        normalizer: TextNormalizer,
    ):
        self.search, self.fold = config, normalizer
        normalized = [
            (item_id, normalizer(to_code_points(f"{text} "))[0][:-1])
            for item_id, text in items
        ]
        normalized = [
            (item_id, codes)
            for item_id, codes in normalized
            if len(codes) >= config.min_chars
        ]
        self.item_ids = [item_id for item_id, _ in normalized]
        self.codes = np.concatenate(
            [to_code_points(""), *(codes for _, codes in normalized)]
        )
        sizes = np.array([len(codes) for _, codes in normalized], np.int64)
        self.items = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)

        # Per item: the passage length and the offsets in ``codes`` of the first and last passage.
        self.lengths = np.minimum(sizes, config.passage_chars)
        self.first_starts = sizes_to_offsets(sizes)[:-1]
        self.last_starts = self.first_starts + sizes - self.lengths
        self.budgets = config.edit_budget(self.lengths)
        self.bounds = self.lengths + 1 - (self.budgets + 1) * config.q
        self.most_edits = int(config.edit_budget(np.array(config.passage_chars)))
        self.group_size = max(config.passage_chars // 2, 1)

        positions = concat_ranges(self.first_starts, sizes - config.q + 1)
        hashes = self._gram_hashes(self.codes)[positions]
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self.grams = pd.Index(unique_hashes)
        self.counts = counts
        self.firsts = sizes_to_offsets(counts)
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[unique_hashes >> (32 - _PREFILTER_BITS)] = True
        self.postings = positions[np.argsort(hashes)]
        self.places_in_item = (
            self.postings - self.first_starts[self.items[self.postings]]
        )

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return the leaks found in each text."""
        gap = 2 * self.search.passage_chars
        starts = sizes_to_offsets([len(text) + gap for text in texts]) + gap
        concatenated = np.full(starts[-1], _SENTINEL_CODE_POINT, np.uint32)
        for start, text in zip(starts, texts):
            concatenated[start : start + len(text)] = to_code_points(text)
        normalized, source_offsets = self.fold(concatenated)

        matches: list[list[int]] = []
        for groups, diagonals in self._candidate_bands(normalized):
            for offset in range(0, len(groups), _ALIGNMENT_BATCH_SIZE):
                batch = slice(offset, offset + _ALIGNMENT_BATCH_SIZE)
                matches += self._verified(normalized, groups[batch], diagonals[batch])

        leaks_by_text: list[list[tuple]] = [[] for _ in texts]
        for item, first, stop, edits in _merge_overlapping_matches(matches):
            match_offsets = source_offsets[first:stop][
                normalized[first:stop] != _SENTINEL_CODE_POINT
            ]
            text_idx = np.searchsorted(starts, match_offsets[0], "right") - 1
            start, last = (match_offsets[[0, -1]] - starts[text_idx]).tolist()
            leaks_by_text[text_idx].append(
                (self.item_ids[item], start, last + 1, edits)
            )
        return leaks_by_text

    def _gram_hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. A collision only costs an unnecessary alignment."""
        hashes = np.zeros(max(len(codes) - self.search.q + 1, 0), np.uint32)
        for offset in range(self.search.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _candidate_bands(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield passage group start offsets and the bands with enough shared q-grams for a match.

        A band is identified by its lowest diagonal. Adjacent bands overlap by half, so at least one
        contains all the q-grams of a match.
        """
        stride = self.most_edits + 1
        hashes = self._gram_hashes(text)
        positions = np.flatnonzero(self.sieve.take(hashes >> (32 - _PREFILTER_BITS)))
        gram_ids = self.grams.get_indexer(hashes[positions])
        positions = positions[gram_ids >= 0]
        gram_ids = gram_ids[gram_ids >= 0]
        for chunk in chunk_slices(self.counts[gram_ids], _HITS_AT_ONCE):
            lookahead_end = positions[chunk.stop - 1] + 2 * self.search.passage_chars
            chunk = slice(chunk.start, np.searchsorted(positions, lookahead_end))
            counts = self.counts[gram_ids[chunk]]
            posting_indices = concat_ranges(self.firsts[gram_ids[chunk]], counts)
            diagonals = (
                np.repeat(positions[chunk], counts)
                - self.places_in_item[posting_indices]
            )

            # Pack each hit: band in the high 32 bits, position in ``codes`` in the low 32 bits.
            hits = (diagonals // stride << 32) + self.postings[posting_indices]
            hits = np.concatenate([hits, hits - (1 << 32), [np.iinfo(np.int64).max]])
            hits.sort()
            bands, groups = np.divmod(self._retained_groups(hits), 1 << 32)
            yield groups, bands * stride

    def _retained_groups(self, hits: np.ndarray) -> np.ndarray:
        """Return the distinct packed (band, group) keys of passages with enough hits.

        ``hits`` must be sorted and end with a sentinel.
        """
        items = self.items[hits[:-1] & 0xFFFFFFFF]
        last_required_hits = hits.take(
            np.arange(len(items)) + self.bounds[items] - 1, mode="clip"
        )
        slack = self.lengths[items] - self.search.q - (last_required_hits - hits[:-1])
        candidate_indices = np.flatnonzero(slack >= 0)
        items = items[candidate_indices]
        slack = slack[candidate_indices]
        bands, positions = np.divmod(hits[candidate_indices], 1 << 32)

        item_starts = self.first_starts[items]
        starts = np.clip(
            [positions - slack, positions], item_starts, self.last_starts[items]
        )
        first_group, last_group = (starts - item_starts) // self.group_size
        counts = last_group - first_group + 1
        group_offsets = concat_ranges(first_group, counts) * self.group_size
        return pd.unique(np.repeat((bands << 32) + item_starts, counts) + group_offsets)

    def _verified(
        self, text: np.ndarray, groups: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield merged [item, start, end, edits] matches for passages within their edit budget."""
        items = self.items[groups]
        sizes = np.minimum(self.last_starts[items] - groups + 1, self.group_size)
        overlap_matches = self._align(
            text, groups + sizes - 1, self.lengths[items] - sizes + 1, diagonals
        )
        within_budget = overlap_matches[:, -1] <= self.budgets[items]
        groups = groups[within_budget]
        sizes = sizes[within_budget]
        diagonals = diagonals[within_budget]
        for batch in chunk_slices(sizes, _ALIGNMENT_BATCH_SIZE):
            starts = concat_ranges(groups[batch], sizes[batch])
            items = self.items[starts]
            bands = np.repeat(diagonals[batch], sizes[batch])
            matches = self._align(text, starts, self.lengths[items], bands)
            yield from _merge_overlapping_matches(
                matches[matches[:, -1] <= self.budgets[items]].tolist()
            )

    def _align(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return the best banded alignment of each item substring as [item, start, end, edits].

        The band extends a full edit budget on both sides of the candidate's diagonals. Each dynamic
        programming cell encodes its edit count times the band width plus its path's start column.
        """
        items = self.items[starts]
        width = 3 * self.most_edits + 1
        window_starts = diagonals + starts - self.first_starts[items] - self.most_edits
        offsets = np.arange(lengths.max() + width)[:, None]
        windows = text.take(window_starts + offsets, mode="clip")
        columns = np.arange(width, dtype=np.int32)[:, None]
        edit_cost = np.int32(width)
        cells = np.repeat(columns, len(starts), axis=1)
        final_cells = np.empty_like(cells)
        for row, characters in enumerate(
            self.codes.take(starts + offsets[:-width], mode="clip")
        ):
            prev_cells = cells
            cells = prev_cells + (windows[row : row + width] != characters) * edit_cost
            np.minimum(cells[:-1], prev_cells[1:] + edit_cost, out=cells[:-1])
            cells = (
                np.minimum.accumulate(cells - columns * edit_cost) + columns * edit_cost
            )
            final_cells[:, lengths == row + 1] = cells[:, lengths == row + 1]
        edits, start_columns = np.divmod(final_cells.min(axis=0), width)
        ends = window_starts + final_cells.argmin(axis=0) + lengths
        return np.column_stack([items, window_starts + start_columns, ends, edits])


def _merge_overlapping_matches(matches: list[list[int]]) -> list[list[int]]:
    """Merge overlapping matches for each item, keeping the minimum edit count."""
    merged: list[list[int]] = []
    for item, start, end, edits in sorted(matches):
        if merged and merged[-1][0] == item and start < merged[-1][2]:
            merged[-1][2:] = max(merged[-1][2], end), min(merged[-1][3], edits)
        else:
            merged.append([item, start, end, edits])
    return merged
