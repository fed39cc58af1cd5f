"""SentencePiece BPE encoding with seeded merge dropout, and lossless decoding.

Encoding starts from characters and processes a priority queue of candidate merges, highest score
first, with ties broken by leftmost position. With dropout (Provilkov et al., "BPE-Dropout"), a
dequeued candidate is skipped if a hash of the seed, the document, its position and its two pieces
falls below the dropout rate. A word's tokenization therefore varies by position and seed, but is
deterministic across task retries.

A token cannot span two characters that are never adjacent in any vocabulary piece. Texts are split
at these boundaries into short segments, whose independent queues are processed with vectorized
array operations.
"""

import heapq
import os
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from rosterlake.llm.batches import (
    to_code_points,
    decode_utf8,
    sizes_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from rosterlake.llm.columns import encode_utf8

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_PROBE_TEXT = " The  naïve ﬁsher's\ttokenizers\ncaught 120 Ａ \U0001f9a9 "
_NO_MERGE_RANK = np.iinfo(np.int32).max
_MERGED_AWAY = -1

# Length buckets for padding segments. Longer segments are merged individually using a heap.
_SEGMENT_LENGTHS = (1, 3, 5, 7, 11, 15, 31, 63)


def encode(
    docs: DataFrame, model_path: str | None = None, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    The model file defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Without dropout, the ids
    match SentencePiece's, except that a literal U+2581 is encoded as bytes so it does not decode to
    a space. Null and empty texts produce no tokens, and there is no length limit. Rows with the
    same text and ``doc_id`` (including null) get the same ids. Existing output columns are
    overwritten, and empty input produces empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    vocabulary = Vocabulary(model_path)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(
            decode_utf8(texts), keys.to_numpy().view(np.uint64), dropout
        )
        return [ids, pc.list_value_length(ids), pc.equal(vocabulary.decode(ids), texts)]

    dropout_key = xxhash64(lit(seed), "doc_id", encode_utf8())
    schema = "token_ids array<int>, n_tokens int, lossless boolean"
    return with_arrow_columns(docs, encode_batch, schema, encode_utf8(), dropout_key)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting that column if it exists.

    Control ids and null lists decode to an empty string. Null ids, unknown ids and invalid UTF-8
    bytes decode to the Unicode replacement character.
    """
    vocabulary = Vocabulary(model_path)
    ids = coalesce(col("token_ids"), array()).cast("array<int>")
    return with_arrow_columns(
        df, lambda ids: [decode_utf8(vocabulary.decode(ids))], "text string", ids
    )


def is_dropped(
    position_keys: np.ndarray, merge_ids: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of merges to skip. A position key is the document key plus character offset."""
    hashes = position_keys * np.uint64(0x9E3779B97F4A7C15) + merge_ids.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes >> np.uint64(32) < round(dropout * 2**32)


class Vocabulary:
    """Vocabulary of a BPE model with byte fallback and no text normalization.

    Arrays indexed by merge id end with a sentinel entry for id -1, which means no merge.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        self.size = len(model)
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = {
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in range(self.size)
            if not any(check(token_id) for check in special_token_checks)
        }

        token_bytes = {
            token_id: piece.encode() for piece, token_id in piece_ids.items()
        }
        token_bytes |= {
            token_id: bytes([byte])
            for byte, token_id in enumerate(self.byte_ids.tolist())
        }
        token_bytes[self.unknown] = "\ufffd".encode()
        self.spellings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(self.size)]
        )

        char_ids = {
            ord(piece): token_id
            for piece, token_id in piece_ids.items()
            if len(piece) == 1
        }
        self.character_ids = np.full(max(char_ids) + 2, self.unknown, np.int32)
        self.character_ids[list(char_ids)] = list(char_ids.values())
        adjacent_pairs = {
            (piece_ids[a], piece_ids[b])
            for piece in piece_ids
            for a, b in pairwise(piece)
        }
        self.neighbours = pd.Index(self._pair_keys(*np.array(list(adjacent_pairs)).T))

        left_ids, right_ids, result_ids = np.array(
            [
                (piece_ids[piece[:split]], piece_ids[piece[split:]], token_id)
                for piece, token_id in piece_ids.items()
                for split in range(1, len(piece))
                if piece[:split] in piece_ids and piece[split:] in piece_ids
            ]
        ).T
        self.merges = pd.Index(self._pair_keys(left_ids, right_ids))
        self.results = np.append(result_ids, self.unknown).astype(np.int32)
        ranks = np.unique(
            np.negative(model.get_score(result_ids.tolist())), return_inverse=True
        )[1]
        self.ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)

        probe_ids = self.encode([_PROBE_TEXT], np.zeros(1, np.uint64), 0)
        if probe_ids[0].as_py() != model.encode(_PROBE_TEXT) or decode_utf8(
            self.decode(probe_ids)
        ) != [_PROBE_TEXT]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as token ids, seeding dropout with its entry in ``keys``."""
        sizes = np.array([len(text) + bool(text) for text in texts])
        text_offsets = sizes_to_offsets(sizes)
        code_points = to_code_points("".join(f" {text}" for text in texts if text))
        symbols = self.character_ids.take(code_points, mode="clip")
        position_keys = concat_ranges(keys.view(np.int64), sizes).view(np.uint64)

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(self._pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for lower, upper in pairwise(_SEGMENT_LENGTHS):
            bucket = np.flatnonzero((lengths > lower) & (lengths <= upper))
            self._merge_side_by_side(
                symbols, position_keys, starts[bucket], lengths[bucket], dropout
            )
        for i in np.flatnonzero(lengths > _SEGMENT_LENGTHS[-1]):
            segment = slice(boundaries[i], boundaries[i + 1])
            symbols[segment] = self._merge_by_heap(
                symbols[segment], position_keys[segment], dropout
            )
        return self._with_byte_fallback(symbols, code_points, text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.unknown
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy()).astype(
            np.int32
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(valid_ids)), b""
        )
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)

    def merge_numbers(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge id for each pair of pieces, or -1 if they cannot be merged."""
        return self.merges.get_indexer(self._pair_keys(left_ids, right_ids))

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) * self.size + right_ids

    def _merge_side_by_side(
        self, symbols, position_keys, starts, lengths, dropout: float
    ) -> None:
        """Merge short segments in place. Each vectorized step pops one candidate per segment."""
        width = lengths.max(initial=0) + 1
        segments = np.arange(len(starts))
        symbol_indices = concat_ranges(starts, lengths)
        grid_indices = concat_ranges(segments * width, lengths)
        grid = np.full(len(starts) * width, self.unknown, np.int32)
        grid[grid_indices] = symbols[symbol_indices]
        next_index = np.arange(1, len(grid) + 1)
        prev_index = next_index - 2
        merge_ids = np.full_like(grid, -1)
        pending_ranks = np.full_like(grid, _NO_MERGE_RANK)
        base_keys = position_keys[starts] - (segments * width).astype(np.uint64)

        candidates = grid_indices
        while len(segments):
            candidate_merges = self.merge_numbers(
                grid[candidates], grid[next_index[candidates]]
            )
            merge_ids[candidates], pending_ranks[candidates] = (
                candidate_merges,
                self.ranks[candidate_merges],
            )
            best = segments * width + pending_ranks.reshape(-1, width).take(
                segments, 0
            ).argmin(1)
            has_candidate = pending_ranks[best] != _NO_MERGE_RANK
            segments = segments[has_candidate]
            best = best[has_candidate]
            pending_ranks[best] = _NO_MERGE_RANK
            drop_mask = is_dropped(
                base_keys[segments] + best.view(np.uint64), merge_ids[best], dropout
            )
            left = best[~drop_mask]
            right = next_index[left]
            grid[left] = self.results[merge_ids[left]]
            grid[right], pending_ranks[right] = _MERGED_AWAY, _NO_MERGE_RANK
            next_index[left] = after = next_index[right]
            prev_index[after] = left
            before = prev_index[left]
            candidates = np.concatenate(
                [
                    before[grid[before] != self.unknown],
                    left[grid[after] != self.unknown],
                ]
            )
        symbols[symbol_indices] = grid[grid_indices]

    def _merge_by_heap(
        self, symbols: np.ndarray, position_keys: np.ndarray, dropout: float
    ) -> list[int]:
        """Merge one long segment in O(n log n) time."""
        tokens = [*symbols.tolist(), self.unknown]
        next_index = list(range(1, len(tokens) + 1))
        prev_index = list(range(-1, len(tokens)))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (key := tokens[left] * self.size + tokens[right]) in self.merges:
                merge_id = self.merges.get_loc(key)
                rank = int(self.ranks[merge_id])
                heapq.heappush(
                    heap, (rank, left, merge_id, tokens[left], tokens[right])
                )

        for left in range(len(symbols) - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, merge_id, *pair = heapq.heappop(heap)
            right = next_index[left]
            if pair != [tokens[left], tokens[right]]:
                continue
            if not is_dropped(
                position_keys[left : left + 1], np.array([merge_id]), dropout
            )[0]:
                tokens[left], tokens[right] = int(self.results[merge_id]), _MERGED_AWAY
                next_index[left] = next_index[right]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return tokens[:-1]

    def _with_byte_fallback(self, symbols, code_points, text_offsets) -> pa.ListArray:
        """Group the remaining symbols by text, encoding unknown characters as UTF-8 byte tokens."""
        positions = np.flatnonzero(symbols != _MERGED_AWAY)
        ids = symbols[positions]
        unknown_chars = code_points[positions[ids == self.unknown]]
        sizes = np.ones(len(ids), np.int64)
        sizes[ids == self.unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids, sizes)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.unknown] = self.byte_ids[utf8_bytes]
        token_offsets = sizes_to_offsets(sizes)[
            np.searchsorted(positions, text_offsets)
        ]
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
