"""Helpers for running vectorized code over rows in chunks that bound task memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.llm.columns import unique_column_name

_CHUNK_SIZE = 1 << 19

# Cased letters and common symbols occur only in the first two Unicode planes.
_NORMALIZED_CODE_POINTS = 0x20000
SPACE = ord(" ")


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the inputs as Arrow arrays.

    Only the input columns are serialized to Python. The first must hold bytes or lists. Each call
    receives up to about half a million of those bytes or list elements, or a single larger row.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            length_func = (
                pc.list_value_length if arrays[0].type.num_fields else pc.binary_length
            )
            for chunk in chunk_slices(
                length_func(arrays[0]).fill_null(0).to_numpy(), _CHUNK_SIZE
            ):
                results = func(*(array[chunk] for array in arrays))
                output_arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(output_arrays, fields=fields)

    temp_col = unique_column_name(df, "computed")
    input_struct = struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    return (
        df.withColumn(temp_col, arrow_udf(process_batches, output_schema)(input_struct))
        .withColumns({field: col(temp_col)[field] for field in output_schema.names})
        .drop(temp_col)
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of a single oversized item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 bytes to strings, using the replacement character for invalid sequences."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


class TextNormalizer:
    """Lowercases text and collapses each run of non-alphanumeric characters into one space."""

    def __init__(self):
        characters = map(chr, range(_NORMALIZED_CODE_POINTS))
        self.table = to_code_points(
            "".join(c.lower()[0] if c.isalnum() else " " for c in characters)
        )

    def __call__(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and their original indices in ``code_points``."""
        normalized = np.where(
            code_points < len(self.table),
            self.table.take(code_points, mode="clip"),
            code_points,
        )
        keep_mask = normalized != SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        source_indices = np.flatnonzero(keep_mask)
        return normalized.take(source_indices), source_indices
