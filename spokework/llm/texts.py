"""Helpers for selecting text columns and processing them in size-bounded batches."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.llm.arrays import chunk_by_size, lengths_to_offsets

SLICE_BYTES = 2**18
SPACE = ord(" ")

_MIN_TASK_BYTES = 2**20
_MIN_SCAN_BYTES = 4 * 2**20


def quoted_col(column: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(column).cast("string"), F.lit("")))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input whose scan is too small to use all cores. Others are not shuffled."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SCAN_BYTES
        else df
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id` and a sanitized, non-null `text` column."""
    return repartition_if_small(docs).select(
        quoted_col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` as a scalar Arrow UDF, on `slices` of about `target_bytes` bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for _, chunk in slices(texts, target_bytes)]
        )

    # Mark the UDF nondeterministic so Catalyst does not copy it into filters and run it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(text)


def slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (row offset, slice) pairs of about `target_bytes` bytes, never splitting a text."""
    offsets = utf8_bytes(texts)[1]
    for start, stop in chunk_by_size(offsets + np.arange(len(offsets)), target_bytes):
        yield start, texts.slice(start, stop - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def normalize_code_points(
    texts: pa.Array, is_word_char: Callable = np.strings.isalnum
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, lowercased code points of the texts, and each text's offset.

    Each text is reduced to its runs of characters matching `is_word_char`, each followed by a
    space.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    offsets = lengths_to_offsets([len(text) + 1 for text in lowercased])
    code_points = np.frombuffer(
        " ".join([*lowercased, ""]).encode(f"utf-32-{sys.byteorder[0]}e"), np.uint32
    )
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    code_points = np.where(
        is_word_char(alphabet.view("U1")), alphabet, np.uint32(SPACE)
    )[code_points]
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    dropped_idx = np.flatnonzero(~keep_mask)
    return code_points[keep_mask], offsets - np.searchsorted(dropped_idx, offsets)
