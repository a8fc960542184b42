"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a substring of exactly the minimum match length. Its *anchor* (minimizer) is the
minimum hash of the k-grams inside it, so equal windows have equal anchors at any position. A run of
windows with the same anchor is a *span*. Sharding spans by anchor therefore co-locates all copies
of a window in one shard, where they are adjacent in the suffix array.

Only span metadata is shuffled at first. A span whose anchor occurs nowhere else cannot contain a
duplicate, and identical spans are sent to their shard once, with a count. If a skewed anchor still
has more distinct spans than fit in a shard, those spans are split again using longer k-grams,
which include the bytes that distinguish them.

Repeated passages are found the same way, using words instead of bytes as the *symbols*.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spokework.frames import get_target_parallelism
from spokework.functions.joins import broadcast_if_small
from spokework.llm import arrays
from spokework.llm.suffix_array import permuted_lcp, suffix_array
from spokework.llm.texts import (
    SPACE,
    quoted_col,
    slices,
    repartition_if_small,
    utf8_bytes,
)
from spokework.storage.scratch import scratch_space, staged

SHARD_BYTES = 2**20
MAX_LENGTH = 2**20

_WINDOWS_PER_BATCH = 2**15
_ANCHOR_REDUCTION_FACTOR = 16
_POSITION_MASK = np.uint64(2**24 - 1)
_SPAN_SCHEMA = "first int, size int, anchor long, digest binary, periodic boolean"
_RUNS_TYPE = "array<struct<start: int, stop: int>>"


class _Symbols(NamedTuple):
    """The concatenated symbols of a batch of texts, with their start and stop byte offsets.

    `ids` are small integers local to the batch, while `keys` are consistent across tasks.
    `offsets` holds the index of each text's first symbol.
    """

    ids: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


_SplitFn = Callable[[np.ndarray, np.ndarray], _Symbols]


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` runs as `start` and
    `stop` byte offsets, and the `kept` bytes, which may end inside a UTF-8 character. All
    occurrences are removed, including overlapping ones within a document, and matches never cross
    document boundaries. A null or empty text yields no bytes, and long texts are not truncated.
    Duplicate rows count as copies of each other. Null ids pass through, and an empty input returns
    no rows.

    If `passage_words` is set, an extra `passages` column holds the maximal byte runs covered by
    repeated sequences of that many words, ignoring differences in ASCII whitespace. Passages are
    reported but not removed, and finding them requires a second search.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must lie between 1 and {MAX_LENGTH}")
    if passage_words is not None and not 1 <= passage_words <= MAX_LENGTH:
        raise ValueError(f"passage_words must lie between 1 and {MAX_LENGTH}")
    data = F.coalesce(quoted_col(text_column).cast("string").cast("binary"), F.lit(b""))
    texts = repartition_if_small(docs).select(
        quoted_col(id_column).alias("doc_id"), data.alias("data")
    )
    texts = texts.withColumn(
        "text_key", F.struct("doc_id", F.xxhash64("data").alias("hash"))
    )

    def with_runs(
        df: DataFrame, column_name: str, split: _SplitFn, window_length: int
    ) -> DataFrame:
        df = df.join(
            _find_maximal_runs(texts, split, window_length, shard_bytes),
            "text_key",
            "left",
        )
        return df.withColumn(
            column_name, F.coalesce("runs", F.array().cast(_RUNS_TYPE))
        ).drop("runs")

    texts_with_runs = with_runs(texts, "removed", _split_bytes, length)
    columns = [
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "removed",
        _remove_runs(F.col("data"), F.col("removed")).alias("kept"),
    ]
    if passage_words is None:
        return texts_with_runs.select(*columns)
    return with_runs(texts_with_runs, "passages", _split_words, passage_words).select(
        *columns, "passages"
    )


def _find_maximal_runs(
    texts: DataFrame, split: _SplitFn, length: int, shard_bytes: int
) -> DataFrame:
    """Build a lookup from `text_key` to the byte `runs` of repeated `length`-symbol windows."""
    with scratch_space(texts.sparkSession):
        repeated_runs = _find_repeated_runs(
            texts, split, length, max(1, length * 3 // 4), shard_bytes
        )
        sorted_runs = F.sort_array(F.collect_set(F.struct("start", "stop")))
        runs_by_text = repeated_runs.groupBy("text_key").agg(sorted_runs.alias("runs"))
        return broadcast_if_small(
            runs_by_text.withColumn("runs", _merge_runs(F.col("runs")))
        )


def _find_repeated_runs(
    texts: DataFrame, split: _SplitFn, length: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Return `text_key`, `start` and `stop` for each run of repeated windows in the `data` column.

    `choices` is the number of candidate anchors per window. Fewer candidates mean longer k-grams
    and shorter spans. With one candidate, an anchor identifies a single window, whose copies can
    differ only in whitespace.
    """
    describe_spans = partial(
        _describe_spans, split=split, length=length, choices=choices
    )
    schema = (
        f"text_key {texts.schema['text_key'].dataType.simpleString()}, {_SPAN_SCHEMA}"
    )
    spans = staged(texts.select("text_key", "data").mapInArrow(describe_spans, schema))
    occurrences = F.sum(1 + F.col("periodic").cast("int")).alias("sightings")
    repeated_anchors = (
        spans.groupBy("anchor")
        .agg(occurrences)
        .filter("sightings > 1")
        .select("anchor")
    )
    # Staged inputs are plain scans, so adaptive query execution can split skewed join keys.
    spans = staged(spans.join(staged(repeated_anchors), "anchor", "left_semi"))

    representative = F.min(F.struct("text_key", "first", "size")).alias("example")
    distinct_spans = spans.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), representative
    )
    distinct_spans = staged(
        distinct_spans.select("anchor", "digest", "copies", "example.*")
    )
    # A single span of very long words can exceed the shard size, which re-splitting cannot fix.
    anchor_sizes = distinct_spans.groupBy("anchor").agg(
        (F.sum("size") - F.max("size")).alias("bytes")
    )
    skewed_anchors = broadcast_if_small(
        anchor_sizes.filter((F.col("bytes") > shard_bytes) & F.lit(choices > 1))
    )

    search_shards = partial(
        _search_shards, split=split, length=length, shard_bytes=shard_bytes
    )
    span_runs = (
        _attach_span_bytes(
            distinct_spans.join(skewed_anchors, "anchor", "left_anti"), texts
        )
        .repartition(get_target_parallelism(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_shards, "digest binary, start int, stop int")
    )
    if not skewed_anchors.isEmpty():
        skewed_spans = staged(
            _attach_span_bytes(
                distinct_spans.join(skewed_anchors, "anchor", "left_semi"), texts
            )
        )
        span_runs = span_runs.unionByName(
            _resplit_skewed_anchors(skewed_spans, split, length, choices, shard_bytes)
        )
    start, stop = (
        (F.col("first") + F.col(bound)).alias(bound) for bound in ("start", "stop")
    )
    return spans.join(staged(span_runs), "digest").select("text_key", start, stop)


def _resplit_skewed_anchors(
    distinct_spans: DataFrame,
    split: _SplitFn,
    length: int,
    choices: int,
    shard_bytes: int,
) -> DataFrame:
    """Recursively search skewed anchors' spans as separate texts. Two copies per span suffice."""
    distinct_spans = distinct_spans.withColumn("text_key", F.col("digest"))
    copy_number = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2))))
    texts = distinct_spans.withColumn("copy", copy_number)
    repeated_runs = _find_repeated_runs(
        texts, split, length, max(1, choices // _ANCHOR_REDUCTION_FACTOR), shard_bytes
    )
    return (
        repeated_runs.distinct()
        .join(distinct_spans, "text_key")
        .select("digest", "start", "stop")
    )


def _attach_span_bytes(distinct_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each span's bytes from its text, deduplicating in case the text's row is repeated."""
    span = F.struct("anchor", "digest", "copies", "first", "size")
    spans_by_text = distinct_spans.groupBy("text_key").agg(
        F.collect_list(span).alias("spans")
    )

    def extract_span(data: Column, span: Column) -> Column:
        return span.withField(
            "data", F.substring(data, span["first"] + 1, span["size"])
        )

    texts_with_spans = texts.join(broadcast_if_small(spans_by_text), "text_key")
    return texts_with_spans.select(
        F.inline(_transform_with_data(F.col("spans"), F.col("data"), extract_span))
    ).distinct()


def _merge_runs(runs: Column) -> Column:
    """Merge sorted runs that are adjacent or overlap. Runs share no window, so none are nested."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (F.get(runs, i - 1).stop < run.start)
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == F.size(runs) - 1) | (run.stop < F.get(runs, i + 1).start),
    )
    return F.arrays_zip(first_runs["start"], last_runs["stop"]).cast(_RUNS_TYPE)


def _remove_runs(data: Column, runs: Column) -> Column:
    """Return the bytes outside the sorted `runs`. Concatenation preserves invalid UTF-8."""
    starts = F.concat(F.array(F.lit(0)), runs["stop"]).alias("start")
    stops = F.concat(runs["start"], F.array(F.length(data))).alias("stop")

    def extract_gap(text_bytes: Column, gap: Column) -> Column:
        return F.substring(text_bytes, gap.start + 1, gap.stop - gap.start).cast(
            "string"
        )

    parts = _transform_with_data(F.arrays_zip(starts, stops), data, extract_gap)
    return F.concat_ws("", parts).cast("binary")


def _transform_with_data(
    items: Column, data: Column, function: Callable[[Column, Column], Column]
) -> Column:
    """Apply `function(data, item)` to each item, binding `data` once to avoid a copy per item."""
    nested = F.transform(
        F.array(data), lambda d: F.transform(items, lambda x: function(d, x))
    )
    return nested[0]


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> _Symbols:
    positions = np.arange(len(data) + 1, dtype=np.uint32)
    return _Symbols(data, data, positions[:-1], positions[1:], offsets)


def _split_words(data: np.ndarray, offsets: np.ndarray) -> _Symbols:
    """Split into word symbols at ASCII whitespace and text boundaries."""
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    buffers = [
        None,
        pa.py_buffer(arrays.lengths_to_offsets(stops - starts)),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    ids = words.indices.to_numpy()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    keys = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return _Symbols(ids, keys[ids], starts, stops, np.searchsorted(starts, offsets))


def _describe_spans(
    batches: Iterator[pa.RecordBatch], split: _SplitFn, length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield span metadata for each batch of texts.

    A span is `periodic` if its anchor recurs within it, so it may contain duplicate windows.
    """
    for batch in batches:
        for row_offset, texts in slices(batch["data"]):
            data, offsets = utf8_bytes(texts)
            symbols = split(data, offsets)
            if len(symbols.keys) < length:
                continue
            position_changes, anchors = _find_anchor_changes(
                symbols.keys, length, choices
            )
            anchor_changes = position_changes[arrays.mark_run_starts(anchors)]
            span_starts, window_counts, text_idx = _split_into_spans(
                anchor_changes, symbols.offsets, length
            )
            first_anchor_idx, last_anchor_idx = (
                arrays.find_segment_indices(position_changes, idx)
                for idx in (span_starts, span_starts + window_counts - 1)
            )
            start, stop = (
                symbols.starts[span_starts],
                symbols.stops[span_starts + window_counts + length - 2],
            )
            view = memoryview(data)
            digests = [
                xxh3_128_digest(view[a:b])
                for a, b in zip(start.tolist(), stop.tolist())
            ]
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"].take(row_offset + text_idx),
                    "first": (start - offsets[text_idx]).astype(np.int32),
                    "size": (stop - start).astype(np.int32),
                    "anchor": anchors[first_anchor_idx].view(np.int64),
                    "digest": pa.array(digests, pa.binary()),
                    "periodic": first_anchor_idx != last_anchor_idx,
                }
            )


def _find_anchor_changes(
    data: np.ndarray, length: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the anchor position changes, and their anchors."""
    position_changes, anchors = [], []
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + length]
        hashes = arrays.rolling_hashes(chunk, length - choices + 1)
        rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, choices - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        change_idx = np.flatnonzero(arrays.mark_run_starts(rolling_min))[
            1 if chunk_start else 0 :
        ]
        position_changes.append(chunk_start + change_idx)
        anchors.append(hashes[rolling_min[change_idx] & _POSITION_MASK])
    return np.concatenate(position_changes), np.concatenate(anchors)


def _split_into_spans(
    anchor_changes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's first window, window count (at most `length`) and text index."""
    boundaries = np.union1d(anchor_changes, offsets)
    text_idx = arrays.find_segment_indices(offsets, boundaries[:-1])
    stops = np.minimum(boundaries[1:], offsets[text_idx + 1] - length + 1)
    span_counts = np.maximum(-((boundaries[:-1] - stops) // length), 0)
    run_idx = np.repeat(np.arange(len(span_counts)), span_counts)
    span_starts = boundaries[run_idx] + length * arrays.expand_ranges(
        np.zeros_like(span_counts), span_counts
    )
    return (
        span_starts,
        np.minimum(stops[run_idx] - span_starts, length),
        text_idx[run_idx],
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], split: _SplitFn, length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack spans into shards without splitting an anchor group, and search each shard.

    Small shards sort faster, so the target size is a quarter of `shard_bytes`.
    """
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        group_bounds = np.flatnonzero(
            np.append(arrays.mark_run_starts(batch["anchor"].to_numpy()), True)
        )
        offsets = utf8_bytes(batch["data"])[1][group_bounds]
        for start, stop in arrays.chunk_by_size(offsets, shard_bytes // 4):
            yield _search_shard(
                batch[group_bounds[start] : group_bounds[stop]], split, length
            )


def _search_shard(
    spans: pa.RecordBatch, split: _SplitFn, length: int
) -> pa.RecordBatch:
    """Return the byte ranges of each span that are covered by runs of repeated windows.

    Suffixes with a common prefix of `length` symbols are adjacent in the suffix array. Each is
    weighted by its span's occurrence count, or by zero if the prefix extends past the span's end.
    """
    data, offsets = utf8_bytes(spans["data"])
    symbols = split(data, offsets)
    window_counts = np.diff(symbols.offsets) - length + 1
    weights = np.zeros(len(symbols.ids), np.int64)
    window_starts = arrays.expand_ranges(symbols.offsets[:-1], window_counts)
    weights[window_starts] = np.repeat(spans["copies"].to_numpy(), window_counts)

    suffixes = suffix_array(symbols.ids)
    group_starts = np.flatnonzero(
        permuted_lcp(symbols.ids, suffixes)[suffixes] < length
    )
    group_totals = np.add.reduceat(weights[suffixes], group_starts)
    weights[suffixes] = np.repeat(
        group_totals, np.diff(group_starts, append=len(suffixes))
    )

    repeated_windows = window_starts[weights[window_starts] > 1]
    span_idx = arrays.find_segment_indices(symbols.offsets, repeated_windows)
    run_starts = np.flatnonzero(
        arrays.mark_run_starts(
            repeated_windows - np.arange(len(repeated_windows)), span_idx
        )
    )
    last_symbol_idx = (
        repeated_windows[run_starts]
        + np.diff(run_starts, append=len(repeated_windows))
        + length
        - 2
    )
    start = symbols.starts[repeated_windows[run_starts]] - offsets[span_idx[run_starts]]
    stop = symbols.stops[last_symbol_idx] - offsets[span_idx[run_starts]]
    columns = [
        spans["digest"].take(span_idx[run_starts]),
        start.astype(np.int32),
        stop.astype(np.int32),
    ]
    return pa.record_batch(columns, ["digest", "start", "stop"])
