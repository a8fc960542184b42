"""Detect benchmark contamination using approximate string matching with a q-gram filter.

A document matches an item if any `window` consecutive characters of the item align with part of
the document within `max_edits` edits. By the q-gram lemma, the two then share at least
window + 1 - q * (max_edits + 1) q-grams, on at most max_edits + 1 adjacent diagonals. Shared
q-grams are therefore counted in overlapping diagonal bands, and only windows that reach this
threshold are verified by banded alignment. The filter has no false negatives.

The benchmark is sent to tasks in blocks of bounded size, and the documents are scanned once per
block. A single block needs no shuffle. With more, matches from earlier blocks are joined back.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.llm import arrays
from spokework.llm.texts import (
    SPACE,
    normalize_code_points,
    map_texts,
    quoted_col,
    repartition_if_small,
    sanitize_text,
    select_id_and_text,
)
from spokework.storage.scratch import staged

BLOCK_CHARS = 4_000_000

_MATCH_FIELDS = ("item_id", "item_chars", "matched_chars", "edits")
_MATCHES = f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"
_BAND_STRIDE = 16
_FILTER_BITS = 23
_CHARS_AT_ONCE = 2**19
_HITS_AT_ONCE = 1_000_000
_WINDOWS_AT_ONCE = 8192
_WORDS_AT_ONCE = 2**16


@dataclass(frozen=True)
class MatchRule:
    """Match thresholds, in characters of normalized text (lowercase words joined by single spaces).

    Items shorter than `window` must match in full, with a proportionally smaller edit budget. Items
    shorter than `min_chars` could occur by chance, so they require an exact match on word
    boundaries and are reported separately.
    """

    window: int = 64
    max_edits: int = 5
    q: int = 9
    min_chars: int = 32

    def __post_init__(self):
        if self.max_edits < 0 or self.q * (self.max_edits + 1) > self.window:
            raise ValueError(
                "A window must be long enough for one q-gram to survive all edits"
            )
        if not 1 <= self.q <= self.min_chars:
            raise ValueError("q must lie between 1 and min_chars")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return each input row's `doc_id` and `matches` against a benchmark of `item_id` and `text`.

    Each match holds `item_id`, the item length (`item_chars`), the characters covered by matching
    windows (`matched_chars`) and the minimum `edits` across those windows. Texts and items are
    never truncated; null and empty ones match nothing. Duplicate rows get identical results, and
    duplicate items are each listed. Null IDs pass through. An empty benchmark produces empty
    lists, and empty input returns no rows.

    Items shorter than `rule.min_chars` are reported in `short_matches`, with the same schema.
    """
    df = select_id_and_text(docs, id_column, text_column)
    return _with_matches(df, benchmark, rule, block_chars)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    text_column: str = "text",
    block_chars: int = BLOCK_CHARS,
    drop_short_matches: bool = False,
) -> DataFrame:
    """Drop rows for which `find_contamination` reports `matches`, preserving all columns.

    Dropping rows with only `short_matches` is opt-in, since an item like "yes" is in many texts.
    """
    df = repartition_if_small(docs).select(
        F.struct("*").alias("row"), sanitize_text(text_column).alias("text")
    )
    df = _with_matches(df, benchmark, rule, block_chars)
    if drop_short_matches:
        df = df.filter(F.size("short_matches") == 0)
    return df.filter(F.size("matches") == 0).select("row.*")


def _with_matches(
    df: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    """Replace `text` with `matches` and `short_matches`, using one pass per benchmark block.

    All but the last pass stage only their matches, keyed by text digest as IDs may not be unique.
    """
    digest = F.unhex(F.sha2("text", 256))
    empty_matches = F.array().cast(_MATCHES)
    block_matches, staged_matches = empty_matches, []
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_chars)):
        if block_idx:
            matched_docs = df.withColumn("earlier", block_matches).filter(
                F.size("earlier") > 0
            )
            staged_matches.append(
                staged(
                    matched_docs.select(digest.alias("digest"), "earlier").distinct()
                )
            )
        block_matches = map_texts(
            QGramIndex(items, rule).search_all, _MATCHES, F.col("text")
        )
    df = df.withColumn("matches", block_matches)
    if staged_matches:
        by_digest = reduce(DataFrame.union, staged_matches).groupBy("digest")
        previous_matches = staged(
            by_digest.agg(F.flatten(F.collect_list("earlier")).alias("earlier"))
        )
        df = (
            df.withColumn("digest", digest)
            .drop("text")
            .join(previous_matches, "digest", "left")
            .withColumn(
                "matches", F.concat("matches", F.coalesce("earlier", empty_matches))
            )
        )
    sorted_matches = F.sort_array("matches")
    match_columns = {
        "matches": F.filter(
            sorted_matches, lambda match: match["item_chars"] >= rule.min_chars
        ),
        "short_matches": F.filter(
            sorted_matches, lambda match: match["item_chars"] < rule.min_chars
        ),
    }
    return df.withColumns(match_columns).drop("text", "digest", "earlier")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple]]:
    """Stream items to the driver in blocks that exceed `block_chars` by less than one item."""
    items = benchmark.select(quoted_col("item_id").cast("long"), sanitize_text("text"))
    block, n_chars = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        n_chars += len(text) + 1
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _extract_substrings(
    codes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the substring of `length` code points at each offset in `starts`."""
    return codes[starts[:, None] + np.arange(length)].ravel().view(f"U{length}")


class QGramIndex:
    """A q-gram index over concatenated benchmark items, used to search for them in texts."""

    def __init__(self, items: list[tuple], rule: MatchRule):
        self._rule = rule
        self._stride = max(_BAND_STRIDE, rule.max_edits)
        self._ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self._codes, self._offsets = normalize_code_points(
            pa.array([text for _, text in items], pa.string())
        )
        self._lengths = np.maximum(np.diff(self._offsets) - 1, 0)
        self._windows = np.minimum(self._lengths, rule.window)
        scaled_max_edits = self._windows * rule.max_edits // rule.window
        self._budgets = np.minimum(scaled_max_edits, self._windows // rule.q - 1)
        self._needed = self._windows + 1 - rule.q * (self._budgets + 1)

        gram_counts = np.where(
            self._lengths >= rule.min_chars, self._lengths - rule.q + 1, 0
        )
        positions = arrays.expand_ranges(self._offsets[:-1], gram_counts)
        hashes = arrays.rolling_hashes(self._codes, rule.q)[positions]
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._positions = positions[order]
        self._filter = None

        self._short = []
        for length in np.intersect1d(self._lengths, np.arange(1, rule.min_chars)):
            starts = self._offsets[:-1][self._lengths == length]
            item_texts = _extract_substrings(self._codes, starts, length)
            order = np.argsort(item_texts)
            self._short.append((length, item_texts[order], starts[order]))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list of matches for each text."""
        return self._matches(
            *self._aligned_windows(*normalize_code_points(texts)), len(texts)
        )

    def search_all(self, texts: pa.Array) -> pa.Array:
        """Like `search`, but also return exact matches of items shorter than `min_chars`."""
        codes, offsets = normalize_code_points(texts)
        matched_windows = [
            self._aligned_windows(codes, offsets),
            *self._short_copies(codes, offsets),
        ]
        return self._matches(*np.concatenate(matched_windows, axis=1), len(texts))

    def _aligned_windows(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text index, start offset and edit distance of each matching item window."""
        verified = [np.empty((3, 0), np.int64)]
        for text_positions, item_positions in self._shared_grams(codes):
            candidates = self._candidate_windows(
                text_positions, item_positions, offsets
            )
            for batch_start in range(0, candidates.shape[1], _WINDOWS_AT_ONCE):
                batch = candidates[:, batch_start : batch_start + _WINDOWS_AT_ONCE]
                verified.append(self._verify(*batch, codes, offsets))
        return np.concatenate(verified, axis=1)

    def _short_copies(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield text index, item offset and zero edits for exact whole-word short item matches."""
        if not self._short:
            return
        word_starts = np.flatnonzero(np.roll(codes, 1) == SPACE)
        for batch_start in range(0, len(word_starts), _WORDS_AT_ONCE):
            positions = word_starts[batch_start : batch_start + _WORDS_AT_ONCE]
            word_text_idx = arrays.find_segment_indices(offsets, positions)
            remaining_chars = offsets[word_text_idx + 1] - positions
            for length, item_texts, item_starts in self._short:
                at_word_end = (length < remaining_chars) & (
                    codes.take(positions + length, mode="clip") == SPACE
                )
                substrings = _extract_substrings(codes, positions[at_word_end], length)
                lower_bounds = np.searchsorted(item_texts, substrings)
                is_match = item_texts.take(lower_bounds, mode="clip") == substrings
                text_idx, lower_bounds = np.unique(
                    np.stack((word_text_idx[at_word_end], lower_bounds))[:, is_match],
                    axis=1,
                )
                counts = (
                    np.searchsorted(item_texts, item_texts[lower_bounds], side="right")
                    - lower_bounds
                )
                start = item_starts[arrays.expand_ranges(lower_bounds, counts)]
                yield np.stack(
                    (np.repeat(text_idx, counts), start, np.zeros_like(start))
                )

    def _shared_grams(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shared q-grams' text and item positions in bounded chunks overlapping by a window."""
        shift = np.uint64(64 - _FILTER_BITS)
        if self._filter is None:
            self._filter = np.zeros(2**_FILTER_BITS, bool)
            self._filter[self._hashes >> shift] = True
        overlap = self._rule.window + self._rule.max_edits
        for offset in range(0, len(codes), _CHARS_AT_ONCE):
            hashes = arrays.rolling_hashes(
                codes[offset : offset + _CHARS_AT_ONCE + overlap], self._rule.q
            )
            positions = np.flatnonzero(
                self._filter.take((hashes >> shift).view(np.int64))
            )
            lower_bounds = np.searchsorted(self._hashes, hashes[positions])
            counts = (
                np.searchsorted(self._hashes, hashes[positions], side="right")
                - lower_bounds
            )
            for start, stop in arrays.chunk_by_size(
                arrays.lengths_to_offsets(counts), _HITS_AT_ONCE
            ):
                chunk = slice(
                    start, np.searchsorted(positions, positions[stop - 1] + overlap)
                )
                entries = arrays.expand_ranges(lower_bounds[chunk], counts[chunk])
                yield offset + np.repeat(
                    positions[chunk], counts[chunk]
                ), self._positions[entries]

    def _candidate_windows(
        self,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the text index, band and start of each window with enough q-grams in one band."""
        band, band_offset = np.divmod(text_positions - item_positions, self._stride)
        overlap = np.flatnonzero(band_offset < self._rule.max_edits)
        hit_idx = np.concatenate((np.arange(len(band)), overlap))
        band = np.concatenate((band, band[overlap] - 1))
        key = band * (len(self._codes) + self._rule.window) + item_positions[hit_idx]
        order = np.argsort(key)
        key = key[order]
        band = band[order]
        hit_idx = hit_idx[order]

        item_idx = arrays.find_segment_indices(self._offsets, item_positions[hit_idx])
        last_required_idx = np.arange(len(key)) + self._needed[item_idx] - 1
        span = key.take(last_required_idx, mode="clip") - key + self._rule.q
        candidate_idx = np.flatnonzero(
            (last_required_idx < len(key)) & (span <= self._windows[item_idx])
        )
        band = band[candidate_idx]
        hit_idx = hit_idx[candidate_idx]
        item_idx = item_idx[candidate_idx]
        span = span[candidate_idx]

        text_idx = arrays.find_segment_indices(offsets, text_positions[hit_idx])
        window_sizes = self._windows[item_idx]
        min_start = np.maximum(
            item_positions[hit_idx] + span - window_sizes, self._offsets[item_idx]
        )
        max_start = np.minimum(
            item_positions[hit_idx],
            self._offsets[item_idx] + self._lengths[item_idx] - window_sizes,
        )
        same_region = ~arrays.mark_run_starts(band, item_idx, text_idx)
        min_start = np.where(
            same_region, np.maximum(min_start, np.roll(max_start, 1) + 1), min_start
        )
        counts = np.maximum(max_start - min_start + 1, 0)
        starts = arrays.expand_ranges(min_start, counts)
        return np.stack((np.repeat(text_idx, counts), np.repeat(band, counts), starts))

    def _verify(
        self,
        text: np.ndarray,
        band: np.ndarray,
        start: np.ndarray,
        codes: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the text index, start and edit distance of windows within their edit budget.

        Computes banded edit distance one character at a time, vectorized across windows. `costs`
        holds the minimum edits so far on each diagonal; an alignment may start on any of them.
        """
        item_idx = arrays.find_segment_indices(self._offsets, start)
        window_sizes = self._windows[item_idx]
        band_width = self._stride + self._rule.max_edits
        positions = (
            start
            + band * self._stride
            + np.arange(window_sizes.max() + band_width)[:, None]
        )
        in_bounds = (positions >= offsets[text]) & (positions < offsets[text + 1] - 1)
        band_codes = np.where(in_bounds, codes.take(positions, mode="clip"), 0)

        costs = np.zeros((band_width, len(start)), np.int16)
        edits = np.zeros_like(start)
        for row in range(window_sizes.max()):
            is_mismatch = band_codes[row : row + band_width] != self._codes.take(
                start + row, mode="clip"
            )
            prev_costs, costs = costs, costs + is_mismatch
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for lower, upper in pairwise(costs):
                np.minimum(upper, lower + 1, out=upper)
            if (is_complete := window_sizes == row + 1).any():
                edits[is_complete] = costs.min(axis=0)[is_complete]
        return np.stack((text, start, edits))[:, edits <= self._budgets[item_idx]]

    def _matches(
        self, text: np.ndarray, start: np.ndarray, edits: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Merge verified windows into one match per text and item."""
        order = np.lexsort((start, text))
        text = text[order]
        start = start[order]
        edits = edits[order]
        item_idx = arrays.find_segment_indices(self._offsets, start)
        is_group_start = arrays.mark_run_starts(text, item_idx)
        window_sizes = self._windows[item_idx]
        added_chars = np.where(
            is_group_start,
            window_sizes,
            np.minimum(start - np.roll(start, 1), window_sizes),
        )
        group_starts = np.flatnonzero(is_group_start)
        columns = [
            self._ids.take(item_idx[group_starts]),
            self._lengths[item_idx[group_starts]],
        ]
        columns += [
            np.add.reduceat(added_chars, group_starts),
            np.minimum.reduceat(edits, group_starts),
        ]
        list_offsets = np.searchsorted(
            text[group_starts], np.arange(n_texts + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(columns, _MATCH_FIELDS)
        )
