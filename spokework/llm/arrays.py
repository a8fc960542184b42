"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several things laid end to end starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of several integer ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Which of the things that start at `offsets` each position falls into."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and wherever any of the columns differs from the row before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def chunk_by_size(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut things into runs [first, stop) of at most `limit` in size; a larger one runs alone."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            first + 1, int(find_segment_indices(offsets, offsets[first] + limit))
        )
        yield first, stop
        first = stop


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` values, built by doubling. The high bits mix best."""
    hashes, covered = values.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        longer = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, covered, 2**64))
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer key so that no key is split between two.

    The last group of a batch waits for the next batch, so groups must be of bounded size.
    """
    waiting = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*waiting, batch])
            last = int(np.flatnonzero(mark_run_starts(rows[key].to_numpy()))[-1])
            waiting = [rows.slice(last)]
            if last:
                yield rows.slice(0, last)
    yield from waiting
