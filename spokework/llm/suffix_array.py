"""Suffix array (SA-IS induced sorting) and longest common prefix (LCP) array for a single shard.

A suffix is *S-type* if it sorts before the suffix that follows it, and *L-type* otherwise. An
S-type suffix preceded by an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are
sorted, two scans induce the order of all others.

See Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction", and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array".
"""

from itertools import pairwise

import numpy as np

from spokework.llm.arrays import lengths_to_offsets, mark_run_starts

# Minimum average bucket size for the vectorized scan; a plain loop is faster below it.
_BULK_BUCKET_SIZE = 200


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of `data` (bytes or small ids) in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int64)
    upcast_data = data.astype(np.promote_types(data.dtype, np.uint16))
    return _sort_suffixes(np.append(upcast_data + 1, np.uint16(0)))[1:]


def permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its suffix array predecessor, in text order.

    When both suffixes are preceded by the same symbol, the length is one less than at the previous
    position. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size, positions = len(data), np.arange(len(data))
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    is_reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    pending = np.flatnonzero(np.concatenate(([size > 0], ~is_reducible)))

    width, step = data.itemsize, 8 // data.itemsize
    words = np.ndarray(size + 1, "<u8", data.tobytes() + bytes(8), strides=(width,))
    match_ends = np.zeros(size, np.int64)
    left = pending
    right = predecessors[pending]
    while len(pending):
        diff_bits = words[left] ^ words[right]
        match_lengths = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // (
            8 * width
        )
        match_lengths = np.minimum(match_lengths, size - np.maximum(left, right))
        match_ends[pending] = left + match_lengths
        still_matching = np.flatnonzero(match_lengths == step)
        pending = pending[still_matching]
        left = left[still_matching] + step
        right = right[still_matching] + step
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of at least two symbols ending in a unique zero sentinel."""
    is_s_type = _classify_suffixes(text)
    lms = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    ranks = _rank_lms_substrings(text, is_s_type, lms)
    order = _sort_suffixes(ranks) if ranks.max() < len(lms) - 1 else ranks.argsort()
    return _induced_sort(text, is_s_type, lms[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. All positions in a run of equal symbols share a type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring from one LMS position through the next.

    LMS substrings are short, so radix sort is faster than induced sorting. Each pass breaks ties
    using as many symbols as can be packed into an integer with the current rank. Tagging every
    symbol with its suffix type ensures that no substring is a prefix of a longer one.
    """
    tagged_text = 2 * text.astype(np.int64) + is_s_type
    ends = np.append(lms[1:], lms[-1])
    symbol_bits = int(tagged_text.max()).bit_length()
    ranks = np.zeros(len(lms), np.int64)
    tied = np.arange(len(lms))
    depth = 0
    while len(tied):
        keys = ranks[tied]
        first = lms[tied] + depth
        last = ends[tied]
        step = (63 - int(keys.max()).bit_length()) // symbol_bits
        for offset in range(step):
            keys = keys << symbol_bits | tagged_text[np.minimum(first + offset, last)]
        order = keys.argsort()
        positions = np.arange(len(tied))
        tied = tied[order]
        is_group_start = mark_run_starts(keys[order])
        parent_group_starts = np.maximum.accumulate(
            positions * mark_run_starts(ranks[tied])
        )
        ranks[tied] += (
            np.maximum.accumulate(positions * is_group_start) - parent_group_starts
        )
        is_unique = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_unique & (first + step <= last)[order]]
        depth = depth + step
    return np.cumsum(np.bincount(ranks) > 0)[ranks] - 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes in ascending order from the LMS ones, then S-type descending."""
    symbols = int(text.max()) + 1
    text = text.astype(np.min_scalar_type(symbols))
    scan = (
        _scan_vectorized
        if len(text) >= _BULK_BUCKET_SIZE * symbols
        else _scan_sequential
    )

    seeds = lms[np.argsort(text[lms], kind="stable")]
    l_suffixes = scan(np.where(is_s_type, symbols, text), seeds, text[seeds], symbols)
    inverted_text = symbols - 1 - text
    seeds = l_suffixes[is_s_type[l_suffixes - 1] & (l_suffixes > 0)][::-1]
    targets = np.where(is_s_type, inverted_text, symbols)
    targets[-1] = symbols
    s_suffixes_desc = scan(targets, seeds, inverted_text[seeds], symbols)

    suffixes = np.concatenate((l_suffixes, [len(text) - 1], s_suffixes_desc[::-1]))
    return suffixes[np.argsort(text[suffixes], kind="stable")]


def _scan_sequential(
    targets: np.ndarray, seeds: np.ndarray, seed_buckets: np.ndarray, symbols: int
) -> np.ndarray:
    """Scan each bucket and then its seeds; for each suffix `i`, append `i - 1` to its bucket.

    `targets` maps each suffix to its bucket, or to `symbols` if this scan does not sort it.
    """
    bucket_starts = lengths_to_offsets(
        np.bincount(targets, minlength=symbols)[:symbols]
    )
    seed_positions = bucket_starts[1:][seed_buckets] + np.arange(len(seeds))
    slots = np.zeros(bucket_starts[-1] + len(seeds), np.int32)
    slots[seed_positions] = seeds
    heads = (
        bucket_starts[:-1] + np.searchsorted(seed_buckets, np.arange(symbols))
    ).tolist()
    queue = memoryview(slots)
    bucket_by_suffix = memoryview(targets)
    for suffix in queue:
        suffix -= 1
        if (bucket := bucket_by_suffix[suffix]) != symbols:
            head = heads[bucket]
            queue[head], heads[bucket] = suffix, head + 1
    return np.delete(slots, seed_positions).astype(np.int64)


def _scan_vectorized(
    targets: np.ndarray, seeds: np.ndarray, seed_buckets: np.ndarray, symbols: int
) -> np.ndarray:
    """Like `_scan_sequential`, but process all of a bucket's pending suffixes as one batch."""
    bucket_queues = [[] for _ in range(symbols + 1)]
    sorted_chunks = [np.empty(0, np.int64)]

    def enqueue_preceding(suffixes: np.ndarray) -> None:
        preceding = suffixes - 1
        buckets = targets[preceding]
        order = buckets.argsort(kind="stable")
        preceding = preceding[order]
        buckets = buckets[order]
        bucket_starts = np.flatnonzero(mark_run_starts(buckets))
        bounds = pairwise([*bucket_starts.tolist(), len(preceding)])
        for bucket, (start, stop) in zip(buckets[bucket_starts].tolist(), bounds):
            bucket_queues[bucket].append(preceding[start:stop])

    bounds = pairwise(
        lengths_to_offsets(np.bincount(seed_buckets, minlength=symbols)).tolist()
    )
    for queue, (start, stop) in zip(bucket_queues, bounds):
        while queue:
            sorted_chunks.append(np.concatenate(queue))
            queue.clear()
            enqueue_preceding(sorted_chunks[-1])
        if start < stop:
            enqueue_preceding(seeds[start:stop])
    return np.concatenate(sorted_chunks)
