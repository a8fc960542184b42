"""SimHash near-duplicate detection, using per-segment popcounts to generate candidate pairs.

Each fingerprint is embedded as a vector of its segments' popcounts. Flipping a bit changes one
count by one, so the Manhattan distance between two embeddings is a lower bound on the Hamming
distance between their fingerprints. A grid-based range join on the embeddings finds candidate
pairs, which are then verified against the fingerprints.

Counts concentrate around their mean, so a single grid with cells as wide as the search radius
would be heavily skewed toward a few cells. Instead, the axes are divided into groups. Points within
distance d differ on at most d axes and therefore match on all but d groups. With one grid for each
way to omit d groups, such points share a unit cell in at least one grid.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spokework.frames import get_target_parallelism
from spokework.functions.joins import broadcast_if_small
from spokework.llm import arrays
from spokework.llm.components import (
    connected_components,
    local_components,
    propagate_min_labels,
)
from spokework.llm.texts import (
    SPACE,
    map_texts,
    quoted_col,
    select_id_and_text,
    utf8_bytes,
)
from spokework.storage.scratch import (
    scratch_path,
    scratch_space,
    staged,
    materialize_parquet,
)

BITS = 64
RANDOM_SEED = 42
SEGMENT_BITS = 2
TILE_POINTS = 1024

_NUM_SEGMENTS = BITS // SEGMENT_BITS
_LOW_BITS_MASK = 0x5555555555555555
# Probability that a segment has the same popcount in two unrelated fingerprints.
_AGREEMENT_RATE = 3 / 8
# Comparing a point with this many others costs about as much as shuffling it once more.
_TARGET_CELL_SIZE = 256
_POINTS_PER_TASK = 500_000
_MAX_GRIDS = 2000
_SHINGLES_PER_BATCH = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (as a long) and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum ID in the connected component. Null and empty texts have fingerprint zero and are
    matched normally; long texts are not truncated. Duplicate rows get identical results.
    `component_id` is null only if all IDs in the component are null. Empty input returns no rows.
    """
    input_df = select_id_and_text(docs, id_column, text_column)
    fingerprints = staged(
        input_df.select("doc_id", fingerprint(F.col("text"), shingle_words))
    )
    path = scratch_path(docs.sparkSession, "classes")
    with scratch_space(docs.sparkSession):
        clusters = materialize_parquet(
            _cluster_fingerprints(fingerprints, max_distance), path
        )
    # Both join sides are plain scans, so AQE can split partitions skewed by a hot fingerprint.
    return fingerprints.join(clusters, "fingerprint").select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the minimum-ID document in each `find_near_duplicates` cluster, with all its columns.

    Rows that share an ID are kept or dropped together, and rows with a null ID are always kept.
    """
    with scratch_space(docs.sparkSession):
        clusters = find_near_duplicates(
            docs, shingle_words, max_distance, id_column, text_column
        )
        duplicate_ids = broadcast_if_small(
            clusters.filter("doc_id != component_id").select("doc_id")
        )
    keyed_df = docs.select(
        quoted_col(id_column).alias("doc_id"), F.struct("*").alias("row")
    )
    return keyed_df.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(fingerprint_batch, "long", text).alias("fingerprint")


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct fingerprints into near-duplicate components.

    Each task emits only a spanning forest of its matching pairs, which preserves connectivity.
    Cells with more than `tile_points` points are split into slices, and each pair of slices forms
    a tile. This spreads skewed cells across tasks without missing any pairs.
    """
    num_points = fingerprints.count()
    num_partitions = get_target_parallelism(fingerprints.sparkSession)
    masks = _build_grid_masks(num_points, max_distance)
    fingerprints = fingerprints.repartition(
        min(num_partitions, 1 + num_points * len(masks) // _POINTS_PER_TASK)
    )
    points = fingerprints.select(
        "fingerprint",
        _unary_embedding(F.col("fingerprint")).alias("counts"),
        F.explode(F.lit(masks)).alias("mask"),
    ).withColumn("cell", F.xxhash64("mask", F.col("counts").bitwiseAND(F.col("mask"))))
    slice_counts = points.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_points).alias("slices")
    )

    num_slices = F.coalesce("slices", F.lit(1))
    own_slice = F.col("own")
    other_slice = F.col("other")
    tiles = (
        points.join(
            broadcast_if_small(slice_counts.filter("slices > 1")), "cell", "left"
        )
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), num_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select(
            F.xxhash64(
                "cell",
                F.least(own_slice, other_slice),
                F.greatest(own_slice, other_slice),
            ).alias("tile"),
            "fingerprint",
        )
    )
    return (
        tiles.repartition(num_partitions, "tile")
        .sortWithinPartitions("tile")
        .withColumn("counts", _unary_embedding(F.col("fingerprint")))
        .mapInArrow(partial(_join_tiles, max_distance=max_distance), "a long, b long")
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Deduplicate fingerprints, then cluster them to map each `fingerprint` to a `component_id`."""
    distinct_df = staged(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_similarity_edges(distinct_df.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    matched_df = staged(distinct_df.join(components, "fingerprint"))
    min_ids = matched_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    matched_df = matched_df.join(broadcast_if_small(min_ids), "component").select(
        "fingerprint", "component_id"
    )
    return distinct_df.join(matched_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )


def _unary_embedding(bits: Column) -> Column:
    """Replace each two-bit segment with its unary-encoded popcount: 00, 01 or 11.

    With unary encoding, the Manhattan distance between embeddings equals their Hamming distance.
    """
    low = bits.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _build_grid_masks(num_points: int, radius: int) -> np.ndarray:
    """Build an axis bitmask per grid. Larger inputs get more, finer grids with the same matches."""
    if not 0 <= radius <= _NUM_SEGMENTS - 2:
        raise ValueError(f"max_distance must lie between 0 and {_NUM_SEGMENTS - 2}")
    num_groups = radius + 2
    while (
        num_points * _AGREEMENT_RATE ** (_NUM_SEGMENTS * (1 - radius / num_groups))
        > _TARGET_CELL_SIZE
        and num_groups < _NUM_SEGMENTS
        and math.comb(num_groups + 1, radius) <= _MAX_GRIDS
    ):
        num_groups += 1
    axis_masks = [
        (2**SEGMENT_BITS - 1) << SEGMENT_BITS * segment
        for segment in range(_NUM_SEGMENTS)
    ]
    group_masks = [sum(axis_masks[group::num_groups]) for group in range(num_groups)]
    masks = [sum(subset) for subset in combinations(group_masks, num_groups - radius)]
    return np.array(masks, np.uint64).view(np.int64)


def _join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each tile by comparing rows at offsets 1, 2, ..., vectorized across tiles."""
    for batch in arrays.rebatch_by_key(batches, "tile"):
        tile_ids, fingerprints, counts = (
            column.to_numpy().view(np.uint64) for column in batch.columns
        )
        offsets = np.append(
            np.flatnonzero(arrays.mark_run_starts(tile_ids)), len(tile_ids)
        )
        left = np.arange(len(tile_ids))
        labels = np.arange(len(tile_ids))
        rows_following = np.repeat(offsets[1:], np.diff(offsets)) - left - 1
        for shift in range(1, rows_following.max() + 1):
            left = left[rows_following[left] >= shift]
            matches = left[
                np.bitwise_count(counts[left] ^ counts[left + shift]) <= max_distance
            ]
            matches = matches[
                np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + shift])
                <= max_distance
            ]
            labels = propagate_min_labels(labels, matches, matches + shift)
        non_roots = np.flatnonzero(labels != np.arange(len(tile_ids)))
        nodes, roots = local_components(
            fingerprints[non_roots], fingerprints[labels[non_roots]]
        )
        edges = [
            endpoints[nodes != roots].view(np.int64) for endpoints in (nodes, roots)
        ]
        yield pa.record_batch(edges, ["a", "b"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    normalized, starts, ends, text_indices = _extract_shingles(texts, shingle_words)
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for batch_start in range(0, len(text_indices), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        bounds = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[a:b], RANDOM_SEED) for a, b in bounds], "<u8"
        )
        # Give each bit a 16-bit lane, so one 64-bit addition updates four counters.
        lanes = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(
            np.uint16
        )
        run_starts = np.flatnonzero(arrays.mark_run_starts(text_indices[batch_slice]))
        sums = np.add.reduceat(lanes.reshape(-1, BITS).view(np.uint64), run_starts)
        bit_counts[text_indices[batch_slice][run_starts]] += sums.view(np.uint16)
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words and each shingle's start, end and text index."""
    data, offsets = utf8_bytes(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets[1:], SPACE
    )
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
    first_word_indices = np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
    data[word_ends], in_word[word_ends] = SPACE, True
    normalized = data[in_word]
    word_starts = np.concatenate(([0], np.flatnonzero(normalized == SPACE) + 1))

    word_counts = np.diff(first_word_indices)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = arrays.expand_ranges(first_word_indices[:-1], shingle_counts)
    stops = starts + np.minimum(word_counts, shingle_words)[text_indices]
    return (
        normalized.tobytes(),
        word_starts[starts],
        word_starts[stops] - 1,
        text_indices,
    )
