"""Exact deduplication that avoids shuffle skew by handling heavy hitters separately.

A Misra-Gries sketch finds candidate heavy-hitter digests, which are then counted exactly. The ID to
keep for each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side. Only the
remaining digests are shuffled, and none of them accounts for more than `heavy_share` of the rows.

This module uses only built-in Spark functions.
"""

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.frames import get_target_parallelism
from spokework.llm.texts import quoted_col, repartition_if_small
from spokework.storage.scratch import pinned, staged

HEAVY_HITTER_FRACTION = 0.001
MIN_HEAVY_HITTER_FRACTION = 0.00001

# Spark's sketch undercounts by at most 3.5 / `n_counters` of the rows and reports an item once its
# count exceeds that error, so it never misses an item with over 7 / `n_counters` of the rows.
_COUNTERS_PER_HEAVY_HITTER = 8


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the text with only A-Z lowercased. Null is treated as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowercased), 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_FRACTION,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts of any length are duplicates if they share a `text_digest`; null and empty texts form one
    group. The largest ID in each group is kept, and a null ID only if all of its IDs are null.
    Identical rows each count towards `group_size` and get the same result. Empty input returns
    no rows.
    """
    digests = _materialize_digests(docs, id_column, text_column)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, heavy_share))
    digest_window = Window.partitionBy("text_sha256")
    non_skewed_rows = digests.join(
        heavy_hitters, "text_sha256", "left_anti"
    ).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (
        digests.join(heavy_hitters, "text_sha256")
        .unionByName(non_skewed_rows)
        .select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float = HEAVY_HITTER_FRACTION,
) -> DataFrame:
    """Return the rows `find_exact_duplicates` keeps, with all columns and only one per group."""
    heavy_hitters = find_heavy_hitters(
        _materialize_digests(docs, id_column, text_column), heavy_share
    )
    hashed_docs = repartition_if_small(docs).select(
        *_id_and_digest_columns(id_column, text_column), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("text_sha256").orderBy(
        F.desc_nulls_last("doc_id")
    )
    return (
        hashed_docs.join(F.broadcast(heavy_hitters), "text_sha256", "left")
        .filter(
            F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))
        )
        .withColumn("place", F.row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(
    digests: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find duplicate groups that contain more than `heavy_share` of the rows.

    Returns `text_sha256`, `keep_id` and `group_size`. There are fewer than 1 / `heavy_share` such
    groups and at most eight times as many candidates, so both are safe to broadcast.
    """
    if not MIN_HEAVY_HITTER_FRACTION <= heavy_share <= 1:
        raise ValueError(
            f"heavy_share must lie between {MIN_HEAVY_HITTER_FRACTION} and 1"
        )
    candidates = _misra_gries(
        digests, math.ceil(_COUNTERS_PER_HEAVY_HITTER / heavy_share)
    )
    return pinned(
        digests.join(
            F.broadcast(candidates), _digest_hash64() == F.col("item"), "left_semi"
        )
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, heavy_share * digests.count()))
    )


def _misra_gries(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return candidate heavy hitters, as `item`, from a sketch with `n_counters` counters.

    Spark's `approx_top_k` functions implement a mergeable Misra-Gries sketch: when full, it
    decrements all counters and evicts those that reach zero. Each task builds one sketch, and they
    are merged in two stages so that no task receives them all. The second stage groups by a
    constant key because otherwise an empty partition would merge zero sketches, which fails in Spark.
    """
    merge_bucket = F.spark_partition_id() % get_target_parallelism(digests.sparkSession)
    return (
        digests.select(_digest_hash64().alias("item"), merge_bucket.alias("merger"))
        .groupBy("merger")
        .agg(F.expr(f"approx_top_k_accumulate(item, {n_counters})").alias("summary"))
        .groupBy(F.lit(True))
        .agg(F.expr(f"approx_top_k_combine(summary, {n_counters})").alias("summary"))
        .select(F.inline(F.expr(f"approx_top_k_estimate(summary, {n_counters})")))
        .select("item")
    )


def _digest_hash64() -> Column:
    return F.xxhash64("text_sha256")


def _id_and_digest_columns(id_column: str, text_column: str) -> tuple[Column, Column]:
    return quoted_col(id_column).alias("doc_id"), text_digest(
        quoted_col(text_column)
    ).alias("text_sha256")


def _materialize_digests(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return staged(
        repartition_if_small(docs).select(
            *_id_and_digest_columns(id_column, text_column)
        )
    )
