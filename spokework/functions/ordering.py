"""Window operations that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.frames import get_target_parallelism
from spokework.functions.joins import broadcast_if_small
from spokework.storage.scratch import pinned

CHUNKS_PER_TASK = 8
MIN_CHUNK_ROWS = 20_000
MAX_CHUNK_ROWS = 4_000_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def with_count_ranks(df: DataFrame, **ranks: str) -> DataFrame:
    """Add descending competition ranks, specified as `rank_column=count_column`.

    Only the distinct counts are sorted. Counts that sum to N have fewer than sqrt(2N) + 1
    distinct values, regardless of the number of rows.
    """
    ranked_df = df = pinned(df)
    for rank_col, count_col in ranks.items():
        ties_df = df.groupBy(count_col).agg(F.count("*").alias("tied"))
        rows_before = F.sum("tied").over(Window.orderBy(F.desc(count_col))) - F.col(
            "tied"
        )
        ranked_df = ranked_df.join(
            broadcast_if_small(
                ties_df.select(count_col, (rows_before + 1).alias(rank_col))
            ),
            count_col,
        )
    return ranked_df.select(*df.columns, *ranks)


def rolling_sum(value_col: str, window_size: int) -> Column:
    """Compute a trailing sum, including the current row, over a series with one row per `date`.

    The window counts rows, not days, and the sum is null unless it has `window_size` non-null
    values. A daily series is small enough to sort in a single task.
    """
    window = Window.orderBy("date").rowsBetween(1 - window_size, Window.currentRow)
    return F.when(
        F.count(value_col).over(window) == window_size, F.sum(value_col).over(window)
    )


def with_lead_skew_safe(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    columns: Sequence[str],
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add `next_<column>` from the next row with the same key.

    Equivalent to `lead` over a window, but safe for skewed keys. A hot key is split into chunks
    of about `chunk_rows` consecutive rows, which can be sorted by separate tasks.

    Args:
        df: The input DataFrame. `key` must not be null.
        key: The column to partition by.
        order_by: Ascending sort expressions with no ties within a key.
        columns: The columns to fetch from the next row.
        chunk_rows: Target rows per chunk. Defaults to a fraction of one shuffle partition.
    """
    key_stats = df.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    total_rows = key_stats[0] or 0
    max_key_rows = key_stats[1] or 0
    if chunk_rows is None:
        target_rows = total_rows // (
            CHUNKS_PER_TASK * get_target_parallelism(df.sparkSession)
        )
        chunk_rows = min(max(target_rows, MIN_CHUNK_ROWS), MAX_CHUNK_ROWS)

    if max_key_rows <= chunk_rows:
        return _with_lead(df, [key], order_by, columns)
    chunked_df = _split_overlapping_chunks(df, key, order_by, chunk_rows)
    return (
        _with_lead(chunked_df, [key, "_run"], order_by, columns)
        .filter("_own")
        .drop("_run", "_own")
    )


def _with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {f"next_{name}": F.lead(name).over(window) for name in columns}
    )


def _split_overlapping_chunks(
    df: DataFrame, key: str, order_by: Sequence[Column], chunk_rows: int
) -> DataFrame:
    """Add a per-key chunk index `_run` and copy each chunk's first row into the previous chunk.

    Chunk boundaries are sampled from the rows, so chunks are balanced however the rows are
    distributed over time. Sampling affects only the balance, never the result, and each key's
    boundary list has just one entry per chunk. The copied row has `_own` set to false and supplies
    the `lead` values for the last row of the previous chunk.
    """
    sort_key = F.struct(
        *(expr.alias(f"term_{index}") for index, expr in enumerate(order_by))
    )
    boundaries_df = broadcast_if_small(
        df.select(key, sort_key.alias("place"))
        .sample(1 / chunk_rows, seed=0)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("place")).alias("_cuts"))
    )
    max_boundaries = boundaries_df.agg(F.max(F.size("_cuts"))).first()[0] or 0

    # Binary search, one projection per bit, for the number of boundaries at or before each row.
    chunk_id = F.col("_run")
    chunked_df = df.join(boundaries_df, key, "left").withColumn("_run", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = chunk_id + (1 << bit)
        should_advance = F.get("_cuts", candidate_id - 1) <= sort_key
        chunked_df = chunked_df.withColumn(
            "_run", F.when(should_advance, candidate_id).otherwise(chunk_id)
        )

    is_chunk_start = F.get("_cuts", chunk_id - 1) == sort_key
    ownership_flags = F.when(is_chunk_start, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    return chunked_df.select(
        *df.columns, chunk_id, F.explode(ownership_flags).alias("_own")
    ).withColumn("_run", F.when(F.col("_own"), chunk_id).otherwise(chunk_id - 1))
