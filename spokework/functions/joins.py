"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokework.storage.scratch import pinned

BROADCAST_LIMIT_SETTING = "spark.spokework.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if it fits the size limit.

    Spark can only estimate the size of an aggregate, so it would shuffle the large side before
    finding that a broadcast was possible. It also cannot split a hot key in a join that reuses an
    aggregate's partitioning. This function computes the DataFrame once and measures its size in
    the same pass. Above the broadcast limit, the join falls back to a shuffle join, where adaptive
    query execution splits skewed partitions.

    Stored tables do not need this, since Spark uses their file sizes.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    observation = Observation()
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns)))
    df = pinned(df.observe(observation, F.sum(row_bytes).alias("bytes")))
    return F.broadcast(df) if (observation.get["bytes"] or 0) <= int(limit) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null matching null, as in `groupBy`. Keeps the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
