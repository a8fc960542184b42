"""Helpers for building DataFrames and running Spark jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python task runs."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for work not proportional to input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def select_without_pushdown(
    df: DataFrame, keep_cols: Sequence[str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Select `keep_cols` and add expensive expressions, evaluating each once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    would reparse a line or document for every reference. It does not inline generators, so the
    new columns are produced by a single-row generator.
    """
    row = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select(*keep_cols, F.inline(F.array(row)))


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to each item concurrently, so that small Spark jobs can use idle cores."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run the jobs with `parallel_map` and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)
