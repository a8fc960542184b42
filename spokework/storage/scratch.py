"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokework.storage import files

_OPEN_SPACE = "spokework.scratchSpace"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a new folder until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spokework-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Scope scratch paths to a temporary directory that is deleted when the context exits.

    Applies to the calling thread and any threads it starts with `parallel_map`. DataFrames used
    after the context exits must not depend on data staged inside it.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_OPEN_SPACE)
    with files.working_folder(spark, shared_folder(spark), "job") as scratch_dir:
        sc.setLocalProperty(_OPEN_SPACE, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_OPEN_SPACE, previous_dir)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active `scratch_space`, falling back to `shared_folder`."""
    parent = spark.sparkContext.getLocalProperty(_OPEN_SPACE) or shared_folder(spark)
    return files.unique_path(parent, label)


def pinned(frame: DataFrame) -> DataFrame:
    """Reliably checkpoint a DataFrame to avoid recomputation in plans that reuse it."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet; smaller and faster to read than `pinned` for large data."""
    return materialize_parquet(frame, scratch_path(frame.sparkSession, "staged"))


def materialize_parquet(frame: DataFrame, path: str, **options) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back."""
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
