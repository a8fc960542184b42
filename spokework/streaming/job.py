"""Base class and file source helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spokework.schemas import TABLE_SCHEMAS


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and tables in one directory on shared storage.

    Spark can replay the last micro-batch after a restart, so `write_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, including stateful ones."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of output from `transform`."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint.

        Args:
            stream_df: The input streaming DataFrame.
            trigger_interval: The time between micro-batches. If omitted, the job processes all
                available input and stops.
            partitions: The number of shuffle partitions for this job. Each partition commits its
                state on every micro-batch, so a value tuned for large batch jobs is usually far
                too high. The value is fixed in the checkpoint on the first run.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        # A query copies the session config on start, so the original value can then be restored.
        conf = stream_df.sparkSession.conf
        key = "spark.sql.shuffle.partitions"
        original_partitions = conf.get(key)
        conf.set(key, partitions or original_partitions)
        try:
            return writer.start()
        finally:
            conf.set(key, original_partitions)

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all available input, then stop."""
        self.start(stream_df, partitions=partitions).awaitTermination()


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of modification time.

    By default, Spark ignores files more than a week older than the newest file it has seen.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    table_name: str,
    source_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(source_dir)
    )
