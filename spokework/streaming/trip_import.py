"""Streaming ingestion of trip files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.plans.station_refresh import refresh_stations, stations_need_refresh
from spokework.plans.trip_import import load_files
from spokework.sources.text import relative_path
from spokework.sources.trip_files import (
    DEFAULT_NAMING,
    FileNaming,
    list_files,
    collect_loadable_paths,
)
from spokework.storage import files
from spokework.store import TableStore
from spokework.streaming.job import StreamJob, file_stream_reader

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Spark's file stream source skips files and directories whose names start with a dot or underscore.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[._]"


class TripImport(StreamJob):
    """Streaming job that appends new trip files to a store, with one load per micro-batch.

    If the store has stations and both zone layers, stations are inferred and mapped to zones after
    each load, so station joins do not drop trips at new stations.

    The stream is only used for file discovery. Files already recorded in the store are never
    opened, so batch replays are idempotent and this job can alternate with the batch import on
    the same store.
    """

    def __init__(
        self, store: TableStore, data_folder: str, naming: FileNaming = DEFAULT_NAMING
    ):
        super().__init__(store.spark, f"{store.root}/streams/trip_import")
        self.store = store
        self.data_folder = files.qualify_path(store.spark, data_folder)
        self.naming = naming

    def arriving_files(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the input stream of file paths. Files must be written atomically.

        The stream is unioned with a rate source to trigger a batch even if only hidden files arrive.
        """
        reader = (
            file_stream_reader(self.spark, files_per_batch)
            .format("binaryFile")
            .schema(_FILE_SCHEMA)
        )
        path_col = relative_path(F.col("_metadata.file_path"), self.data_folder)
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        heartbeat_df = rate_reader.load(rowsPerBatch=1, numPartitions=1).select(
            F.lit("")
        )
        return reader.load(self.data_folder).select(path_col).union(heartbeat_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hidden_df = list_files(self.spark, self.data_folder).filter(
            F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
        )
        loaded_df = self.store.read("loaded_files")
        if paths := collect_loadable_paths(
            batch_df.union(hidden_df), loaded_df, self.naming
        ):
            load_files(self.store, self.data_folder, paths, self.naming)
        if stations_need_refresh(self.store):
            refresh_stations(self.store)
