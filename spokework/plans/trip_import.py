"""Load each trip file into a store exactly once."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators.cleaning import assign_trip_ids, clean_trips
from spokework.plans.station_refresh import refresh_stations
from spokework.schemas import TRIPS_SCHEMA
from spokework.sources.text import NumberedTextFiles
from spokework.sources.trip_files import (
    DEFAULT_NAMING,
    FileNaming,
    find_trip_files,
    parse_trip_lines,
)
from spokework.storage.scratch import scratch_space
from spokework.store import TableStore

log = logging.getLogger(__name__)

FILES_PER_LOAD = 10_000


def import_trips(
    spark: SparkSession,
    data_folder: str,
    store_folder: str,
    files_per_load: int = FILES_PER_LOAD,
    naming: FileNaming = DEFAULT_NAMING,
) -> TableStore:
    """Load new trip files from `data_folder`, then refresh and map the store's stations."""
    store = TableStore(spark, store_folder)
    load_new_files(store, data_folder, files_per_load, naming)
    refresh_stations(store)
    return store


def load_new_files(
    store: TableStore,
    data_folder: str,
    files_per_load: int = FILES_PER_LOAD,
    naming: FileNaming = DEFAULT_NAMING,
) -> list[str]:
    """Load the trip files that are not yet recorded as loaded, and return their paths.

    Files are committed in batches of `files_per_load` to limit the work lost on interruption.
    """
    pending_files = find_trip_files(
        store.spark, data_folder, store.read("loaded_files"), naming
    )
    for offset in range(0, len(pending_files), files_per_load):
        batch = pending_files[offset : offset + files_per_load]
        load_files(store, data_folder, batch, naming)
        log.info(
            "Loaded %d of %d new trip files", offset + len(batch), len(pending_files)
        )
    return pending_files


def load_files(
    store: TableStore,
    data_folder: str,
    file_names: Sequence[str],
    naming: FileNaming = DEFAULT_NAMING,
) -> None:
    """Append files as one batch, parsing each line once. The files must not already be loaded."""
    with scratch_space(store.spark):
        text_files = NumberedTextFiles(store.spark, data_folder, file_names)
        lines_with_ids = assign_trip_ids(
            text_files.lines.drop("value"), after=store.last_trip_id()
        )
        store.append_load(
            _prepare_rows_for_load(lines_with_ids, naming), text_files.sizes
        )


def read_all_trips(store: TableStore) -> DataFrame:
    """Return the union of docked and dockless trips, with each row's table name in `target`."""
    docked, dockless = (
        store.read(name).withColumn("target", F.lit(name))
        for name in ("trips", "dockless_trips")
    )
    all_trips = docked.unionByName(dockless, allowMissingColumns=True)
    return all_trips.select("target", *TRIPS_SCHEMA.fieldNames(), "start_month")


def monthly_load_audit(store: TableStore, previous_max_id: int) -> DataFrame:
    """Count rows up to and after `previous_max_id`, and distinct ids, per table and month."""
    is_existing = F.col("id") <= previous_max_id
    grouped = read_all_trips(store).groupBy("target", "start_month")
    return grouped.agg(
        F.count_if(is_existing).alias("rows_before"),
        F.count_if(~is_existing).alias("rows_added"),
        F.count("*").alias("rows_after"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def _prepare_rows_for_load(lines: DataFrame, naming: FileNaming) -> DataFrame:
    """Parse lines and set their `target` table. Only rejects keep raw text; they have no month."""
    is_valid = F.col("reason").isNull()
    return clean_trips(parse_trip_lines(lines, naming), naming.cutover).withColumns(
        {
            "target": F.when(is_valid, F.col("target")).otherwise("rejected_lines"),
            "start_time": F.when(is_valid, F.col("start_time")),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
