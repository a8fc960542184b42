"""Extract downloaded archives, parse them into typed records, or rebuild a full store from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import run_concurrently
from spokework.plans.setup import initialize_base_tables
from spokework.plans.trip_import import import_trips
from spokework.sources.archives import ArchiveReader
from spokework.sources.trip_files import (
    DEFAULT_NAMING,
    FileNaming,
    parse_trip_lines,
    rejected_lines,
    filter_valid_records,
)
from spokework.storage.scratch import scratch_space, staged
from spokework.storage.snapshots import TableSet
from spokework.store import TableStore

log = logging.getLogger(__name__)


def unpack_trip_archives(
    spark: SparkSession,
    archive_folder: str,
    data_folder: str,
    naming: FileNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Extract all readable archives, skipping duplicate files, and return the member listing."""
    archives = _inspect(spark, archive_folder, naming)
    archives.extract(data_folder)
    return archives.members


def stage_archived_trips(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    naming: FileNaming = DEFAULT_NAMING,
) -> DataFrame:
    """Stage typed, uncleaned trip records directly from the archives, and return the stored rows.

    Writes the `trip_records`, `rejected_lines` and `unreadable_archives` tables to `output_folder`.
    """
    archives = _inspect(spark, archive_folder, naming)
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    parsed = parse_trip_lines(archives.trip_lines(), naming).withColumn(
        "line_text", rejected_text
    )
    with TableSet(spark, output_folder).new_edition() as edition, scratch_space(spark):
        parsed = staged(parsed)
        return edition.write(
            trip_records=lambda: filter_valid_records(parsed),
            rejected_lines=lambda: rejected_lines(parsed),
            unreadable_archives=archives.unreadable,
        )["trip_records"]


def rebuild_from_archives(
    spark: SparkSession,
    archive_folder: str,
    bundle_folder: str,
    data_folder: str,
    store_folder: str,
    naming: FileNaming = DEFAULT_NAMING,
) -> TableStore:
    """Extract the archives, initialize the store, import all trips, and infer and map stations.

    The `archive_members` table lists each archive's contents or marks it as unreadable.
    """
    members, _ = run_concurrently(
        spark,
        lambda: unpack_trip_archives(spark, archive_folder, data_folder, naming),
        lambda: initialize_base_tables(spark, bundle_folder, store_folder),
    )
    TableStore(spark, store_folder).replace("archive_members", members)
    return import_trips(spark, data_folder, store_folder, naming=naming)


def _inspect(
    spark: SparkSession, archive_folder: str, naming: FileNaming
) -> ArchiveReader:
    archives = ArchiveReader(spark, archive_folder, naming)
    if unreadable_count := archives.unreadable().count():
        log.warning(
            "%d archives in %s cannot be read and are left out",
            unreadable_count,
            archive_folder,
        )
    return archives
