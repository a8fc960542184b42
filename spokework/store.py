"""Storage for a bike-share system's loaded trips and dimension tables.

    <root>/trip_loads/version=000001/table=trips/start_month=2015-09-01/*.parquet
                                     table=dockless_trips/start_month=...
                                     table=rejected_lines/...
                                     table=loaded_files/
                                     table=station_sightings/
    <root>/stations/version=000001/*.parquet        (same layout for all other tables)

Trip tables are append-only and written one load at a time. A load's docked trips, dockless trips,
rejected lines and file manifest share one commit marker, so they are always consistent.
The underlying Parquet files also include each imported trip's `file_path` and `line_number`.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spokework.frames import create_local_df
from spokework.functions.clock import month_start
from spokework.operators.stations import station_sightings
from spokework.schemas import DATE, TABLE_SCHEMAS
from spokework.storage import files
from spokework.storage.snapshots import Validator, SnapshotTable
from spokework.storage.versions import (
    Version,
    VersionedDirectory,
    expand_ranges,
    add_to_ranges,
)

_LOADS = "trip_loads"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BY_MONTH = ("trips", "dockless_trips")
_APPENDED = (*_BY_MONTH, "rejected_lines", "loaded_files", "station_sightings")


class TableStore:
    """Reads and writes the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.loads = VersionedDirectory(spark, f"{self.root}/{_LOADS}")
        self._snapshots: dict[str, SnapshotTable] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows. Filter trips on `start_month` for partition pruning."""
        if name in _APPENDED:
            facts = self.loads.facts()
            # Backward compatibility: version 0.1 stored a list of load numbers for each table.
            return self._scan_loads(
                name, facts.get(name, []) + expand_ranges(facts.get("loads", []))
            )
        return self._snapshot(name).read()

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if never written."""
        return (
            self.read(name)
            if self.holds(name)
            else create_local_df(self.spark, [], TABLE_SCHEMAS[name])
        )

    def names(self) -> list[str]:
        """List the names of all readable tables."""
        snapshot_names = (
            name for name in files.children(self.spark, self.root) if name != _LOADS
        )
        return [*_APPENDED, *filter(self.holds, snapshot_names)]

    def holds(self, name: str) -> bool:
        """Return whether a table can be read."""
        return name in _APPENDED or self._snapshot(name).exists()

    def replace(
        self,
        name: str,
        df: DataFrame,
        check: Validator | None = None,
        facts: Mapping | None = None,
    ) -> DataFrame:
        """Overwrite a table using `SnapshotTable.replace`. Not supported for append-only tables.

        Columns outside the table's declared schema are written, but `read` omits them.
        """
        if name in _APPENDED:
            raise ValueError(f"{name} can only be appended to")
        return self._snapshot(name).replace(df, check, facts)

    def derive(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        facts: Mapping | None = None,
    ) -> DataFrame:
        """Transform a table using `SnapshotTable.derive`. Not supported for append-only tables."""
        return self._snapshot(name).derive(transform, facts)

    def facts(self, name: str) -> dict:
        """Return the commit metadata for a snapshot table's current version."""
        return self._snapshot(name).versions.facts()

    def last_trip_id(self) -> int:
        """Return the highest trip ID assigned so far."""
        return self.loads.facts().get("last_id", 0)

    def create_trip_tables(self) -> None:
        """Create both trip tables, empty but with their schemas, if the store has no loads."""
        if self.loads.latest() is None:
            with self._new_load() as load:
                for name in _BY_MONTH:
                    partition_path = (
                        f"{load.path}/table={name}/start_month={_NULL_PARTITION}"
                    )
                    create_local_df(self.spark, [], TABLE_SCHEMAS[name]).write.parquet(
                        partition_path
                    )

    def append_load(self, df: DataFrame, loaded_files: DataFrame | None = None) -> None:
        """Atomically append rows to the tables named in their `target` column.

        A summary of the stations referenced by the new trips is written in the same load, so
        refreshing the station table never has to rescan trips from earlier loads.
        """
        last_id = self.last_trip_id()
        max_id_observation = Observation()
        with self._new_load() as load:
            (
                df.observe(
                    max_id_observation,
                    F.greatest(F.max("id"), F.lit(last_id)).alias("id"),
                )
                .withColumnRenamed("target", "table")
                .withColumn("start_month", month_start("start_time"))
                .write.partitionBy("table", "start_month")
                .parquet(load.path)
            )
            load.facts["last_id"] = max_id_observation.get["id"]
            if files.exists(self.spark, f"{load.path}/table=trips"):
                sightings_df = station_sightings(
                    self._scan_loads("trips", [load.number])
                )
                sightings_df.write.parquet(f"{load.path}/table=station_sightings")
            if loaded_files is not None:
                loaded_files.write.parquet(f"{load.path}/table=loaded_files")

    def adopt_trips(self, trips: DataFrame) -> None:
        """Bootstrap the store from externally loaded docked trips, preserving their IDs."""
        if self.last_trip_id() > 0:
            raise ValueError(
                "Only a store without trips can adopt some, or ids could collide"
            )
        partition_columns = {
            "target": F.lit("trips"),
            "start_month": month_start("start_time"),
        }
        self.append_load(
            trips.withColumns(partition_columns).hint("rebalance", "start_month")
        )

    def _snapshot(self, name: str) -> SnapshotTable:
        snapshot = SnapshotTable(
            self.spark, f"{self.root}/{name}", TABLE_SCHEMAS.get(name)
        )
        return self._snapshots.setdefault(name, snapshot)

    @contextmanager
    def _new_load(self) -> Iterator[Version]:
        """Yield a new load, committed with a directory per table and a list of committed loads."""
        with self.loads.new() as load:
            previous_metadata = self.loads.facts()
            load.facts.update(
                previous_metadata,
                loads=add_to_ranges(previous_metadata.get("loads", []), load.number),
            )
            yield load
            for name in _APPENDED:
                files.make_folder(self.spark, f"{load.path}/table={name}")

    def _scan_loads(self, name: str, load_numbers: list[int]) -> DataFrame:
        partition_fields = (
            [StructField("start_month", DATE)] if name in _BY_MONTH else []
        )
        paths = [f"{self.loads.path(number)}/table={name}" for number in load_numbers]
        return self.loads.scan(
            paths, StructType([*TABLE_SCHEMAS[name], *partition_fields])
        )
