"""Tables that micro-batches update incrementally by writing only changed rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.functions.ordering import first_per_key
from spokework.schemas import BOOLEAN, INT, make_schema
from spokework.storage.scratch import materialize_parquet
from spokework.storage.versions import (
    VersionRanges,
    VersionedDirectory,
    expand_ranges,
    add_to_ranges,
)

UNKNOWN_PERIOD = "unknown"

_MAX_RANGES_PER_PERIOD = 16


class UpsertTable:
    """A keyed merge-on-read table stored as a base snapshot plus per-batch deltas.

    Reads return the latest row per key. After `compact_after` batches the table is compacted into
    a new snapshot, which bounds read amplification. Applying changes is idempotent.
    Files are sorted by key, so a filter on the first key column skips most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        self.versions = VersionedDirectory(spark, root)
        self.schema = schema
        self.key = key
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        storage_schema = StructType(
            [*self.schema, *make_schema(withdrawn=BOOLEAN, version=INT)]
        )
        changes_df = self.versions.scan(
            list(map(self.versions.path, self._live())), storage_schema
        )
        latest_df = first_per_key(changes_df, self.key, [F.desc("version")])
        return latest_df.filter(~F.col("withdrawn").eqNullSafe(True)).select(
            *self.schema.fieldNames()
        )

    def apply(self, changes_df: DataFrame) -> DataFrame:
        """Upsert rows, which must have unique keys, and return the written changes.

        A row with `withdrawn` set to true is a tombstone that deletes its key.
        """
        written_df = self._write(changes_df, on_top_of=self._live())
        if len(self._live()) > self.compact_after:
            self._write(self.read(), on_top_of=[])
        return written_df

    def _write(self, df: DataFrame, on_top_of: list[int]) -> DataFrame:
        with self.versions.new() as version:
            version.facts["live"] = [*on_top_of, version.number]
            return materialize_parquet(df.sortWithinPartitions(*self.key), version.path)

    def _live(self) -> list[int]:
        return self.versions.facts().get("live", [])


def period_key(start_date: Column) -> Column:
    """Build the `period` lookup key for a `HistoryTable` from the period's start date."""
    return F.coalesce(start_date.cast("string"), F.lit(UNKNOWN_PERIOD)).alias("period")


def collect_distinct_periods(df: DataFrame) -> list[str]:
    """Collect the sorted distinct periods to the driver. The date range bounds their number."""
    return sorted(period for (period,) in df.select("period").distinct().collect())


class HistoryTable:
    """An append-only table of rows from previous micro-batches, indexed by period.

    Replaces streaming state when late data can affect any past period, since that state would grow
    without bound on the executors. Each batch is indexed and sorted by period, so a lookup opens
    only the relevant batches and Parquet statistics skip their other periods. The index holds a
    limited number of version ranges per period, so its size is bounded by the date range.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = VersionedDirectory(spark, root)

    def includes(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed."""
        return self.versions.facts().get("batch_id", -1) >= batch_id

    def read(self, periods: list[str], schema: StructType) -> DataFrame:
        """Read the committed rows for the given periods."""
        index = self._versions_by_period()
        indexed_versions = {
            number
            for period in periods
            for number in expand_ranges(index.get(period, []))
        }
        versions_to_scan = [
            number
            for number in expand_ranges(self._committed())
            if number in indexed_versions
        ]
        df = self.versions.scan(list(map(self.versions.path, versions_to_scan)), schema)
        return df.filter(
            F.col("period").isin([period for period in periods if period in index])
        )

    @contextmanager
    def adding(
        self, df: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame, list[str]]]:
        """Write rows that have a `period_key` column, and yield them with their distinct periods.

        The rows are committed to the history only if the context exits successfully.
        """
        with self.versions.new() as version:
            written_df = materialize_parquet(
                df.sortWithinPartitions("period"), version.path
            )
            periods = collect_distinct_periods(written_df)
            yield written_df, periods
            index = self._versions_by_period()
            for period in periods:
                index[period] = add_to_ranges(
                    index.get(period, []), version.number, _MAX_RANGES_PER_PERIOD
                )
            committed_ranges = add_to_ranges(self._committed(), version.number)
            version.facts.update(
                batch_id=batch_id, committed=committed_ranges, versions_by_period=index
            )

    def _committed(self) -> VersionRanges:
        return self.versions.facts().get("committed", [])

    def _versions_by_period(self) -> dict[str, VersionRanges]:
        return self.versions.facts().get("versions_by_period", {})
