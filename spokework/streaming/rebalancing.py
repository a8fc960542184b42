"""Detect bike transports between stations from a stream of trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spokework.frames import run_concurrently
from spokework.functions.clock import month_start
from spokework.functions.joins import broadcast_if_small
from spokework.functions.ordering import with_lead_skew_safe
from spokework.operators.rebalancing import (
    LINK_INPUT_COLUMNS,
    trip_sort_order,
    was_transported,
)
from spokework.schemas import LONG, STRING, TRIPS_SCHEMA, TIMESTAMP_NTZ, make_schema
from spokework.storage.scratch import scratch_space, staged
from spokework.streaming.job import StreamJob
from spokework.streaming.tables import (
    UNKNOWN_PERIOD,
    HistoryTable,
    UpsertTable,
    period_key,
    collect_distinct_periods,
)

TRANSPORTS_SCHEMA = make_schema(
    trip_id=LONG,
    bike_id=LONG,
    from_station_id=STRING,
    to_station_id=STRING,
    dropped_at=TIMESTAMP_NTZ,
    next_start_time=TIMESTAMP_NTZ,
)
_TRIP_HISTORY_SCHEMA = StructType(
    [*(TRIPS_SCHEMA[name] for name in LINK_INPUT_COLUMNS), *make_schema(period=STRING)]
)
_BIKE_STATE_SCHEMA = make_schema(
    bike_id=LONG, latest=_TRIP_HISTORY_SCHEMA, months=ArrayType(STRING)
)


class BikeTransports(StreamJob):
    """Finds trips whose end station differs from the start station of the bike's next trip.

    Each trip links to the bike's next trip, so a new trip affects only its own link and its
    predecessor's. The job keeps one state row per bike, with its latest timestamped trip and its
    active months. That row is sufficient for in-order trips. Only bikes with a late trip require
    reading the surrounding months from history. Each micro-batch upserts the affected bikes'
    state and the changed links, and deletes transports that are no longer valid.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = HistoryTable(spark, f"{folder}/history")
        self.bikes = UpsertTable(
            spark, f"{folder}/bikes", _BIKE_STATE_SCHEMA, ["bike_id"]
        )
        self.table = UpsertTable(
            spark, f"{folder}/result", TRANSPORTS_SCHEMA, ["trip_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        month = period_key(month_start("start_time"))
        return stream_df.dropna(subset="bike_id").select(*LINK_INPUT_COLUMNS, month)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.history.includes(batch_id):
            return
        with self.history.adding(batch_df, batch_id) as (
            new_trips_df,
            _,
        ), scratch_space(self.spark):
            affected_bikes_df = staged(self._touched_bikes(new_trips_df))
            stored_trip_if_newer = F.when(
                _place("newest") < _place("latest"), F.col("latest")
            )
            state_df = affected_bikes_df.withColumn(
                "latest", F.coalesce(stored_trip_if_newer, "newest", "latest")
            )
            run_concurrently(
                self.spark,
                lambda: self.table.apply(
                    _find_changed_links(
                        new_trips_df, self._neighbors(affected_bikes_df)
                    )
                ),
                lambda: self.bikes.apply(
                    state_df.select(*_BIKE_STATE_SCHEMA.fieldNames())
                ),
            )

    def read(self) -> DataFrame:
        """Read the detected transports as of the last completed micro-batch."""
        return self.table.read()

    def _touched_bikes(self, new_trips_df: DataFrame) -> DataFrame:
        """Aggregate the new trips by bike and join them to each bike's stored state."""
        sort_key = F.when(F.col("start_time").isNotNull(), F.struct("start_time", "id"))
        batch_summary_df = new_trips_df.groupBy("bike_id").agg(
            F.min("start_time").alias("earliest"),
            F.max_by(F.struct(*new_trips_df.columns), sort_key).alias("newest"),
            F.collect_set("period").alias("new_months"),
        )
        months = F.sort_array(
            F.array_union("new_months", F.coalesce("months", F.array()))
        )
        return batch_summary_df.join(self.bikes.read(), "bike_id", "left").withColumn(
            "months", months
        )

    def _neighbors(self, affected_bikes_df: DataFrame) -> DataFrame:
        """Return candidate predecessors and successors of the new trips from earlier batches.

        Trips with a null start time sort last, so they are always read from history. When a batch
        is replayed, `latest` may be one of its own trips; the bike is then treated as late.
        """
        is_late = (F.col("earliest") <= F.col("latest.start_time")).eqNullSafe(True)

        def should_read_month(month: Column, index: Column) -> Column:
            month_window = F.array(
                F.get("months", index - 1), month, F.get("months", index + 1)
            )
            return is_late & F.arrays_overlap(month_window, "new_months") | (
                month == UNKNOWN_PERIOD
            )

        neighbors_df = affected_bikes_df.filter(
            ~is_late & F.col("latest").isNotNull()
        ).select("latest.*")
        lookup_keys_df = affected_bikes_df.select(
            "bike_id", F.explode(F.filter("months", should_read_month)).alias("period")
        )
        if not (months := collect_distinct_periods(lookup_keys_df)):
            return neighbors_df
        history_df = self.history.read(months, _TRIP_HISTORY_SCHEMA).join(
            broadcast_if_small(lookup_keys_df), lookup_keys_df.columns, "semi"
        )
        return neighbors_df.unionByName(history_df)


def _place(trip_col: str) -> Column:
    return F.when(
        F.col(trip_col).isNotNull(),
        F.struct(f"{trip_col}.start_time", f"{trip_col}.id"),
    )


def _find_changed_links(new_trips_df: DataFrame, neighbors_df: DataFrame) -> DataFrame:
    trips_df = new_trips_df.withColumn("is_new", F.lit(True)).unionByName(
        neighbors_df.withColumn("is_new", F.lit(False))
    )
    links_df = with_lead_skew_safe(
        trips_df,
        "bike_id",
        trip_sort_order(),
        ["start_station_id", "start_time", "is_new"],
    )
    is_transport = was_transported().eqNullSafe(True)
    return links_df.filter(
        F.when(F.col("is_new"), is_transport).otherwise(F.col("next_is_new"))
    ).select(
        F.col("id").alias("trip_id"),
        "bike_id",
        F.col("end_station_id").alias("from_station_id"),
        F.col("next_start_station_id").alias("to_station_id"),
        F.col("stop_time").alias("dropped_at"),
        "next_start_time",
        (~is_transport).alias("withdrawn"),
    )
