"""Streaming demand and fleet metrics. State size is bounded by date range, not trip volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators import fleet
from spokework.operators.weather import (
    count_station_departures,
    with_station_attributes,
    with_weather,
)
from spokework.schemas import DATE, DOUBLE, INT, LONG, STRING, make_schema
from spokework.streaming.job import StreamJob
from spokework.streaming.tables import UpsertTable
from spokework.study import STUDY_CONFIG, StudyConfig

STATION_DAILY_TRIPS_SCHEMA = make_schema(
    date=DATE,
    station_id=STRING,
    trips=LONG,
    ntaname=STRING,
    max_temperature=DOUBLE,
    precipitation=DOUBLE,
)


class StationDailyTrips(StreamJob):
    """Counts daily departures per known station, enriched with neighborhood and weather data.

    The state holds one count per station and day. Each micro-batch upserts only changed counts.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, weather: DataFrame
    ):
        super().__init__(spark, folder)
        self.stations = stations
        self.weather = weather
        self.table = UpsertTable(
            spark,
            f"{folder}/result",
            STATION_DAILY_TRIPS_SCHEMA,
            ["date", "station_id"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_station_departures(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_station_attributes(
            with_weather(batch_df, self.weather), self.stations, "ntaname"
        )
        self.table.apply(enriched_df.select(*STATION_DAILY_TRIPS_SCHEMA.fieldNames()))

    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self.table.read()


class ActiveBikes(StreamJob):
    """Counts the distinct bikes ridden in the trailing window for each study date.

    The state holds one bitmask of active dates per bike and block of days. Late trips only set
    additional bits, and duplicates have no effect. Each micro-batch upserts the updated masks
    and recomputes counts only for the affected blocks.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, study: StudyConfig = STUDY_CONFIG
    ):
        super().__init__(spark, folder)
        self.study = study
        mask_schema = make_schema(block=INT, id=LONG, mask=LONG)
        self.masks = UpsertTable(spark, f"{folder}/masks", mask_schema, ["block", "id"])
        self.table = UpsertTable(
            spark, f"{folder}/result", make_schema(date=DATE, bikes=LONG), ["date"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return fleet.build_activity_bitmasks(
            fleet.bike_days(stream_df), "bike_id", self.study
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_blocks = (
            self.masks.apply(batch_df).select(F.collect_set("block")).first()[0]
        )
        affected_masks_df = self.masks.read().filter(
            F.col("block").isin(affected_blocks)
        )
        self.table.apply(fleet.count_active(affected_masks_df, "bikes", self.study))

    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""
        return self.table.read()
