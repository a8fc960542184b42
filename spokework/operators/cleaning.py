"""Transform typed trip records into rows of the docked and dockless trip tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.csv_records import parse_rounded_int
from spokework.functions.station_ids import CUTOVER, normalize_station_id
from spokework.schemas import STATION_PAIR_COLUMNS, SEGMENT_COLUMNS

MISSING_WIND = -9999


def is_docked() -> Column:
    """Check that a raw record has both station ids. The strings '' and 'NULL' count as present."""
    return F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()


def clean_trips(records: DataFrame, cutover: date = CUTOVER) -> DataFrame:
    """Clean raw records and add a `target` column, either 'trips' or 'dockless_trips'.

    Birth year and gender are parsed as integers for all rows. For docked trips, station ids are
    normalized and coordinates of 0, which indicate a missing GPS fix, are set to null. For dockless
    trips, coordinates are unchanged and station ids and names are set to null.
    """
    docked = is_docked()
    start_time = F.col("start_time")
    cleaned_columns = {"target": F.when(docked, "trips").otherwise("dockless_trips")}
    for name in ("birth_year", "gender"):
        cleaned_columns[name] = parse_rounded_int(F.col(name))
    for name in STATION_PAIR_COLUMNS:
        cleaned_columns[name] = F.when(
            docked, normalize_station_id(F.col(name), start_time, cutover)
        )
    for name in ("start_station_name", "end_station_name"):
        cleaned_columns[name] = F.when(docked, F.col(name))
    for name in SEGMENT_COLUMNS:
        cleaned_columns[name] = F.when(~docked | (F.col(name) != 0), F.col(name))
    return records.withColumns(cleaned_columns)


def assign_trip_ids(lines: DataFrame, after: int) -> DataFrame:
    """Assign each data line a sequential `id` greater than `after`, in file and line order.

    Ids are derived from the line number and the file's `data_lines_before` offset, so only the file
    list needs sorting and the ids are deterministic across retries.
    """
    trip_id = after + F.col("data_lines_before") + F.col("line_number") - 1
    return lines.withColumn("id", trip_id).drop("data_lines_before")


def clean_weather(weather: DataFrame) -> DataFrame:
    """Replace the sentinel for a missing wind speed with null. Other readings are unchanged."""
    wind_speed = F.nullif(F.col("average_wind_speed"), F.lit(MISSING_WIND))
    return weather.withColumn("average_wind_speed", wind_speed)
