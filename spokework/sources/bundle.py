"""Read the reference data that initializes a store: stations, daily weather and two zone layers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.functions import csv_records as csv
from spokework.operators.cleaning import clean_weather
from spokework.operators.stations import build_official_stations
from spokework.schemas import WEATHER_OBSERVATIONS_SCHEMA
from spokework.sources.shapefiles import read_polygon_layer
from spokework.sources.text import read_lines
from spokework.sources.trip_files import rejected_lines, filter_valid_records
from spokework.storage.scratch import pinned, scratch_space

# The fields of the two CSV files, in file order.
STATION_FIELDS = {
    "id": csv.TEXT,
    "name": csv.TEXT,
    "latitude": csv.COORDINATE,
    "longitude": csv.COORDINATE,
}
WEATHER_FIELDS = {
    "station_id": csv.TEXT,
    "station_name": csv.TEXT,
    "observed_on": csv.DATE,
    "average_wind_speed": csv.DOUBLE,
    "precipitation": csv.DOUBLE,
    "snowfall": csv.DOUBLE,
    "snow_depth": csv.DOUBLE,
    "max_temperature": csv.DOUBLE,
    "min_temperature": csv.DOUBLE,
}


class ValidationResult(NamedTuple):
    """A file's records, split into valid `rows` and `rejected` lines."""

    rows: DataFrame
    rejected: DataFrame


def read_station_list(spark: SparkSession, folder: str) -> ValidationResult:
    """The official stations of `stations.csv`. Ids stay exactly as written."""
    records = _read_keyed_csv(
        spark, folder, "stations.csv", STATION_FIELDS, "id", ["id", "name"]
    )
    return ValidationResult(
        build_official_stations(filter_valid_records(records)), rejected_lines(records)
    )


def read_weather(spark: SparkSession, folder: str) -> ValidationResult:
    """Read daily observations from `weather.csv`, with columns in table schema order."""
    key_column = "observed_on"
    records = _read_keyed_csv(
        spark, folder, "weather.csv", WEATHER_FIELDS, key_column, [key_column]
    )
    weather = clean_weather(filter_valid_records(records)).select(
        *WEATHER_OBSERVATIONS_SCHEMA.fieldNames()
    )
    return ValidationResult(weather, rejected_lines(records))


def read_census_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the census tract layer, including its borough and neighborhood attributes."""
    return read_polygon_layer(spark, f"{folder}/census_tracts")


def read_taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Read the taxi zone layer."""
    return read_polygon_layer(spark, f"{folder}/taxi_zones").withColumnRenamed(
        "zone", "zone_name"
    )


def _read_keyed_csv(
    spark: SparkSession,
    folder: str,
    file_name: str,
    fields: Mapping[str, csv.FieldType],
    key_column: str,
    required_columns: Sequence[str],
) -> DataFrame:
    """Parse a CSV file and validate its required columns and key uniqueness.

    Records with a null required column are rejected as 'missing_value'. The first valid record
    for each key is kept, and later duplicates are rejected as 'repeated_key'.
    """
    with scratch_space(spark):
        data_lines = read_lines(spark, folder, [file_name]).filter(
            F.col("line_number") > 1
        )
        return pinned(
            _validate_records(data_lines, fields, key_column, required_columns)
        )


def _validate_records(
    data_lines: DataFrame,
    fields: Mapping[str, csv.FieldType],
    key_column: str,
    required_columns: Sequence[str],
) -> DataFrame:
    has_missing_value = reduce(
        or_, (F.col(field).isNull() for field in required_columns)
    )
    records = csv.parse_records(data_lines, fields).withColumn(
        "reason", F.coalesce("reason", F.when(has_missing_value, "missing_value"))
    )
    valid_records = records.filter(F.col("reason").isNull())
    first_lines = valid_records.groupBy(key_column).agg(
        F.min("line_number").alias("first_line")
    )
    duplicate_reason = F.when(
        F.col("line_number") > F.col("first_line"), "repeated_key"
    )
    flagged = records.join(first_lines, key_column, "left").withColumn(
        "reason", F.coalesce("reason", duplicate_reason)
    )
    return flagged.drop("first_line")
