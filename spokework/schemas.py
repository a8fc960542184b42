"""Schema definitions for the stored tables and raw inputs.

Station ids are strings because '6208.10' and '6208.1' are different stations. Timestamps are local
wall-clock values with no time zone. Coordinates are decimals because they are rounded and grouped.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
COORDINATE = DecimalType(20, 16)
DECIMAL_9_6 = DecimalType(9, 6)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RINGS_TYPE = ArrayType(ArrayType(make_schema(x=DOUBLE, y=DOUBLE)))

TRIPS_SCHEMA = make_schema(
    id=LONG,
    trip_duration=DOUBLE,
    start_time=TIMESTAMP_NTZ,
    stop_time=TIMESTAMP_NTZ,
    start_station_id=STRING,
    end_station_id=STRING,
    bike_id=LONG,
    user_type=STRING,
    birth_year=INT,
    gender=INT,
    ride_id=STRING,
    rideable_type=STRING,
    start_latitude=COORDINATE,
    start_longitude=COORDINATE,
    end_latitude=COORDINATE,
    end_longitude=COORDINATE,
    start_station_name=STRING,
    end_station_name=STRING,
)

DOCKLESS_TRIPS_SCHEMA = StructType(
    [field for field in TRIPS_SCHEMA if "_station_" not in field.name]
)

STATIONS_SCHEMA = make_schema(
    normalized_id=STRING,
    station_name=STRING,
    latitude=COORDINATE,
    longitude=COORDINATE,
    data_source=STRING,
    tract_gid=LONG,
    boroname=STRING,
    ntacode=STRING,
    ntaname=STRING,
    taxi_zone_gid=LONG,
    taxi_zone_name=STRING,
    point=make_schema(lon=DOUBLE, lat=DOUBLE),
)

STATION_SIGHTINGS_SCHEMA = make_schema(
    station_id=STRING,
    name=STRING,
    latitude=COORDINATE,
    longitude=COORDINATE,
    sightings=LONG,
)

WEATHER_OBSERVATIONS_SCHEMA = make_schema(
    observed_on=DATE,
    station_id=STRING,
    station_name=STRING,
    precipitation=DOUBLE,
    snow_depth=DOUBLE,
    snowfall=DOUBLE,
    max_temperature=DOUBLE,
    min_temperature=DOUBLE,
    average_wind_speed=DOUBLE,
)

HOLIDAYS_SCHEMA = make_schema(holiday_date=DATE)

CENSUS_TRACTS_SCHEMA = make_schema(
    gid=LONG,
    ctlabel=STRING,
    borocode=STRING,
    boroname=STRING,
    ct2010=STRING,
    boroct2010=STRING,
    cdeligibil=STRING,
    ntacode=STRING,
    ntaname=STRING,
    puma=STRING,
    shape_leng=DOUBLE,
    shape_area=DOUBLE,
    rings=RINGS_TYPE,
)

TAXI_ZONES_SCHEMA = make_schema(
    gid=LONG, zone_name=STRING, locationid=LONG, borough=STRING, rings=RINGS_TYPE
)

DIRECTIONS_LEGS_SCHEMA = make_schema(
    id=LONG,
    station_direction_id=LONG,
    start_station_id=STRING,
    end_station_id=STRING,
    leg_number=INT,
    start_latitude=DECIMAL_9_6,
    start_longitude=DECIMAL_9_6,
    end_latitude=DECIMAL_9_6,
    end_longitude=DECIMAL_9_6,
    duration=DECIMAL_9_6,
)

DIRECTIONS_RESPONSES_SCHEMA = make_schema(
    response_id=LONG,
    start_station_id=STRING,
    end_station_id=STRING,
    response_json=STRING,
)

STATION_FEED_SCHEMA = make_schema(
    response_id=LONG, fetched_at=TIMESTAMP_NTZ, response_json=STRING
)

LINES_SCHEMA = make_schema(file_path=STRING, line_number=LONG, line_text=STRING)

REJECTED_LINES_SCHEMA = make_schema(
    file_path=STRING, line_number=LONG, reason=STRING, line_text=STRING
)

LOADED_FILES_SCHEMA = make_schema(file_path=STRING, data_lines=LONG)

DAILY_SERIES_SCHEMA = make_schema(
    date=DATE,
    trips=LONG,
    bikes=LONG,
    stations=LONG,
    max_temperature=DOUBLE,
    precipitation=DOUBLE,
    snow_depth=DOUBLE,
)

TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "dockless_trips": DOCKLESS_TRIPS_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "station_sightings": STATION_SIGHTINGS_SCHEMA,
    "weather_observations": WEATHER_OBSERVATIONS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "census_tracts": CENSUS_TRACTS_SCHEMA,
    "taxi_zones": TAXI_ZONES_SCHEMA,
    "directions_legs": DIRECTIONS_LEGS_SCHEMA,
    "directions_responses": DIRECTIONS_RESPONSES_SCHEMA,
    "directions_refetches": DIRECTIONS_RESPONSES_SCHEMA,
    "station_feed": STATION_FEED_SCHEMA,
    "trip_lines": LINES_SCHEMA,
    "rejected_lines": REJECTED_LINES_SCHEMA,
    "loaded_files": LOADED_FILES_SCHEMA,
    "daily_series": DAILY_SERIES_SCHEMA,
}

# Key columns for a directed station pair and for the endpoints of a straight road segment.
STATION_PAIR_COLUMNS = ["start_station_id", "end_station_id"]
SEGMENT_COLUMNS = ["start_latitude", "start_longitude", "end_latitude", "end_longitude"]
