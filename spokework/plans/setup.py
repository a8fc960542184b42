"""Initialize a store from the bundled station list, weather and zone layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import parallel_map
from spokework.operators.stations import upsert_stations, with_points
from spokework.sources import bundle
from spokework.sources.tables import create_holiday_table
from spokework.storage.snapshots import count_rows_by_table
from spokework.store import TableStore
from spokework.study import WEEKDAY_HOLIDAYS


def load_official_stations(store: TableStore, bundle_folder: str) -> DataFrame:
    """Upsert the official stations into the station table, and return their stored rows."""
    official_stations, rejected = bundle.read_station_list(store.spark, bundle_folder)
    store.replace("rejected_station_records", rejected)
    merged = upsert_stations(store.read_or_empty("stations"), official_stations).drop(
        "action"
    )
    return store.replace("stations", with_points(merged)).join(
        official_stations, "normalized_id", "left_semi"
    )


def load_weather(store: TableStore, bundle_folder: str) -> DataFrame:
    """Overwrite the weather table with the observations from the weather file."""
    weather, rejected = bundle.read_weather(store.spark, bundle_folder)
    store.replace("rejected_weather_records", rejected)
    return store.replace("weather_observations", weather)


def append_weather(store: TableStore, bundle_folder: str) -> DataFrame:
    """Append observations for new dates to the weather table, leaving existing dates unchanged."""
    weather, rejected = bundle.read_weather(store.spark, bundle_folder)
    store.replace("rejected_weather_records", rejected)
    existing_weather = store.read_or_empty("weather_observations")
    new_weather = weather.join(existing_weather, "observed_on", "left_anti")
    return store.replace(
        "weather_observations", existing_weather.unionByName(new_weather)
    )


def load_census_tracts(store: TableStore, bundle_folder: str) -> DataFrame:
    """Overwrite the census tract layer, reprojected to longitude and latitude."""
    return store.replace(
        "census_tracts", bundle.read_census_tracts(store.spark, bundle_folder)
    )


def load_taxi_zones(store: TableStore, bundle_folder: str) -> DataFrame:
    """Overwrite the taxi zone layer, reprojected to longitude and latitude."""
    return store.replace(
        "taxi_zones", bundle.read_taxi_zones(store.spark, bundle_folder)
    )


def initialize_base_tables(
    spark: SparkSession, bundle_folder: str, store_folder: str
) -> DataFrame:
    """Load all bundled files into a store, and report the record counts for each.

    Default holidays are added if the store has no holiday table. Trip tables are created empty
    and left unchanged on reruns.

    Returns:
        One row per `table_name`, with `rows_read`, `rows_loaded` and `rows_rejected`.
    """
    store = TableStore(spark, store_folder)
    loaders = {
        "stations": load_official_stations,
        "weather": load_weather,
        "census_tracts": load_census_tracts,
        "taxi_zones": load_taxi_zones,
    }
    loaded_tables = parallel_map(
        spark, lambda loader: loader(store, bundle_folder), loaders.values()
    )
    store.create_trip_tables()
    if not store.holds("holidays"):
        store.replace(
            "holidays", create_holiday_table(spark, WEEKDAY_HOLIDAYS).coalesce(1)
        )

    rejected_by_table = {
        "stations": store.read("rejected_station_records"),
        "weather": store.read("rejected_weather_records"),
    }
    return (
        count_rows_by_table(dict(zip(loaders, loaded_tables)))
        .toDF("table_name", "rows_loaded")
        .join(
            count_rows_by_table(rejected_by_table).toDF("table_name", "rows_rejected"),
            "table_name",
            "left",
        )
        .fillna(0)
        .select(
            "table_name",
            (F.col("rows_loaded") + F.col("rows_rejected")).alias("rows_read"),
            "rows_loaded",
            "rows_rejected",
        )
    )
