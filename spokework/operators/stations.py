"""Build the station table from the operator's official list and stations inferred from trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions.geometry import point
from spokework.functions.ordering import first_per_key
from spokework.operators.demand import filter_by_start_date
from spokework.schemas import COORDINATE, STATION_PAIR_COLUMNS
from spokework.study import STUDY_CONFIG, StudyConfig

OFFICIAL_SOURCE = "operator_website"
INFERRED_SOURCE = "trips_data"

SIGHTING_COLUMNS = ["station_id", "name", "latitude", "longitude"]


def station_sightings(trips: DataFrame) -> DataFrame:
    """Count trip endpoints (`sightings`) per distinct station id, name and coordinates."""
    endpoints = [
        F.struct(
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_station_name").alias("name"),
            F.col(f"{side}_latitude").alias("latitude"),
            F.col(f"{side}_longitude").alias("longitude"),
        )
        for side in ("start", "end")
    ]
    return (
        trips.select(F.inline(F.array(*endpoints)))
        .filter(F.col("station_id").isNotNull())
        .groupBy(*SIGHTING_COLUMNS)
        .agg(F.count("*").alias("sightings"))
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Sum the `station_sightings` counts from multiple batches of trips."""
    return sightings.groupBy(*SIGHTING_COLUMNS).agg(
        F.sum("sightings").alias("sightings")
    )


def unlisted_station_variants(sightings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return candidate names and coordinates, rounded to four decimals, for unlisted stations.

    `observations` counts a variant's distinct exact coordinates and `sightings` its trip endpoints.
    """
    official_ids = stations.filter(F.col("data_source") == OFFICIAL_SOURCE).select(
        "normalized_id"
    )
    return (
        sightings.join(
            official_ids, F.col("station_id") == F.col("normalized_id"), "left_anti"
        )
        .groupBy(
            "station_id",
            "name",
            F.round("latitude", 4).alias("rounded_latitude"),
            F.round("longitude", 4).alias("rounded_longitude"),
        )
        .agg(F.count("*").alias("observations"), F.sum("sightings").alias("sightings"))
    )


def canonical_stations(variants: DataFrame) -> DataFrame:
    """Deduplicate variants to one row per unlisted station. The station name may be null.

    Selects the variant with the most observations, so duplicate trips do not affect the result.
    Ties are broken by ascending name, latitude and longitude, with nulls last.
    """
    tie_breakers = map(
        F.asc_nulls_last, ("name", "rounded_latitude", "rounded_longitude")
    )
    return first_per_key(
        variants, ["station_id"], [F.desc("observations"), *tie_breakers]
    ).select(
        F.col("station_id").alias("normalized_id"),
        F.col("name").alias("station_name"),
        F.col("rounded_latitude").try_cast(COORDINATE).alias("latitude"),
        F.col("rounded_longitude").try_cast(COORDINATE).alias("longitude"),
        F.lit(INFERRED_SOURCE).alias("data_source"),
    )


def build_official_stations(station_list: DataFrame) -> DataFrame:
    """Build station rows from the operator's list of `id`, `name`, `latitude` and `longitude`."""
    return station_list.select(
        F.col("id").alias("normalized_id"),
        F.col("name").alias("station_name"),
        F.col("latitude").try_cast(COORDINATE).alias("latitude"),
        F.col("longitude").try_cast(COORDINATE).alias("longitude"),
        F.lit(OFFICIAL_SOURCE).alias("data_source"),
    )


def with_points(stations: DataFrame) -> DataFrame:
    """Set each station's `point` from its coordinates, or to null if either coordinate is null."""
    return stations.withColumn("point", point(F.col("longitude"), F.col("latitude")))


def upsert_stations(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert rows with unique ids into the stations, recording each row's outcome in `action`.

    Columns in `updates` overwrite existing values, even with nulls. Other columns, such as the
    geography, are preserved for 'updated' and 'kept' stations and are null for 'inserted' ones.
    """
    update_columns = [name for name in updates.columns if name != "normalized_id"]
    merged = stations.withColumn("_existed", F.lit(True)).join(
        updates.select("normalized_id", F.struct(*update_columns).alias("_new")),
        "normalized_id",
        "full",
    )
    new_row = F.col("_new")
    action = (
        F.when(new_row.isNull(), "kept")
        .when(F.col("_existed"), "updated")
        .otherwise("inserted")
    )
    return merged.withColumns(
        {
            name: F.when(new_row.isNull(), F.col(name)).otherwise(new_row[name])
            for name in update_columns
        }
    ).select(*stations.columns, action.alias("action"))


def stations_in_use(
    stations: DataFrame, trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return the start and end stations of trips since the study start date, for the route map."""
    return filter_stations_in_pairs(stations, filter_by_start_date(trips, study.since))


def filter_stations_in_pairs(stations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the stations that appear in any pair, with their coordinates and neighborhood."""
    station_ids = pairs.select(
        F.explode(F.array(*STATION_PAIR_COLUMNS)).alias("normalized_id")
    ).distinct()
    return stations.join(station_ids, "normalized_id", "left_semi").select(
        "normalized_id", "latitude", "longitude", "station_name", "boroname", "ntaname"
    )


def count_station_trips(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Count the trips that started and ended at each station, including stations with none."""
    endpoints = trips.select(
        F.posexplode(F.array(*STATION_PAIR_COLUMNS)).alias("end", "normalized_id")
    )
    counts = endpoints.groupBy("normalized_id").agg(
        F.count_if(F.col("end") == 0).alias("trips_started"),
        F.count_if(F.col("end") == 1).alias("trips_ended"),
    )
    stations_with_counts = stations.drop("point").join(counts, "normalized_id", "left")
    return stations_with_counts.fillna(0, ["trips_started", "trips_ended"])
