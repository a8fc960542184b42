"""Refresh the official station list and the stored station table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.functions.csv_records import NULL_MARKER
from spokework.functions.geometry import format_degrees
from spokework.operators import stations, zones
from spokework.schemas import DOUBLE, STRING, make_schema
from spokework.sources import station_feed
from spokework.storage.csv_export import export_csv, read_export
from spokework.storage.scratch import pinned
from spokework.storage.snapshots import SnapshotTable
from spokework.store import TableStore

log = logging.getLogger(__name__)

STATION_LIST_SCHEMA = make_schema(
    id=STRING, name=STRING, latitude=DOUBLE, longitude=DOUBLE
)


def refresh_station_list(responses: DataFrame, bundle_folder: str) -> DataFrame:
    """Rewrite `stations.csv` from feed responses, and return the rows of that file.

    Rejected entries and unusable responses go to the table `feed_problems` beside it. So do
    stations that are written but are 'not_reloadable': the loader takes one record per line and
    reads the null marker as null, so it would reject them.
    """
    spark = responses.sparkSession
    latest_listings, problems = station_feed.split_listings_and_problems(
        station_feed.parse_feed(responses)
    )
    not_reloadable = F.exists(
        F.array("id", "name"), lambda col: col.contains("\n") | (col == NULL_MARKER)
    )
    warnings = latest_listings.filter(not_reloadable).withColumn(
        "problem", F.lit("not_reloadable")
    )
    problems = problems.unionByName(warnings.select(*problems.columns))
    SnapshotTable(spark, f"{bundle_folder}/feed_problems").replace(problems)

    coordinates = (
        format_degrees(name).alias(name) for name in ("latitude", "longitude")
    )
    path = f"{bundle_folder}/stations.csv"
    export_csv(latest_listings.select("id", "name", *coordinates), path, sort_by="id")
    exported_stations = read_export(spark, path, STATION_LIST_SCHEMA)
    log.info("The station list %s now has %d stations", path, exported_stations.count())
    return exported_stations


def upsert_inferred_stations(store: TableStore, sightings: DataFrame) -> DataFrame:
    """Upsert stations that appear in trips but are missing from the official list.

    Stations whose canonical variant has a null name are written to `nameless_stations` instead.

    Returns:
        All stations after the upsert, each with the `action` taken.
    """
    merged = _with_inferred_stations(store, store.read("stations"), sightings)
    return store.replace("stations", stations.with_points(merged))


def map_stations_to_geos(
    store: TableStore, tracts: DataFrame, taxi_zones: DataFrame
) -> DataFrame:
    """Update each station's geography from the census tract and taxi zone layers.

    Returns:
        All stations after the update, with `in_tract` and `in_taxi_zone`.
    """
    mapped = zones.map_stations_to_geos(store.read("stations"), tracts, taxi_zones)
    return store.replace("stations", stations.with_points(mapped))


def refresh_stations(store: TableStore) -> None:
    """Infer stations from the store's trips and map them to its zone layers in a single write.

    Each run starts from the table as it was before any refresh, so names, coordinates and zones
    inferred from incomplete trip data do not carry over.
    """
    sightings = stations.merge_sightings(store.read("station_sightings"))
    layers = store.read("census_tracts"), store.read("taxi_zones")

    def infer_and_map_stations(base_stations: DataFrame) -> DataFrame:
        merged = pinned(
            _with_inferred_stations(store, base_stations, sightings).drop("action")
        )
        return stations.with_points(zones.map_stations_to_geos(merged, *layers))

    store.derive(
        "stations", infer_and_map_stations, facts={"last_trip_id": store.last_trip_id()}
    )


def stations_need_refresh(store: TableStore) -> bool:
    """Return whether the inputs to `refresh_stations` exist and the station table is stale."""
    inputs_exist = all(map(store.holds, ("stations", "census_tracts", "taxi_zones")))
    return (
        inputs_exist
        and store.facts("stations").get("last_trip_id") != store.last_trip_id()
    )


def _with_inferred_stations(
    store: TableStore, base_stations: DataFrame, sightings: DataFrame
) -> DataFrame:
    variants = stations.unlisted_station_variants(sightings, base_stations)
    canonical_variants = pinned(stations.canonical_stations(variants))
    has_name = F.col("station_name").isNotNull()
    store.replace("nameless_stations", canonical_variants.filter(~has_name))
    return stations.upsert_stations(base_stations, canonical_variants.filter(has_name))
