"""Parse stored responses from the operator's station feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.frames import select_without_pushdown
from spokework.functions.documents import parse_json_array, is_valid_json
from spokework.functions.ordering import first_per_key
from spokework.functions.station_ids import restore_trailing_zero
from spokework.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, make_schema
from spokework.storage.scratch import pinned

# JSON path and schema of the response fields to extract. `siteId` is the station ID used in trips.
ENTRIES_PATH = "$.data.supply.stations"
ENTRY_SCHEMA = make_schema(
    siteId=STRING, stationName=STRING, location=make_schema(lat=DOUBLE, lng=DOUBLE)
)

LISTINGS_SCHEMA = make_schema(
    response_id=LONG,
    position=INT,
    fetched_at=TIMESTAMP_NTZ,
    id=STRING,
    name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
PROBLEMS_SCHEMA = make_schema(
    response_id=LONG, position=INT, problem=STRING, id=STRING, name=STRING
)


def parse_feed(responses: DataFrame) -> DataFrame:
    """Return one row per station entry, with the `LISTINGS_SCHEMA` columns and a nullable `problem`.

    A response with no entries produces one row with a null `position`, so it can be reported.
    """
    body = F.col("response_json")
    is_valid = F.col("valid")
    parsed_columns = {
        "valid": is_valid_json(body),
        "entries": parse_json_array(body, ENTRIES_PATH, ENTRY_SCHEMA),
    }
    entries = F.when(is_valid, F.col("entries"))
    problem = (
        F.when(~is_valid, "invalid_json")
        .when(F.col("index").isNull(), "no_stations")
        .when(F.col("entry.siteId").isNull(), "missing_id")
        .when(F.col("entry.stationName").isNull(), "missing_name")
    )
    return (
        select_without_pushdown(
            responses, ["response_id", "fetched_at"], parsed_columns
        )
        .select("*", F.posexplode_outer(entries).alias("index", "entry"))
        .select(
            "response_id",
            (F.col("index") + 1).alias("position"),
            "fetched_at",
            restore_trailing_zero(F.col("entry.siteId")).alias("id"),
            F.col("entry.stationName").alias("name"),
            F.col("entry.location.lat").alias("latitude"),
            F.col("entry.location.lng").alias("longitude"),
            problem.alias("problem"),
        )
    )


def flatten_station_feed(responses: DataFrame) -> DataFrame:
    """Deduplicate and flatten responses, marking entries with both an ID and a name as `accepted`."""
    unique_responses = first_per_key(responses, ["response_id"], [F.col("fetched_at")])
    entries = parse_feed(unique_responses).filter(F.col("position").isNotNull())
    return entries.select(
        *LISTINGS_SCHEMA.fieldNames(), F.col("problem").isNull().alias("accepted")
    )


def split_listings_and_problems(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `parse_feed` output into each station's latest listing and distinct problems in one pass."""
    is_valid = F.col("problem").isNull()
    keyed_entries = entries.withColumn(
        "problem_at", F.when(~is_valid, F.struct("response_id", "position"))
    )
    deduplicated = pinned(
        first_per_key(keyed_entries, ["id", "problem_at"], _newest_first())
    )
    listings = deduplicated.filter(is_valid).select(*LISTINGS_SCHEMA.fieldNames())
    return listings, deduplicated.filter(~is_valid).select(
        *PROBLEMS_SCHEMA.fieldNames()
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return each station's latest listing by `fetched_at`, then `response_id`, then `position`."""
    return first_per_key(listings, ["id"], _newest_first())


def _newest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id"), F.desc("position")]
