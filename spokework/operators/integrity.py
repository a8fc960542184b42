"""Uniqueness, not-null and referential integrity checks. Parquet enforces none of these.

Each check returns a DataFrame with the failed `rule`, the `key` (as JSON), the number of `rows`
with that key and the number of `violations` among them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.frames import parallel_map, union_all
from spokework.schemas import STATION_PAIR_COLUMNS, TRIPS_SCHEMA

RULES = {
    "trips": ["trip_id", "trip_content", "trip_station_null", "trip_station_unknown"],
    "stations": ["station_id", "station_name"],
    "weather_observations": ["weather_date"],
    "directions_legs": ["leg_id", "leg_number"],
}


class IntegrityError(ValueError):
    """Raised when rows violate a key constraint that a downstream step relies on."""


def find_duplicate_keys(
    df: DataFrame, rule: str, key_columns: Sequence[str]
) -> DataFrame:
    """Find duplicate keys, treating nulls as equal. Each row after the first is a violation."""
    duplicates = _count_rows_by_key(df, key_columns).filter(F.col("rows") > 1)
    return _format_violations(duplicates, F.lit(rule), key_columns, F.col("rows") - 1)


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find trips duplicated under multiple ids, reporting each group by its lowest id.

    Trips are compared by a 128-bit hash of all columns except the id to avoid shuffling the whole
    table. The probability of any hash collision among a trillion trips is about 1e-15.
    """
    content_columns = [
        F.col(name) for name in TRIPS_SCHEMA.fieldNames() if name != "id"
    ]
    # xxhash64 skips nulls, so include a bitmask of the null columns in the hash.
    null_mask = sum(
        column.isNull().cast("int") * (1 << bit)
        for bit, column in enumerate(content_columns)
    )
    duplicates = (
        trips.groupBy(
            *(F.xxhash64(F.lit(seed), null_mask, *content_columns) for seed in (1, 2))
        )
        .agg(F.min("id").alias("id"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    return _format_violations(
        duplicates, F.lit("trip_content"), ["id"], F.col("rows") - 1
    )


def find_missing_values(
    df: DataFrame, rule: str, required_column: str, key_columns: Sequence[str]
) -> DataFrame:
    """Find the keys of rows where `required_column` is null."""
    null_counts = _count_rows_by_key(
        df.filter(F.col(required_column).isNull()), key_columns
    )
    return _format_violations(null_counts, F.lit(rule), key_columns, F.col("rows"))


def find_unresolved_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find station pairs with a null id or an id not in `stations`. A pair can fail both rules."""
    pairs = _count_rows_by_key(trips, STATION_PAIR_COLUMNS)
    known_stations = stations.select(
        "normalized_id", F.lit(True).alias("known")
    ).distinct()
    for end in STATION_PAIR_COLUMNS:
        pairs = pairs.join(known_stations.toDF(end, f"{end}_known"), end, "left")
    start, end = (F.col(name) for name in STATION_PAIR_COLUMNS)
    start_known, end_known = (
        F.col(f"{name}_known").isNotNull() for name in STATION_PAIR_COLUMNS
    )
    has_unknown_station = (start.isNotNull() & ~start_known) | (
        end.isNotNull() & ~end_known
    )
    violated_rules = F.array(
        F.when(start.isNull() | end.isNull(), "trip_station_null"),
        F.when(has_unknown_station, "trip_station_unknown"),
    )
    return _format_violations(
        pairs,
        F.explode(F.array_compact(violated_rules)),
        STATION_PAIR_COLUMNS,
        F.col("rows"),
    )


def find_duplicate_leg_numbers(legs: DataFrame) -> DataFrame:
    """Find leg numbers that occur more than once within a route."""
    return find_duplicate_keys(
        legs, "leg_number", [*STATION_PAIR_COLUMNS, "leg_number"]
    )


def build_all_checks(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Build the checks for all `RULES`. `tables` must contain every table named in `RULES`."""
    trips = tables["trips"]
    stations = tables["stations"]
    legs = tables["directions_legs"]
    return [
        find_duplicate_trips(trips),
        find_duplicate_keys(trips, "trip_id", ["id"]),
        find_unresolved_stations(trips, stations),
        find_duplicate_keys(stations, "station_id", ["normalized_id"]),
        find_missing_values(
            stations, "station_name", "station_name", ["normalized_id"]
        ),
        find_duplicate_keys(
            tables["weather_observations"], "weather_date", ["observed_on"]
        ),
        find_duplicate_keys(legs, "leg_id", ["id"]),
        find_duplicate_leg_numbers(legs),
    ]


def count_violations_by_rule(
    tables: dict[str, DataFrame], offenders: DataFrame
) -> DataFrame:
    """Return `rows_checked` and `violations` per rule, including rules with no violations."""
    row_counts = union_all(
        tables[name]
        .agg(F.count("*").alias("rows_checked"))
        .select(F.explode(F.lit(rules)).alias("rule"), "rows_checked")
        for name, rules in RULES.items()
    )
    violation_counts = offenders.groupBy("rule").agg(
        F.sum("violations").alias("violations")
    )
    return row_counts.join(violation_counts, "rule", "left").fillna({"violations": 0})


def require_none(offenders: DataFrame) -> None:
    """Raise `IntegrityError` with an example violation if `offenders` is not empty."""
    example = offenders.first()
    if example is not None:
        raise IntegrityError(
            f"{example['rows']} rows break {example['rule']}: {example['key']}"
        )


def require_leg_keys(legs: DataFrame) -> None:
    """Raise unless segment ids are non-null and unique, and leg numbers are unique per route."""
    checks = [
        find_missing_values(legs, "leg_id", "id", ["id"]),
        find_duplicate_keys(legs, "leg_id", ["id"]),
        find_duplicate_leg_numbers(legs),
    ]
    parallel_map(legs.sparkSession, require_none, checks)


def _count_rows_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.count("*").alias("rows"))


def _format_violations(
    counts: DataFrame, rule: Column, key_columns: Sequence[str], violation_count: Column
) -> DataFrame:
    key_json = F.to_json(F.struct(*key_columns), {"ignoreNullFields": "false"})
    return counts.select(
        rule.alias("rule"),
        key_json.alias("key"),
        "rows",
        violation_count.alias("violations"),
    )
