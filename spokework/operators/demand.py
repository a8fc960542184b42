"""Trip demand aggregations: station pairs, neighborhood and borough flows, and hourly profiles.

Every operator here accepts either individual trips or their pre-aggregated `hourly_pair_counts`.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.clock import truncate_to_hour, is_rush_hour, is_weekday
from spokework.functions.ordering import with_count_ranks
from spokework.schemas import STATION_PAIR_COLUMNS
from spokework.study import STUDY_CONFIG, StudyConfig

CENTRAL_BOROUGH = "Manhattan"
OTHER_BOROUGHS = "Outer Boroughs"


def filter_by_start_date(
    trips: DataFrame, min_date: date, max_date: date | None = None
) -> DataFrame:
    """Keep trips that start between `min_date` and `max_date`, inclusive.

    Also filters on `start_month`, when present, to enable partition pruning.
    """
    start_date = F.to_date("start_time")
    trips = trips.filter(
        start_date.between(min_date, max_date) if max_date else start_date >= min_date
    )
    if "start_month" not in trips.columns:
        return trips
    start_month = F.col("start_month")
    min_month = min_date.replace(day=1)
    return trips.filter(
        start_month.between(min_month, max_date)
        if max_date
        else start_month >= min_month
    )


def join_station_attributes(
    df: DataFrame, stations: DataFrame, attributes: Mapping[str, Column]
) -> DataFrame:
    """Inner join `stations` on both station ids, adding each attribute as `start_*` and `end_*`."""
    for prefix in ("start", "end"):
        station_lookup = stations.select(
            F.col("normalized_id").alias(f"{prefix}_station_id"),
            *(column.alias(f"{prefix}_{name}") for name, column in attributes.items()),
        )
        df = df.join(station_lookup, f"{prefix}_station_id")
    return df


def hourly_pair_counts(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count trips since the study start by station pair and `start_time` truncated to the hour."""
    hour = truncate_to_hour("start_time").alias("start_time")
    return _count_trips(
        filter_by_start_date(trips, study.since), hour, *STATION_PAIR_COLUMNS
    )


def station_to_station_counts(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count trips per directed station pair since the study start, including round trips."""
    return _count_trips(filter_by_start_date(trips, study.since), *STATION_PAIR_COLUMNS)


def rush_hour_station_to_station_counts(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Compute `station_to_station_counts` for weekday rush hours, including holidays."""
    study_trips = filter_by_start_date(trips, study.since)
    return _count_trips(
        study_trips.filter(is_rush_hour("start_time", study.rush_hours)),
        *STATION_PAIR_COLUMNS,
    )


def weekday_station_to_station_hourly(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Count Monday to Friday trips by origin-destination pair, date and hour."""
    return _count_hourly_trips(
        _filter_weekday_trips(trips, study), *STATION_PAIR_COLUMNS
    )


def hourly_demand_profile(
    trips: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Average trips by hour of day for weekdays and weekends, over days with trips in that hour."""
    return (
        _count_hourly_trips(filter_by_start_date(trips, study.since))
        .groupBy("hour", is_weekday("date").alias("weekday"))
        .agg(F.sum("trips").alias("trips"), F.count("*").alias("number_of_days"))
        .withColumn("avg_trips", F.col("trips") / F.col("number_of_days"))
    )


def borough_flows_hourly(
    trips: DataFrame, stations: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Aggregate weekday trips by hour, within and between the central and outer boroughs."""
    borough = F.when(F.col("boroname") == CENTRAL_BOROUGH, CENTRAL_BOROUGH)
    trips_with_boroughs = join_station_attributes(
        _filter_weekday_trips(trips, study),
        stations,
        {"boro": borough.otherwise(OTHER_BOROUGHS)},
    )
    return (
        _count_hourly_trips(trips_with_boroughs, "start_boro", "end_boro")
        .groupBy("hour", "start_boro", "end_boro")
        .agg(
            F.concat_ws(" to ", "start_boro", "end_boro").alias("name"),
            F.sum("trips").alias("total"),
            F.count("*").alias("number_of_days"),
            F.avg("trips").alias("avg_trips"),
            (F.col("start_boro") != F.col("end_boro")).alias("cross_borough"),
        )
    )


def ranked_routes(
    trips: DataFrame, stations: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Return pairs of known stations with their names, ranked by total and rush-hour trips."""
    name_columns = {"name": F.col("station_name"), "ntaname": F.col("ntaname")}
    routes = join_station_attributes(
        _count_station_pair_trips(trips, study), stations, name_columns
    ).select(
        *STATION_PAIR_COLUMNS,
        "trips",
        "rush_hour_trips",
        "start_name",
        "end_name",
        "start_ntaname",
        "end_ntaname",
    )
    ranked = with_count_ranks(routes, rank="trips", rush_hour_rank="rush_hour_trips")
    return ranked.orderBy("rank", *STATION_PAIR_COLUMNS)


def ranked_neighborhood_flows(
    trips: DataFrame, stations: DataFrame, study: StudyConfig = STUDY_CONFIG
) -> DataFrame:
    """Rank neighborhood pairs by descending trip count. Unmapped stations form a single group."""
    flows = (
        join_station_attributes(
            _count_station_pair_trips(trips, study),
            stations,
            {"ntaname": F.col("ntaname")},
        )
        .groupBy("start_ntaname", "end_ntaname")
        .agg(
            F.sum("trips").alias("total"),
            F.sum("rush_hour_trips").alias("rush_hour_total"),
        )
    )
    return with_count_ranks(flows, rank="total").orderBy(
        "rank", "start_ntaname", "end_ntaname"
    )


def _filter_weekday_trips(trips: DataFrame, study: StudyConfig) -> DataFrame:
    return filter_by_start_date(trips, study.since).filter(is_weekday("start_time"))


def _trip_weight(trips: DataFrame) -> Column:
    return F.col("trips") if "trips" in trips.columns else F.lit(1)


def _count_trips(trips: DataFrame, *keys: Column | str) -> DataFrame:
    return trips.groupBy(*keys).agg(F.sum(_trip_weight(trips)).alias("trips"))


def _count_hourly_trips(trips: DataFrame, *keys: str) -> DataFrame:
    time_keys = F.to_date("start_time").alias("date"), F.hour("start_time").alias(
        "hour"
    )
    return _count_trips(trips, *time_keys, *keys)


def _count_station_pair_trips(trips: DataFrame, study: StudyConfig) -> DataFrame:
    weight = _trip_weight(trips)
    rush_hour_weight = F.when(
        is_rush_hour("start_time", study.rush_hours), weight
    ).otherwise(0)
    return (
        filter_by_start_date(trips, study.since)
        .groupBy(*STATION_PAIR_COLUMNS)
        .agg(
            F.sum(weight).alias("trips"),
            F.sum(rush_hour_weight).alias("rush_hour_trips"),
        )
    )
