"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokework import sql
from spokework.plans import (
    analysis,
    audit,
    daily_series,
    rebuild,
    report,
    route_import,
    setup,
    station_refresh,
    trip_import,
)
from spokework.queries.catalog import get_all_queries, accepts_study
from spokework.sources.tables import open_tables, read_table
from spokework.sources.trip_files import FileNaming, classify_files, list_files
from spokework.storage.scratch import materialize_parquet
from spokework.storage.snapshots import count_rows_by_table
from spokework.store import TableStore
from spokework.streaming.demand import ActiveBikes, StationDailyTrips
from spokework.streaming.job import StreamJob, read_table_stream
from spokework.streaming.privacy import DailyUniqueness
from spokework.streaming.rebalancing import BikeTransports
from spokework.streaming.station_feed import StationFeedUpsert
from spokework.streaming.trip_import import TripImport
from spokework.study import STUDY_CONFIG, StudyConfig

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active or a new Spark session and print the first result rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokework").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"spokework {options.name}").getOrCreate()
    options.command(spark, options).show(options.show, truncate=False)


def _cmd_refresh_stations(spark: SparkSession, options: Options) -> DataFrame:
    """Rewrite the bundle's stations.csv from stored feed responses."""
    responses = read_table(spark, "station_feed", options.responses)
    return station_refresh.refresh_station_list(responses, options.bundle)


def _cmd_unpack(spark: SparkSession, options: Options) -> DataFrame:
    """Extract the downloaded archives into the data folder."""
    members = rebuild.unpack_trip_archives(
        spark, options.archives, options.data, _build_file_naming(options)
    )
    return members.groupBy("status").count()


def _cmd_manifest(spark: SparkSession, options: Options) -> DataFrame:
    """Show which files of the data folder an import would load, and in which layout."""
    return classify_files(list_files(spark, options.data), _build_file_naming(options))


def _cmd_init(spark: SparkSession, options: Options) -> DataFrame:
    """Set up a store from the bundled stations, weather and zone layers."""
    return setup.initialize_base_tables(spark, options.bundle, options.store)


def _cmd_import(spark: SparkSession, options: Options) -> DataFrame:
    """Load new trip files, then infer and map stations."""
    store = trip_import.import_trips(
        spark, options.data, options.store, naming=_build_file_naming(options)
    )
    return _count_table_rows(store)


def _cmd_extend(spark: SparkSession, options: Options) -> DataFrame:
    """Load new trips and weather, and carry the store's daily series forward."""
    paths = options.data, options.bundle, options.store
    date_range = options.first_day, options.last_day
    series = daily_series.extend_daily_series(
        spark, *paths, *date_range, _build_file_naming(options)
    )
    return series.orderBy("date", ascending=False)


def _cmd_rebuild(spark: SparkSession, options: Options) -> DataFrame:
    """Run unpack, init and import in one go."""
    paths = options.archives, options.bundle, options.data, options.store
    return _count_table_rows(
        rebuild.rebuild_from_archives(spark, *paths, _build_file_naming(options))
    )


def _cmd_load_legs(spark: SparkSession, options: Options) -> DataFrame:
    """Replace the store's route segments from CSV files."""
    return route_import.load_directions_legs(
        TableStore(spark, options.store), options.csv
    )


def _cmd_add_directions(spark: SparkSession, options: Options) -> DataFrame:
    """Decode stored directions responses into the store's route segments."""
    responses = read_table(spark, "directions_responses", options.responses)
    return route_import.add_directions(TableStore(spark, options.store), responses)


def _cmd_check(spark: SparkSession, options: Options) -> DataFrame:
    """Check keys and station ids, and store the offenders."""
    return audit.check_constraints(open_tables(spark, options.tables), options.output)


def _cmd_prepare(spark: SparkSession, options: Options) -> DataFrame:
    """Build the twenty derived tables."""
    tables = open_tables(spark, options.tables)
    study = _build_study_config(options)
    return analysis.prepare_analysis_tables(
        tables, options.output, study, options.holidays
    )


def _cmd_report(spark: SparkSession, options: Options) -> DataFrame:
    """Fit both models and store the table behind every chart."""
    tables = open_tables(spark, options.tables)
    prepared = open_tables(spark, options.prepared) if options.prepared else None
    return report.publish_analysis_report(
        tables, options.output, _build_study_config(options), prepared
    )


def _cmd_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one ready-made query over a store or a table folder."""
    query = get_all_queries()[options.query]
    query_kwargs = (
        {"study": _build_study_config(options)} if accepts_study(query) else {}
    )
    result = query(spark, options.tables, **query_kwargs)
    return materialize_parquet(result, options.save) if options.save else result


def _cmd_sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run Spark SQL over a store, a table folder, or the output of prepare or report."""
    sql.register_functions(spark)
    for path in options.tables:
        sql.register_views(open_tables(spark, path))
    return spark.sql(options.statement)


def _cmd_stream_import(spark: SparkSession, options: Options) -> DataFrame:
    """Load trip files as they arrive, inferring and mapping their stations."""
    job = TripImport(
        TableStore(spark, options.store), options.data, _build_file_naming(options)
    )
    stream = job.arriving_files(options.files_per_batch)
    job.start(stream, options.every, options.partitions).awaitTermination()
    return _count_table_rows(job.store)


def _cmd_stream_feed(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert stations from arriving feed responses."""
    store = TableStore(spark, options.store)
    _make_stream_command(StationFeedUpsert(store), "station_feed", options)
    return store.read_or_empty("stations")


def _cmd_stream_station_days(spark: SparkSession, options: Options) -> DataFrame:
    """Keep each station's daily departures up to date."""
    tables = open_tables(spark, options.tables)
    static_dfs = tables.read("stations"), tables.read("weather_observations")
    return _make_stream_command(
        StationDailyTrips(spark, options.output, *static_dfs), "trips", options
    ).read()


def _cmd_stream_active_bikes(spark: SparkSession, options: Options) -> DataFrame:
    """Keep the trailing fleet size up to date."""
    return _make_stream_command(
        ActiveBikes(spark, options.output, _build_study_config(options)),
        "trips",
        options,
    ).read()


def _cmd_stream_transports(spark: SparkSession, options: Options) -> DataFrame:
    """Detect moved bikes as trips arrive."""
    return _make_stream_command(
        BikeTransports(spark, options.output), "trips", options
    ).read()


def _cmd_stream_uniqueness(spark: SparkSession, options: Options) -> DataFrame:
    """Monitor per day how many trips could be singled out."""
    return _make_stream_command(
        DailyUniqueness(spark, options.output), "trips", options
    ).read()


def _make_stream_command(
    job: StreamJob, table_name: str, options: Options
) -> StreamJob:
    stream = read_table_stream(
        job.spark, table_name, options.inbox, options.files_per_batch
    )
    job.start(stream, options.every, options.partitions).awaitTermination()
    return job


def _count_table_rows(store: TableStore) -> DataFrame:
    table_names = (
        "loaded_files",
        "trips",
        "dockless_trips",
        "rejected_lines",
        "stations",
    )
    return count_rows_by_table(
        {name: store.read_or_empty(name) for name in table_names}
    )


def _build_study_config(options: Options) -> StudyConfig:
    return StudyConfig(
        **{field.name: getattr(options, field.name) for field in fields(StudyConfig)}
    )


def _build_file_naming(options: Options) -> FileNaming:
    return FileNaming(
        **{field.name: getattr(options, field.name) for field in fields(FileNaming)}
    )


def _make_list_parser(parse_item: Callable[[str], object]) -> Callable[[str], tuple]:
    return lambda text: tuple(parse_item(part) for part in text.split(",") if part)


def _build_dataclass_parser(config_cls: type) -> argparse.ArgumentParser:
    """Build a parser with one option per dataclass field. List values are comma-separated."""
    parser = argparse.ArgumentParser(add_help=False)
    converters = {date: date.fromisoformat, int: int}
    converters |= {
        tuple[item_type, ...]: _make_list_parser(item_type) for item_type in (int, str)
    }
    for field in fields(config_cls):
        flag = "--" + field.name.replace("_", "-")
        converter = converters[field.type]
        parser.add_argument(
            flag, type=converter, default=field.default, help="%(default)s"
        )
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--partitions", type=int, help="of the streaming state")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spokework", description="Bike-share data jobs on Spark."
    )
    parser.add_argument("--show", type=int, default=30, help="result rows to print")
    subparsers = parser.add_subparsers(dest="name", metavar="command", required=True)
    study = _build_dataclass_parser(StudyConfig)
    naming = _build_dataclass_parser(FileNaming)
    stream = _build_stream_parser()

    def add_command(
        name: str, command: Command, positional: str, *parents
    ) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        for argument in positional.split():
            subparser.add_argument(argument)
        return subparser

    add_command("refresh-stations", _cmd_refresh_stations, "responses bundle")
    add_command("unpack", _cmd_unpack, "archives data", naming)
    add_command("manifest", _cmd_manifest, "data", naming)
    add_command("init", _cmd_init, "bundle store")
    add_command("import", _cmd_import, "data store", naming)
    extend = add_command("extend", _cmd_extend, "data bundle store", naming)
    extend.add_argument(
        "--first-day", type=date.fromisoformat, default=STUDY_CONFIG.first_day
    )
    extend.add_argument(
        "--last-day", type=date.fromisoformat, help="that of the latest ride"
    )
    add_command("rebuild", _cmd_rebuild, "archives bundle data store", naming)
    add_command("load-legs", _cmd_load_legs, "csv store")
    add_command("add-directions", _cmd_add_directions, "responses store")
    add_command("check", _cmd_check, "tables output")
    add_command("prepare", _cmd_prepare, "tables output", study).add_argument(
        "--holidays",
        type=_make_list_parser(date.fromisoformat),
        help="dates to use instead of the table",
    )
    add_command("report", _cmd_report, "tables output", study).add_argument(
        "--prepared", help="the output of prepare for the same study, to start from"
    )
    query = add_command("query", _cmd_query, "tables", study)
    query.add_argument(
        "query", choices=sorted(get_all_queries()), metavar="query", help="%(choices)s"
    )
    query.add_argument("--save", help="a new folder for the whole result, as Parquet")
    add_command("sql", _cmd_sql, "statement").add_argument("tables", nargs="+")
    add_command("stream-import", _cmd_stream_import, "data store", stream, naming)
    add_command("stream-feed", _cmd_stream_feed, "inbox store", stream)
    add_command(
        "stream-station-days", _cmd_stream_station_days, "inbox tables output", stream
    )
    add_command(
        "stream-active-bikes", _cmd_stream_active_bikes, "inbox output", stream, study
    )
    add_command("stream-transports", _cmd_stream_transports, "inbox output", stream)
    add_command("stream-uniqueness", _cmd_stream_uniqueness, "inbox output", stream)
    return parser
