"""Tests for the study-wide analysis, report and audit jobs."""

from datetime import date
from pathlib import Path

import pytest

from spokework import schemas
from spokework.operators import integrity
from spokework.plans import analysis, audit, report
from spokework.queries.catalog import get_all_queries, get_reference_sql
from spokework.sources.tables import TableFolder
from spokework.storage.snapshots import SnapshotTable, TableSet
from spokework.study import StudyConfig
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    station,
    trip,
)


class InMemoryTables:
    """Table source backed by in-memory rows. Unspecified tables are empty."""

    def __init__(self, spark, **rows):
        self.spark = spark
        self.rows = rows

    def read(self, name):
        return make_df(self.spark, schemas.TABLE_SCHEMAS[name], self.rows.get(name, []))


@pytest.mark.parametrize(
    ("job", "size"),
    [(analysis.prepare_analysis_tables, 20), (report.publish_analysis_report, 26)],
)
def test_materialized_tables_match_corresponding_queries(
    spark, tiny_tables, tmp_path, job, size
):
    row_counts = dict(job(TableFolder(spark, tiny_tables), str(tmp_path)).collect())
    assert len(row_counts) == size
    stored_tables = TableSet(spark, str(tmp_path))
    conn = connect_duckdb(tiny_tables)
    for name, count in row_counts.items():
        query = get_all_queries()[name]
        if get_reference_sql(query):
            expected = conn.sql(get_reference_sql(query)).to_arrow_table()
        else:
            expected = query(spark, tiny_tables).toArrow()
        assert count == expected.num_rows
        assert_tables_equal(stored_tables.read(name).toArrow(), expected)


@pytest.fixture
def scans_of_trips(spark, tiny_tables, monkeypatch):
    """Return a function that reports the number of sample trips table scans since its last call."""
    original_read = TableFolder.read
    row_accumulator = spark.sparkContext.accumulator(0)
    trip_count = TableFolder(spark, tiny_tables).read("trips").count()

    def count_batch_rows(batches):
        for batch in batches:
            row_accumulator.add(batch.num_rows)
            yield batch

    def read_and_count(tables, name):
        df = original_read(tables, name)
        return df.mapInArrow(count_batch_rows, df.schema) if name == "trips" else df

    def get_and_reset_scan_count():
        rows_read, row_accumulator.value = row_accumulator.value, 0
        return rows_read / trip_count

    monkeypatch.setattr(TableFolder, "read", read_and_count)
    return get_and_reset_scan_count


def test_jobs_share_scans_and_clean_up_staged_files(
    spark, tiny_tables, tmp_path, scans_of_trips, own_scratch
):
    tables = TableFolder(spark, tiny_tables)
    analysis.prepare_analysis_tables(tables, f"{tmp_path}/prepared")
    assert scans_of_trips() <= 7
    row_counts = collect_sorted_rows(
        report.publish_analysis_report(tables, f"{tmp_path}/report")
    )
    assert scans_of_trips() <= 7
    prepared = TableSet(spark, f"{tmp_path}/prepared")
    rerun_counts_df = report.publish_analysis_report(
        tables, f"{tmp_path}/report", prepared=prepared
    )
    assert scans_of_trips() == 0 and collect_sorted_rows(rerun_counts_df) == row_counts
    for name in ("speed_by_cohort", "unique_trip_fraction"):
        get_all_queries()[name](spark, tiny_tables).collect()
        assert scans_of_trips() == 1
    assert not list(own_scratch.rglob("*.parquet"))


def test_rerun_with_different_parameters_overwrites_tables(spark, tmp_path):
    tables = InMemoryTables(
        spark,
        trips=[trip("2020-06-01 12:00", "a", "b", id=1)],
        weather_observations=[{"observed_on": "2020-06-01"}],
    )
    initial_counts = dict(
        analysis.prepare_analysis_tables(tables, str(tmp_path)).collect()
    )
    day = date(2020, 6, 1)
    config = StudyConfig(
        first_day=day, last_day=date(2020, 12, 31), window_days=7, rush_hours=(12,)
    )
    rerun_counts = dict(
        analysis.prepare_analysis_tables(tables, str(tmp_path), config, [day]).collect()
    )

    changes = {
        name: (initial_counts[name], count)
        for name, count in rerun_counts.items()
        if count != initial_counts[name]
    }
    assert changes == {
        "rush_hour_station_to_station_counts": (0, 1),
        "monthly_active_stations": (0, 7),
        "monthly_active_bikes": (0, 7),
    }
    daily_df = TableSet(spark, str(tmp_path)).read("daily_trips_with_weather")
    assert collect_sorted_rows(daily_df, "holiday", "stations_in_service") == [
        (True, 2)
    ]


def test_report_and_export_are_published_without_training_data(spark, tmp_path):
    days = ["2020-06-07", "2020-06-01"]
    tables = InMemoryTables(
        spark,
        trips=[trip(day, id=trip_id) for trip_id, day in enumerate(days)],
        weather_observations=[{"observed_on": day, "snowfall": 0.5} for day in days],
    )
    row_counts = dict(report.publish_analysis_report(tables, str(tmp_path)).collect())
    assert (row_counts["fit_delay_model"], row_counts["speed_quantiles"]) == (0, 7)
    published = TableSet(spark, str(tmp_path))
    assert "ridership_residual_histogram" in published.names()
    assert Path(published.path(report.DAILY_EXPORT_FILENAME)).read_text().splitlines()[
        1:
    ] == [
        "2020-06-01,1,NA,NA,0.5,NA,NA,NA,1,2020,6,false,NA,true,true",
        "2020-06-07,1,NA,NA,0.5,NA,NA,NA,0,2020,6,false,NA,false,false",
    ]


def test_duplicate_legs_fail_preparation_before_writing(spark, tmp_path):
    leg = {"start_station_id": "a", "end_station_id": "b", "leg_number": 1}
    tables = InMemoryTables(spark, directions_legs=[leg | {"id": 1}, leg | {"id": 2}])
    with pytest.raises(integrity.IntegrityError, match="leg_number"):
        analysis.prepare_analysis_tables(tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_each_constraint_reports_its_violations(spark, tmp_path):
    # The first two trips differ only in which column is null.
    trip_rows = [
        trip(None, "a", None),
        trip(None, None, "a"),
        *[trip(None, "?", None)] * 3,
    ]
    tables = InMemoryTables(
        spark,
        trips=[row | {"id": id_} for row, id_ in zip(trip_rows, [1, 1, 3, 4, 5])],
        stations=[station("a"), station("a"), station("b", station_name=None)],
        directions_legs=[{"id": 1}, {"id": 1}, {"id": 2}],
    )
    assert collect_sorted_rows(audit.check_constraints(tables, str(tmp_path))) == [
        ("leg_id", 3, 1),
        ("leg_number", 3, 2),
        ("station_id", 3, 1),
        ("station_name", 3, 1),
        ("trip_content", 5, 2),
        ("trip_id", 5, 1),
        ("trip_station_null", 5, 5),
        ("trip_station_unknown", 5, 3),
        ("weather_date", 0, 0),
    ]
    assert ("trip_content", '{"id":3}', 3, 2) in collect_sorted_rows(
        SnapshotTable(spark, str(tmp_path)).read()
    )
