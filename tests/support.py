"""Helpers for building small test DataFrames and comparing results."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from spokework import schemas
from spokework.frames import create_local_df

_STRING_PARSERS = {
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
    DecimalType: Decimal,
}


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts.

    Missing columns are null. Timestamps, dates and decimals may be passed as strings.
    """

    def parse_field(row, field):
        value = row.get(field.name)
        parser = _STRING_PARSERS.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    rows = list(rows)
    assert all(set(row) <= set(schema.fieldNames()) for row in rows)
    return create_local_df(
        spark, [[parse_field(row, field) for field in schema] for row in rows], schema
    )


def trip(start_time=None, start=None, end=None, **columns):
    return {
        "start_time": start_time,
        "start_station_id": start,
        "end_station_id": end,
        **columns,
    }


def make_trips_df(spark, rows):
    """Create a trips DataFrame, defaulting each id to its 1-based row number."""
    return make_df(
        spark, schemas.TRIPS_SCHEMA, ({"id": n} | row for n, row in enumerate(rows, 1))
    )


def station(normalized_id, **columns):
    return {
        "normalized_id": normalized_id,
        "station_name": f"Station {normalized_id}",
        **columns,
    }


def make_stations_df(spark, *rows):
    return make_df(spark, schemas.STATIONS_SCHEMA, rows)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def connect_duckdb(tables_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for left, right in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(_close(left[name], right[name]) for name in left), (left, right)


def assert_dataframes_equal(actual, expected):
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-7)
    return left == right
