"""Compare every query that has reference SQL with DuckDB, on tables with injected nulls and skew."""

import pytest
from pyspark.sql import DataFrameWriter

from spokework.queries.catalog import get_all_queries, get_reference_sql
from tests.support import assert_tables_equal, connect_duckdb

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}

# Non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "trips": ["id"],
    "trip_lines": ["file_path", "line_number", "line_text"],
    "stations": ["normalized_id", "station_name"],
    "station_feed": ["response_id", "fetched_at"],
    "directions_legs": ["id", "start_station_id", "end_station_id", "leg_number"],
    "directions_responses": ["response_id", "start_station_id", "end_station_id"],
    "weather_observations": ["observed_on"],
    "holidays": ["holiday_date"],
    "census_tracts": ["gid"],
    "taxi_zones": ["gid"],
}


@pytest.fixture(scope="module")
def rough_tables(small_tables, tmp_path_factory):
    """Copy the tables, nulling 2% of each nullable column and assigning a third of trips to one bike."""
    output_dir = tmp_path_factory.mktemp("rough")
    conn = connect_duckdb(small_tables)
    for name, required in REQUIRED_COLUMNS.items():
        table = conn.view(name)
        if name == "trips":
            table = table.select(
                "* REPLACE (if(hash(id) % 3 = 0, 1, bike_id) AS bike_id)"
            )
        columns = (
            (
                column
                if column in required
                else f"if(hash({required[0]} || '{column}') % 50 = 0, NULL, {column}) AS {column}"
            )
            for column in table.columns
        )
        table.select(", ".join(columns)).write_parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def stored_frames(spark, monkeypatch):
    """Capture every DataFrame that is checkpointed or written during a test."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_init = DataFrameWriter.__init__

    def capture(df):
        captured_dfs.append(df)
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(capture(df))
    )
    monkeypatch.setattr(
        DataFrameWriter, "__init__", lambda self, df: original_init(self, capture(df))
    )
    return captured_dfs


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_and_has_no_cross_join(
    spark, rough_tables, stored_frames, name
):
    query = QUERIES_WITH_SQL[name]
    result = query(spark, rough_tables)
    expected = (
        connect_duckdb(rough_tables).sql(get_reference_sql(query)).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_tables_equal(result.toArrow(), expected)

    for df in [*stored_frames, result]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan
