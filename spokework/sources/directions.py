"""Read cycling directions from stored API responses and precomputed route segments in CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.frames import select_without_pushdown
from spokework.functions.documents import parse_json_array, is_valid_json
from spokework.schemas import (
    DIRECTIONS_LEGS_SCHEMA,
    DOUBLE,
    STATION_PAIR_COLUMNS,
    STRING,
    make_schema,
)
from spokework.sources.csv_tables import read_csv_table

# JSON path and schema of the response fields to extract.
STEPS_PATH = "$.routes[0].legs[0].steps"
STEP_SCHEMA = make_schema(
    duration=make_schema(value=DOUBLE), polyline=make_schema(points=STRING)
)


def parse_directions(responses: DataFrame) -> DataFrame:
    """Parse the `steps` of the first leg of each response's first route, or set its `problem`."""
    body = F.col("response_json")
    is_valid = F.col("valid")
    parsed_columns = {
        "valid": is_valid_json(body),
        "steps": parse_json_array(body, STEPS_PATH, STEP_SCHEMA),
    }
    problem = F.when(~is_valid, "invalid_json").when(
        F.coalesce(F.array_size("steps"), F.lit(0)) == 0, "no_steps"
    )
    return select_without_pushdown(
        responses, ["response_id", *STATION_PAIR_COLUMNS], parsed_columns
    ).select(
        "response_id",
        *STATION_PAIR_COLUMNS,
        F.when(is_valid, F.col("steps")).alias("steps"),
        problem.alias("problem")
    )


def read_leg_files(spark: SparkSession, path: str) -> DataFrame:
    """Read route segments from CSV files with headers.

    Columns are mapped by position, and a malformed record fails the read.
    """
    return read_csv_table(spark, path, DIRECTIONS_LEGS_SCHEMA)
