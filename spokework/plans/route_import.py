"""Convert directions to route segments and store them."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.operators import integrity, routes
from spokework.schemas import DIRECTIONS_LEGS_SCHEMA
from spokework.sources.csv_tables import read_lines_as_records
from spokework.sources.directions import parse_directions, read_leg_files
from spokework.storage.scratch import scratch_space, staged
from spokework.storage.snapshots import TableSet
from spokework.store import TableStore


class _MalformedLinesError(Exception):
    """Raised when a line in a segment file cannot be parsed as a complete record."""


def load_directions_legs(store: TableStore, csv_path: str) -> DataFrame:
    """Overwrite the store's route segments from CSV. Nothing is committed if key validation fails.

    The files are read only once unless they contain multiline or malformed records.
    """
    legs, observation = read_lines_as_records(
        store.spark, csv_path, DIRECTIONS_LEGS_SCHEMA
    )

    def validate_legs(stored_legs: DataFrame) -> None:
        if observation.get["broken"]:
            raise _MalformedLinesError
        integrity.require_leg_keys(stored_legs)

    with suppress(_MalformedLinesError):
        return store.replace("directions_legs", legs, validate_legs)
    with scratch_space(store.spark):
        legs = read_leg_files(store.spark, csv_path)
        return store.replace("directions_legs", legs, check=integrity.require_leg_keys)


def convert_directions(responses: DataFrame, output_folder: str) -> DataFrame:
    """Decode directions responses into route segments, and return the stored rows.

    Writes the `legs`, `unusable_responses` and `malformed_polylines` tables to `output_folder`.
    """
    spark = responses.sparkSession
    with TableSet(spark, output_folder).new_edition() as edition, scratch_space(spark):
        parsed = staged(parse_directions(responses))
        steps = routes.route_steps(parsed)
        return edition.write(
            legs=lambda: routes.directions_to_legs(steps),
            unusable_responses=lambda: parsed.filter(F.col("problem").isNotNull()).drop(
                "steps"
            ),
            malformed_polylines=lambda: routes.find_undecodable_steps(steps),
        )["legs"]


def add_directions(store: TableStore, responses: DataFrame) -> DataFrame:
    """Upsert newly fetched routes, with estimated durations, into the store's route segments."""
    new_legs = routes.estimate_leg_durations(
        routes.route_steps(parse_directions(responses))
    )
    with scratch_space(store.spark):
        merged = routes.upsert_routes(store.read_or_empty("directions_legs"), new_legs)
        return store.replace("directions_legs", merged)
