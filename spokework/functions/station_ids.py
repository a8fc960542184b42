"""Normalize station IDs that were parsed as numbers upstream."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date the operator changed both its station IDs and its trip file schema.
CUTOVER = date(2021, 2, 1)


def restore_trailing_zero(station_id: Column) -> Column:
    """Pad IDs with one decimal to the current two-decimal format, e.g. '6208.1' to '6208.10'."""
    is_truncated = station_id.rlike(r"\A[0-9]+\.[0-9]\z")
    return F.when(is_truncated, F.concat(station_id, F.lit("0"))).otherwise(station_id)


def drop_zero_decimals(station_id: Column) -> Column:
    """Restore the legacy integer format, e.g. '417.0' and '417.00' to '417'."""
    has_zero_decimals = station_id.endswith(".0") | station_id.endswith(".00")
    return F.when(
        has_zero_decimals, F.regexp_replace(station_id, r"\.0+\z", "")
    ).otherwise(station_id)


def normalize_station_id(
    station_id: Column, start_time: Column, cutover: date = CUTOVER
) -> Column:
    """Return the ID in the format used when the trip started, or null if `start_time` is null."""
    uses_current_format = F.to_date(start_time) >= F.lit(cutover)
    return F.when(uses_current_format, restore_trailing_zero(station_id)).when(
        ~uses_current_format, drop_zero_decimals(station_id)
    )
