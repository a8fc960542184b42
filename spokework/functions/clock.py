"""Date and time functions for wall-clock timestamps, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(ts), "month")


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour.

    `date_trunc` would convert through the session time zone and shift the hour skipped by DST.
    """
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(ts)
    )


def day_of_week(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(ts) - 1


def day_name(dow: Column) -> Column:
    """Return the abbreviated English name for a `day_of_week` value."""
    return F.get(F.lit(list(DAY_NAMES)), dow)


def is_weekday(ts: Column | str) -> Column:
    """Check whether a timestamp falls on Monday to Friday."""
    return F.weekday(ts) < 5


def is_rush_hour(ts: Column | str, rush_hours: Sequence[int]) -> Column:
    """Check whether a timestamp falls in one of `rush_hours` on a weekday."""
    return F.hour(ts).isin(list(rush_hours)) & is_weekday(ts)


def seconds_between(start: Column, stop: Column) -> Column:
    """Return the wall-clock difference from `start` to `stop` in fractional seconds."""
    return (stop - start).cast("decimal(18,6)").cast("double")
