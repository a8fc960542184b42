"""Rider demographics derived from trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBSCRIBER = "Subscriber"
MALE, FEMALE = 1, 2


def gender_label(code: Column) -> Column:
    """Map a gender code to 'male' or 'female', or to 'unknown' for null and any other code."""
    return (
        F.when(code == MALE, "male").when(code == FEMALE, "female").otherwise("unknown")
    )


def rider_age() -> Column:
    """Estimate age as the year of `start_time` minus `birth_year`; birthdays are not recorded."""
    return F.try_subtract(F.year("start_time"), F.col("birth_year"))
