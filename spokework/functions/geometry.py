"""Points and distances in longitude and latitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokework.schemas import SEGMENT_COLUMNS

MEAN_EARTH_RADIUS_METERS = 6_371_008.7714
METERS_PER_MILE = 1609.344


def point(longitude: Column, latitude: Column) -> Column:
    """Build a (lon, lat) struct of doubles; null if either coordinate is null."""
    return F.when(
        longitude.isNotNull() & latitude.isNotNull(),
        F.struct(
            longitude.cast("double").alias("lon"), latitude.cast("double").alias("lat")
        ),
    )


def haversine_meters(radius: float = MEAN_EARTH_RADIUS_METERS) -> Column:
    """Compute the great-circle (haversine) distance between a row's start and end coordinates."""
    lat1, lon1, lat2, lon2 = (
        F.radians(F.col(name).cast("double")) for name in SEGMENT_COLUMNS
    )
    lat_term = F.sin((lat2 - lat1) / 2)
    lon_term = F.sin((lon2 - lon1) / 2)
    haversine = lat_term * lat_term + F.cos(lat1) * F.cos(lat2) * lon_term * lon_term
    return 2 * radius * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))


def format_degrees(degrees: Column | str) -> Column:
    """Format degrees as a plain decimal, trimming zeros but keeping one decimal, like '-74.0'."""
    return F.call_function("format_number", degrees, F.lit("0.0" + "#" * 39))
