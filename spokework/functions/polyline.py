"""Polyline decoding with column expressions.

Each point is a latitude and a longitude, delta-encoded against the previous point in units of
0.00001 degrees. Each number is zigzag-encoded in 5-bit chunks, least significant first: `_` to `~`
for continuation chunks, `?` to `^` for the final chunk.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokework.schemas import DECIMAL_9_6

_NUMBER = "[_-~]*+[?-^]"

# An encoded number can be arbitrarily long, but every coordinate fits in the lowest eight chunks.
# Any higher set bit is an overflow and decodes to a value that puts all later points out of range.
_MAX_CHUNKS = 8
_OVERFLOW_PATTERN = f"[_-~]{{{_MAX_CHUNKS}}}[^_?]"
_OUT_OF_RANGE = 2**50


def is_well_formed(polyline: Column) -> Column:
    """Check whether a polyline contains only valid characters and complete points."""
    return polyline.rlike(rf"\A(?:{_NUMBER}{_NUMBER})*+\z")


def has_overflow(polyline: Column) -> Column:
    """Check whether a well-formed polyline contains a number too large for a coordinate delta."""
    return polyline.rlike(_OVERFLOW_PATTERN)


def split_encoded_points(polyline: Column) -> Column:
    """Split a polyline into an array of encoded (lat, lon) pairs; null if missing or malformed."""
    pattern = F.lit(f"({_NUMBER})({_NUMBER})")
    latitudes = F.regexp_extract_all(polyline, pattern, 1).alias("lat")
    longitudes = F.regexp_extract_all(polyline, pattern, 2).alias("lon")
    return F.when(is_well_formed(polyline), F.arrays_zip(latitudes, longitudes))


def decode_number(encoded: Column) -> Column:
    """Decode a single polyline value into a signed integer."""
    zigzag = F.lit(0).cast("long")
    for index in range(_MAX_CHUNKS):
        bits = F.greatest(
            F.ascii(F.substring(encoded, index + 1, 1)) - 63, F.lit(0)
        ).bitwiseAND(31)
        zigzag = zigzag.bitwiseOR(F.shiftleft(bits.cast("long"), 5 * index))
    decoded = F.shiftright(zigzag, 1).bitwiseXOR(-zigzag.bitwiseAND(1))
    return F.when(
        (F.length(encoded) > _MAX_CHUNKS) & has_overflow(encoded), _OUT_OF_RANGE
    ).otherwise(decoded)


def to_degrees(units: Column) -> Column:
    """Convert a sum of decoded deltas to exact decimal degrees; null on overflow."""
    return (units.try_cast("decimal(9,0)") * F.expr("0.00001BD")).try_cast(DECIMAL_9_6)
