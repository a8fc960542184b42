"""Inverse Lambert conformal conic projection with column expressions.

The formulas follow Snyder, "Map Projections: A Working Manual" (1987), chapter 15. Latitude is
computed with the series in equation 3-5 instead of by iteration.
"""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LambertConic:
    """A conic projection with two standard parallels. Angles in degrees, offsets in map units."""

    semi_major_axis: float
    inverse_flattening: float
    standard_parallel_1: float
    standard_parallel_2: float
    latitude_of_origin: float
    central_meridian: float
    false_easting: float
    false_northing: float
    meters_per_unit: float
    scale_factor: float = 1.0

    @classmethod
    def from_wkt(cls, wkt: str) -> "LambertConic":
        """Parse a projection from the WKT in a `.prj` file."""
        if "lambert_conformal_conic" not in wkt.lower():
            raise ValueError(
                f"Only Lambert conformal conic layers can be converted, not: {wkt}"
            )
        number_re = r"\s*,\s*([-+0-9.eE]+)"
        axis, inv_flattening = re.search(
            rf'SPHEROID\["[^"]*"{number_re}{number_re}', wkt
        ).groups()
        parameters = re.findall(rf'PARAMETER\["([^"]*)"{number_re}', wkt)
        return cls(
            semi_major_axis=float(axis),
            inverse_flattening=float(inv_flattening),
            meters_per_unit=float(re.findall(rf'UNIT\["[^"]*"{number_re}', wkt)[-1]),
            **{name.lower(): float(value) for name, value in parameters},
        )

    def ring_to_degrees(self, ring: Column) -> Column:
        """Convert an array of projected (x, y) vertices to (longitude, latitude), keeping order."""
        cone_constant, equator_radius, origin_radius = self._cone()
        sign = math.copysign(1.0, cone_constant)

        def to_conformal_sphere(vertex: Column) -> Column:
            east = sign * (vertex["x"] - self.false_easting)
            south = sign * (origin_radius - (vertex["y"] - self.false_northing))
            tangent = F.pow(
                F.hypot(east, south) / abs(equator_radius), 1 / cone_constant
            )
            return F.struct(
                (
                    F.degrees(F.atan2(east, south)) / cone_constant
                    + self.central_meridian
                ).alias("x"),
                (math.pi / 2 - 2 * F.atan(tangent)).alias("y"),
            )

        def to_geodetic(vertex: Column) -> Column:
            latitude = vertex["y"]
            for order, coefficient in enumerate(self._latitude_series(), start=1):
                latitude += coefficient * F.sin(2 * order * vertex["y"])
            return F.struct(vertex["x"].alias("x"), F.degrees(latitude).alias("y"))

        return F.transform(F.transform(ring, to_conformal_sphere), to_geodetic)

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _parallel(self, degrees: float) -> tuple[float, float]:
        """Return a parallel's unit-ellipsoid radius and conformal half-colatitude tangent."""
        latitude = math.radians(degrees)
        e = self._eccentricity
        e_sin = e * math.sin(latitude)
        tangent = math.tan(math.pi / 4 - latitude / 2) * (
            (1 + e_sin) / (1 - e_sin)
        ) ** (e / 2)
        return math.cos(latitude) / math.sqrt(1 - e_sin**2), tangent

    def _cone(self) -> tuple[float, float, float]:
        """Return the cone constant and the map radii at the equator and the latitude of origin."""
        radius_1, tangent_1 = self._parallel(self.standard_parallel_1)
        radius_2, tangent_2 = self._parallel(self.standard_parallel_2)
        if self.standard_parallel_1 == self.standard_parallel_2:
            cone_constant = math.sin(math.radians(self.standard_parallel_1))
        else:
            cone_constant = math.log(radius_1 / radius_2) / math.log(
                tangent_1 / tangent_2
            )
        scaled_axis = self.scale_factor * self.semi_major_axis / self.meters_per_unit
        equator_radius = (
            scaled_axis * radius_1 / (cone_constant * tangent_1**cone_constant)
        )
        return (
            cone_constant,
            equator_radius,
            equator_radius
            * self._parallel(self.latitude_of_origin)[1] ** cone_constant,
        )

    def _latitude_series(self) -> tuple[float, ...]:
        e2, e4, e6, e8 = (self._eccentricity**power for power in (2, 4, 6, 8))
        return (
            e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
            7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
            7 * e6 / 120 + 81 * e8 / 1120,
            4279 * e8 / 161280,
        )
