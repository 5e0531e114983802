"""Geospatial expressions for coordinates, great-circle distances and radius checks.

Longer formulas are built as SQL strings, which need one Spark call instead of one per operator.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.functions.numeric import sql_double

# Metre and kilometre distances use Earth radii that differ by 0.11%, or 3.4 m at 3 km.
EARTH_RADIUS_M = 6_378_168.0
EARTH_RADIUS_KM = 6_371.0

# Maximum distance between a user's home and a recommended restaurant.
DEFAULT_RADIUS_M = 3000.0
DEFAULT_RADIUS_KM = 3.0


class Point(NamedTuple):
    """A latitude and longitude in degrees, each given as a column name or SQL literal."""

    lat: str
    lng: str

    @classmethod
    def of(cls, prefix: str = "") -> Point:
        """Create a point from the `<prefix>lat` and `<prefix>lng` columns."""
        return cls(f"{prefix}lat", f"{prefix}lng")

    @classmethod
    def at(cls, lat: float, lng: float) -> Point:
        """Create a point from literal coordinates."""
        return cls(sql_double(lat), sql_double(lng))

    def is_valid(self) -> Column:
        """Check that neither coordinate is null, NaN or out of range. Supports filter pushdown."""
        return F.expr(
            " AND ".join(
                f"{degrees} IS NOT NULL AND {degrees} >= -{limit} AND {degrees} <= {limit}"
                for degrees, limit in ((self.lat, 90), (self.lng, 180))
            )
        )

    def unit_vector(self) -> list[str]:
        """Return SQL expressions for the x, y and z coordinates on the unit sphere."""
        lat = f"radians({self.lat})"
        lng = f"radians({self.lng})"
        return [f"cos({lat}) * cos({lng})", f"cos({lat}) * sin({lng})", f"sin({lat})"]


def squared_chord_distance(a: Sequence[str], b: Sequence[str]) -> Column:
    """Return the squared Euclidean distance between two unit vectors."""
    return F.expr(" + ".join(f"({p} - {q}) * ({p} - {q})" for p, q in zip(a, b)))


def squared_chord_to_angle(squared_chord: Column) -> Column:
    """Convert a `squared_chord_distance` to a central angle in radians.

    Numerically stable at short distances, and returns 0 for identical points.
    """
    return 2 * F.asin(F.least(F.sqrt(squared_chord) / 2, F.lit(1.0)))


def central_angle(a: Point, b: Point) -> Column:
    """Return the central angle between two points in radians, or null if either is invalid."""
    squared_chord = squared_chord_distance(a.unit_vector(), b.unit_vector())
    return F.when(a.is_valid() & b.is_valid(), squared_chord_to_angle(squared_chord))


def distance_m(a: Point, b: Point) -> Column:
    """Return the great-circle distance in metres."""
    return central_angle(a, b) * EARTH_RADIUS_M


def distance_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance in kilometres."""
    return central_angle(a, b) * EARTH_RADIUS_KM


@dataclass(frozen=True)
class Radius:
    """A search radius: a distance limit, an Earth radius, and whether the limit is inclusive."""

    limit: float
    sphere: float
    inclusive: bool

    def __post_init__(self) -> None:
        if not 0 <= self.limit < math.inf:
            raise ValueError(
                f"A radius must be finite and not negative, got {self.limit}"
            )

    @classmethod
    def meters(cls, limit: float = DEFAULT_RADIUS_M) -> Radius:
        """Create an exclusive radius of `limit` metres."""
        return cls(limit, EARTH_RADIUS_M, inclusive=False)

    @classmethod
    def kilometers(cls, limit: float = DEFAULT_RADIUS_KM) -> Radius:
        """Create an inclusive radius of `limit` kilometres, as used by the restaurant model."""
        return cls(limit, EARTH_RADIUS_KM, inclusive=True)

    @property
    def degrees(self) -> float:
        """The limit in degrees, padded slightly so that pruning cannot drop valid matches."""
        return min(math.degrees(self.limit / self.sphere) * (1 + 1e-9) + 1e-12, 180.0)

    def distance(self, a: Point, b: Point) -> Column:
        """Return the great-circle distance between two points, in the same unit as `limit`."""
        return central_angle(a, b) * self.sphere

    def covers(self, distance: Column) -> Column:
        """Check whether a distance, in the same unit as `limit`, is within the radius."""
        return distance <= self.limit if self.inclusive else distance < self.limit

    def covers_chord(self, squared_chord: Column) -> Column:
        """Like `covers`, but takes a `squared_chord_distance` to avoid per-row trigonometry."""
        half_angle = self.limit / self.sphere / 2
        limit = (
            (2 * math.sin(half_angle)) ** 2 if half_angle <= math.pi / 2 else math.inf
        )
        return squared_chord <= limit if self.inclusive else squared_chord < limit
