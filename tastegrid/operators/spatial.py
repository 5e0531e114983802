"""Distance filters and spatial joins on tables with `lat` and `lng` columns.

Rows with null, NaN or out-of-range coordinates never match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.geo import (
    Point,
    Radius,
    squared_chord_to_angle,
    squared_chord_distance,
)
from tastegrid.functions.numeric import sql_double
from tastegrid.operators.skew import HotKeys, salted_join

# Minimum cell size in degrees (about 10 cm), so band and column indices each fit in 32 bits.
_MIN_CELL = 1e-6

DEFAULT_POINT = Point.of()


def filter_within_radius(
    places: DataFrame, lat: float, lng: float, radius: Radius
) -> DataFrame:
    """Return the places within `radius` of a point, with their `distance` from it."""
    # Unlike a distance predicate, a latitude range lets the scan skip files.
    in_lat_range = F.col("lat").between(lat - radius.degrees, lat + radius.degrees)
    distance = radius.distance(Point.at(lat, lng), DEFAULT_POINT)
    return places.where(in_lat_range & radius.covers(distance)).withColumn(
        "distance", distance
    )


@dataclass(frozen=True)
class Grid:
    """A spatial grid of roughly square cells, each `cell_radii` radii wide.

    Cells are arranged in latitude bands, with fewer cells per band towards the poles.
    """

    radius: Radius
    cell_radii: float = 1.0

    @property
    def _edge(self) -> str:
        return sql_double(max(self.radius.degrees * self.cell_radii, _MIN_CELL))

    def _band(self, lat: str) -> str:
        return f"floor(({lat} + 90) / {self._edge})"

    def _n_columns(self, band: str) -> str:
        # Use a parabola to approximate the cosine, whose last bit may differ between machines.
        scaled_mid_lat = f"(({band} + 0.5D) * {self._edge} / 90 - 1)"
        return f"greatest(floor((1 - {scaled_mid_lat} * {scaled_mid_lat}) * 360 / {self._edge}), 1)"

    @staticmethod
    def _column(lng: str, n_columns: str) -> str:
        return f"floor(({lng} + 180) / 360 * {n_columns})"

    @staticmethod
    def _cell(band: str, column: str, n_columns: str) -> Column:
        return F.expr(f"shiftleft({band}, 32) + pmod({column}, {n_columns})")

    def cell(self, point: Point = DEFAULT_POINT) -> Column:
        """Return the id of the cell containing `point`, which must have valid coordinates."""
        band = self._band(point.lat)
        n_columns = self._n_columns(band)
        return self._cell(band, self._column(point.lng, n_columns), n_columns)

    def reach(self, places: DataFrame) -> DataFrame:
        """Explode each valid place into one row per `cell` that its radius may overlap."""
        lat_delta = sql_double(self.radius.degrees)
        lng_delta = (
            f"degrees(asin(least(sin(radians({lat_delta})) / cos(radians(lat)), 1)))"
        )
        south = self._band(f"greatest(lat - {lat_delta}, -90)")
        north = self._band(f"least(lat + {lat_delta}, 90)")
        west, east = (self._column(f"lng {sign} _width", "_n") for sign in "-+")
        # Near a pole the circle spans all longitudes, so cap the range to avoid duplicate cells.
        east = f"least({east}, {west} + _n - 1)"
        return (
            places.where(DEFAULT_POINT.is_valid())
            .selectExpr(
                "*",
                f"if(abs(lat) + {lat_delta} < 90, {lng_delta}, 180) AS _width",
                f"explode(sequence({south}, {north})) AS _band",
            )
            .selectExpr("*", f"{self._n_columns('_band')} AS _n")
            .selectExpr("*", f"explode(sequence({west}, {east})) AS _column")
            .withColumn("cell", self._cell("_band", "_column", "_n"))
            .drop("_width", "_band", "_n", "_column")
        )


def to_unit_vectors(df: DataFrame, prefix: str) -> tuple[DataFrame, list[str]]:
    """Replace the coordinates with three unit vector columns, and also return their names.

    Computing these before a join leaves only additions and multiplications for each pair.
    """
    names = [f"{prefix}_{axis}" for axis in "xyz"]
    axis_exprs = (
        f"{value} AS {name}" for value, name in zip(DEFAULT_POINT.unit_vector(), names)
    )
    return df.selectExpr("*", *axis_exprs).drop(*DEFAULT_POINT), names


def radius_join(
    origins: DataFrame, places: DataFrame, radius: Radius, cell_radii: float = 1.0
) -> DataFrame:
    """Join each origin to every place within `radius`, including across the date line and poles.

    Each pair appears once. As in a natural join, all other shared columns are also join keys. The
    result has the columns of both sides except the coordinates, plus `distance`.

    This is an equi-join on grid cells, with salting for skewed cells. With cells one radius wide,
    each place is replicated to about nine of them; wider cells mean less replication but more
    distance checks. Both inputs are read twice, so materialize any that are expensive to compute.
    """
    shared_keys = [
        name
        for name in origins.columns
        if name in places.columns and name not in DEFAULT_POINT
    ]
    grid = Grid(radius, cell_radii)
    origin_cells = origins.where(DEFAULT_POINT.is_valid()).withColumn(
        "cell", grid.cell()
    )
    origin_cells, origin_xyz = to_unit_vectors(origin_cells, "origin")
    place_cells, place_xyz = to_unit_vectors(grid.reach(places), "place")
    squared_chord = squared_chord_distance(origin_xyz, place_xyz)
    return (
        salted_join(origin_cells, place_cells, ["cell", *shared_keys])
        .where(radius.covers_chord(squared_chord))
        .withColumn("distance", squared_chord_to_angle(squared_chord) * radius.sphere)
        .drop("cell", *origin_xyz, *place_xyz)
    )


def join_users_and_restaurants(
    pairs: DataFrame, users: DataFrame, places: DataFrame
) -> DataFrame:
    """Left join `users` and `places` to `pairs`, with column prefixes `user_` and `restaurant_`.

    All pairs are preserved; the added columns are null for unmatched ids.
    """
    joined = pairs
    for side, table in (("user", users), ("restaurant", places)):
        key = f"{side}_id"
        names = (name if name == key else f"{side}_{name}" for name in table.columns)
        joined = HotKeys(pairs, [key]).lookup(joined, table.toDF(*names), "left")
    return joined
