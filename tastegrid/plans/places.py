"""Spatial queries on user and restaurant locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions import geo
from tastegrid.functions.geo import DEFAULT_RADIUS_KM, DEFAULT_RADIUS_M, Point, Radius
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import coverage, graphs, spatial
from tastegrid.operators.nearest import find_nearest_places
from tastegrid.operators.neighborhood import as_anchors

# Default centre for single-point radius queries.
DEFAULT_LAT = 37.5
DEFAULT_LNG = 127.0


def within_meters(
    spark: SparkSession,
    source: Source,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Return restaurants within `radius_m` of a point (exclusive)."""
    restaurants = Inputs(spark, source).restaurants
    return spatial.filter_within_radius(
        restaurants, lat, lng, Radius.meters(radius_m)
    ).drop("distance")


WITHIN_METERS_SQL = f"""WITH {sql.CENTRE}
SELECT r.* FROM restaurant_info r, centre c WHERE {sql.meters("c", "r")} < 3000"""


def within_km(
    spark: SparkSession,
    source: Source,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Return restaurants within `radius_km` of a point (inclusive), with their distances."""
    nearby_df = spatial.filter_within_radius(
        Inputs(spark, source).places, lat, lng, Radius.kilometers(radius_km)
    )
    return nearby_df.select("restaurant_id", F.col("distance").alias("distance_km"))


WITHIN_KM_SQL = f"""WITH {sql.CENTRE}
SELECT restaurant_id, {sql.kilometers("c", "r")} AS distance_km
FROM restaurant_info r, centre c WHERE distance_km <= 3"""


def radius_join(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Join each active user to the restaurants within `radius_m` of their home (exclusive)."""
    inputs = Inputs(spark, source)
    pairs = spatial.radius_join(
        as_anchors(inputs.anchors), inputs.places, Radius.meters(radius_m)
    )
    return pairs.select(
        "anchor_id", "restaurant_id", F.col("distance").alias("distance_m")
    )


RADIUS_JOIN_SQL = f"WITH {sql.NEAR} SELECT * FROM near"


def radius_join_km(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs at most 3 km apart, flagging those that also pass the stricter 3000 m filter."""
    inputs = Inputs(spark, source)
    radius_km = Radius.kilometers(3)
    radius_m = Radius.meters(3000)
    distance = F.col("distance")
    return spatial.radius_join(
        as_anchors(inputs.anchors), inputs.places, radius_km
    ).select(
        "anchor_id",
        "restaurant_id",
        distance.alias("distance_km"),
        radius_m.covers(distance / radius_km.sphere * radius_m.sphere).alias(
            "under_3000_m"
        ),
    )


RADIUS_JOIN_KM_SQL = f"WITH {sql.NEAR_KM} SELECT * FROM near_km"


def review_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each review's home-to-restaurant distance with the metre and kilometre formulas."""
    inputs = Inputs(spark, source)
    endpoints = Point.of("user_"), Point.of("restaurant_")
    return spatial.join_users_and_restaurants(
        inputs.reviews, inputs.users, inputs.places
    ).select(
        "review_id",
        geo.distance_m(*endpoints).alias("distance_m"),
        geo.distance_km(*endpoints).alias("distance_km"),
    )


REVIEW_DISTANCES_SQL = f"""
SELECT review_id, {sql.meters("u", "r")} AS distance_m, {sql.kilometers("u", "r")} AS distance_km
FROM reviews LEFT JOIN user_info u USING (user_id)
LEFT JOIN restaurant_info r USING (restaurant_id)"""


def nearest_restaurants(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return each active user's `k` nearest restaurants, with no distance limit.

    Intended as a fallback for users with no restaurants in range.
    """
    inputs = Inputs(spark, source)
    anchors = as_anchors(inputs.anchors)
    return find_nearest_places(anchors, "anchor_id", inputs.places, "restaurant_id", k)


NEAREST_RESTAURANTS_SQL = f"""WITH {sql.ANCHORS}, pairs AS (
    SELECT user_id AS anchor_id, restaurant_id, {sql.meters("u", "r")} AS distance_m
    FROM anchors u, restaurant_info r WHERE distance_m IS NOT NULL)
SELECT anchor_id,
       row_number() OVER (PARTITION BY anchor_id ORDER BY distance_m, restaurant_id)::INT AS rank,
       restaurant_id, distance_m
FROM pairs QUALIFY rank <= 5"""


def radius_sweep(
    spark: SparkSession,
    source: Source,
    radii_m: Sequence[int] = (500, 1000, 2000, 3000, 5000),
) -> DataFrame:
    """Count the active users served and the candidate pairs to score at each radius."""
    inputs = Inputs(spark, source)
    return coverage.radius_sweep(inputs.anchors, inputs.places, inputs.reviews, radii_m)


RADIUS_SWEEP_SQL = f"""WITH {sql.ANCHORS},
radii AS (SELECT unnest([500, 1000, 2000, 3000, 5000]) AS radius_m), pairs AS (
    SELECT user_id, {sql.meters("u", "r")} AS distance_m FROM anchors u, restaurant_info r
    WHERE distance_m < 5000 AND restaurant_id IN (SELECT restaurant_id FROM reviews)
), counts AS (
    SELECT radius_m, a.user_id, count(distance_m) AS n
    FROM radii CROSS JOIN anchors a
    LEFT JOIN pairs p ON p.user_id = a.user_id AND distance_m < radius_m GROUP BY 1, 2)
SELECT radius_m, coalesce(sum(n), 0)::BIGINT AS n_pairs, count(*) FILTER (n > 0) AS served,
       count(*) FILTER (n = 0) AS unserved, coalesce(max(n), 0) AS max_candidates
FROM radii LEFT JOIN counts USING (radius_m) GROUP BY 1"""


def restaurant_reach(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Count each restaurant's active users in range and its local and non-local reviewers."""
    inputs = Inputs(spark, source)
    radius = Radius.meters(radius_m)
    return coverage.restaurant_reach(
        inputs.anchors, inputs.places, inputs.reviews, radius
    )


RESTAURANT_REACH_SQL = f"""WITH {sql.NEAR}
SELECT restaurant_id,
       (SELECT count(*) FROM near n WHERE n.restaurant_id = r.restaurant_id) AS n_anchors,
       (SELECT count(DISTINCT user_id) FROM reviews v JOIN near USING (restaurant_id)
        WHERE v.restaurant_id = r.restaurant_id AND user_id = anchor_id) AS n_local_reviewers,
       (SELECT count(DISTINCT user_id) FROM reviews v
        ANTI JOIN near n ON n.restaurant_id = v.restaurant_id AND anchor_id = user_id
        WHERE v.restaurant_id = r.restaurant_id) AS n_other_reviewers
FROM restaurant_info r"""


def service_areas(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Group restaurants into connected components linked by shared neighbourhoods.

    No neighbourhood spans two of these service areas, so each can be refreshed independently.
    """
    inputs = Inputs(spark, source)
    return graphs.service_areas(inputs.near(Radius.meters(radius_m)), inputs.places)


SERVICE_AREAS_SQL = f"""WITH RECURSIVE {sql.NEAR}, links AS (
    SELECT DISTINCT a.restaurant_id AS a, b.restaurant_id AS b
    FROM near a JOIN near b USING (anchor_id)
), reached(restaurant_id, origin) AS (
    SELECT restaurant_id, restaurant_id FROM restaurant_info
    UNION SELECT b, origin FROM reached JOIN links ON a = restaurant_id WHERE origin < b
), areas AS (SELECT restaurant_id, min(origin) AS area_id FROM reached GROUP BY 1), sizes AS (
    SELECT area_id, count(DISTINCT restaurant_id) AS n_restaurants,
           count(DISTINCT anchor_id) AS n_anchors
    FROM areas LEFT JOIN near USING (restaurant_id) GROUP BY 1)
SELECT * FROM areas JOIN sizes USING (area_id)"""
