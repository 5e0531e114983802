"""Test distances, radius joins and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tastegrid.functions.geo import EARTH_RADIUS_M, Point, Radius, distance_m
from tastegrid.operators import nearest, spatial
from tastegrid.plans import places
from tests.support import collect_as_dict, create_df, get_physical_plan, collect_sorted

ORIGINS_SCHEMA = "origin bigint, lat double, lng double"
PLACES_SCHEMA = "place bigint, lat double, lng double"


def unit_vectors(rows):
    lat, lng = np.radians([row[1:] for row in rows]).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


def random_positions(rng, lat, lng, spread_m, n):
    """Sample positions around a point, allowing them to cross the poles and the antimeridian."""
    x, y, z = (
        unit_vectors([(0, lat, lng)]) + rng.normal(0, spread_m / EARTH_RADIUS_M, (n, 3))
    ).T
    return np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]).T.tolist()


def with_sequential_ids(positions):
    return [(i, *position) for i, position in enumerate(positions)]


def pairwise_distances(origins, targets):
    chords = np.linalg.norm(
        unit_vectors(origins)[:, None] - unit_vectors(targets), axis=2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / 2, 1))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.floats(-90, 90),
    st.floats(-180, 180),
    st.floats(0, 7).map(lambda power: 10**power),
)
@example(0.0, 180.0, 3000.0)
@example(90.0, 0.0, 3000.0)
@example(-89.95, -179.0, 3000.0)
@example(78.0, 15.0, 0.01)
@example(60.0, 0.0, 9e6)
@example(0.0, 0.0, 3e7)
def test_radius_join_finds_each_pair_once(spark, lat, lng, radius_m):
    rng = np.random.default_rng(0)
    origins, targets = (
        with_sequential_ids(random_positions(rng, lat, lng, 1.5 * radius_m, 150))
        for _ in range(2)
    )
    actual = spatial.radius_join(
        create_df(spark, ORIGINS_SCHEMA, origins),
        create_df(spark, PLACES_SCHEMA, targets),
        Radius.meters(radius_m),
    )
    expected = np.argwhere(pairwise_distances(origins, targets) < radius_m).tolist()
    assert expected
    assert collect_sorted(actual.select("origin", "place")) == list(
        map(tuple, expected)
    )


def test_radius_join_uses_shared_columns_as_join_keys(spark):
    origins = create_df(
        spark, f"{ORIGINS_SCHEMA}, market int", [(1, 5.0, 5.0, 1), (2, 5.0, 5.0, 2)]
    )
    targets = create_df(spark, f"{PLACES_SCHEMA}, market int", [(8, 5.0, 5.0, 2)])
    actual = spatial.radius_join(origins, targets, Radius.meters())
    assert collect_sorted(actual.select("origin", "place", "distance")) == [(2, 8, 0.0)]


def test_only_kilometer_radius_includes_boundary(spark):
    point_df = create_df(spark, PLACES_SCHEMA, [(1, 12.3, 45.6)])
    assert (
        spatial.filter_within_radius(point_df, 12.3, 45.6, Radius.meters(0)).count()
        == 0
    )
    assert (
        spatial.filter_within_radius(point_df, 12.3, 45.6, Radius.kilometers(0)).count()
        == 1
    )


def test_meter_and_kilometer_radii_differ_near_boundary(spark, village_dir):
    pairs = places.radius_join_km(spark, village_dir).where("anchor_id = 1")
    flags = collect_as_dict(pairs.select("restaurant_id", "under_3000_m"))
    assert flags == {10: True, 20: True, 30: False, 50: True}


def test_distance_is_null_for_invalid_coordinates(spark):
    rows = [
        (0, None, 0.0),
        (1, math.nan, 0.0),
        (2, 91.0, 0.0),
        (3, 0.0, math.inf),
        (4, 0.0, 180.0),
    ]
    distance = distance_m(Point.at(0, 0), Point.of())
    actual = collect_as_dict(
        create_df(spark, PLACES_SCHEMA, rows).select("place", distance)
    )
    assert actual == {
        0: None,
        1: None,
        2: None,
        3: None,
        4: pytest.approx(math.pi * EARTH_RADIUS_M),
    }


@pytest.mark.parametrize("limit", [-1, math.nan, math.inf])
def test_radius_rejects_negative_or_non_finite_limit(limit):
    with pytest.raises(ValueError, match="radius"):
        Radius.meters(limit)


def test_within_km_pushes_down_latitude_filter(spark, village_dir):
    plan = get_physical_plan(places.within_km(spark, village_dir))
    assert "GreaterThanOrEqual(lat,37.47" in plan
    assert "restaurant_name" not in plan


@pytest.mark.parametrize("leaf_places", [3, 64])
def test_nearest_places_are_exact_at_any_distance(spark, monkeypatch, leaf_places):
    monkeypatch.setattr(nearest, "LEAF_PLACES", leaf_places)
    rng = np.random.default_rng(1)
    clusters = [
        (37.5, 127, 2),
        (37.5, 127, 2000),
        (-16, 180, 5000),
        (90, 0, 9000),
        (0, 0, 1e7),
    ]
    origins, targets = (
        with_sequential_ids(
            [p for cluster in clusters for p in random_positions(rng, *cluster, n)]
            + [[5, 5]] * 20
        )
        for n in (30, 90)
    )
    actual = nearest.find_nearest_places(
        create_df(spark, ORIGINS_SCHEMA, origins),
        "origin",
        create_df(spark, PLACES_SCHEMA, targets),
        "place",
        5,
    )
    nearest_ids = np.argsort(
        pairwise_distances(origins, targets), axis=1, kind="stable"
    )[:, :5]
    expected = {
        (origin, index + 1): place
        for (origin, index), place in np.ndenumerate(nearest_ids)
    }
    assert collect_as_dict(actual.drop("distance_m")) == expected


def test_nearest_places_returns_all_valid_places_when_fewer_than_k(spark):
    origins = create_df(spark, ORIGINS_SCHEMA, [(1, 0.0, 0.0), (2, None, 0.0)])
    targets = create_df(
        spark, PLACES_SCHEMA, [(7, 0.0, 179.0), (8, 50.0, 0.0), (9, math.nan, 0.0)]
    )
    actual = nearest.find_nearest_places(origins, "origin", targets, "place", 5)
    assert collect_sorted(actual.drop("distance_m")) == [(1, 1, 8), (1, 2, 7)]
