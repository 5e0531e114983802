"""Input tables for the tests. All rows are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastegrid.sources.schemas import SCHEMAS, SCORE_TABLES

Tables = Mapping[str, Sequence[tuple]]

NAN, INF = math.nan, math.inf
LARGEST_ID = 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def to_arrow(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table, padding short rows with nulls."""
    columns = {}
    for i, (name, dtype) in enumerate(map(str.split, schema.split(","))):
        values = [row[i] if i < len(row) else None for row in rows]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write_tables(output_dir: Path, tables: Tables, skip: str | None = None) -> str:
    """Write each input table except `skip` as one Parquet file, empty if absent from `tables`."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        if name != skip:
            pq.write_table(
                to_arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
            )
    return str(output_dir)


def append_table_file(output_dir: str, name: str, rows: Sequence[tuple]) -> None:
    """Append rows as a new Parquet file in the table's directory."""
    table_dir = Path(output_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow(rows, SCHEMAS[name]),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def village() -> Tables:
    """Build a dataset small enough to verify by hand: six users and six restaurants on one meridian."""
    reviews_by_user = {
        1: [(10, 101, 1), (10, 101, 0), (10, 102, 1), (20, 201, 0), (40, 401, 1)],
        2: [
            (10, 101, 1),
            (10, 102, 1),
            (20, 201, 0),
            (20, 202, 1),
            (30, 301, 1),
            (40, 401, 0),
        ],
        3: [(10, 101, 1), (20, 201, 1)],
        4: [(10, 102, 0), (20, 201, 1), (10, -1, 1), (20, -1, 0)],
        6: [(10, 103, 1), (20, 203, 0)],
        None: [(10, 101, 0)],
    }
    reviews = [(user, *row) for user, rows in reviews_by_user.items() for row in rows]
    user_lats = {1: 37.5, 2: 37.523, 3: 37.5, 4: 37.499, 5: 37.5, 6: 35.0}
    # Restaurant 30 is 3001.2 m from user 1 by the metre-based distance formula,
    # but 2.9978 km by the kilometre-based one.
    restaurant_lats = {
        10: 37.5,
        20: 37.518,
        30: 37.52696,
        40: 37.545,
        50: 37.501,
        60: None,
    }
    return {
        "user_info": [(user, lat, 127.0) for user, lat in user_lats.items()],
        "restaurant_info": [
            (restaurant, None, None, lat, 127.0)
            for restaurant, lat in restaurant_lats.items()
        ],
        "reviews": [
            (n, *review) for n, review in enumerate([*reviews, (2, 20, 203, None)])
        ],
        "user_comp": [(1, 2, -5.0), (1, 3, 50.0), (9, 9, 100.0)],
        **{
            name: [(1, 10, 0.25), (1, 60, None), (9, 10, 0.75)] for name in SCORE_TABLES
        },
    }


# Synthetic text covering surrounding whitespace, quotes, line breaks and Unicode.
_REVIEW_BODY = ' Ünï\n"👍" '

_TOWNS = [(37.5, 127.0), (-16.0, 180.0), (89.99, 40.0), (0.0, 0.0)]
_EDGE_CASE_POSITIONS = [
    (None, None),
    (37.5, None),
    (NAN, 127.0),
    (37.5, INF),
    (127.0, 37.5),
    (37.5, 487.0),
    (37.5, 127.0),
    (37.5, 127.0),
    (90.0, 0.0),
    (-16.0, -180.0),
    (-0.0, 0.0),
    (-55.0, -70.0),
]


def _random_position(rng: random.Random, town: int) -> tuple[float, float]:
    lat, lng = _TOWNS[town]
    max_lng_offset = min(0.025 / math.cos(math.radians(lat)), 180)
    lat = lat + rng.uniform(-0.025, 0.025)
    lng = lng + rng.uniform(-max_lng_offset, max_lng_offset)
    return min(lat, 180 - lat), (lng + 180) % 360 - 180


def _make_edge_case_reviews(
    rng: random.Random, users: dict, restaurants: dict, menus: dict
) -> list[tuple]:
    hot_user = next(iter(users))
    hot_restaurant = next(iter(restaurants))
    delays = [timedelta(seconds=5)] * 6 + [
        timedelta(hours=168),
        timedelta(hours=168, seconds=1),
    ]
    reviews = []
    for _ in range(1500):
        user = hot_user if rng.random() < 0.33 else rng.choice([*list(users)[:-8], 404])
        local_restaurants = [
            restaurant_id
            for restaurant_id, town in restaurants.items()
            if town == users.get(user, 0)
        ]
        restaurant = rng.choice(
            local_restaurants if rng.random() < 0.8 else [*list(restaurants)[:-2], 404]
        )
        if rng.random() < 0.33:
            restaurant = hot_restaurant
        menu = rng.choice(
            menus.get(restaurant, [404]) * 5 + [-1, 404, menus[hot_restaurant][0]]
        )
        rating = 1 if user % 9 == 0 else rng.choice([0] * 20 + [1] * 30 + [5, -1])
        ingested_at = datetime(2025, 1, 2) - timedelta(
            hours=int(rng.expovariate(1 / 900))
        )
        row = [
            user,
            restaurant,
            menu,
            rating,
            ingested_at - rng.choice(delays),
            ingested_at,
            _REVIEW_BODY,
        ]
        reviews.append(tuple(None if rng.random() < 0.03 else value for value in row))
    return [
        (7 * n, *review)
        for n, review in enumerate(reviews + reviews[:150] + reviews[:20])
    ]


def make_edge_case_tables(seed: int = 1) -> Tables:
    """Generate tables with dirty rows and locations near the antimeridian, a pole and (0, 0).

    Reviews are skewed: one user and one restaurant each account for about a third of them.
    """
    rng = random.Random(seed)
    users = {
        user: n % 4
        for n, user in enumerate([1, LARGEST_ID, -3, *range(2**40, 2**40 + 57)])
    }
    restaurants = {
        restaurant: n % 4
        for n, restaurant in enumerate([7, LARGEST_ID, -1, *range(20, 57)])
    }
    menus = {
        restaurant: [2**33 + 3 * n + i for i in range(3)]
        for n, restaurant in enumerate(restaurants)
    }
    all_menu_ids = [menu for menu_ids in menus.values() for menu in menu_ids]

    def assign_positions(town_by_id: dict) -> list[tuple]:
        positions = [_random_position(rng, town) for town in town_by_id.values()]
        positions[5 : 5 + len(_EDGE_CASE_POSITIONS)] = _EDGE_CASE_POSITIONS
        return list(zip(town_by_id, positions))

    def maybe_replace(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    def sample_pairs(left: list, right: list, n: int) -> list[tuple]:
        return rng.sample([(a, b) for a in left for b in right], n)

    def generate_factors(ids: list) -> list[tuple]:
        vectors = [
            [0.0] * 16,
            *([rng.gauss(0, 0.3) for _ in range(16)] for _ in ids[1:]),
        ]
        return [(key, rng.gauss(0, 0.2), vector) for key, vector in zip(ids, vectors)]

    user_moves = [
        (
            n,
            maybe_replace(rng.choice(list(users)), None, 404),
            *maybe_replace(_random_position(rng, n % 4), *_EDGE_CASE_POSITIONS),
            maybe_replace(datetime(2024, 12, rng.randint(28, 31)), None),
        )
        for n in range(200)
    ]
    menu_changes = [
        (
            change_id,
            maybe_replace(rng.choice([*all_menu_ids[:9], 1, 2, 3]), None),
            *(
                maybe_replace(value, None)
                for value in (change_id, f" Dish {change_id}", change_id * 10.0)
            ),
        )
        for change_id in rng.sample(range(-40, 40), 80)
    ]
    return {
        "user_info": [(user, *position) for user, position in assign_positions(users)],
        "restaurant_info": [
            (
                restaurant,
                maybe_replace(" Café 밥 ", None),
                "soup",
                *position,
                maybe_replace(128, None),
            )
            for restaurant, position in assign_positions(restaurants)
        ],
        "menu_info": [
            (
                menu,
                maybe_replace(restaurant, None, 404),
                "dish",
                maybe_replace(900.0, None, NAN),
                "",
            )
            for restaurant, menu_ids in menus.items()
            for menu in menu_ids
        ],
        "reviews": _make_edge_case_reviews(rng, users, restaurants, menus),
        "user_moves": user_moves + user_moves[:30],
        "menu_changes": menu_changes + menu_changes[:10],
        "user_comp": [
            (
                *pair,
                maybe_replace(rng.uniform(-100, 100), None, NAN, INF, -INF, 0.0, 30.0),
            )
            for pair in sample_pairs([*users, 404], [*users, 404], 1600)
        ],
        **{
            name: [
                (*pair, maybe_replace(rng.random(), None, NAN, INF, 0.0, 1.0, 1.0))
                for pair in sample_pairs([*users, 404], [*restaurants, 404], 1500)
            ]
            for name in SCORE_TABLES
        },
        "user_factors": generate_factors([404, *list(users)[10:]]),
        "menu_factors": generate_factors([*all_menu_ids[10:], -1]),
    }
