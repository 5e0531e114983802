"""Shared expressions and CTEs for the reference SQL that accompanies each query.

The reference SQL defines a query's expected result as directly as possible, without regard for
performance. The library never runs it; the tests run it in DuckDB and compare the results.
"""

from __future__ import annotations

from tastegrid.sources.schemas import CORE_TABLES, SCHEMAS, SCORE_TABLES


def has_valid_position(alias: str) -> str:
    """Return a SQL predicate that checks whether the row `alias` has valid coordinates."""
    return f"coalesce(abs({alias}.lat) <= 90 AND abs({alias}.lng) <= 180, false)"


def angle(a: str, b: str) -> str:
    """Return SQL for the central angle between two rows, computed from their chord length.

    The result is null unless both rows have valid coordinates.
    """
    axes = (
        "cos(radians({0}.lat)) * cos(radians({0}.lng))",
        "cos(radians({0}.lat)) * sin(radians({0}.lng))",
        "sin(radians({0}.lat))",
    )
    squared_chord = " + ".join(
        f"pow({axis.format(a)} - {axis.format(b)}, 2)" for axis in axes
    )
    return f"CASE WHEN {has_valid_position(a)} AND {has_valid_position(b)} THEN 2 * asin(least(sqrt({squared_chord}) / 2, 1)) END"


def meters(a: str, b: str) -> str:
    """Return SQL for the great-circle distance between two rows in metres."""
    return f"(6378168 * {angle(a, b)})"


def kilometers(a: str, b: str) -> str:
    """Return SQL for the great-circle distance between two rows in kilometres."""
    return f"(6371 * {angle(a, b)})"


def snap_to_zero(value: str) -> str:
    """Return SQL that replaces `value` with 0 if it is within floating-point tolerance of zero."""
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def with_predictions(pairs: str) -> str:
    """Return a query that adds the saved model's `predict` and `basis` to the relation `pairs`."""
    return f"""
    SELECT p.*,
           least(1, greatest(0, 0.625 + coalesce(u.bias, 0) + coalesce(m.bias, 0) + coalesce(
               list_dot_product(u.factors::DOUBLE[], m.factors::DOUBLE[]), 0))) AS predict,
           CASE WHEN u.bias IS NOT NULL AND m.bias IS NOT NULL THEN 'both'
                WHEN u.bias IS NOT NULL THEN 'user'
                WHEN m.bias IS NOT NULL THEN 'menu' ELSE 'none' END AS basis
    FROM {pairs} p
    LEFT JOIN user_factors u ON u.user_id = p.user_id
    LEFT JOIN menu_factors m ON m.menu_id = coalesce(p.menu_id, -1)"""


ANCHORS = "anchors AS (SELECT * FROM user_info WHERE user_id IN (SELECT user_id FROM reviews))"

ALL_USERS_NEAR = f"""everyone_near AS (
    SELECT u.user_id, r.restaurant_id, {meters("u", "r")} AS distance_m
    FROM user_info u, restaurant_info r WHERE distance_m < 3000)"""

NEAR = f"""{ANCHORS}, {ALL_USERS_NEAR}, near AS (
    SELECT user_id AS anchor_id, restaurant_id, distance_m
    FROM everyone_near JOIN anchors USING (user_id))"""

NEAR_KM = f"""{ANCHORS}, near_km AS (
    SELECT u.user_id AS anchor_id, r.restaurant_id, {kilometers("u", "r")} AS distance_km,
           {meters("u", "r")} < 3000 AS under_3000_m
    FROM anchors u, restaurant_info r WHERE distance_km <= 3)"""

CENTRE = "centre AS (SELECT 37.5::DOUBLE AS lat, 127::DOUBLE AS lng)"

IS_RATED = (
    "user_id IS NOT NULL AND restaurant_id IS NOT NULL AND like_dislike IS NOT NULL"
)

MENU_RATINGS = f"""ratings AS (
    SELECT user_id, restaurant_id, coalesce(menu_id, -1) AS menu_id,
           count(*) AS n_reviews, avg(like_dislike) AS rating
    FROM reviews WHERE {IS_RATED} GROUP BY 1, 2, 3)"""

RESTAURANT_RATINGS = f"""ratings AS (
    SELECT user_id, restaurant_id, avg(like_dislike) AS rating
    FROM reviews WHERE {IS_RATED} GROUP BY 1, 2)"""

REVIEWED_MENUS = """menus AS (
    SELECT DISTINCT restaurant_id, coalesce(menu_id, -1) AS menu_id FROM reviews)"""

SIMILARITIES = f"""{NEAR}, {MENU_RATINGS}, deviations AS (
    SELECT anchor_id, user_id, restaurant_id, menu_id, rating - avg(rating) OVER w AS d
    FROM near JOIN ratings USING (restaurant_id)
    WINDOW w AS (PARTITION BY anchor_id, user_id) QUALIFY min(rating) OVER w < max(rating) OVER w
), norms AS (
    SELECT anchor_id, user_id, sqrt(sum(d * d)) AS norm FROM deviations GROUP BY 1, 2
), products AS (
    SELECT anchor_id, b.user_id, sum(a.d * b.d) AS product
    FROM deviations a JOIN deviations b USING (anchor_id, restaurant_id, menu_id)
    WHERE a.user_id = anchor_id GROUP BY 1, 2
), similarities AS (
    SELECT a.user_id, b.user_id AS target_user_id,
           {snap_to_zero("100 * coalesce(p.product, 0) / a.norm / b.norm")} AS similarity
    FROM norms a JOIN norms b ON a.anchor_id = b.anchor_id AND a.user_id = a.anchor_id
    LEFT JOIN products p ON p.anchor_id = b.anchor_id AND p.user_id = b.user_id)"""


def build_cf_ctes(similarities: str) -> str:
    """Build the collaborative filtering CTEs from the relation `similarities`."""
    return f"""votes AS (
    SELECT s.user_id, r.restaurant_id, r.menu_id, r.user_id AS neighbor_id, r.rating, s.similarity
    FROM {similarities} s JOIN ratings r ON r.user_id = s.target_user_id
    JOIN near n ON n.anchor_id = s.user_id AND n.restaurant_id = r.restaurant_id
    WHERE isfinite(s.similarity) AND s.similarity > 0
), menu_scores AS (
    SELECT user_id, restaurant_id, menu_id, count(*) AS n_neighbors,
           sum(rating * similarity) / sum(similarity) AS predict
    FROM votes GROUP BY 1, 2, 3
), cf_scores AS (
    SELECT user_id, restaurant_id, avg(predict) AS predict FROM menu_scores GROUP BY 1, 2)"""


STORED_CF = f"{NEAR}, {MENU_RATINGS}, {build_cf_ctes('user_comp')}"
FRESH_CF = f"{SIMILARITIES}, {build_cf_ctes('similarities')}"

_ALL_SCORES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, * FROM {t}" for t in SCORE_TABLES
)

SCORES = f"""names AS (SELECT unnest({list(SCORE_TABLES)}) AS table_name),
scores AS ({_ALL_SCORES}),
finite_scores AS (SELECT * FROM scores WHERE isfinite(predict))"""

# Unpivot all numeric columns. Each column of an empty table yields one row with a null `present`.
NUMERIC_CELLS = "cells AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS kind, present, x
        FROM (SELECT 1)
        LEFT JOIN (SELECT true AS present, {name}::DOUBLE AS x FROM {table}) ON true"""
        for table in CORE_TABLES
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
        if dtype in ("int", "bigint", "double")
    )
)
