"""Queries that validate and profile the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid import plain_sql as sql
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import compaction, quality
from tastegrid.operators.reshape import stack
from tastegrid.operators.skew import lookup
from tastegrid.sources.schemas import CORE_TABLES


def validate_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate reviews and rows with invalid coordinates, foreign keys or ratings."""
    inputs = Inputs(spark, source)
    menus = inputs.table("menu_info")
    return quality.validate_inputs(
        inputs.users, inputs.restaurants, menus, inputs.reviews
    )


_RULES = (
    ("user_info", "bad_position", f"NOT {sql.has_valid_position('t')}"),
    ("restaurant_info", "bad_position", f"NOT {sql.has_valid_position('t')}"),
    ("reviews", "null_user", "user_id IS NULL"),
    (
        "reviews",
        "unknown_user",
        "user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info)",
    ),
    ("reviews", "null_restaurant", "restaurant_id IS NULL"),
    (
        "reviews",
        "unknown_restaurant",
        """restaurant_id IS NOT NULL
        AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_info)""",
    ),
    ("reviews", "no_menu", "coalesce(menu_id, -1) = -1"),
    (
        "reviews",
        "unknown_menu",
        "menu_id <> -1 AND menu_id NOT IN (SELECT menu_id FROM menu_info)",
    ),
    (
        "reviews",
        "menu_elsewhere",
        "restaurant_id <> (SELECT m.restaurant_id FROM menu_info m WHERE m.menu_id = t.menu_id)",
    ),
    ("reviews", "bad_rating", "coalesce(like_dislike, 2) NOT IN (0, 1)"),
    (
        "reviews",
        "stored_again",
        """EXISTS (SELECT 1 FROM reviews e
        WHERE e.review_id < t.review_id AND e.user_id = t.user_id AND e.written_at = t.written_at
          AND e.restaurant_id IS NOT DISTINCT FROM t.restaurant_id
          AND e.menu_id IS NOT DISTINCT FROM t.menu_id
          AND e.like_dislike IS NOT DISTINCT FROM t.like_dislike)""",
    ),
)

VALIDATE_INPUTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name,
        (SELECT count(*) FROM {table}) AS rows_checked, count(*) AS rows_failed
    FROM {table} t WHERE {failure_predicate}"""
    for table, rule, failure_predicate in _RULES
)


def profile_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each numeric input column: min/max, missing and infinite counts, all-integer flag."""
    tables = Inputs(spark, source).tables(*CORE_TABLES)
    return stack({name: compaction.profile_numeric(df) for name, df in tables.items()})


PROFILE_NUMERIC_SQL = f"""WITH {sql.NUMERIC_CELLS}
SELECT table_name, column_name, count(present) AS n_rows,
       count(*) FILTER (present AND coalesce(isnan(x), true)) AS n_missing,
       count(*) FILTER (isinf(x)) AS n_infinite,
       min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
       count(*) FILTER (isfinite(x) AND x <> floor(x)) = 0 AS all_whole
FROM cells GROUP BY 1, 2"""


def fill_below_min(spark: SparkSession, source: Source) -> DataFrame:
    """Join reviews to user locations and fill missing values with a sentinel below the minimum."""
    inputs = Inputs(spark, source)
    columns = ["user_id", "restaurant_id", "menu_id", "like_dislike", "lat", "lng"]
    joined_df = lookup(inputs.reviews, inputs.users, ["user_id"], "left").select(
        "review_id", *columns
    )
    return compaction.fill_below_min(joined_df, columns)


FILL_BELOW_MIN_SQL = "SELECT review_id, {} FROM reviews LEFT JOIN user_info USING (user_id)".format(
    ", ".join(
        f"""CASE WHEN NOT isnan({name}) THEN {name}
        ELSE coalesce(min({name}) FILTER (isfinite({name})) OVER () - 1, {name}) END AS {name}"""
        for name in (
            "user_id",
            "restaurant_id",
            "menu_id",
            "like_dislike",
            "lat",
            "lng",
        )
    )
)
