"""Queries on reviews and the ratings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid import plain_sql as sql
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import ratings, reshape


def active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who have at least one review, with their raw coordinates."""
    inputs = Inputs(spark, source)
    return ratings.active_users(inputs.users, inputs.reviews)


ACTIVE_USERS_SQL = f"WITH {sql.ANCHORS} SELECT * FROM anchors"


def menu_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Average `like_dislike` by user, restaurant and menu, including incomplete reviews."""
    return ratings.menu_ratings(Inputs(spark, source).reviews, keep_incomplete=True)


MENU_RATINGS_SQL = """
SELECT user_id, restaurant_id, coalesce(menu_id, -1) AS menu_id,
       count(*) AS n_reviews, avg(like_dislike) AS rating
FROM reviews GROUP BY 1, 2, 3"""


def restaurant_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Average `like_dislike` by user and restaurant, including incomplete reviews."""
    return ratings.restaurant_ratings(
        Inputs(spark, source).reviews, keep_incomplete=True
    )


RESTAURANT_RATINGS_SQL = """
SELECT user_id, restaurant_id, count(*) AS n_reviews, avg(like_dislike) AS rating
FROM reviews GROUP BY 1, 2"""


def center_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Mean-centre menu ratings per user, excluding users whose ratings are constant."""
    return ratings.center_ratings(Inputs(spark, source).menu_ratings)


CENTER_RATINGS_SQL = f"""WITH {sql.MENU_RATINGS}
SELECT user_id, restaurant_id, menu_id, rating, avg(rating) OVER w AS user_mean,
       {sql.snap_to_zero("rating - user_mean")} AS centered
FROM ratings WINDOW w AS (PARTITION BY user_id) QUALIFY min(rating) OVER w < max(rating) OVER w"""


def pivot_ratings(spark: SparkSession, source: Source, n_raters: int = 5) -> DataFrame:
    """Pivot each restaurant's ratings with menus as rows and its most active raters as columns."""
    return reshape.top_rater_matrix(Inputs(spark, source).menu_ratings, n_raters)


PIVOT_RATINGS_SQL = f"""WITH {sql.MENU_RATINGS}, places AS (
    SELECT restaurant_id, user_id,
           row_number() OVER (PARTITION BY restaurant_id ORDER BY count(*) DESC, user_id) AS place
    FROM ratings GROUP BY 1, 2)
SELECT restaurant_id, menu_id,
       {", ".join(f"max(rating) FILTER (place = {n}) AS rater_{n}" for n in range(1, 6))}
FROM ratings JOIN places USING (restaurant_id, user_id) GROUP BY 1, 2"""
