"""Queries on the reviews and ratings inside each active user's neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_KM, DEFAULT_RADIUS_M, Radius
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import coverage, neighborhood, ratings
from tastegrid.plans.places import DEFAULT_LAT, DEFAULT_LNG


def nearby_review_summary(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Aggregate review counts and the like rate for each active user's neighbourhood."""
    inputs = Inputs(spark, source)
    anchors = ratings.active_users(inputs.users, inputs.reviews)
    neighborhoods = inputs.near(Radius.meters(radius_m))
    return coverage.nearby_review_summary(anchors, neighborhoods, inputs.reviews)


NEARBY_REVIEW_SUMMARY_SQL = f"""WITH {sql.NEAR}
SELECT a.user_id AS anchor_id, count(DISTINCT n.restaurant_id) AS n_restaurants,
       count(review_id) AS n_reviews, count(*) FILTER (r.user_id = a.user_id) AS n_own,
       count(DISTINCT r.user_id) AS n_reviewers, avg(like_dislike) AS like_rate
FROM anchors a LEFT JOIN near n ON n.anchor_id = a.user_id
LEFT JOIN reviews r ON r.restaurant_id = n.restaurant_id GROUP BY 1"""


def approx_nearby_raters(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Estimate how many raters each active user is compared with, to size the similarity job."""
    inputs = Inputs(spark, source)
    radius = Radius.meters(radius_m)
    return coverage.approx_nearby_raters(
        inputs.anchors, inputs.places, inputs.reviews, radius
    )


def _nearby_reviews_cte(distance_predicate: str) -> str:
    return f"""{sql.CENTRE}, nearby AS (
    SELECT v.* FROM centre c, restaurant_info r JOIN reviews v USING (restaurant_id)
    WHERE {distance_predicate})"""


_WITHIN_METERS = _nearby_reviews_cte(f"{sql.meters('c', 'r')} < 3000")
_WITHIN_KM = _nearby_reviews_cte(f"{sql.kilometers('c', 'r')} <= 3")


def nearby_reviews(
    spark: SparkSession,
    source: Source,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Return all reviews of restaurants near a point, regardless of the reviewer's location."""
    reviews = Inputs(spark, source).reviews_near(lat, lng, Radius.meters(radius_m))
    return reviews.select("review_id", *ratings.MENU_RATING_KEY, "like_dislike")


NEARBY_REVIEWS_SQL = f"""WITH {_WITHIN_METERS}
SELECT review_id, user_id, restaurant_id, menu_id, like_dislike FROM nearby"""


def local_menu_ratings(
    spark: SparkSession,
    source: Source,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Compute menu ratings from the reviews near a point.

    Null user ids are grouped together. A group with no `like_dislike` values has a null rating.
    """
    reviews = Inputs(spark, source).reviews_near(lat, lng, Radius.meters(radius_m))
    return ratings.menu_ratings(reviews, keep_incomplete=True).drop("n_reviews")


LOCAL_MENU_RATINGS_SQL = f"""WITH {_WITHIN_METERS}
SELECT user_id, restaurant_id, coalesce(menu_id, -1) AS menu_id, avg(like_dislike) AS rating
FROM nearby GROUP BY 1, 2, 3"""


def local_restaurant_ratings(
    spark: SparkSession,
    source: Source,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Compute restaurant ratings from the valid reviews near a point.

    A group with no `like_dislike` values has a null rating.
    """
    reviews = Inputs(spark, source).reviews_near(lat, lng, Radius.kilometers(radius_km))
    valid_reviews = ratings.valid_reviews(reviews)
    return ratings.restaurant_ratings(valid_reviews, keep_incomplete=True).drop(
        "n_reviews"
    )


LOCAL_RESTAURANT_RATINGS_SQL = f"""WITH {_WITHIN_KM}
SELECT user_id, restaurant_id, avg(like_dislike) AS rating
FROM nearby WHERE user_id IS NOT NULL AND menu_id <> -1 GROUP BY 1, 2"""


def menu_candidates(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return each active user's candidates for the menu model, with rating statistics."""
    inputs = Inputs(spark, source)
    return neighborhood.menu_candidates(
        inputs.near(Radius.meters(radius_m)), inputs.reviews
    )


MENU_CANDIDATES_SQL = f"""WITH {sql.NEAR}, {sql.MENU_RATINGS}, {sql.REVIEWED_MENUS}
SELECT anchor_id, restaurant_id, menu_id, count(rating) AS n_raters, avg(rating) AS mean_rating,
       max(rating) FILTER (user_id = anchor_id) AS own_rating
FROM near JOIN menus USING (restaurant_id) LEFT JOIN ratings USING (restaurant_id, menu_id)
GROUP BY 1, 2, 3"""


def restaurant_candidates(
    spark: SparkSession, source: Source, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Return each active user's candidates for the restaurant model, with rating statistics."""
    inputs = Inputs(spark, source)
    neighborhoods = inputs.near(Radius.kilometers(radius_km))
    return neighborhood.restaurant_candidates(neighborhoods, inputs.reviews)


RESTAURANT_CANDIDATES_SQL = f"""WITH {sql.NEAR_KM}, ratings AS (
    SELECT user_id, restaurant_id, avg(like_dislike) AS rating
    FROM reviews WHERE user_id IS NOT NULL AND menu_id <> -1 GROUP BY 1, 2)
SELECT anchor_id, restaurant_id, count(rating) AS n_raters, avg(rating) AS mean_rating,
       max(rating) FILTER (user_id = anchor_id) AS own_rating
FROM near_km JOIN ratings USING (restaurant_id) GROUP BY 1, 2"""


def rater_stats(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Compute per-rater statistics in each active user's neighbourhood and flag constant raters."""
    inputs = Inputs(spark, source)
    return neighborhood.rater_stats(*inputs.near_and_ratings(Radius.meters(radius_m)))


RATER_STATS_SQL = f"""WITH {sql.NEAR}, {sql.MENU_RATINGS}
SELECT anchor_id, user_id, count(*) AS n_ratings, count(DISTINCT rating) AS n_distinct,
       avg(rating) AS mean_rating, n_distinct = 1 AS is_constant
FROM near JOIN ratings USING (restaurant_id) GROUP BY 1, 2"""


def impute_user_mean(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return each active user's nearby menu ratings, imputing nulls with that user's local mean."""
    inputs = Inputs(spark, source)
    return neighborhood.impute_user_mean(
        *inputs.near_and_ratings(Radius.meters(radius_m))
    )


IMPUTE_USER_MEAN_SQL = f"""WITH {sql.NEAR}, {sql.MENU_RATINGS}, cells AS (
    SELECT anchor_id, restaurant_id, menu_id, max(rating) FILTER (user_id = anchor_id) AS own
    FROM near JOIN ratings USING (restaurant_id) GROUP BY 1, 2, 3)
SELECT anchor_id, restaurant_id, menu_id,
       coalesce(own, avg(own) OVER (PARTITION BY anchor_id)) AS rating, own IS NULL AS imputed
FROM cells QUALIFY rating IS NOT NULL"""


def score_coverage(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Report whether collaborative filtering can serve each user, with the reason if it cannot."""
    inputs = Inputs(spark, source)
    ratings_df = ratings.menu_ratings(inputs.reviews)
    radius = Radius.meters(radius_m)
    return coverage.score_coverage(
        inputs.users, inputs.places, inputs.reviews, ratings_df, radius
    )


SCORE_COVERAGE_SQL = f"""WITH {sql.ALL_USERS_NEAR}, {sql.MENU_RATINGS}, facts AS (
    SELECT user_id, {sql.has_valid_position("u")} AS has_position,
           count(DISTINCT restaurant_id) AS n_restaurants, count(rating) AS n_ratings,
           count(DISTINCT rating) AS n_values
    FROM user_info u LEFT JOIN everyone_near USING (user_id)
    LEFT JOIN ratings USING (user_id, restaurant_id) GROUP BY 1, 2)
SELECT user_id, n_restaurants, n_ratings,
       CASE WHEN NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = f.user_id) THEN 'no_reviews'
            WHEN NOT has_position THEN 'no_position' WHEN n_restaurants = 0 THEN 'no_restaurants'
            WHEN n_ratings = 0 THEN 'no_local_ratings' WHEN n_values = 1 THEN 'constant_rater'
            ELSE 'served' END AS status
FROM facts f"""
