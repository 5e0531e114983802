"""Queries for collaborative filtering inputs, scores and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M, Radius
from tastegrid.functions.time import timestamp_literal
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import collaborative, evaluation, ratings
from tastegrid.operators.neighborhood import build_neighborhoods
from tastegrid.sources.schemas import SIMILARITIES
from tastegrid.workspace import materialize


def _stored_votes(
    spark: SparkSession, source: Source, radius_m: float
) -> collaborative.NeighborRatings:
    inputs = Inputs(spark, source)
    neighborhoods, ratings_df = inputs.near_and_ratings(Radius.meters(radius_m))
    return collaborative.NeighborRatings.of(
        neighborhoods, ratings_df, inputs.table(SIMILARITIES)
    )


def neighbor_ratings(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return nearby menu ratings by each active user's stored neighbours, with similarities."""
    return _stored_votes(spark, source, radius_m).rows()


NEIGHBOR_RATINGS_SQL = f"WITH {sql.STORED_CF} SELECT * FROM votes"


def weighted_menu_scores(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Score each active user's nearby menus by stored neighbours' similarity-weighted ratings."""
    return collaborative.weighted_menu_scores(_stored_votes(spark, source, radius_m))


WEIGHTED_MENU_SCORES_SQL = f"WITH {sql.STORED_CF} SELECT * FROM menu_scores"


def restaurant_scores(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Compute the restaurant scores the daily job would write, with the menu count for each."""
    return collaborative.mean_menu_scores(_stored_votes(spark, source, radius_m))


RESTAURANT_SCORES_SQL = f"""WITH {sql.STORED_CF}
SELECT user_id, restaurant_id, count(*) AS n_menus, avg(predict) AS predict
FROM menu_scores GROUP BY 1, 2"""


def explain_cf_scores(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M, k: int = 3
) -> DataFrame:
    """Return the `k` stored neighbours who contribute most to each restaurant score."""
    return collaborative.top_contributors(_stored_votes(spark, source, radius_m), k)


EXPLAIN_CF_SCORES_SQL = f"""WITH {sql.STORED_CF}, shares AS (
    SELECT user_id, restaurant_id, neighbor_id, rating * similarity
           / sum(similarity) OVER (PARTITION BY user_id, restaurant_id, menu_id)
           / count(DISTINCT menu_id) OVER (PARTITION BY user_id, restaurant_id) AS share
    FROM votes)
SELECT user_id, restaurant_id, row_number() OVER (
           PARTITION BY user_id, restaurant_id
           ORDER BY round(sum(share), 9) DESC, neighbor_id)::INT AS rank,
       neighbor_id, sum(share) AS contribution
FROM shares GROUP BY 1, 2, 4 HAVING contribution > 0 QUALIFY rank <= 3"""


def recommend_cf(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Score restaurants directly from the reviews, recomputing user similarities."""
    inputs = Inputs(spark, source)
    return collaborative.fresh_cf_scores(
        *inputs.near_and_ratings(Radius.meters(radius_m))
    )


RECOMMEND_CF_SQL = f"WITH {sql.FRESH_CF} SELECT * FROM cf_scores"


def cf_holdout_error(
    spark: SparkSession,
    source: Source,
    cutoff: str = "2024-11-01",
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Compute collaborative filtering RMSE on a time-based train/test split at `cutoff`."""
    inputs = Inputs(spark, source)
    is_test = F.isnotnull("written_at") & (
        F.col("written_at") >= timestamp_literal(cutoff)
    )
    train_df = inputs.reviews.where(~is_test)
    test_df = inputs.reviews.where(is_test)
    # Incomplete reviews yield no rating, but still identify active users and previously seen pairs.
    train_ratings = materialize(
        ratings.menu_ratings(train_df, keep_incomplete=True).drop("n_reviews")
    )
    test_ratings = materialize(
        ratings.restaurant_ratings(test_df, keep_incomplete=True).drop("n_reviews")
    )
    train_mean = train_df.agg(F.avg("like_dislike")).first()[0]
    # Only users with reviews in the test period can be evaluated.
    test_users = materialize(ratings.active_users(inputs.users, test_ratings))
    neighborhoods = build_neighborhoods(
        test_users, inputs.places, Radius.meters(radius_m)
    )
    scores = collaborative.fresh_cf_scores(neighborhoods, train_ratings.dropna())
    return evaluation.later_error(
        scores, train_ratings, test_ratings.dropna(), train_mean
    )


CF_HOLDOUT_ERROR_SQL = f"""WITH earlier AS (
    SELECT * FROM reviews WHERE written_at IS NULL OR written_at < '2024-11-01'
), tests AS (
    SELECT user_id, restaurant_id, avg(like_dislike) AS rating
    FROM reviews WHERE {sql.IS_RATED} AND written_at >= '2024-11-01' GROUP BY 1, 2
), predictions AS (WITH reviews AS (FROM earlier), {sql.FRESH_CF} SELECT * FROM cf_scores
), seen AS (SELECT DISTINCT user_id, restaurant_id, true AS found FROM earlier)
SELECT found IS NOT NULL AS seen_before, count(*) AS n_pairs, count(predict) AS n_scored,
       sqrt(avg(pow(predict - rating, 2))) AS rmse,
       sqrt(avg(pow((SELECT avg(like_dislike) FROM earlier) - rating, 2))
            FILTER (predict IS NOT NULL)) AS baseline_rmse
FROM tests LEFT JOIN seen USING (user_id, restaurant_id)
LEFT JOIN predictions USING (user_id, restaurant_id) GROUP BY 1"""
