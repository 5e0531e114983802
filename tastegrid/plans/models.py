"""Queries for factor model data preparation, training, evaluation and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_KM, DEFAULT_RADIUS_M, Radius
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import biases, ratings, recommend, training
from tastegrid.operators.backtest import backtest
from tastegrid.operators.reshape import stack
from tastegrid.operators.scores import restaurant_scores, cast_to_score_schema
from tastegrid.operators.training import DEFAULT_SEED, TEST_SHARE, Holdout, Training
from tastegrid.operators.tuning import N_FOLDS, RANKS, REGULARIZATIONS, cross_validate
from tastegrid.session import map_concurrently
from tastegrid.workspace import scratch_scope


def rating_triples(spark: SparkSession, source: Source) -> DataFrame:
    """Return menu ratings with dense user and item indexes, for tools without 64-bit id support."""
    triples = training.rating_triples(Inputs(spark, source).menu_ratings, "menu_id")
    return triples.select(
        *ratings.MENU_RATING_KEY, "user_index", "item_index", "rating"
    )


RATING_TRIPLES_SQL = f"""WITH {sql.MENU_RATINGS}
SELECT user_id, restaurant_id, menu_id,
       (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_index,
       (dense_rank() OVER (ORDER BY menu_id) - 1)::INT AS item_index, rating
FROM ratings"""


def split_ratings(
    spark: SparkSession,
    source: Source,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random train/test split of the menu ratings."""
    ratings_df = ratings.menu_ratings(Inputs(spark, source).reviews).drop("n_reviews")
    return training.split_ratings(ratings_df, test_share, seed)


def fit_biases(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the baseline model: a global mean plus damped restaurant and user biases."""
    return biases.fit_biases(Inputs(spark, source).restaurant_ratings)


FIT_BIASES_SQL = f"""WITH {sql.RESTAURANT_RATINGS},
overall AS (SELECT avg(rating) AS global_mean FROM ratings), restaurants AS (
    SELECT 'restaurant' AS side, restaurant_id AS id, count(*) AS n_ratings,
           sum(rating - global_mean) / (count(*) + 10) AS raw
    FROM ratings, overall GROUP BY 2
), users AS (
    SELECT 'user', user_id, count(*), sum(rating - global_mean - raw) / (count(*) + 15)
    FROM ratings JOIN restaurants ON id = restaurant_id, overall GROUP BY 2)
SELECT side, id, n_ratings, global_mean, {sql.snap_to_zero("raw")} AS bias
FROM (FROM restaurants UNION ALL FROM users), overall"""


def converged_biases(spark: SparkSession, source: Source) -> DataFrame:
    """Fit biases jointly to separate restaurant quality from user bias; return adjusted means."""
    biases_df = biases.fit_biases_jointly(Inputs(spark, source).restaurant_ratings)
    adjusted_mean = F.col("global_mean") + F.col("bias")
    return biases_df.select(
        "side", "id", "n_ratings", adjusted_mean.alias("adjusted_mean")
    )


def fit_restaurant_factors(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train the user-by-restaurant model on all ratings and return its parameters."""
    ratings_df = ratings.restaurant_ratings(Inputs(spark, source).reviews)
    return training.fit_factors(
        ratings_df, "restaurant_id", Training(seed=seed)
    ).parameters()


def fit_menu_factors(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train the user-by-menu model on all ratings and return its parameters."""
    ratings_df = ratings.menu_ratings(Inputs(spark, source).reviews)
    return training.fit_factors(ratings_df, "menu_id", Training(seed=seed)).parameters()


def holdout_predictions(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return every restaurant rating with the prediction of a model trained on a 75% split."""
    ratings_df = Inputs(spark, source).restaurant_ratings
    return Holdout.fit(ratings_df, "restaurant_id", Training(seed=seed)).predictions()


def holdout_rmse(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the training and holdout RMSE of both models with a global mean baseline."""
    inputs = Inputs(spark, source)

    def evaluate_model(grain: str) -> DataFrame:
        ratings_df = (
            inputs.menu_ratings if grain == "menu" else inputs.restaurant_ratings
        )
        return Holdout.fit(ratings_df, f"{grain}_id", Training(seed=seed)).errors()

    return stack(
        map_concurrently(spark, ["restaurant", "menu"], evaluate_model), "grain"
    )


def recommend_mf_restaurant(
    spark: SparkSession,
    source: Source,
    radius_km: float = DEFAULT_RADIUS_KM,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the restaurant model, report its holdout error, and score nearby restaurants."""
    inputs = Inputs(spark, source)
    radius = Radius.kilometers(radius_km)
    holdout = Holdout.fit(
        inputs.restaurant_ratings, "restaurant_id", Training(seed=seed)
    )
    holdout.report_error()
    return recommend.score_nearby_restaurants(
        holdout.model, inputs.anchors, inputs.places, inputs.reviews, radius
    )


def recommend_mf_menu(
    spark: SparkSession,
    source: Source,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the menu model, report its holdout error, and score every reviewed menu nearby.

    The error is also stored as `holdout_rmse` in the `predict` column's metadata.
    """
    inputs = Inputs(spark, source)
    radius = Radius.meters(radius_m)
    holdout = Holdout.fit(inputs.menu_ratings, "menu_id", Training(seed=seed))
    scores = recommend.menu_scores(
        holdout.model, inputs.anchors, inputs.places, inputs.reviews, radius
    )
    return scores.withMetadata("predict", {"holdout_rmse": holdout.report_error()})


def recommend_mf_menu_mean(
    spark: SparkSession,
    source: Source,
    radius_m: float = DEFAULT_RADIUS_M,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the menu model, and score each nearby restaurant by the mean of its menu scores."""
    return cast_to_score_schema(
        restaurant_scores(recommend_mf_menu(spark, source, radius_m, seed))
    )


def tune_factors(
    spark: SparkSession,
    source: Source,
    ranks: Sequence[int] = RANKS,
    regularizations: Sequence[float] = REGULARIZATIONS,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate both models over the hyperparameter grid and flag the best combination."""
    inputs = Inputs(spark, source)
    with scratch_scope(spark) as keep_result:
        ratings_by_grain = {
            "restaurant_id": inputs.restaurant_ratings,
            "menu_id": inputs.menu_ratings,
        }
        return keep_result(
            cross_validate(
                ratings_by_grain, ranks, regularizations, n_folds, Training(seed=seed)
            )
        )


def backtest_recommenders(
    spark: SparkSession,
    source: Source,
    radius_m: float = DEFAULT_RADIUS_M,
    k: int = 5,
    rank: int = Training.rank,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest each recommender month by month, using an expanding training window."""
    inputs = Inputs(spark, source)
    config = Training(rank=rank, seed=seed)
    with scratch_scope(spark) as keep_result:
        return keep_result(
            backtest(inputs.users, inputs.places, inputs.reviews, radius_m, k, config)
        )
