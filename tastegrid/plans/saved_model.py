"""Queries that use the saved user-by-menu model without retraining.

The model is loaded from the input tables, or from the `published` directory written by
`publish_tuned_models`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M, Radius
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import evaluation, ratings, recommend, scores, training


def predict_ratings(
    spark: SparkSession, source: Source, published: str | None = None
) -> DataFrame:
    """Predict a rating for each review's user and menu; `basis` shows which are in the model."""
    inputs = Inputs(spark, source)
    predictions = inputs.saved_model(published).predict(
        ratings.fill_unknown_menu(inputs.reviews)
    )
    return predictions.select("review_id", "predict", "basis")


PREDICT_RATINGS_SQL = (
    f"SELECT review_id, predict, basis FROM ({sql.with_predictions('reviews')})"
)


def saved_model_rmse(
    spark: SparkSession, source: Source, published: str | None = None
) -> DataFrame:
    """Evaluate the saved model on current ratings, overall and by which ids are in the model."""
    inputs = Inputs(spark, source)
    ratings_df = ratings.menu_ratings(inputs.reviews)
    return evaluation.error_by_basis(inputs.saved_model(published), ratings_df)


SAVED_MODEL_RMSE_SQL = f"""WITH {sql.MENU_RATINGS}
SELECT coalesce(basis, 'all') AS basis, count(*) AS n_ratings,
       sqrt(avg(pow(predict - rating, 2))) AS rmse, avg(abs(predict - rating)) AS mae
FROM ({sql.with_predictions("ratings")}) s GROUP BY ROLLUP (s.basis)"""


def rescore_with_saved_model(
    spark: SparkSession,
    source: Source,
    radius_m: float = DEFAULT_RADIUS_M,
    published: str | None = None,
) -> DataFrame:
    """Score each active user's nearby restaurants by averaging the saved model's menu scores."""
    inputs = Inputs(spark, source)
    model = inputs.saved_model(published)
    radius = Radius.meters(radius_m)
    menu_scores = recommend.menu_scores(
        model, inputs.anchors, inputs.places, inputs.reviews, radius
    )
    return scores.restaurant_scores(menu_scores)


RESCORE_WITH_SAVED_MODEL_SQL = f"""WITH {sql.NEAR}, {sql.REVIEWED_MENUS}, pairs AS (
    SELECT anchor_id AS user_id, restaurant_id, menu_id FROM near JOIN menus USING (restaurant_id))
SELECT user_id, restaurant_id, count(*) AS n_menus, avg(predict) AS predict
FROM ({sql.with_predictions("pairs")}) GROUP BY 1, 2"""


def top_menus(
    spark: SparkSession,
    source: Source,
    radius_m: float = DEFAULT_RADIUS_M,
    k: int = 10,
    published: str | None = None,
) -> DataFrame:
    """Return the top `k` nearby menus each active user has not reviewed, with names and prices."""
    inputs = Inputs(spark, source)
    model = inputs.saved_model(published)
    menus = inputs.table("menu_info")
    return recommend.top_unreviewed_menus(
        model,
        inputs.anchors,
        inputs.places,
        menus,
        inputs.reviews,
        Radius.meters(radius_m),
        k,
    )


TOP_MENUS_SQL = f"""WITH {sql.NEAR}, pairs AS (
    SELECT anchor_id AS user_id, m.* FROM near JOIN menu_info m USING (restaurant_id)
    ANTI JOIN reviews r ON r.user_id = anchor_id AND r.menu_id = m.menu_id)
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY round(predict, 9) DESC, menu_id)::INT AS rank,
       menu_id, restaurant_id, menu_name, price, predict
FROM ({sql.with_predictions("pairs")}) QUALIFY rank <= 10"""


def fold_in_users(
    spark: SparkSession,
    source: Source,
    regularization: float = 0.02,
    published: str | None = None,
) -> DataFrame:
    """Fit biases and factors for users missing from the saved model, with menu parameters fixed."""
    inputs = Inputs(spark, source)
    ratings_df = ratings.menu_ratings(inputs.reviews)
    return training.fold_in_users(
        inputs.saved_model(published), ratings_df, regularization
    )
