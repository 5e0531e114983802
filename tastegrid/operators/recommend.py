"""Score nearby menus and restaurants with a model and build top-k recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.geo import Point, Radius
from tastegrid.functions.numeric import is_finite
from tastegrid.operators.biases import RESTAURANT_DAMPING, damped_bias, global_mean
from tastegrid.operators.factor_model import FactorModel
from tastegrid.operators.ordering import descending_score_order, top_k
from tastegrid.operators.ratings import (
    reviewed_menus,
    reviewed_restaurants,
    valid_reviews,
)
from tastegrid.operators.scores import (
    RANK_DECIMALS,
    SCORE_KEY,
    restaurant_scores,
    cast_to_score_schema,
)
from tastegrid.operators.skew import HotKeys, lookup
from tastegrid.operators.spatial import radius_join, join_users_and_restaurants
from tastegrid.workspace import materialize


def get_reviewed_menus(places: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join reviewed menus to their restaurant's coordinates and materialize the result."""
    return materialize(lookup(reviewed_menus(reviews), places, ["restaurant_id"]))


def score_nearby_restaurants(
    model: FactorModel,
    anchors: DataFrame,
    places: DataFrame,
    reviews: DataFrame,
    radius: Radius,
) -> DataFrame:
    """Score each nearby restaurant that has a valid review, using a restaurant model."""
    candidates = places.join(
        reviewed_restaurants(valid_reviews(reviews)), "restaurant_id"
    )
    return cast_to_score_schema(
        model.predict_nearby(anchors, materialize(candidates), radius)
    )


def menu_scores(
    model: FactorModel,
    anchors: DataFrame,
    places: DataFrame,
    reviews: DataFrame,
    radius: Radius,
) -> DataFrame:
    """Score nearby reviewed menus with a menu model, including those the anchor already rated."""
    scores = model.predict_nearby(anchors, get_reviewed_menus(places, reviews), radius)
    return scores.select("user_id", "menu_id", "restaurant_id", "predict")


def menu_model_scores(
    model: FactorModel,
    anchors: DataFrame,
    places: DataFrame,
    reviews: DataFrame,
    radius: Radius,
) -> DataFrame:
    """Score each nearby restaurant as the mean of its `menu_scores`."""
    return cast_to_score_schema(
        restaurant_scores(menu_scores(model, anchors, places, reviews, radius))
    )


def top_k_by_score(
    scores: DataFrame, keys: Sequence[str], item_col: str, k: int
) -> DataFrame:
    """Return the top `k` rows per group by computed score. Ties sort by ascending `item_col`."""
    return top_k(
        scores, keys, descending_score_order("predict", RANK_DECIMALS, item_col), k
    )


def _exclude_reviewed(df: DataFrame, reviews: DataFrame, item_col: str) -> DataFrame:
    join_keys = ["user_id", item_col]
    return df.join(
        reviews.select(*join_keys).dropna().distinct(), join_keys, "left_anti"
    )


def top_unreviewed_menus(
    model: FactorModel,
    anchors: DataFrame,
    places: DataFrame,
    menus: DataFrame,
    reviews: DataFrame,
    radius: Radius,
    k: int,
) -> DataFrame:
    """Return each anchor's top `k` nearby `menus`, excluding those they have reviewed."""
    candidates = lookup(menus, places, ["restaurant_id"]).select(
        "menu_id", "lat", "lng"
    )
    scores = model.predict_nearby(anchors, candidates, radius).select(
        "user_id", "menu_id", "predict"
    )
    ranked = top_k_by_score(
        _exclude_reviewed(scores, reviews, "menu_id"), ["user_id"], "menu_id", k
    )
    return lookup(materialize(ranked), menus.drop("details"), ["menu_id"]).select(
        "user_id", "rank", "menu_id", "restaurant_id", "menu_name", "price", "predict"
    )


def top_unreviewed_restaurants(
    scores: DataFrame,
    users: DataFrame,
    restaurants: DataFrame,
    reviews: DataFrame,
    radius: Radius,
    k: int,
) -> DataFrame:
    """Return each user's top `k` unreviewed restaurants within `radius`, by stored `scores`."""
    distance = radius.distance(Point.of("user_"), Point.of("restaurant_"))
    in_range = (
        join_users_and_restaurants(
            scores.where(is_finite("predict")), users, restaurants
        )
        .select(*SCORE_KEY, distance.alias("distance"), "predict")
        .where(radius.covers(F.col("distance")))
    )
    unreviewed = _exclude_reviewed(in_range, reviews, "restaurant_id")
    ranked = top_k(unreviewed, ["user_id"], [F.desc("predict"), "restaurant_id"], k)
    return (
        HotKeys(scores, ["restaurant_id"])
        .lookup(ranked, restaurants)
        .select(
            "user_id",
            "rank",
            "restaurant_id",
            "restaurant_name",
            "category",
            "distance",
            "predict",
        )
    )


def top_rated_nearby(
    users: DataFrame, places: DataFrame, ratings: DataFrame, radius: Radius, k: int
) -> DataFrame:
    """Return each user's top `k` nearby restaurants by damped mean rating."""
    mean = global_mean(ratings)
    biases = damped_bias(
        ratings, "restaurant_id", F.col("rating") - mean, RESTAURANT_DAMPING
    )
    damped_means = biases.select(
        "restaurant_id",
        F.col("n_ratings").alias("n_raters"),
        (mean + F.col("bias")).alias("predict"),
    )
    # Prune before the radius join: only the top k at each location can be in any user's top k.
    candidates = damped_means.join(places.where(Point.of().is_valid()), "restaurant_id")
    candidates = top_k_by_score(candidates, ["lat", "lng"], "restaurant_id", k).drop(
        "rank"
    )
    nearby = radius_join(users, materialize(candidates), radius)
    return top_k_by_score(nearby, ["user_id"], "restaurant_id", k).select(
        "user_id", "rank", "restaurant_id", "n_raters", "predict"
    )
