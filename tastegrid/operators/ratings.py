"""Aggregate raw reviews into ratings.

A review is one like (1) or dislike (0). A rating is the mean of a user's reviews of one menu at one
restaurant, or of one restaurant.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.numeric import snap_to_zero
from tastegrid.operators.skew import lookup

# Sentinel menu id for reviews that do not specify a menu.
UNKNOWN_MENU = -1

# UNKNOWN_MENU is shared across restaurants, so the menu key must include the restaurant id.
MENU = ("restaurant_id", "menu_id")
MENU_RATING_KEY = ("user_id", *MENU)
RESTAURANT_RATING_KEY = ("user_id", "restaurant_id")


def has_known_menu() -> Column:
    """Return a predicate for reviews whose menu id is neither null nor `UNKNOWN_MENU`."""
    return F.isnotnull("menu_id") & (F.col("menu_id") != UNKNOWN_MENU)


def is_rated() -> Column:
    """Return a predicate for reviews that have all the fields required for a rating."""
    return (
        F.isnotnull("user_id")
        & F.isnotnull("restaurant_id")
        & F.isnotnull("like_dislike")
    )


def fill_unknown_menu(reviews: DataFrame) -> DataFrame:
    """Replace null menu ids with `UNKNOWN_MENU`."""
    return reviews.fillna({"menu_id": UNKNOWN_MENU})


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-null user id and a known menu."""
    return reviews.where(F.isnotnull("user_id") & has_known_menu())


def invalid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews rejected by `valid_reviews`, with a `reason` column."""
    reason = F.when(F.isnull("user_id"), "null_user").when(~has_known_menu(), "no_menu")
    return reviews.withColumn("reason", reason).where(F.isnotnull("reason"))


def distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Return the distinct non-null `user_id` values in `reviews`."""
    return reviews.select("user_id").dropna().distinct()


def active_users(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return users with at least one review. These are the anchors that the daily jobs score."""
    return users.join(distinct_reviewers(reviews), "user_id", "left_semi")


def reviewed_restaurants(reviews: DataFrame) -> DataFrame:
    """Each `restaurant_id` that has a review, once."""
    return reviews.select("restaurant_id").dropna().distinct()


def reviewed_menus(reviews: DataFrame) -> DataFrame:
    """Return the distinct (restaurant, menu) pairs in `reviews`, including unknown menus."""
    return fill_unknown_menu(reviews).select(*MENU).dropna().distinct()


def aggregate_ratings(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and compute `n_reviews` and `rating`, the mean of `like_dislike`."""
    return reviews.groupBy(*keys).agg(
        F.count("*").alias("n_reviews"), F.avg("like_dislike").alias("rating")
    )


def menu_ratings(reviews: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Compute `n_reviews` and `rating` per user, restaurant and menu.

    Reviews with a null user, restaurant or `like_dislike` are dropped by default. With
    `keep_incomplete`, null ids form their own group and ratings can be null.
    """
    included = reviews if keep_incomplete else reviews.where(is_rated())
    return aggregate_ratings(fill_unknown_menu(included), MENU_RATING_KEY)


def restaurant_ratings(reviews: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Like `menu_ratings`, but per user and restaurant. Averages reviews, not menu ratings."""
    included = reviews if keep_incomplete else reviews.where(is_rated())
    return aggregate_ratings(included, RESTAURANT_RATING_KEY)


def _profile_columns(wrap_agg: Callable[[Column], Column]) -> list[Column]:
    n = wrap_agg(F.count("*"))
    has_variance = wrap_agg(F.min("rating")) < wrap_agg(F.max("rating"))
    norm = F.when(has_variance, F.sqrt(wrap_agg(F.var_pop("rating")) * n))
    return [
        n.alias("n_ratings"),
        wrap_agg(F.avg("rating")).alias("mean"),
        norm.alias("norm"),
    ]


def rating_profiles(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_ratings`, `mean` and the L2 `norm` of the mean-centred ratings per `keys`.

    `norm` is null when the ratings have zero variance, since correlation is then undefined.
    """
    return ratings.groupBy(*keys).agg(*_profile_columns(lambda aggregate: aggregate))


def with_profile(ratings: DataFrame, *keys: str) -> DataFrame:
    """Add `rating_profiles` columns using a window instead of a join. `keys` must not be skewed."""
    window = Window.partitionBy(*keys)
    return ratings.select(
        "*", *_profile_columns(lambda aggregate: aggregate.over(window))
    )


def drop_constant_raters(ratings: DataFrame) -> DataFrame:
    """Drop users with zero rating variance, and add each remaining user's `mean` and `norm`."""
    profiles = (
        rating_profiles(ratings, "user_id").where(F.isnotnull("norm")).drop("n_ratings")
    )
    return lookup(ratings, profiles, ["user_id"])


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Drop constant raters, and add `user_mean` and the mean-centred rating, `centered`."""
    centered = snap_to_zero(F.col("rating") - F.col("mean"))
    return drop_constant_raters(ratings).select(
        *ratings.columns, F.col("mean").alias("user_mean"), centered.alias("centered")
    )


def normalized_rating() -> Column:
    """Return the rating centred and scaled so that dot products between raters are correlations."""
    return (F.col("rating") - F.col("mean")) / F.col("norm")
