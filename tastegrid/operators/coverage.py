"""Coverage reports: which users can get recommendations, and how much review data backs them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.geo import Point, Radius
from tastegrid.functions.numeric import total
from tastegrid.operators.neighborhood import (
    as_anchors,
    group_by_local_rater,
    own_ratings,
)
from tastegrid.operators.ratings import (
    is_rated,
    reviewed_restaurants,
    distinct_reviewers,
)
from tastegrid.operators.skew import lookup
from tastegrid.operators.spatial import radius_join
from tastegrid.workspace import materialize

# Sketches of 2**13 buckets estimate a distinct count with a standard error of about 1.2%.
SKETCH_BITS = 13


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union with nulls for missing columns. Grouping it takes one shuffle; joins take several."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_distinct_reviewers(
    neighborhoods: DataFrame, review_counts: DataFrame
) -> DataFrame:
    """Return `n_reviewers` per anchor, computed once per distinct set of nearby restaurants."""
    # Two independent 64-bit digests identify a set of restaurants without collecting it.
    digests = {
        f"digest_{n}": F.bit_xor(F.xxhash64(F.lit(n), "restaurant_id")) for n in (1, 2)
    }
    anchor_digests = materialize(
        neighborhoods.groupBy("anchor_id").agg(
            *(col.alias(name) for name, col in digests.items())
        )
    )
    deduped = materialize(
        anchor_digests.groupBy(*digests).agg(F.min("anchor_id").alias("anchor_id"))
    )
    reviewers = review_counts.select("restaurant_id", "user_id").dropna()
    pairs = group_by_local_rater(
        neighborhoods.join(deduped, "anchor_id", "left_semi"), reviewers
    ).count()
    counts = pairs.groupBy("anchor_id").agg(F.count("*").alias("n_reviewers"))
    digest_counts = deduped.join(counts, "anchor_id").drop("anchor_id")
    return lookup(anchor_digests, digest_counts, list(digests)).select(
        "anchor_id", "n_reviewers"
    )


def nearby_review_summary(
    anchors: DataFrame, neighborhoods: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the restaurants, reviews and distinct reviewers in each anchor's neighbourhood."""
    review_counts = materialize(
        reviews.groupBy("restaurant_id", "user_id").agg(
            F.count("*").alias("n_reviews"),
            F.count("like_dislike").alias("n_verdicts"),
            F.sum("like_dislike").alias("n_likes"),
        )
    )
    restaurant_counts = review_counts.groupBy("restaurant_id").agg(
        *(F.sum(name).alias(name) for name in ("n_reviews", "n_verdicts", "n_likes"))
    )
    return (
        _union_by_name(
            as_anchors(anchors).select("anchor_id"),
            lookup(neighborhoods, restaurant_counts, ["restaurant_id"], "left"),
            own_ratings(neighborhoods, review_counts).select(
                "anchor_id", F.col("n_reviews").alias("n_own")
            ),
            _count_distinct_reviewers(neighborhoods, review_counts),
        )
        .groupBy("anchor_id")
        .agg(
            F.count("restaurant_id").alias("n_restaurants"),
            *(
                total(name).alias(name)
                for name in ("n_reviews", "n_own", "n_reviewers")
            ),
            F.try_divide(F.sum("n_likes"), F.sum("n_verdicts")).alias("like_rate"),
        )
    )


def approx_nearby_raters(
    anchors: DataFrame, places: DataFrame, reviews: DataFrame, radius: Radius
) -> DataFrame:
    """Estimate the number of distinct users who rated a restaurant near each anchor.

    Each restaurant's raters are reduced to one HyperLogLog sketch, so the cost does not depend on
    the number of anchor-rater pairs.
    """
    sketches = (
        reviews.where(is_rated())
        .groupBy("restaurant_id")
        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"))
    )
    anchors = as_anchors(anchors)
    place_sketches = materialize(places.join(sketches, "restaurant_id", "left"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("raters"))
    return (
        _union_by_name(
            anchors.select("anchor_id"), radius_join(anchors, place_sketches, radius)
        )
        .groupBy("anchor_id")
        .agg(
            F.count("restaurant_id").alias("n_restaurants"),
            F.coalesce(estimate, F.lit(0)).alias("approx_raters"),
        )
    )


def radius_sweep(
    anchors: DataFrame, places: DataFrame, reviews: DataFrame, radii_m: Sequence[int]
) -> DataFrame:
    """Count the anchors with a reviewed restaurant within each radius, using one radius join."""
    reviewed_places = materialize(
        places.join(reviewed_restaurants(reviews), "restaurant_id")
    )
    pairs = radius_join(anchors, reviewed_places, Radius.meters(max(radii_m)))
    counts = [
        F.count_if(Radius.meters(radius_m).covers(F.col("distance")))
        for radius_m in radii_m
    ]
    per_anchor = (
        _union_by_name(anchors.select("user_id"), pairs)
        .groupBy("user_id")
        .agg(F.array(*counts).alias("counts"))
    )
    radius_stats = []
    for i, radius_m in enumerate(radii_m):
        n_candidates = F.get("counts", i)
        radius_stats.append(
            F.struct(
                F.lit(radius_m).alias("radius_m"),
                total(n_candidates).alias("n_pairs"),
                F.count_if(n_candidates > 0).alias("served"),
                F.count_if(n_candidates == 0).alias("unserved"),
                F.coalesce(F.max(n_candidates), F.lit(0)).alias("max_candidates"),
            )
        )
    return per_anchor.agg(F.array(*radius_stats).alias("rows")).select(F.inline("rows"))


def restaurant_reach(
    anchors: DataFrame, places: DataFrame, reviews: DataFrame, radius: Radius
) -> DataFrame:
    """Count each restaurant's anchors in range, its reviewers among them, and other reviewers."""
    keys = ["restaurant_id", "user_id"]
    reviewers = reviews.select(*keys, F.lit(True).alias("reviewed")).dropna()
    in_range = radius_join(anchors, places, radius).select(
        *keys, F.lit(True).alias("reached")
    )
    is_in_range = F.isnotnull("reached")
    has_reviewed = F.isnotnull("reviewed")
    counts = (
        _union_by_name(in_range, reviewers)
        .groupBy(*keys)
        .agg(F.max("reached").alias("reached"), F.max("reviewed").alias("reviewed"))
        .groupBy("restaurant_id")
        .agg(
            F.count_if(is_in_range).alias("n_anchors"),
            F.count_if(has_reviewed & is_in_range).alias("n_local_reviewers"),
            F.count_if(has_reviewed & ~is_in_range).alias("n_other_reviewers"),
        )
    )
    return (
        places.select("restaurant_id").join(counts, "restaurant_id", "left").fillna(0)
    )


def score_coverage(
    users: DataFrame,
    places: DataFrame,
    reviews: DataFrame,
    ratings: DataFrame,
    radius: Radius,
) -> DataFrame:
    """Return each user's `status`: served by collaborative filtering, or the first failed check."""
    keys = ["user_id", "restaurant_id"]
    rating_stats = ratings.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
    )
    local_stats = (
        radius_join(users, places, radius)
        .join(rating_stats, keys, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_restaurants"),
            total("n").alias("n_ratings"),
            (F.min("low") == F.max("high")).alias("is_constant"),
        )
    )
    status = (
        F.when(F.isnull("wrote"), "no_reviews")
        .when(~Point.of().is_valid(), "no_position")
        .when(F.col("n_restaurants") == 0, "no_restaurants")
        .when(F.col("n_ratings") == 0, "no_local_ratings")
        .when(F.col("is_constant"), "constant_rater")
        .otherwise("served")
    )
    return (
        users.join(local_stats, "user_id", "left")
        .join(
            distinct_reviewers(reviews).withColumn("wrote", F.lit(True)),
            "user_id",
            "left",
        )
        .fillna(0, ["n_restaurants", "n_ratings"])
        .select("user_id", "n_restaurants", "n_ratings", status.alias("status"))
    )
