"""Rating-based similarity between users and between restaurants.

Similarity is the Pearson correlation as a percentage, with each rater's missing ratings imputed
with their mean. Mean-centring turns imputed values into zeros, so no dense matrix is needed: the
products are summed over co-rated items and divided by each rater's norm over all their own items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.geo import Radius
from tastegrid.functions.numeric import clip, is_finite, squared, to_percent, total
from tastegrid.operators.neighborhood import (
    CohortCoverage,
    as_anchors,
    group_by_anchor_and_rater,
    required_cohort_count,
    skewed_cohort_salt,
    own_ratings,
    replicate_to_cohorts,
)
from tastegrid.operators.ordering import descending_score_order, top_k
from tastegrid.operators.ratings import (
    MENU,
    drop_constant_raters,
    rating_profiles,
    normalized_rating,
    with_profile,
)
from tastegrid.operators.sizing import tasks_for
from tastegrid.operators.skew import HotKeys, Salt, salted_join, find_salts, lookup
from tastegrid.operators.spatial import radius_join
from tastegrid.workspace import (
    materialize,
    materialize_bucketed,
    materialize_with_metrics,
)

# Similarities that agree to this many decimals are ranked as tied.
RANK_DECIMALS = 6


def _similarity_percent(correlation: Column, is_self: Column) -> Column:
    return F.when(is_self, 100.0).otherwise(to_percent(clip(correlation, -1.0, 1.0)))


def _build_similarity_edges(pair_stats: DataFrame, correlation: Column) -> DataFrame:
    similarity = _similarity_percent(
        correlation, F.col("anchor_id") == F.col("user_id")
    )
    return pair_stats.select(
        F.col("anchor_id").alias("user_id"),
        F.col("user_id").alias("target_user_id"),
        similarity.alias("similarity"),
    )


def user_similarity(
    nearby: DataFrame,
    ratings: DataFrame,
    shared_only: bool = False,
    reach: CohortCoverage | None = None,
) -> DataFrame:
    """Compute similarity from each anchor (`user_id`) to raters of nearby menus (`target_user_id`).

    Only menu ratings within the anchor's neighbourhood are used, so the result is generally
    asymmetric. Users with zero rating variance there are excluded on both sides. Self, zero and
    negative pairs are included. With `shared_only`, pairs with no co-rated menu (similarity 0) are
    never generated. If `reach` is not provided, it is computed from `nearby` and `ratings`.
    """
    reach = reach or CohortCoverage.of(nearby, ratings)
    rating = F.col("rating")
    # Bucket the anchors' ratings by cohort so that collecting weight arrays needs no extra shuffle.
    anchor_ratings = own_ratings(nearby.drop("seat"), ratings)
    n_tasks = tasks_for(nearby, ratings)
    anchor_ratings = materialize_bucketed(
        anchor_ratings.repartition(n_tasks, "cohort"), "cohort", n_tasks
    )
    anchor_keys = ("cohort", "anchor_id")
    has_variance = F.isnotnull("norm")
    valid_anchors = materialize(
        rating_profiles(anchor_ratings, *anchor_keys)
        .where(has_variance)
        .select("anchor_id")
    )
    valid_nearby = nearby.join(valid_anchors, "anchor_id")
    weights = (
        with_profile(anchor_ratings, *anchor_keys)
        .where(has_variance)
        .withColumn("weight", normalized_rating())
    )
    rater_stats = ratings.groupBy("user_id", "restaurant_id").agg(
        F.count("*").alias("n"),
        F.sum(rating).alias("sum"),
        F.sum(rating * rating).alias("squares"),
        F.min(rating).alias("low"),
        F.max(rating).alias("high"),
    )

    # A rater's local mean and norm come from their statistics at each nearby restaurant, and the
    # dot product from menus co-rated with the anchor. Union both to compute them in one aggregation.
    salts = reach.salts
    replicated = replicate_to_cohorts(
        valid_nearby, rater_stats, ["restaurant_id"], salts
    ).unionByName(
        replicate_to_cohorts(weights, ratings, MENU, salts, carry=["weight"]),
        allowMissingColumns=True,
    )
    weight = F.get("weight", "member")
    pair_filter = F.isnotnull("weight") if shared_only else None
    pair_stats = group_by_anchor_and_rater(
        replicated, needing=pair_filter, crowded=skewed_cohort_salt(reach)
    ).agg(
        *(F.sum(name).alias(name) for name in ("n", "sum", "squares")),
        (F.max("high") - F.min("low")).alias("range"),
        total(weight * rating).alias("weighted"),
        total(weight).alias("weights"),
    )

    mean = F.col("sum") / F.col("n")
    # Guard against floating-point cancellation: the min and max contribute at least range^2 / 2.
    sum_sq_dev = F.greatest(
        F.col("squares") - F.col("sum") * mean, squared(F.col("range")) / 2
    )
    correlation = F.try_divide(
        F.col("weighted") - mean * F.col("weights"), F.sqrt(sum_sq_dev)
    )
    return _build_similarity_edges(pair_stats.where(F.col("range") > 0), correlation)


def similarity_matrix(ratings: DataFrame) -> DataFrame:
    """Compute similarity for every ordered pair of users with non-constant menu `ratings`.

    The output is quadratic in the number of users, so this is intended for a single neighbourhood.
    The work is partitioned by cohort to distribute it evenly across tasks.
    """
    weights = materialize(
        drop_constant_raters(ratings).select(
            "user_id", *MENU, normalized_rating().alias("weight")
        )
    )
    users, metrics = materialize_with_metrics(
        weights.select("user_id").distinct(), n=F.count("*")
    )
    n_cohorts = F.lit(required_cohort_count(metrics["n"]))
    cohort = F.pmod(F.xxhash64("anchor_id"), n_cohorts).cast("int")

    anchors = as_anchors(weights).withColumn("cohort", cohort)
    raters = weights.withColumnRenamed("weight", "rater_weight")
    co_rated = replicate_to_cohorts(
        anchors, raters, MENU, find_salts(MENU, anchors, raters), ["weight"]
    )
    # Replicate every user to every cohort so that pairs with no co-rated menu get similarity 0.
    all_pairs = replicate_to_cohorts(
        as_anchors(users).withColumns({"cohort": cohort, "stop": cohort}),
        users.withColumn("stop", F.explode(F.sequence(F.lit(0), n_cohorts - 1))),
        ["stop"],
        [Salt(), Salt()],
    )
    pair_stats = group_by_anchor_and_rater(
        co_rated.unionByName(all_pairs, allowMissingColumns=True)
    ).agg(total(F.get("weight", "member") * F.col("rater_weight")).alias("correlation"))
    return _build_similarity_edges(pair_stats, F.col("correlation"))


def pair_similarity(
    pairs: DataFrame, ratings: DataFrame, key: str, item_cols: Sequence[str]
) -> DataFrame:
    """Compute each pair's co-rated item count (`n_shared`) and `similarity` over all `ratings`.

    `pairs` must be materialized and distinct, keyed by the columns `key` and `target_<key>`.
    Similarity is null unless both sides have non-zero rating variance.
    """
    target_key = f"target_{key}"
    profiles = materialize(rating_profiles(ratings, key))
    target_profiles = profiles.toDF(*(f"target_{name}" for name in profiles.columns))
    enriched = lookup(pairs.select(key, target_key), profiles, [key], "left")
    enriched = HotKeys(pairs, [target_key]).lookup(enriched, target_profiles, "left")

    # Expand the side with fewer ratings to limit join fan-out when the other side is very active.
    sides = [
        F.struct(
            *(F.col(prefix + name).alias(name) for name in ("n_ratings", key, "mean"))
        )
        for prefix in ("", "target_")
    ]
    smaller_side = F.least(*sides)
    larger_side = F.greatest(*sides)
    oriented = materialize(
        enriched.select(
            key,
            target_key,
            (F.col("norm") * F.col("target_norm")).alias("norms"),
            smaller_side[key].alias("light"),
            smaller_side["mean"].alias("light_mean"),
            larger_side[key].alias("heavy"),
            larger_side["mean"].alias("heavy_mean"),
        )
    )

    def get_side_ratings(side: str) -> DataFrame:
        return ratings.select(key, "rating", *item_cols).toDF(
            side, f"{side}_rating", *item_cols
        )

    def get_deviation(side: str) -> Column:
        return F.col(f"{side}_rating") - F.col(f"{side}_mean")

    # Salt the join: everyone paired with a popular user may have rated the same popular item.
    (salt,) = find_salts(["heavy"], oriented)
    expanded = salted_join(oriented.drop("norms"), get_side_ratings("light"), ["light"])
    co_rated = (
        salt.split(expanded)
        .join(
            salt.replicate(get_side_ratings("heavy")),
            ["heavy", *item_cols, *salt.columns],
        )
        .select(
            key,
            target_key,
            (get_deviation("light") * get_deviation("heavy")).alias("product"),
        )
    )
    pair_stats = (
        co_rated.unionByName(
            oriented.select(key, target_key, "norms"), allowMissingColumns=True
        )
        .groupBy(key, target_key)
        .agg(
            F.count("product").alias("n_shared"),
            F.try_divide(total("product"), F.max("norms")).alias("correlation"),
        )
    )
    similarity = _similarity_percent(
        F.col("correlation"), F.col(key) == F.col(target_key)
    )
    return pair_stats.select(
        key,
        target_key,
        "n_shared",
        F.when(F.isnotnull("correlation"), similarity).alias("similarity"),
    )


def positive_neighbors(similarities: DataFrame) -> DataFrame:
    """Return pairs with a finite, positive similarity, including self pairs."""
    return similarities.where(is_finite("similarity") & (F.col("similarity") > 0))


def similarities_for(similarities: DataFrame, users: DataFrame) -> DataFrame:
    """Return pairs whose `user_id` is in `users`."""
    return lookup(similarities, users, ["user_id"], "left_semi")


def top_k_similar(similarities: DataFrame, k: int, key: str = "user_id") -> DataFrame:
    """Return the top `k` positive similarities per `key` with a `rank`, excluding self pairs."""
    target_key = f"target_{key}"
    neighbors = positive_neighbors(similarities).where(F.col(key) != F.col(target_key))
    ranked = top_k(
        neighbors,
        [key],
        descending_score_order("similarity", RANK_DECIMALS, target_key),
        k,
    )
    return ranked.select(
        key, "rank", *(name for name in similarities.columns if name != key)
    )


def nearby_restaurant_similarity(
    places: DataFrame, ratings: DataFrame, radius: Radius
) -> DataFrame:
    """Compute item-item similarity for each pair of restaurants within `radius` of each other."""
    targets = places.withColumnRenamed("restaurant_id", "target_restaurant_id")
    pairs = radius_join(places, targets, radius).where(
        "restaurant_id < target_restaurant_id"
    )
    keys = ("restaurant_id", "target_restaurant_id")
    scored = pair_similarity(
        materialize(pairs.select(*keys)), ratings, keys[0], ["user_id"]
    )
    reversed_pair = F.struct(
        F.col(keys[1]).alias(keys[0]), F.col(keys[0]).alias(keys[1])
    )
    return scored.select(
        F.inline(F.array(F.struct(*keys), reversed_pair)), "n_shared", "similarity"
    )
