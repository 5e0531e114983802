"""Data quality checks for the input tables and stored scores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.geo import Point, Radius
from tastegrid.functions.numeric import total
from tastegrid.operators.ratings import has_known_menu, distinct_reviewers
from tastegrid.operators.skew import lookup
from tastegrid.operators.spatial import join_users_and_restaurants
from tastegrid.workspace import materialize

# Reviews that match on all of these columns are duplicates.
DEDUP_KEY = ("user_id", "restaurant_id", "menu_id", "like_dislike", "written_at")


def group_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row per group of duplicates, with its smallest `review_id` and `n_copies`.

    A review with a null `user_id` or `written_at` cannot be deduplicated, so it forms its own
    group, with its id in `single_id`. Also supports streaming DataFrames.
    """
    has_incomplete_key = F.isnull("user_id") | F.isnull("written_at")
    single_id = F.when(has_incomplete_key, F.col("review_id")).alias("single_id")
    return reviews.groupBy(*DEDUP_KEY, single_id).agg(
        F.min("review_id").alias("review_id"), F.count("*").alias("n_copies")
    )


def _count_violations(
    df: DataFrame, table_name: str, rules: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Count checked and failed rows per rule. Each row of `df` represents `weight` source rows."""
    results = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule_name).alias("rule_name"),
            total(weight).alias("rows_checked"),
            total(F.when(is_violation, weight)).alias("rows_failed"),
        )
        for rule_name, is_violation in rules.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def validate_inputs(
    users: DataFrame, restaurants: DataFrame, menus: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the rows that violate each rule. Reviews are pre-aggregated by id before each join."""
    row_count = F.col("count")
    exists_flag = F.lit(True).alias("listed")
    checks = []
    for entity, df in (("user", users), ("restaurant", restaurants)):
        key = f"{entity}_id"
        position_rules = {"bad_position": ~Point.of().is_valid()}
        checks.append(_count_violations(df, f"{entity}_info", position_rules, F.lit(1)))
        references = (
            reviews.groupBy(key).count().join(df.select(key, exists_flag), key, "left")
        )
        rules = {
            f"null_{entity}": F.isnull(key),
            f"unknown_{entity}": F.isnotnull(key) & F.isnull("listed"),
        }
        checks.append(_count_violations(references, "reviews", rules, row_count))

    menu_lookup = menus.select(
        "menu_id", F.col("restaurant_id").alias("served_at"), exists_flag
    )
    # The unknown menu occurs at every restaurant, so it is a hot key even after aggregation.
    pair_counts = materialize(reviews.groupBy("menu_id", "restaurant_id").count())
    references = lookup(pair_counts, menu_lookup, ["menu_id"], "left")
    rules = {
        "no_menu": ~has_known_menu(),
        "unknown_menu": has_known_menu() & F.isnull("listed"),
        "menu_elsewhere": F.col("restaurant_id") != F.col("served_at"),
    }
    checks.append(_count_violations(references, "reviews", rules, row_count))

    rating_rules = {
        "bad_rating": F.isnull("like_dislike") | ~F.col("like_dislike").isin(0, 1)
    }
    checks.append(_count_violations(reviews, "reviews", rating_rules, F.lit(1)))

    first_and_rest = F.posexplode(F.array(F.lit(1), F.col("n_copies") - 1)).alias(
        "rest", "count"
    )
    dup_counts = group_duplicate_reviews(reviews).select(first_and_rest)
    checks.append(
        _count_violations(
            dup_counts, "reviews", {"stored_again": F.col("rest") == 1}, row_count
        )
    )
    return reduce(DataFrame.union, checks)


def with_stale_reason(
    scores: DataFrame,
    users: DataFrame,
    restaurants: DataFrame,
    reviews: DataFrame,
    radii: Mapping[str, Radius],
) -> DataFrame:
    """Add the first `reason` a stored score is stale, or null if it is still valid.

    `radii` maps each `table_name` in `scores` to its radius.
    """
    in_range = F.lit(False)
    for table_name, radius in radii.items():
        covered = radius.covers(
            radius.distance(Point.of("user_"), Point.of("restaurant_"))
        )
        in_range = F.when(F.col("table_name") == table_name, covered).otherwise(
            in_range
        )
    reason = (
        F.when(F.isnull("user_known"), "user_gone")
        .when(F.isnull("user_wrote"), "user_inactive")
        .when(F.isnull("restaurant_known"), "restaurant_gone")
        .when(~F.coalesce(in_range, F.lit(False)), "out_of_range")
    )
    exists_flag = F.lit(True)
    users = users.join(
        distinct_reviewers(reviews).withColumn("wrote", exists_flag), "user_id", "left"
    )
    users, restaurants = (
        df.withColumn("known", exists_flag) for df in (users, restaurants)
    )
    joined = join_users_and_restaurants(scores, materialize(users), restaurants)
    return joined.select(*scores.columns, reason.alias("reason"))
