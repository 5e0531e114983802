"""User-based collaborative filtering: predict scores from the ratings of similar users.

A vote is one neighbour's rating of one menu near one anchor. The vote count grows quadratically with
a town's density, so votes are never shuffled. Instead, each anchor cohort's similarities and nearby
ratings are co-located in one task, which generates the votes and computes the menu-level and
restaurant-level means.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.operators.neighborhood import CohortCoverage, is_in_cohort_bitmap
from tastegrid.operators.ordering import descending_score_order, top_k
from tastegrid.operators.ratings import MENU
from tastegrid.operators.scores import (
    RANK_DECIMALS,
    SCORE_KEY,
    restaurant_scores,
    cast_to_score_schema,
)
from tastegrid.operators.similarity import positive_neighbors, user_similarity
from tastegrid.operators.skew import Salt, salted_join, lookup, spread
from tastegrid.workspace import materialize

# A cohort covering more ratings than this is salted by neighbour; only partial sums are shuffled.
COHORT_RATINGS = 200_000

# Approximate maximum number of input ratings per task when generating votes.
TASK_RATINGS = 100_000

_ANCHOR = ("cohort", "user_id")


def _expand_neighbor_ratings(
    anchors_by_neighbor: DataFrame, offered: DataFrame, salt: Salt, min_tasks: int
) -> DataFrame:
    """Group anchors and ratings by cohort and neighbour, then explode them into votes."""
    combined = anchors_by_neighbor.unionByName(offered, allowMissingColumns=True)
    if salt.columns:
        combined = combined.withColumn(
            salt.name, F.pmod(F.xxhash64("neighbor_id"), salt.slices)
        )
    return (
        spread(combined, "cohort", *salt.columns, min_tasks=min_tasks)
        .groupBy("cohort", *salt.columns, "neighbor_id")
        .agg(
            F.collect_list("follower").alias("followers"),
            F.collect_list("rated").alias("rated"),
        )
        .select("cohort", "neighbor_id", "rated", F.inline("followers"))
        .select("*", F.inline("rated"))
        .where(is_in_cohort_bitmap())
        .select(*_ANCHOR, *MENU, "neighbor_id", "rating", "similarity")
    )


@dataclass(frozen=True)
class NeighborRatings:
    """Every menu `rating` near an anchor (`user_id`) by one of their neighbours (`neighbor_id`).

    Neighbours are all users with a positive `similarity` to the anchor, with no top-k limit. `parts`
    holds the votes of unsalted cohorts, followed by those of skewed cohorts if there are any.
    """

    parts: list[DataFrame]

    @classmethod
    def of(
        cls,
        nearby_pairs: DataFrame,
        ratings: DataFrame,
        similarities: DataFrame,
        reach: CohortCoverage | None = None,
    ) -> NeighborRatings:
        """Build the votes for `nearby_pairs` from materialized menu `ratings`.

        `reach` is the cohort coverage of those two tables, and is computed if not provided.
        """
        reach = reach or CohortCoverage.of(nearby_pairs, ratings)
        rating_struct = F.struct(*MENU, "rating", "seats").alias("rated")
        covered_ratings = reach.with_seats(ratings)
        neighbor_ratings = covered_ratings.select(
            "cohort", F.col("user_id").alias("neighbor_id"), rating_struct
        )
        bit_positions = nearby_pairs.select(
            F.col("anchor_id").alias("user_id"), "cohort", "seat"
        ).distinct()
        anchors_by_neighbor = lookup(
            positive_neighbors(similarities), bit_positions, ["user_id"]
        ).select(
            "cohort",
            F.col("target_user_id").alias("neighbor_id"),
            F.struct("user_id", "seat", "similarity").alias("follower"),
        )
        cohort_salt, min_tasks = Salt(), reach.n_sent // TASK_RATINGS
        if reach.n_sent > COHORT_RATINGS:
            cohort_salt = reach.cohort_salt("n_rows", COHORT_RATINGS)

        def build_part(salt: Salt) -> DataFrame:
            in_part = (cohort_salt.slices > 1) == bool(salt.columns)
            return _expand_neighbor_ratings(
                anchors_by_neighbor.where(in_part),
                neighbor_ratings.where(in_part),
                salt,
                min_tasks,
            )

        return cls(
            [build_part(Salt()), build_part(cohort_salt)]
            if cohort_salt.columns
            else [build_part(Salt())]
        )

    def tally(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply `transform` to each part and union the results.

        Grouping by keys that include `cohort` does not shuffle the votes.
        """
        return reduce(DataFrame.union, map(transform, self.parts)).drop("cohort")

    def rows(self) -> DataFrame:
        """Return the unaggregated votes."""
        return self.tally(lambda votes: votes)


def _aggregate_menu_scores(votes: DataFrame) -> DataFrame:
    weighted_mean = F.sum(F.col("rating") * F.col("similarity")) / F.sum("similarity")
    return votes.groupBy(*_ANCHOR, *MENU).agg(
        F.count("*").alias("n_neighbors"), weighted_mean.alias("predict")
    )


def weighted_menu_scores(votes: NeighborRatings) -> DataFrame:
    """Compute the similarity-weighted mean rating per anchor and menu."""
    return votes.tally(_aggregate_menu_scores)


def mean_menu_scores(votes: NeighborRatings) -> DataFrame:
    """Compute the simple average of the `n_menus` weighted menu scores per anchor and restaurant."""
    return votes.tally(
        lambda part: restaurant_scores(_aggregate_menu_scores(part), per=_ANCHOR)
    )


def cf_scores(votes: NeighborRatings) -> DataFrame:
    """Return `mean_menu_scores` cast to the score table schema."""
    return cast_to_score_schema(mean_menu_scores(votes))


def fresh_cf_scores(nearby_pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute `cf_scores` with similarities derived from the same materialized menu `ratings`."""
    coverage = CohortCoverage.of(nearby_pairs, ratings)
    neighbors = materialize(
        positive_neighbors(user_similarity(nearby_pairs, ratings, reach=coverage))
    )
    return cf_scores(NeighborRatings.of(nearby_pairs, ratings, neighbors, coverage))


def _rank_contributors(votes: DataFrame, k: int) -> DataFrame:
    score_keys = ["cohort", *SCORE_KEY]
    menu_window = Window.partitionBy(*score_keys, "menu_id")
    is_first = F.col("neighbor_id") == F.min("neighbor_id").over(menu_window)
    n_menus = F.count_if("is_first").over(Window.partitionBy(*score_keys))
    share = F.col("rating") * F.col("similarity") / (F.col("weight") * n_menus)
    contributions = (
        votes.withColumns(
            {"weight": F.sum("similarity").over(menu_window), "is_first": is_first}
        )
        .withColumn("share", share)
        .groupBy(*score_keys, "neighbor_id")
        .agg(F.sum("share").alias("contribution"))
        .where(F.col("contribution") > 0)
    )
    sort_order = descending_score_order("contribution", RANK_DECIMALS, "neighbor_id")
    ranked = top_k(contributions, score_keys, sort_order, k)
    return ranked.select(*SCORE_KEY, "rank", "neighbor_id", "contribution")


def top_contributors(votes: NeighborRatings, k: int) -> DataFrame:
    """Return the `k` neighbours with the largest `contribution` to each of the `cf_scores`.

    The contributions of all neighbours sum to the score.
    """
    return votes.tally(lambda part: _rank_contributors(part, k))
