"""Build each user's neighbourhood and aggregate the reviews in it.

The user at the centre of a neighbourhood is its anchor. Reviews are included based on the
restaurant's location, not the reviewer's.

Joining every anchor to every rating in their neighbourhood produces far more rows than the input
or output, so that intermediate result is never shuffled. Instead, nearby anchors are grouped into
cohorts. Each rating is replicated once per cohort that covers its restaurant, with a short array
of the matching anchors, and is exploded and aggregated within the receiving task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastegrid.functions.geo import Radius
from tastegrid.functions.numeric import total
from tastegrid.operators.ordering import row_in_partition, row_chunk_id
from tastegrid.operators.ratings import (
    MENU,
    menu_ratings,
    restaurant_ratings,
    valid_reviews,
)
from tastegrid.operators.sizing import tasks_for
from tastegrid.operators.skew import Salt, salted_join, find_salts, spread
from tastegrid.operators.spatial import DEFAULT_POINT, Grid, radius_join
from tastegrid.workspace import materialize, materialize_with_metrics

# Maximum number of anchors per cohort, which also bounds the length of the anchor arrays.
COHORT_SIZE = 256

# A cohort that explodes into more rows than this is salted by rater.
COHORT_ROWS = 2_000_000

# Width, in radii, of the grid cells used to assign anchors to cohorts.
_COHORT_CELL_RADII = 2


def as_anchors(df: DataFrame) -> DataFrame:
    """Rename `user_id` to `anchor_id`."""
    return df.withColumnRenamed("user_id", "anchor_id")


def required_cohort_count(n_anchors: int) -> int:
    """Return a cohort count large enough for `n_anchors`, and at least one."""
    return n_anchors // COHORT_SIZE + 1


def build_neighborhoods(
    users: DataFrame, places: DataFrame, radius: Radius
) -> DataFrame:
    """The table that operators call `near`: one row per `anchor_id` and nearby `restaurant_id`.

    It is materialized, and also holds the anchor's `cohort` and their `seat` in it, from 0.
    Any further column of both tables must match, so anchors who differ in it are kept apart.
    """
    join_keys = [
        name
        for name in users.columns
        if name in places.columns and name not in DEFAULT_POINT
    ]
    anchors = (
        as_anchors(users.where(DEFAULT_POINT.is_valid()))
        .orderBy(*join_keys, Grid(radius, _COHORT_CELL_RADII).cell(), "anchor_id")
        .withColumn("cohort", row_chunk_id(COHORT_SIZE))
        .withColumn("seat", (row_in_partition() % COHORT_SIZE).cast("int"))
    )
    pairs = radius_join(materialize(anchors), places, radius)
    return materialize(pairs.select("anchor_id", "restaurant_id", "cohort", "seat"))


def cohort_coverage(neighborhoods: DataFrame) -> DataFrame:
    """Each `cohort` and `restaurant_id` near `n_anchors` of it, with their `seats` as a bitmap."""
    bitmap_words = (
        f"bit_or(if(seat div 64 = {word_idx}, shiftleft(1L, seat % 64), 0))"
        for word_idx in range(math.ceil(COHORT_SIZE / 64))
    )
    return neighborhoods.groupBy("cohort", "restaurant_id").agg(
        F.count("*").alias("n_anchors"),
        F.array(*map(F.expr, bitmap_words)).alias("seats"),
    )


@dataclass(frozen=True)
class CohortCoverage:
    """The `cohort_coverage` output, with each restaurant's row count (`n_rows`) in another table.

    Joins between the two tables detect skew from this small `summary` instead of rescanning them.
    It includes restaurants present in only one table, since those can also be hot keys.
    `n_sent` is the row count after replicating each row to the cohorts that cover it.
    """

    summary: DataFrame
    n_tasks: int
    n_sent: int

    @classmethod
    def of(cls, neighborhoods: DataFrame, df: DataFrame) -> CohortCoverage:
        """Build the summary with a single scan of each table."""
        counts = df.groupBy("restaurant_id").agg(F.count("*").alias("n_rows"))
        summary, metrics = materialize_with_metrics(
            cohort_coverage(neighborhoods).join(counts, "restaurant_id", "full"),
            n_sent=total(F.when(F.isnotnull("cohort"), F.col("n_rows"))),
        )
        return cls(summary, tasks_for(neighborhoods, df), **metrics)

    @cached_property
    def salts(self) -> list[Salt]:
        """The salts for joining the two tables on `restaurant_id`."""
        anchor_counts = self.summary.selectExpr("restaurant_id", "n_anchors AS n")
        row_counts = self.summary.selectExpr("restaurant_id", "n_rows AS n").distinct()
        return find_salts(
            ["restaurant_id"],
            anchor_counts,
            row_counts,
            weight="n",
            n_tasks=self.n_tasks,
        )

    def with_seats(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the summarized `df` to every covering `cohort`, adding `seats`."""
        keys = ["restaurant_id"]
        cohorts = self.summary.dropna().select("cohort", *keys, "seats")
        left_salt, right_salt = self.salts
        # A restaurant can be near many cohorts only if it is near many anchors.
        if left_salt.columns:
            (left_salt,) = find_salts(keys, cohorts, n_tasks=self.n_tasks)
        return salted_join(cohorts, df, keys, [left_salt, right_salt])

    def cohort_salt(self, weight: str, slice_rows: int) -> Salt:
        """Return the salt for cohorts whose total `weight` exceeds `slice_rows`."""
        covered = self.summary.where(F.isnotnull("cohort"))
        (salt,) = find_salts(
            ["cohort"],
            covered,
            slice_rows=slice_rows,
            weight=weight,
            n_tasks=self.n_tasks,
        )
        return salt


def is_in_cohort_bitmap() -> Column:
    """Check whether an anchor's `seat` bit is set in the `seats` bitmap from `cohort_coverage`."""
    return F.expr("bit_get(seats[int(seat div 64)], seat % 64) = 1")


def replicate_to_cohorts(
    anchor_df: DataFrame,
    rater_df: DataFrame,
    keys: Sequence[str],
    salts: Sequence[Salt],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Replicate each row of `rater_df` to the cohorts in `anchor_df` that match it on `keys`.

    Matching anchors are collected into the `anchors` array, and each column in `carry` into a
    parallel array. `salts` comes from `find_salts`.
    """
    members = F.collect_list(F.struct("anchor_id", *carry)).alias("members")
    anchor_arrays = (
        anchor_df.groupBy("cohort", *keys)
        .agg(members)
        .select(
            "cohort",
            *keys,
            F.col("members.anchor_id").alias("anchors"),
            *(f"members.{name}" for name in carry),
        )
    )
    return salted_join(anchor_arrays, rater_df, keys, salts)


def skewed_cohort_salt(reach: CohortCoverage) -> Salt:
    """Return the salt for cohorts that would explode into more than `COHORT_ROWS` rows."""
    return reach.cohort_salt("n_anchors * n_rows", COHORT_ROWS)


def group_by_anchor_and_rater(
    df: DataFrame,
    *extra_keys: str,
    needing: Column | None = None,
    crowded: Salt | None = None,
    min_tasks: int = 1,
) -> GroupedData:
    """Explode the `replicate_to_cohorts` output and group it without shuffling the exploded rows.

    `member` is the anchor's index in the `carry` arrays. If `needing` is given, an anchor-rater
    pair is kept only if one of its rows meets that condition; rows that do not meet it must have
    no `carry` arrays.

    If `crowded` is given (from `skewed_cohort_salt`), only skewed cohorts are split by rater.
    Copies of an array are then adjacent in the shuffle and compress very well.
    """
    split_keys = ["user_id"]
    if crowded is not None:
        split_keys = crowded.columns
        df = df.withColumn(crowded.name, F.pmod(F.xxhash64("user_id"), crowded.slices))
    rater_keys = list(dict.fromkeys(["cohort", *split_keys, "user_id"]))
    # Sorting the few rows before the explode keeps the active aggregation groups in the CPU cache.
    packed = spread(
        df, "cohort", *split_keys, min_tasks=min_tasks
    ).sortWithinPartitions(*rater_keys)
    if needing is not None:
        anchor_arrays = F.collect_set(F.when(needing, F.col("anchors")))
        required = F.flatten(anchor_arrays.over(Window.partitionBy(*rater_keys)))
        anchors = F.when(needing, F.col("anchors")).otherwise(
            F.array_intersect("anchors", required)
        )
        packed = packed.withColumn("anchors", anchors)
    exploded = packed.select("*", F.posexplode("anchors").alias("member", "anchor_id"))
    return exploded.groupBy("cohort", "anchor_id", *rater_keys[1:], *extra_keys)


def group_by_local_rater(
    neighborhoods: DataFrame, df: DataFrame, *extra_keys: str
) -> GroupedData:
    """Group `df` by `user_id` and by each anchor near the row's restaurant."""
    coverage = CohortCoverage.of(neighborhoods, df)
    replicated = replicate_to_cohorts(
        neighborhoods, df, ["restaurant_id"], coverage.salts
    )
    # A task holds all its groups in memory, so the task count must scale with the exploded rows.
    n_exploded = coverage.summary.agg(
        total(F.col("n_anchors") * F.col("n_rows"))
    ).first()[0]
    return group_by_anchor_and_rater(
        replicated,
        *extra_keys,
        crowded=skewed_cohort_salt(coverage),
        min_tasks=n_exploded // COHORT_ROWS,
    )


def nearby_rows(neighborhoods: DataFrame, df: DataFrame) -> DataFrame:
    """Join each row of `df` to every anchor near its restaurant.

    Use this to get each anchor's local reviews, menu ratings or restaurant ratings.
    """
    pairs = salted_join(
        neighborhoods.select("anchor_id", "restaurant_id"), df, ["restaurant_id"]
    )
    return pairs.select("anchor_id", *df.columns)


def own_ratings(neighborhoods: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ratings that anchors gave within their own neighbourhood."""
    return neighborhoods.join(as_anchors(ratings), ["anchor_id", "restaurant_id"])


def rater_stats(neighborhoods: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute rating statistics for each user within each anchor's neighbourhood."""
    counts = group_by_local_rater(neighborhoods, ratings.drop("menu_id"), "rating").agg(
        F.count("*").alias("n")
    )
    # The keys include the cohort and its salt, so the second aggregation needs no shuffle.
    keys = counts.drop("rating", "n").columns
    return (
        counts.groupBy(*keys)
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("*").alias("n_distinct"),
            (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("mean_rating"),
            (F.count("*") == 1).alias("is_constant"),
        )
        .select(
            "anchor_id",
            "user_id",
            "n_ratings",
            "n_distinct",
            "mean_rating",
            "is_constant",
        )
    )


def _build_candidates(
    neighborhoods: DataFrame, ratings: DataFrame, item: Sequence[str]
) -> DataFrame:
    """Return each nearby item in `ratings` with its overall stats and the anchor's own rating."""
    ratings = materialize(ratings.select("user_id", *item, "rating"))
    item_stats = ratings.groupBy(*item).agg(
        F.count_if(F.isnotnull("user_id") & F.isnotnull("rating")).alias("n_raters"),
        F.avg(F.when(F.isnotnull("user_id"), F.col("rating"))).alias("mean_rating"),
    )
    anchor_ratings = as_anchors(ratings).withColumnRenamed("rating", "own_rating")
    return nearby_rows(neighborhoods, item_stats).join(
        anchor_ratings, ["anchor_id", *item], "left"
    )


def menu_candidates(neighborhoods: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the menus to score for each anchor: those in any review of a nearby restaurant."""
    return _build_candidates(
        neighborhoods, menu_ratings(reviews, keep_incomplete=True), MENU
    )


def restaurant_candidates(neighborhoods: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the restaurants to score for each anchor: those nearby with a valid review."""
    ratings = restaurant_ratings(valid_reviews(reviews), keep_incomplete=True)
    return _build_candidates(neighborhoods, ratings, ["restaurant_id"])


def impute_user_mean(neighborhoods: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each anchor's rating of every rated menu nearby, imputing their local mean if missing.

    Anchors without a local rating have no mean and are excluded.
    """
    means = (
        own_ratings(neighborhoods, ratings)
        .groupBy("anchor_id")
        .agg(F.avg("rating").alias("mean"))
    )
    menus = ratings.select(*MENU).distinct()
    salts = find_salts(["restaurant_id"], neighborhoods, menus)
    with_means = neighborhoods.select("anchor_id", "restaurant_id").join(
        means, "anchor_id"
    )
    anchor_menus = salted_join(with_means, menus, ["restaurant_id"], salts)
    return anchor_menus.join(as_anchors(ratings), ["anchor_id", *MENU], "left").select(
        "anchor_id",
        *MENU,
        F.coalesce("rating", "mean").alias("rating"),
        F.isnull("rating").alias("imputed"),
    )
