"""Streaming jobs that update the refresh queue and scores of users affected by nearby reviews.

The streaming state holds compact review aggregates. Each batch recomputes results only for the
affected keys, and uses key lookups on the static tables instead of full scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M, Radius
from tastegrid.functions.time import timestamp_literal
from tastegrid.operators import ratings
from tastegrid.operators.collaborative import NeighborRatings, cf_scores
from tastegrid.operators.neighborhood import as_anchors, build_neighborhoods
from tastegrid.operators.scores import SCORE_KEY
from tastegrid.operators.similarity import positive_neighbors
from tastegrid.operators.skew import salted_join, lookup
from tastegrid.operators.upsert import MergeRule
from tastegrid.sources.schemas import CF_SCORES, SCHEMAS, SIMILARITIES
from tastegrid.sources.store import StoredTable
from tastegrid.streaming.runner import Pace, StreamJob
from tastegrid.workspace import materialize


def _distinct_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return the distinct values of `column`, optionally renamed to `alias`."""
    return df.select(F.col(column).alias(alias or column)).distinct()


def stream_refresh_queue(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    last_refresh: str = "2024-12-31",
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Track the users whose neighborhood has received new reviews since `last_refresh`."""
    job = StreamJob(spark, source, output, pace)
    neighborhoods = build_neighborhoods(
        job.inputs.users, job.inputs.places, Radius.meters(radius_m)
    )
    by_restaurant = StoredTable.index(neighborhoods, "restaurant_id")
    by_user = StoredTable.index(neighborhoods, "anchor_id")
    activity = (
        job.read("reviews")
        .where(
            ratings.is_rated() & (F.col("stored_at") >= timestamp_literal(last_refresh))
        )
        .groupBy("restaurant_id")
        .agg(F.count("*").alias("n_reviews"), F.min("stored_at").alias("stale_since"))
    )
    agg_cols = ["n_reviews", "stale_since"]
    activity_table = job.table(
        "new_reviews", activity.schema, MergeRule(["restaurant_id"], agg_cols)
    )
    queue_table = job.table(
        "refresh_queue",
        "user_id bigint, n_reviews bigint, n_restaurants bigint, stale_since timestamp_ntz",
        MergeRule(["user_id"], [*agg_cols, "n_restaurants"]),
    )

    def compute_queue_updates(batch_df: DataFrame) -> DataFrame:
        activity_table.upsert_batch(batch_df)
        affected_pairs = by_restaurant.matching(batch_df.select("restaurant_id"))
        affected_neighborhoods = materialize(
            by_user.matching(materialize(_distinct_keys(affected_pairs, "anchor_id")))
        )
        activity = activity_table.matching(
            _distinct_keys(affected_neighborhoods, "restaurant_id")
        )
        return (
            lookup(affected_neighborhoods, activity, ["restaurant_id"])
            .groupBy(F.col("anchor_id").alias("user_id"))
            .agg(
                F.sum("n_reviews").alias("n_reviews"),
                F.count("*").alias("n_restaurants"),
                F.min("stale_since").alias("stale_since"),
            )
        )

    job.upsert(activity, queue_table, compute_queue_updates)
    job.run()
    return queue_table.read()


STREAM_REFRESH_QUEUE_SQL = f"""WITH {sql.ALL_USERS_NEAR}
SELECT n.user_id, count(*) AS n_reviews, count(DISTINCT restaurant_id) AS n_restaurants,
       min(stored_at) AS stale_since
FROM everyone_near n JOIN (FROM reviews WHERE {sql.IS_RATED}) USING (restaurant_id)
WHERE stored_at >= '2024-12-31' GROUP BY 1"""


def stream_cf_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Update collaborative-filtering scores as reviews arrive, using stored similarities.

    Each batch writes the scores that depend on a changed rating, plus all scores for new users.
    """
    job = StreamJob(spark, source, output, pace)
    neighborhoods = build_neighborhoods(
        job.inputs.users, job.inputs.places, Radius.meters(radius_m)
    )
    neighborhoods = StoredTable.index(neighborhoods, "anchor_id")
    edges = positive_neighbors(job.inputs.table(SIMILARITIES))
    edges_by_user, edges_by_target = (
        StoredTable.index(edges, key) for key in ("user_id", "target_user_id")
    )
    # A review with a null restaurant or rating still makes its author an anchor user.
    reviews = job.read("reviews").where(F.isnotnull("user_id"))
    rating_updates = ratings.menu_ratings(reviews, keep_incomplete=True).drop(
        "n_reviews"
    )
    rule = MergeRule(ratings.MENU_RATING_KEY, ["rating"])
    ratings_table = job.table(
        "cf_ratings", f"{rating_updates.schema.toNullable().toDDL()}, since int", rule
    )
    scores_table = job.table(
        "cf_scores", SCHEMAS[CF_SCORES], MergeRule(SCORE_KEY, ["predict"])
    )

    def find_affected_pairs(batch_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            # In the first batch, every reviewer is new and there are no scores to update.
            return materialize(
                neighborhoods.matching(_distinct_keys(batch_df, "user_id", "anchor_id"))
            )
        changed_keys = batch_df.dropna().select(
            F.col("user_id").alias("target_user_id"), "restaurant_id"
        )
        changed_keys = materialize(changed_keys.distinct())
        incoming_edges = materialize(
            edges_by_target.matching(
                _distinct_keys(changed_keys, "target_user_id")
            ).drop("similarity")
        )
        affected_users = materialize(
            _distinct_keys(incoming_edges.unionByName(batch_df, True), "user_id")
        )
        is_new = (F.min("since") == batch_id).alias("is_new")
        anchors = materialize(
            ratings_table.matching(affected_users).groupBy("user_id").agg(is_new)
        )
        existing_user_edges = lookup(
            incoming_edges, anchors.where("NOT is_new"), ["user_id"], "left_semi"
        )
        stale_pairs = salted_join(existing_user_edges, changed_keys, ["target_user_id"])
        stale_pairs = as_anchors(
            stale_pairs.select(*SCORE_KEY, F.lit(True).alias("is_reached")).distinct()
        )
        anchors = as_anchors(anchors)
        pairs = neighborhoods.matching(anchors.select("anchor_id")).join(
            anchors, "anchor_id"
        )
        pairs = pairs.join(stale_pairs, ["anchor_id", "restaurant_id"], "left")
        return materialize(pairs.where("is_new OR is_reached"))

    def recompute_scores(batch_df: DataFrame) -> DataFrame:
        # Scores are committed last, so a replayed batch gets the same id.
        batch_id = latest.version if (latest := scores_table.latest()) else 0
        ratings_table.upsert_batch(batch_df.withColumn("since", F.lit(batch_id)))
        pairs = find_affected_pairs(batch_df, batch_id)
        neighbors = materialize(
            edges_by_user.matching(_distinct_keys(pairs, "anchor_id", "user_id"))
        )
        neighbor_ratings = ratings_table.matching(
            _distinct_keys(neighbors, "target_user_id", "user_id")
        )
        return cf_scores(
            NeighborRatings.of(
                pairs, materialize(neighbor_ratings.dropna().drop("since")), neighbors
            )
        )

    job.upsert(rating_updates, scores_table, recompute_scores)
    job.run()
    return scores_table.read()


STREAM_CF_SCORES_SQL = f"WITH {sql.STORED_CF} SELECT * FROM cf_scores"
