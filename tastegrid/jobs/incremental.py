"""Jobs that incrementally update stored tables for newly ingested data or a subset of users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M, Radius
from tastegrid.functions.time import timestamp_literal
from tastegrid.inputs import Inputs, Source, UserIds
from tastegrid.jobs.daily import DAILY_SIMILARITY_REFRESH_SQL, result_table
from tastegrid.operators import ratings, similarity
from tastegrid.operators.collaborative import NeighborRatings, cf_scores
from tastegrid.operators.neighborhood import build_neighborhoods
from tastegrid.operators.reshape import stack
from tastegrid.operators.skew import lookup
from tastegrid.operators.upsert import MergeRule
from tastegrid.sources.schemas import CF_SCORES, SIMILARITIES
from tastegrid.sources.store import StoredTable
from tastegrid.workspace import materialize, new_folder, scratch_scope


class IncrementalRatingStore:
    """Stores restaurant ratings as per-batch counts, so merges do not reprocess earlier reviews.

    Merging a batch again overwrites its counts. Replays are therefore idempotent, and reviews
    added to an existing batch are included.
    """

    _SCHEMA = "user_id bigint, restaurant_id bigint, batch date, n_reviews bigint, likes bigint"
    _RULE = MergeRule(
        (*ratings.RESTAURANT_RATING_KEY, "batch"), overwrite=("n_reviews", "likes")
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, self._SCHEMA, self._RULE)

    @property
    def sizes(self) -> dict[date, int]:
        """The number of reviews in each merged batch."""
        latest = self._table.latest()
        return {
            date.fromisoformat(day): n
            for day, n in (latest.report if latest else {}).items()
        }

    def merge(self, day: date, reviews: DataFrame, size: int | None = None) -> None:
        """Upsert the counts for `day`, given all `size` reviews ingested for that day so far.

        Raises `ValueError` if the batch has fewer reviews than when it was last merged.
        """
        size, sizes = reviews.count() if size is None else size, self.sizes
        if size < sizes.get(day, 0):
            raise ValueError(
                f"The batch of {day} had {sizes[day]} reviews, and now has {size}"
            )
        if size == sizes.get(day):
            return
        counts = (
            reviews.where(ratings.is_rated())
            .groupBy(*ratings.RESTAURANT_RATING_KEY)
            .agg(F.count("*").alias("n_reviews"), F.sum("like_dislike").alias("likes"))
            .withColumn("batch", timestamp_literal(day).cast("date"))
        )
        report = {
            batch_date.isoformat(): n for batch_date, n in {**sizes, day: size}.items()
        }
        self._table.upsert_batch(counts, day.isoformat(), **report)

    def read(self) -> DataFrame:
        """Return `n_reviews`, `rating` and the `last_batch` date per user and restaurant."""
        return (
            self._table.read()
            .groupBy(*ratings.RESTAURANT_RATING_KEY)
            .agg(
                F.sum("n_reviews").alias("n_reviews"),
                (F.sum("likes") / F.sum("n_reviews")).alias("rating"),
                F.max("batch").alias("last_batch"),
            )
        )


def incremental_ratings_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: str = "2024-12-28",
) -> DataFrame:
    """Merge daily batches of new reviews into the stored ratings table and return it.

    The first batch contains all reviews ingested on or before `first_day`, plus those with a null
    `stored_at`. Batches are based on ingestion time, so late-arriving reviews are included. For
    days already merged, only the ingestion timestamps are scanned, and a day is reprocessed if its
    review count has increased.
    """
    reviews = Inputs(spark, source).reviews
    start_date = date.fromisoformat(first_day)
    store = IncrementalRatingStore(
        spark, f"{output or new_folder(spark, 'ledger')}/restaurant_ratings"
    )
    if min(store.sizes, default=start_date) < start_date:
        raise ValueError(f"This table was begun with a first day before {first_day}")
    stored_at = F.col("stored_at")
    batch_date = F.greatest(
        stored_at.cast("date"), timestamp_literal(start_date).cast("date")
    )
    for day, size in sorted(reviews.groupBy(batch_date).count().collect()):
        before_end = stored_at < timestamp_literal(day) + F.expr("INTERVAL 1 DAY")
        in_day = before_end & (stored_at >= timestamp_literal(day))
        batch_filter = before_end | stored_at.isNull() if day == start_date else in_day
        store.merge(day, reviews.where(batch_filter), size)
    return store.read()


INCREMENTAL_RATINGS_MERGE_SQL = f"""
SELECT user_id, restaurant_id, count(*) AS n_reviews, avg(like_dislike) AS rating,
       greatest(max(stored_at)::DATE, DATE '2024-12-28') AS last_batch
FROM reviews WHERE {sql.IS_RATED} GROUP BY 1, 2"""


def _get_nearby_menu_ratings(neighborhoods: DataFrame, reviews: DataFrame) -> DataFrame:
    restaurant_ids = neighborhoods.select("restaurant_id").distinct()
    nearby_reviews = lookup(reviews, restaurant_ids, ["restaurant_id"], "left_semi")
    return materialize(ratings.menu_ratings(nearby_reviews).drop("n_reviews"))


def incremental_similarity_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: str = "2024-12-31",
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Upsert and return similarities for users with a review ingested at or after `since`.

    For these users, the result matches a full refresh.
    """
    inputs = Inputs(spark, source)
    table = result_table(inputs, output or new_folder(spark, "daily"), SIMILARITIES)
    recent_reviews = inputs.reviews.where(
        F.col("stored_at") >= timestamp_literal(since)
    )
    users_to_refresh = materialize(ratings.active_users(inputs.users, recent_reviews))
    neighborhoods = build_neighborhoods(
        users_to_refresh, inputs.places, Radius.meters(radius_m)
    )
    nearby_ratings = _get_nearby_menu_ratings(neighborhoods, inputs.reviews)
    table.upsert_batch(
        similarity.user_similarity(neighborhoods, nearby_ratings), f"since={since}"
    )
    return table.matching(users_to_refresh.select("user_id"))


INCREMENTAL_SIMILARITY_REFRESH_SQL = f"""
SELECT * FROM ({DAILY_SIMILARITY_REFRESH_SQL}) WHERE user_id IN (
    SELECT user_id FROM reviews JOIN user_info USING (user_id) WHERE stored_at >= '2024-12-31')"""


def refresh_named_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    user_ids: UserIds | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Refresh similarities and then scores for the given users (all users by default).

    Returns their rows from both stored tables, each with its upsert `outcome`. The values match
    those produced by the daily jobs. Other users' rows are unchanged.
    """
    output = output or new_folder(spark, "daily")
    with scratch_scope(spark) as persist:
        inputs = Inputs(spark, source, user_ids)
        tables = {
            name: result_table(inputs, output, name)
            for name in (SIMILARITIES, CF_SCORES)
        }
        neighborhoods = inputs.near(Radius.meters(radius_m))
        nearby_ratings = _get_nearby_menu_ratings(neighborhoods, inputs.reviews)

        def upsert(name: str, updates: DataFrame) -> DataFrame:
            return tables[name].upsert_matching(
                updates, inputs.named, "named users", persist
            )

        edges = upsert(
            SIMILARITIES, similarity.user_similarity(neighborhoods, nearby_ratings)
        )
        scores = upsert(
            CF_SCORES,
            cf_scores(NeighborRatings.of(neighborhoods, nearby_ratings, edges)),
        )
    columns = ("user_id", "target_id", "value", "outcome")
    return stack({SIMILARITIES: edges.toDF(*columns), CF_SCORES: scores.toDF(*columns)})


def refresh_moved_users(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Run `refresh_named_users` for all users who have reported a location change."""
    user_moves = Inputs(spark, source).table("user_moves")
    return refresh_named_users(spark, source, output, user_moves, radius_m)


def _build_outcomes_sql(
    table: str, source_table: str, target_col: str, value_col: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, user_id, {target_col} AS target_id,
           if(new.user_id IS NULL, old.{value_col}, new.{value_col}) AS value,
           CASE WHEN new.user_id IS NULL THEN 'kept' WHEN old.user_id IS NULL THEN 'inserted'
                ELSE 'overwritten' END AS outcome
    FROM {table} AS old FULL JOIN {source_table} AS new USING (user_id, {target_col})"""


REFRESH_MOVED_USERS_SQL = f"""WITH {sql.SIMILARITIES},
edges AS ({_build_outcomes_sql("user_comp", "similarities", "target_user_id", "similarity")}),
refreshed AS (SELECT user_id, target_id AS target_user_id, value AS similarity FROM edges),
{sql.build_cf_ctes("refreshed")}
FROM (FROM edges UNION ALL {_build_outcomes_sql("user_predict_2", "cf_scores", "restaurant_id", "predict")})
WHERE user_id IN (SELECT user_id FROM user_moves)"""
