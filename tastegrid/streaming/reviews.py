"""Streaming aggregations over incoming reviews.

No watermark is set: reviews are counted however late they arrive, so results are independent of
batching and arrival order. The cost is one state row per output row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.operators import quality, ratings
from tastegrid.operators.upsert import MergeRule
from tastegrid.streaming.runner import Pace, StreamJob


def _sync_aggregate_to_table(
    job: StreamJob, name: str, agg_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a stored table and return its rows when the job stops."""
    rule = MergeRule(
        keys, overwrite=[column for column in agg_df.columns if column not in keys]
    )
    table = job.table(name, agg_df.schema, rule)
    job.upsert(agg_df, table)
    job.run()
    return table.read()


def stream_menu_ratings(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update each user's menu ratings as reviews arrive."""
    job = StreamJob(spark, source, output, pace)
    menu_ratings = ratings.menu_ratings(job.read("reviews"))
    return _sync_aggregate_to_table(
        job, "menu_ratings", menu_ratings, ratings.MENU_RATING_KEY
    )


STREAM_MENU_RATINGS_SQL = f"WITH {sql.MENU_RATINGS} SELECT * FROM ratings"


def stream_daily_like_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    max_delay_hours: int = 168,
) -> DataFrame:
    """Maintain the review count and like rate per restaurant and review date.

    Reviews with a null restaurant or timestamp, or an ingestion delay over `max_delay_hours`,
    are quarantined in `<output>/set_aside_reviews` with a rejection reason.
    """
    job = StreamJob(spark, source, output, pace)
    delay = F.col("stored_at") - F.col("written_at")
    rejection_reason = (
        F.when(F.isnull("restaurant_id"), "null_restaurant")
        .when(delay.isNull(), "null_time")
        .when(delay > F.make_dt_interval(hours=F.lit(max_delay_hours)), "late")
    )
    reviews = job.read("reviews").withColumn("reason", rejection_reason)
    job.append(reviews.where(F.isnotnull("reason")), "set_aside_reviews")

    keys = ["restaurant_id", "review_date"]
    valid_reviews = reviews.where(F.isnull("reason"))
    dated_reviews = valid_reviews.withColumn(
        "review_date", F.col("written_at").cast("date")
    )
    like_rates = ratings.aggregate_ratings(dated_reviews, keys).withColumnRenamed(
        "rating", "like_rate"
    )
    return _sync_aggregate_to_table(job, "like_rates", like_rates, keys)


STREAM_DAILY_LIKE_RATES_SQL = """
SELECT restaurant_id, written_at::DATE AS review_date,
       count(*) AS n_reviews, avg(like_dislike) AS like_rate
FROM reviews WHERE restaurant_id IS NOT NULL AND stored_at <= written_at + INTERVAL 168 HOUR
GROUP BY 1, 2"""


def stream_dedupe_reviews(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate reviews that were re-ingested under a new id, keeping the smallest id."""
    job = StreamJob(spark, source, output, pace)
    duplicate_groups = quality.group_duplicate_reviews(job.read("reviews"))
    deduped_reviews = _sync_aggregate_to_table(
        job, "distinct_reviews", duplicate_groups, [*quality.DEDUP_KEY, "single_id"]
    )
    return deduped_reviews.select("review_id", *quality.DEDUP_KEY, "n_copies")


STREAM_DEDUPE_REVIEWS_SQL = """
SELECT min(review_id) AS review_id, user_id, restaurant_id, menu_id, like_dislike, written_at,
       count(*) AS n_copies
FROM reviews WHERE user_id IS NOT NULL AND written_at IS NOT NULL GROUP BY 2, 3, 4, 5, 6
UNION ALL SELECT review_id, user_id, restaurant_id, menu_id, like_dislike, written_at, 1
FROM reviews WHERE user_id IS NULL OR written_at IS NULL"""
