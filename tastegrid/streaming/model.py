"""Streaming jobs that monitor and update the saved menu model between training runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions.numeric import squared
from tastegrid.operators import ratings, training
from tastegrid.operators.upsert import MergeRule
from tastegrid.streaming.runner import Pace, StreamJob
from tastegrid.workspace import materialize


def stream_model_error(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    window_days: int = 7,
) -> DataFrame:
    """Track the saved model's error over sliding windows of review dates, to tell when to retrain.

    Windows start daily at midnight. Their sums are persisted, so late-arriving reviews still count.
    """
    job = StreamJob(spark, source, output, pace)
    model = job.inputs.saved_model()
    sum_cols = ["n_reviews", "predict_sum", "squared_error"]
    table = job.table(
        "model_error",
        "window_start date, n_reviews bigint, predict_sum double, squared_error double",
        MergeRule(["window_start"], add=sum_cols),
    )

    def aggregate_by_window(reviews: DataFrame) -> DataFrame:
        n_reviews = F.col("count")
        error = F.col("predict") - F.col("like_dislike")
        predictions = model.predict(reviews.groupBy(*reviews.columns).count())
        daily_totals = predictions.groupBy("day").agg(
            F.sum(n_reviews).alias("n_reviews"),
            F.sum(n_reviews * F.col("predict")).alias("predict_sum"),
            F.sum(n_reviews * squared(error)).alias("squared_error"),
        )
        # Explode daily totals, rather than individual reviews, into their windows.
        window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
        windows = daily_totals.withColumn(
            "window_start", F.explode(window_starts)
        ).groupBy("window_start")
        return windows.agg(*(F.sum(name).alias(name) for name in sum_cols))

    reviews = ratings.fill_unknown_menu(job.read("reviews")).select(
        "user_id",
        "menu_id",
        "like_dislike",
        F.col("written_at").cast("date").alias("day"),
    )
    job.upsert(reviews.dropna(), table, aggregate_by_window)
    job.run()
    n_reviews = F.col("n_reviews")
    return table.read().select(
        "window_start",
        n_reviews,
        (F.col("predict_sum") / n_reviews).alias("mean_predict"),
        F.sqrt(F.col("squared_error") / n_reviews).alias("rmse"),
    )


STREAM_MODEL_ERROR_SQL = f"""
SELECT written_at::DATE - back::INT AS window_start, count(*) AS n_reviews,
       avg(predict) AS mean_predict, sqrt(avg(pow(predict - like_dislike, 2))) AS rmse
FROM ({sql.with_predictions("reviews")}), range(7) t(back)
WHERE user_id IS NOT NULL AND like_dislike IS NOT NULL AND written_at IS NOT NULL GROUP BY 1"""


def stream_factor_updates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    inertia: float = 3.0,
) -> DataFrame:
    """Incrementally update a stored copy of the saved model from incoming reviews.

    The result has one row per user and one per menu. `n_ratings` counts the ratings used to update
    each id in this stream. A larger `inertia` reduces the influence of each batch.
    """
    job = StreamJob(spark, source, output, pace)
    saved_model = job.inputs.saved_model()
    zero_count = F.lit(0).cast("bigint")
    users, menus = (
        df.withColumn("n_ratings", zero_count)
        for df in (saved_model.users, saved_model.items)
    )
    initial_params = replace(saved_model, users=users, items=menus).parameters()
    # User and menu factors share a table so that one commit updates both atomically.
    rule = MergeRule(["id", "side"], overwrite=["bias", "factors"], add=["n_ratings"])
    table = job.table("model", initial_params.schema, rule, initial_params)

    def update_factors(reviews: DataFrame) -> DataFrame:
        new_ratings = materialize(ratings.menu_ratings(reviews))

        def load_factors(side: str) -> DataFrame:
            ids = new_ratings.select(
                F.lit(side).alias("side"), F.col(f"{side}_id").alias("id")
            ).distinct()
            return materialize(
                table.matching(ids).withColumnRenamed("id", f"{side}_id")
            )

        model = replace(
            saved_model, users=load_factors("user"), items=load_factors("menu")
        )
        return training.update_factors_incrementally(
            model, new_ratings, inertia
        ).parameters()

    job.upsert(
        job.read("reviews").select(*ratings.MENU_RATING_KEY, "like_dislike"),
        table,
        update_factors,
    )
    job.run()
    return table.read()
