"""Queries that serve, blend and evaluate the stored scores."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M, Radius
from tastegrid.inputs import Inputs, Source
from tastegrid.operators import evaluation, ratings, recommend, scores
from tastegrid.operators.reshape import stack, add_missing_labels
from tastegrid.sources.schemas import (
    CF_SCORES,
    MENU_MODEL_SCORES,
    RESTAURANT_MODEL_SCORES,
    SCORE_TABLES,
    SIMILARITIES,
)
from tastegrid.workspace import materialize


def top_restaurants(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M, k: int = 5
) -> DataFrame:
    """Return each user's top `k` unreviewed restaurants in range, by stored menu model score."""
    inputs = Inputs(spark, source)
    scores_df = inputs.table(MENU_MODEL_SCORES)
    radius = Radius.meters(radius_m)
    top_k_df = recommend.top_unreviewed_restaurants(
        scores_df, inputs.users, inputs.restaurants, inputs.reviews, radius, k
    )
    return top_k_df.withColumnRenamed("distance", "distance_m")


TOP_RESTAURANTS_SQL = f"""WITH {sql.ALL_USERS_NEAR}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY predict DESC, restaurant_id)::INT AS rank,
       restaurant_id, restaurant_name, category, distance_m, predict
FROM user_predict JOIN everyone_near USING (user_id, restaurant_id)
JOIN restaurant_info USING (restaurant_id) ANTI JOIN reviews USING (user_id, restaurant_id)
WHERE isfinite(predict) QUALIFY rank <= 5"""


def cold_start_fallback(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M, k: int = 5
) -> DataFrame:
    """Return top-rated nearby restaurants for users without reviews, whom the daily jobs skip."""
    inputs = Inputs(spark, source)
    cold_start_users = materialize(
        inputs.users.join(
            ratings.distinct_reviewers(inputs.reviews), "user_id", "left_anti"
        )
    )
    return recommend.top_rated_nearby(
        cold_start_users,
        inputs.places,
        inputs.restaurant_ratings,
        Radius.meters(radius_m),
        k,
    )


COLD_START_FALLBACK_SQL = f"""WITH {sql.ALL_USERS_NEAR}, {sql.RESTAURANT_RATINGS}, liked AS (
    SELECT restaurant_id, count(*) AS n_raters,
           (sum(rating) + 10 * (SELECT avg(rating) FROM ratings)) / (count(*) + 10) AS predict
    FROM ratings GROUP BY 1)
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY round(predict, 9) DESC, restaurant_id)::INT AS rank,
       restaurant_id, n_raters, predict
FROM everyone_near JOIN liked USING (restaurant_id) ANTI JOIN reviews USING (user_id)
QUALIFY rank <= 5"""


def unpivot_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the score tables to three rows per user-restaurant pair, exposing missing scores."""
    return scores.unpivot_score_tables(Inputs(spark, source).score_tables)


UNPIVOT_SCORES_SQL = f"""WITH {sql.SCORES}
SELECT user_id, restaurant_id, table_name, s.table_name IS NOT NULL AS is_stored, predict
FROM (SELECT DISTINCT user_id, restaurant_id FROM scores) CROSS JOIN names
LEFT JOIN scores s USING (user_id, restaurant_id, table_name)"""


def blend_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three recommenders' stored scores in wide format, with their mean and spread."""
    inputs = Inputs(spark, source)
    return scores.blend(
        {
            "menu_model": inputs.table(MENU_MODEL_SCORES),
            "restaurant_model": inputs.table(RESTAURANT_MODEL_SCORES),
            "cf": inputs.table(CF_SCORES),
        }
    )


BLEND_SCORES_SQL = f"""WITH {sql.SCORES}
SELECT user_id, restaurant_id,
       max(predict) FILTER (table_name = 'user_predict') AS menu_model,
       max(predict) FILTER (table_name = 'user_predict_1') AS restaurant_model,
       max(predict) FILTER (table_name = 'user_predict_2') AS cf,
       count(*)::INT AS n_models, avg(predict) AS predict, max(predict) - min(predict) AS spread
FROM finite_scores GROUP BY 1, 2"""


def learn_score_blend(
    spark: SparkSession, source: Source, penalty: float = 1.0
) -> DataFrame:
    """Fit blend weights that predict the restaurant ratings from the three stored scores."""
    inputs = Inputs(spark, source)
    ratings_df = ratings.restaurant_ratings(inputs.reviews)
    return scores.fit_blend_weights(inputs.score_tables, ratings_df, penalty)


def compare_score_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Measure pairwise overlap and agreement between the recommenders' stored scores."""
    return scores.compare_tables(Inputs(spark, source).score_tables)


COMPARE_SCORE_TABLES_SQL = " UNION ALL ".join(f"""(WITH pairs AS (
    SELECT user_id, restaurant_id, a.predict AS x, b.predict AS y
    FROM (FROM {left} WHERE isfinite(predict)) a
    FULL JOIN (FROM {right} WHERE isfinite(predict)) b USING (user_id, restaurant_id)
), shared AS (FROM pairs WHERE x + y IS NOT NULL), users AS (
    SELECT first(restaurant_id ORDER BY x DESC, restaurant_id)
           = first(restaurant_id ORDER BY y DESC, restaurant_id) AS same
    FROM shared GROUP BY user_id HAVING count(*) >= 2)
SELECT '{left}' AS left_table, '{right}' AS right_table, count(*) AS n_shared,
       (SELECT count(*) FROM pairs WHERE y IS NULL) AS only_left,
       (SELECT count(*) FROM pairs WHERE x IS NULL) AS only_right,
       avg(abs(x - y)) AS mean_abs_diff,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM users WHERE same) AS same_best
FROM shared)""" for left, right in combinations(SCORE_TABLES, 2))


def ranking_quality(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Compute precision, recall and NDCG at `k` per score table against users' liked restaurants."""
    inputs = Inputs(spark, source)
    ratings_df = ratings.restaurant_ratings(inputs.reviews)
    metrics = evaluation.ranking_quality(inputs.score_tables, ratings_df, k)
    return add_missing_labels(metrics, "table_name", SCORE_TABLES).fillna(
        0, ["n_users", "n_served"]
    )


RANKING_QUALITY_SQL = f"""WITH {sql.SCORES}, {sql.RESTAURANT_RATINGS},
liked AS (FROM ratings WHERE rating > 0.5),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY 1), lists AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, user_id ORDER BY predict DESC, restaurant_id) AS place
    FROM finite_scores QUALIFY place <= 5
), judged AS (
    SELECT table_name, user_id, count(rating) AS hits,
           sum(if(rating IS NULL, 0, 1 / log2(place + 1))) AS gain
    FROM lists LEFT JOIN liked USING (user_id, restaurant_id) GROUP BY 1, 2)
SELECT table_name, count(n_liked) AS n_users, count(hits) AS n_served,
       avg(coalesce(hits, 0) / 5) FILTER (n_liked > 0) AS precision_at_5,
       avg(coalesce(hits, 0) / n_liked) AS recall_at_5,
       avg(coalesce(gain, 0) / (SELECT sum(1 / log2(i + 1)) FROM range(1, 6) t(i)
                                WHERE i <= n_liked)) AS ndcg_at_5
FROM names LEFT JOIN users ON true LEFT JOIN judged USING (table_name, user_id) GROUP BY 1"""


def approx_score_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of stored similarities and scores, for thresholds and drift checks."""
    inputs = Inputs(spark, source)
    column_by_table = {
        SIMILARITIES: "similarity",
        **dict.fromkeys(SCORE_TABLES, "predict"),
    }
    return stack(
        {
            table_name: scores.quantiles(inputs.table(table_name), column, percentiles)
            for table_name, column in column_by_table.items()
        }
    )
