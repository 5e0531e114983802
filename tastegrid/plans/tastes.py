"""Similarity queries for users, restaurants and menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M, Radius
from tastegrid.inputs import Inputs, Source, UserIds
from tastegrid.operators import graphs, ratings, similarity
from tastegrid.operators.taste_search import SearchConfig, approx_best_matches
from tastegrid.operators.vector_search import IndexConfig, approx_similar_vectors
from tastegrid.plans.places import DEFAULT_LAT, DEFAULT_LNG
from tastegrid.sources.schemas import SIMILARITIES
from tastegrid.workspace import materialize


def _weights_cte(key: str, table: str = "ratings") -> str:
    """Build the `weights` CTE: mean-centred, L2-normalized ratings per `key`, null if constant."""
    return f"""weights AS (
    SELECT *, CASE WHEN min(rating) OVER w < max(rating) OVER w THEN (rating - avg(rating) OVER w)
                   / sqrt(var_pop(rating) OVER w * count(*) OVER w) END AS weight
    FROM {table} WINDOW w AS (PARTITION BY {key})
), kept AS (SELECT DISTINCT {key} FROM weights WHERE weight IS NOT NULL)"""


def user_similarity(
    spark: SparkSession,
    source: Source,
    radius_m: float = DEFAULT_RADIUS_M,
    shared_only: bool = False,
) -> DataFrame:
    """Compute each active user's similarity to every user who rated a nearby restaurant.

    `shared_only` excludes pairs with no co-rated menu, whose similarity is 0.
    """
    nearby_df, menu_ratings_df = Inputs(spark, source).near_and_ratings(
        Radius.meters(radius_m)
    )
    return similarity.user_similarity(nearby_df, menu_ratings_df, shared_only)


USER_SIMILARITY_SQL = f"WITH {sql.SIMILARITIES} SELECT * FROM similarities"


def positive_neighbors(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """Return user pairs with positive similarity, the only ones collaborative filtering uses."""
    return similarity.positive_neighbors(user_similarity(spark, source, radius_m))


POSITIVE_NEIGHBORS_SQL = f"{USER_SIMILARITY_SQL} WHERE similarity > 0"


def top_similar_users(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M, k: int = 10
) -> DataFrame:
    """Return the `k` most similar users in each active user's neighbourhood."""
    return similarity.top_k_similar(user_similarity(spark, source, radius_m), k)


TOP_SIMILAR_USERS_SQL = f"""WITH {sql.SIMILARITIES}
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY round(similarity, 6) DESC, target_user_id)::INT AS rank,
       target_user_id, similarity
FROM similarities WHERE similarity > 0 AND user_id <> target_user_id QUALIFY rank <= 10"""


def pearson_similarity(
    spark: SparkSession,
    source: Source,
    lat: float = DEFAULT_LAT,
    lng: float = DEFAULT_LNG,
    radius_m: float = DEFAULT_RADIUS_M,
) -> DataFrame:
    """Compute the full user-user similarity matrix from ratings within `radius_m` of a point."""
    reviews_df = Inputs(spark, source).reviews_near(lat, lng, Radius.meters(radius_m))
    nearby_ratings_df = ratings.menu_ratings(reviews_df)
    return similarity.similarity_matrix(
        materialize(nearby_ratings_df.drop("n_reviews"))
    )


PEARSON_SIMILARITY_SQL = f"""WITH {sql.CENTRE}, {sql.MENU_RATINGS}, nearby AS (
    SELECT ratings.* FROM centre c, restaurant_info r JOIN ratings USING (restaurant_id)
    WHERE {sql.meters("c", "r")} < 3000
), {_weights_cte("user_id", "nearby")}, products AS (
    SELECT a.user_id, b.user_id AS target_user_id, 100 * sum(a.weight * b.weight) AS percent
    FROM weights a JOIN weights b USING (restaurant_id, menu_id) GROUP BY 1, 2)
SELECT user_id, target_user_id, {sql.snap_to_zero("coalesce(percent, 0)")} AS similarity
FROM (SELECT a.user_id, b.user_id AS target_user_id FROM kept a, kept b)
LEFT JOIN products USING (user_id, target_user_id)"""


def similarities_for(
    spark: SparkSession, source: Source, user_ids: UserIds | None = None
) -> DataFrame:
    """Return stored similarities whose `user_id` is in `user_ids` (default: all active users)."""
    inputs = Inputs(spark, source, user_ids)
    users_df = inputs.anchors if user_ids is None else inputs.named
    return similarity.similarities_for(inputs.table(SIMILARITIES), users_df)


SIMILARITIES_FOR_SQL = (
    f"WITH {sql.ANCHORS} FROM user_comp SEMI JOIN anchors USING (user_id)"
)


def rescore_stored_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each stored pair's similarity and co-rated menu count across all locations."""
    inputs = Inputs(spark, source)
    pairs_df = inputs.table(SIMILARITIES)
    return similarity.pair_similarity(
        pairs_df, inputs.menu_ratings, "user_id", ratings.MENU
    )


RESCORE_STORED_PAIRS_SQL = f"""WITH {sql.MENU_RATINGS}, {_weights_cte("user_id")}, products AS (
    SELECT p.user_id, p.target_user_id, count(b.rating) AS n_shared,
           100 * coalesce(sum(a.weight * b.weight), 0) AS percent
    FROM user_comp p LEFT JOIN weights a ON a.user_id = p.user_id
    LEFT JOIN weights b ON b.user_id = p.target_user_id
         AND b.restaurant_id = a.restaurant_id AND b.menu_id = a.menu_id
    GROUP BY 1, 2)
SELECT user_id, target_user_id, n_shared,
       CASE WHEN user_id IN (FROM kept) AND target_user_id IN (FROM kept)
            THEN {sql.snap_to_zero("percent")} END AS similarity
FROM products"""


def approx_global_neighbors(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    quality: float = SearchConfig.quality,
) -> DataFrame:
    """Find each user's approximate top `k` neighbours globally, without comparing all pairs.

    The search stops once its matches reach the fraction `quality` of the best possible similarity.
    """
    return approx_best_matches(
        Inputs(spark, source).menu_ratings, k, SearchConfig(quality)
    )


def similar_restaurants(
    spark: SparkSession, source: Source, radius_m: float = DEFAULT_RADIUS_M, k: int = 5
) -> DataFrame:
    """Return each restaurant's top `k` nearby restaurants by item-item rating similarity."""
    inputs = Inputs(spark, source)
    pairs_df = similarity.nearby_restaurant_similarity(
        inputs.places, inputs.restaurant_ratings, Radius.meters(radius_m)
    )
    return similarity.top_k_similar(pairs_df, k, "restaurant_id")


SIMILAR_RESTAURANTS_SQL = f"""WITH {sql.RESTAURANT_RATINGS}, {_weights_cte("restaurant_id")}, pairs AS (
    SELECT a.restaurant_id, b.restaurant_id AS target_restaurant_id, count(*) AS n_shared,
           100 * sum(a.weight * b.weight) AS similarity
    FROM (weights a JOIN restaurant_info p USING (restaurant_id))
    JOIN (weights b JOIN restaurant_info q USING (restaurant_id)) ON a.user_id = b.user_id
    WHERE a.restaurant_id <> b.restaurant_id AND {sql.meters("p", "q")} < 3000 GROUP BY 1, 2)
SELECT restaurant_id, row_number() OVER (
           PARTITION BY restaurant_id
           ORDER BY round(similarity, 6) DESC, target_restaurant_id)::INT AS rank,
       target_restaurant_id, n_shared, similarity
FROM pairs WHERE similarity >= 1e-9 QUALIFY rank <= 5"""


def approx_similar_menus(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    recall: float = IndexConfig.recall,
    max_cells: int = IndexConfig.max_cells,
    calibration_sample: int = IndexConfig.calibration_sample,
) -> DataFrame:
    """Find each menu's approximate nearest neighbours in the saved model's factor space."""
    menu_factors_df = (
        Inputs(spark, source).table("menu_factors").where(ratings.has_known_menu())
    )
    index_config = IndexConfig(recall, max_cells, calibration_sample)
    return approx_similar_vectors(
        menu_factors_df, "menu_id", "factors", k, index_config
    )


def taste_communities(
    spark: SparkSession, source: Source, min_similarity: float = 30.0
) -> DataFrame:
    """Find connected components of users linked by mutual stored similarity >= `min_similarity`."""
    return graphs.taste_communities(
        Inputs(spark, source).table(SIMILARITIES), min_similarity
    )


_STORED_USERS = """users AS (
    SELECT user_id FROM user_comp UNION SELECT target_user_id FROM user_comp)"""

TASTE_COMMUNITIES_SQL = f"""WITH RECURSIVE {_STORED_USERS}, strong AS (
    SELECT user_id AS a, target_user_id AS b FROM user_comp
    WHERE isfinite(similarity) AND similarity >= 30
), links AS (SELECT s.* FROM strong s JOIN strong t ON s.a = t.b AND s.b = t.a
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM users
    UNION SELECT b, origin FROM reached JOIN links ON a = user_id WHERE origin < b)
SELECT user_id, min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS n_members
FROM reached GROUP BY 1"""


def taste_influence(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute each user's influence as weighted PageRank over positive stored similarities."""
    return graphs.taste_influence(Inputs(spark, source).table(SIMILARITIES), iterations)


TASTE_INFLUENCE_SQL = f"""WITH RECURSIVE {_STORED_USERS}, edges AS (
    SELECT user_id AS follower, target_user_id AS followed,
           similarity / sum(similarity) OVER (PARTITION BY user_id) AS share
    FROM user_comp WHERE isfinite(similarity) AND similarity > 0 AND user_id <> target_user_id
    UNION ALL SELECT user_id, user_id, NULL FROM users
), steps(step, user_id, n_followers, influence) AS (
    SELECT 0, user_id, 0::BIGINT, 1::DOUBLE FROM users
    UNION ALL
    SELECT step + 1, followed, count(share), 0.15 + 0.85 * coalesce(sum(share * influence), 0)
    FROM steps JOIN edges ON follower = user_id WHERE step < 20 GROUP BY 1, 2)
SELECT user_id, n_followers, influence FROM steps WHERE step = 20"""
