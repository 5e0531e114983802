"""Streaming jobs that process user location updates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.functions.geo import DEFAULT_RADIUS_M, Radius
from tastegrid.operators import recommend
from tastegrid.operators.scores import restaurant_scores
from tastegrid.operators.spatial import DEFAULT_POINT, Grid
from tastegrid.operators.upsert import MergeRule
from tastegrid.sources.store import StoredTable
from tastegrid.streaming.runner import Pace, StreamJob
from tastegrid.workspace import materialize


def stream_user_locations(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert each user's latest location by event time into a stored copy of the users table.

    A late-arriving move never overwrites a newer one, and the larger `move_id` breaks ties. Moves
    without a user, a timestamp or valid coordinates are ignored.
    """
    job = StreamJob(spark, source, output, pace)
    latest_moves = (
        job.read("user_moves")
        .where(
            F.isnotnull("user_id") & F.isnotnull("moved_at") & DEFAULT_POINT.is_valid()
        )
        .groupBy("user_id")
        .agg(F.max(F.struct("moved_at", "move_id", "lat", "lng")).alias("move"))
        .select("user_id", "move.lat", "move.lng", "move.move_id")
    )
    users = job.inputs.users.withColumn("move_id", F.lit(None).cast("bigint"))
    rule = MergeRule(["user_id"], overwrite=["lat", "lng", "move_id"])
    table = job.table("user_info", users.schema, rule, users)
    job.upsert(latest_moves, table)
    job.run()
    return table.read()


STREAM_USER_LOCATIONS_SQL = f"""WITH latest AS (
    SELECT user_id, lat, lng, move_id FROM user_moves m
    WHERE user_id IS NOT NULL AND moved_at IS NOT NULL AND {sql.has_valid_position("m")}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY moved_at DESC, move_id DESC) = 1)
FROM latest UNION ALL SELECT *, NULL FROM user_info ANTI JOIN latest USING (user_id)"""


def stream_move_recommendations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    radius_m: float = DEFAULT_RADIUS_M,
    k: int = 3,
    published: str | None = None,
) -> DataFrame:
    """Recommend the top `k` restaurants near each move's new location, using the saved model.

    Menu factors and grid cells are precomputed once. Each batch looks up only the cells within
    its search radius.
    """
    job = StreamJob(spark, source, output, pace)
    model = job.inputs.saved_model(published)
    grid = Grid(Radius.meters(radius_m), cell_radii=2)
    menus = recommend.get_reviewed_menus(
        job.inputs.places.where(DEFAULT_POINT.is_valid()), job.inputs.reviews
    )
    menus = materialize(
        model.with_item_terms(menus).withColumn("home_cell", grid.cell())
    )
    menu_index = StoredTable.index(menus, "home_cell")
    user_index = StoredTable.index(model.users, "user_id")

    def recommend_for_moves(moves: DataFrame) -> DataFrame:
        cells = materialize(
            grid.reach(moves).select(F.col("cell").alias("home_cell")).distinct()
        )
        candidate_menus = materialize(menu_index.matching(cells))
        batch_model = replace(
            model, users=user_index.matching(moves.select("user_id").distinct())
        )
        menu_scores = batch_model.predict_nearby(moves, candidate_menus, grid.radius)
        scores = restaurant_scores(menu_scores, per=["move_id", "user_id"])
        return recommend.top_k_by_score(scores, ["move_id"], "restaurant_id", k).drop(
            "n_menus"
        )

    moves = job.read("user_moves").where(F.isnotnull("user_id")).drop("moved_at")
    schema = (
        "move_id bigint, rank int, user_id bigint, restaurant_id bigint, predict double"
    )
    table = job.table("move_recommendations", schema, MergeRule(["move_id", "rank"]))
    job.upsert(moves.dropDuplicates(["move_id"]), table, recommend_for_moves)
    job.run()
    return table.read()


STREAM_MOVE_RECOMMENDATIONS_SQL = f"""WITH {sql.REVIEWED_MENUS}, pairs AS (
    SELECT DISTINCT move_id, user_id, restaurant_id, menu_id
    FROM user_moves m, restaurant_info r JOIN menus USING (restaurant_id)
    WHERE user_id IS NOT NULL AND {sql.meters("m", "r")} < 3000)
SELECT move_id, row_number() OVER (
           PARTITION BY move_id ORDER BY round(avg(predict), 9) DESC, restaurant_id)::INT AS rank,
       user_id, restaurant_id, avg(predict) AS predict
FROM ({sql.with_predictions("pairs")}) GROUP BY 1, 3, 4 QUALIFY rank <= 3"""
