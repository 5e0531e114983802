"""Streaming results match batch results regardless of arrival order, failures and restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tastegrid.functions.numeric import rmse
from tastegrid.inputs import Inputs
from tastegrid.operators import ratings
from tastegrid.operators.factor_model import FactorModel
from tastegrid.sources import store
from tastegrid.sources.schemas import SCHEMAS
from tastegrid.sources.store import StoredTable
from tastegrid.streaming import model, moves, reviews, scores
from tastegrid.streaming.runner import Pace
from tests import tables
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    create_df,
    collect_sorted,
    run_sql,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def run_until_crash(monkeypatch, run_stream, batch, after_commit):
    """Run a stream and inject a failure just before or after the given micro-batch is upserted."""
    original_upsert_batch = StoredTable.upsert_batch

    def failing_upsert_batch(table, df, tag=None):
        if tag != f"batch={batch}":
            return original_upsert_batch(table, df, tag)
        if after_commit:
            original_upsert_batch(table, df, tag)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "upsert_batch", failing_upsert_batch)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stream()


@pytest.mark.parametrize(
    ("module", "name", "feed"),
    [
        (reviews, "stream_menu_ratings", "reviews"),
        (reviews, "stream_daily_like_rates", "reviews"),
        (reviews, "stream_dedupe_reviews", "reviews"),
        (moves, "stream_user_locations", "user_moves"),
        (moves, "stream_move_recommendations", "user_moves"),
        (scores, "stream_refresh_queue", "reviews"),
        (scores, "stream_cf_scores", "reviews"),
        (model, "stream_model_error", "reviews"),
    ],
)
def test_out_of_order_stream_recovers_from_crashes(
    spark, tmp_path, monkeypatch, module, name, feed
):
    dataset = tables.make_edge_case_tables()
    source = tables.write_tables(tmp_path / "source", dataset, skip=feed)
    rows = random.Random(6).sample(dataset[feed], len(dataset[feed]))

    def run_stream():
        return getattr(module, name)(
            spark, source, str(tmp_path / "output"), ONE_FILE_PER_BATCH
        )

    tables.append_table_file(source, feed, rows[:60])
    tables.append_table_file(source, feed, rows[60:-8])
    run_until_crash(monkeypatch, run_stream, batch=1, after_commit=True)
    tables.append_table_file(source, feed, rows[-8:])
    run_until_crash(monkeypatch, run_stream, batch=2, after_commit=False)
    assert_same_rows(
        run_stream(), run_sql(source, getattr(module, f"{name.upper()}_SQL"))
    )


def test_every_review_is_counted_or_quarantined(spark, odd_dir, tmp_path):
    for _ in range(2):
        rates = reviews.stream_daily_like_rates(spark, odd_dir, str(tmp_path))
    reason_counts = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/set_aside_reviews").groupBy("reason").count()
    )
    assert set(reason_counts) == {"null_restaurant", "null_time", "late"}
    n_accepted = rates.agg(F.sum("n_reviews")).first()[0]
    assert (
        n_accepted + sum(reason_counts.values())
        == Inputs(spark, odd_dir).reviews.count()
    )


def test_any_first_review_backfills_scores_from_earlier_ratings(spark, tmp_path):
    source = tables.write_tables(tmp_path / "source", tables.village(), skip="reviews")
    actual = []
    for review in [(1, 3, 10, 101, 1), (2, 1), (3, 3, 10, 101, 0)]:
        tables.append_table_file(source, "reviews", [review])
        actual.append(
            collect_as_dict(
                scores.stream_cf_scores(spark, source, str(tmp_path / "output"))
            )
        )
    assert actual == [{}, {(1, 10): 1.0}, {(1, 10): 0.5}]


def test_batch_writes_only_affected_scores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "RANGE_BYTES", 600)
    source = tables.write_tables(tmp_path / "source", tables.village(), skip="reviews")
    for new_reviews in (
        tables.village()["reviews"],
        [(99, 3, 20, 201, 0), (98, 3, 40, 401, 0)],
    ):
        tables.append_table_file(source, "reviews", new_reviews)
        actual = scores.stream_cf_scores(spark, source, str(tmp_path))
    assert collect_sorted(actual) == [(1, 10, 1.0), (1, 20, 0.5)]
    (batch,) = StoredTable.open(spark, f"{tmp_path}/cf_scores").latest().batches
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/cf_scores/parts/{batch}")
    ) == [(1, 20, 0.5)]


def test_follower_lookup_runs_once_and_only_when_scores_exist(
    spark, tmp_path, run_plans
):
    source = tables.write_tables(tmp_path / "source", tables.village(), skip="reviews")
    # Synthetic data: duplicate reviews, and reviews missing a user, restaurant, menu or rating.
    first_batch = [
        (1, 3, 10, None, 1),
        (1, 3, 10, None, 1),
        (2, 1),
        (3, None, 10, 101, 0),
    ]
    second_batch = [
        (4, 3, 10, -1, 0),
        (4, 3, 10, -1, 0),
        (5, 3, 20, 201),
        (6, 3, None, 201, 1),
    ]
    for new_reviews, n_lookups, score in [
        (first_batch, 0, 1.0),
        (second_batch, 1, 0.5),
    ]:
        run_plans.clear()
        tables.append_table_file(source, "reviews", new_reviews)
        actual = scores.stream_cf_scores(spark, source, str(tmp_path / "output"))
        lookups = re.findall(
            r"Join \[target_user_id#\w+\].*LeftSemi", "".join(run_plans)
        )
        assert collect_sorted(actual) == [(1, 10, score)]
        assert len(lookups) == n_lookups


def test_move_recommendations_prune_distant_menus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "RANGE_BYTES", 2000)
    source = tables.write_tables(
        tmp_path / "source", tables.make_edge_case_tables(), skip="user_moves"
    )
    tables.append_table_file(source, "user_moves", [(1, 404, -16.0, 179.999)])
    original_predict_nearby = FactorModel.predict_nearby
    latitudes = set()

    def predict_nearby_spy(factor_model, users, items, radius):
        latitudes.update(round(row.lat) for row in items.collect())
        return original_predict_nearby(factor_model, users, items, radius)

    monkeypatch.setattr(FactorModel, "predict_nearby", predict_nearby_spy)
    actual = moves.stream_move_recommendations(spark, source)
    assert_same_rows(actual, run_sql(source, moves.STREAM_MOVE_RECOMMENDATIONS_SQL))
    assert latitudes == {-16}


def test_factor_updates_reduce_rmse_and_recover_from_crash(
    spark, medium_dir, tmp_path, monkeypatch
):
    dataset = {
        name: [
            tuple(row.values())
            for row in run_sql(medium_dir, f"FROM {name}").to_pylist()
        ]
        for name in ("reviews", "user_factors", "menu_factors")
    }
    source = tables.write_tables(tmp_path / "source", dataset, skip="reviews")
    reviews_by_arrival = sorted(dataset["reviews"])
    tables.append_table_file(source, "reviews", reviews_by_arrival[:10_000])
    tables.append_table_file(source, "reviews", reviews_by_arrival[10_000:20_000])
    holdout_df = ratings.menu_ratings(
        create_df(spark, SCHEMAS["reviews"], reviews_by_arrival[20_000:])
    )

    def run_stream(output):
        return model.stream_factor_updates(
            spark, source, str(tmp_path / output), ONE_FILE_PER_BATCH
        )

    def compute_holdout_rmse(factor_model):
        return factor_model.predict(holdout_df).agg(rmse("predict")).first()[0]

    baseline_df = run_stream("unbroken")
    users, menus = (
        baseline_df.where(F.col("side") == side).withColumnRenamed("id", f"{side}_id")
        for side in ("user", "menu")
    )
    saved_model = Inputs(spark, source).saved_model()
    assert compute_holdout_rmse(
        FactorModel.from_tables(0.625, users, menus, "menu_id")
    ) < 0.9 * compute_holdout_rmse(saved_model)
    assert saved_model.users.join(users, "user_id", "left_anti").isEmpty()
    assert users.count() > saved_model.users.count()

    run_until_crash(
        monkeypatch, lambda: run_stream("broken"), batch=0, after_commit=True
    )
    columns = ["side", "id", "n_ratings", "bias", F.posexplode("factors")]
    assert_same_rows(
        run_stream("broken").select(*columns), baseline_df.select(*columns).toArrow()
    )


def test_factor_updates_do_not_broadcast_vectors(spark, village_dir, written_plans):
    model.stream_factor_updates(spark, village_dir)
    update_plans = [plan for plan in written_plans if "MapInArrow" in plan]
    assert len(update_plans) == 2
    assert not any("BroadcastExchange" in plan for plan in update_plans)
