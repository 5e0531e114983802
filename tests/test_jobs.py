"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastegrid import cli
from tastegrid import plain_sql as sql
from tastegrid.inputs import Inputs
from tastegrid.jobs import incremental, upkeep
from tastegrid.operators import similarity
from tastegrid.plans import neighborhoods, saved_model
from tastegrid.sources import jdbc
from tastegrid.sources.schemas import SCHEMAS, SCORE_TABLES
from tastegrid.sources.store import StoredTable
from tests import tables
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    create_df,
    collect_sorted,
    run_sql,
)


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_named_user_refresh_matches_daily_values_and_preserves_others(
    spark, village_dir, tmp_path
):
    def refresh():
        return incremental.refresh_named_users(
            spark, village_dir, str(tmp_path), [1, 1, 9, 404]
        )

    first_run = refresh()
    assert collect_as_dict(first_run.groupBy("outcome").count()) == {
        "inserted": 4,
        "kept": 4,
        "overwritten": 2,
    }
    values = collect_as_dict(first_run.drop("outcome"))
    assert values["user_comp", 1, 2] == pytest.approx(81.649658)
    menu_101_score = (100 * 0.5 + 81.649658 + 50) / (100 + 81.649658 + 50)
    assert values["user_predict_2", 1, 10] == pytest.approx((menu_101_score + 1) / 2)
    assert collect_as_dict(refresh().drop("outcome")) == pytest.approx(values)
    for name in ("user_comp", "user_predict_2"):
        stored = StoredTable.open(spark, f"{tmp_path}/{name}").read()
        assert {row.user_id for row in stored.collect()} == {1, 9}


def test_daily_review_merge_is_idempotent(spark, tmp_path):
    reviews = create_df(spark, SCHEMAS["reviews"], [(1, 7, 8, 1, 1), (2, 7, 8, 2, 0)])
    for day in (3, 3, 5, 3):
        incremental.IncrementalRatingStore(spark, str(tmp_path)).merge(
            date(2024, 1, day), reviews
        )
    store = incremental.IncrementalRatingStore(spark, str(tmp_path))
    assert collect_sorted(store.read()) == [(7, 8, 4, 0.5, date(2024, 1, 5))]
    with pytest.raises(ValueError, match="had 2 reviews"):
        store.merge(date(2024, 1, 3), reviews.limit(1))


def test_ratings_merge_handles_late_arriving_and_future_dated_reviews(spark, tmp_path):
    source = tables.write_tables(tmp_path / "source", {}, skip="reviews")
    day_hour_pairs = [(27, 9), (29, 9), (30, 9), (30, 15), (31, 9), (27, 15)]
    timestamps = (datetime(2024, 12, day, hour) for day, hour in day_hour_pairs)
    reviews = [
        (n, 7, 8 + n % 2, 1, n % 3 % 2, None, ts) for n, ts in enumerate(timestamps)
    ]
    for batch in (
        [*reviews[:3], (9, 7, 8, 1, 1, None, datetime(2999, 1, 1))],
        reviews[3:],
    ):
        tables.append_table_file(source, "reviews", batch)
        merged = incremental.incremental_ratings_merge(
            spark, source, str(tmp_path / "output")
        )
        assert_same_rows(
            merged, run_sql(source, incremental.INCREMENTAL_RATINGS_MERGE_SQL)
        )
    assert collect_sorted(merged.drop("last_batch")) == [
        (7, 8, 4, 0.5),
        (7, 9, 3, 1 / 3),
    ]


def test_ratings_merge_resumes_after_last_committed_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_merge = incremental.IncrementalRatingStore.merge

    def merge_or_fail(store, day, *args):
        return original_merge(store, day, *args) if day < date(2024, 12, 30) else stop()

    with monkeypatch.context() as patch:
        patch.setattr(incremental.IncrementalRatingStore, "merge", merge_or_fail)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_ratings_merge(spark, odd_dir, str(tmp_path))
    resumed = incremental.incremental_ratings_merge(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        resumed, run_sql(odd_dir, incremental.INCREMENTAL_RATINGS_MERGE_SQL)
    )


def test_incremental_refresh_leaves_other_users_unchanged(spark, small_dir, tmp_path):
    expected = run_sql(small_dir, incremental.INCREMENTAL_SIMILARITY_REFRESH_SQL)
    for _ in range(2):
        refreshed = incremental.incremental_similarity_refresh(
            spark, small_dir, str(tmp_path)
        )
        assert_same_rows(refreshed, expected)
    before = (
        Inputs(spark, small_dir)
        .table("user_comp")
        .join(refreshed, "user_id", "left_anti")
    )
    after = StoredTable.open(spark, f"{tmp_path}/user_comp").read()
    assert before.count() > 0
    assert_same_rows(after.join(refreshed, "user_id", "left_anti"), before.toArrow())


def test_pruning_removes_exactly_the_stale_rows(spark, odd_dir, tmp_path):
    stale_counts = collect_as_dict(
        upkeep.prune_stale_scores(spark, odd_dir, str(tmp_path)).groupBy(1).count()
    )
    for name in SCORE_TABLES:
        n_remaining = StoredTable.open(spark, f"{tmp_path}/{name}").read().count()
        assert (
            n_remaining + stale_counts[name]
            == Inputs(spark, odd_dir).table(name).count()
        )
    assert upkeep.prune_stale_scores(spark, odd_dir, str(tmp_path)).isEmpty()


def test_union_of_valid_and_quarantined_reviews_equals_input(spark, odd_dir, tmp_path):
    valid_df = upkeep.valid_reviews(spark, odd_dir, str(tmp_path))
    quarantined_df = StoredTable.open(spark, f"{tmp_path}/invalid_reviews").read()
    assert collect_sorted(quarantined_df.select("reason").distinct()) == [
        ("no_menu",),
        ("null_user",),
    ]
    assert_same_rows(
        valid_df.union(quarantined_df.drop("reason")), run_sql(odd_dir, "FROM reviews")
    )


def test_apply_menu_changes_is_idempotent_and_reports_rejected_rows(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        menus = upkeep.apply_menu_changes(spark, odd_dir, str(tmp_path))
        assert_same_rows(menus, run_sql(odd_dir, upkeep.APPLY_MENU_CHANGES_SQL))
    null_key_rows = run_sql(
        odd_dir, "SELECT DISTINCT * FROM menu_changes WHERE menu_id IS NULL"
    )
    assert_same_rows(
        StoredTable.open(spark, f"{tmp_path}/rejected_menu_changes").read(),
        null_key_rows,
    )


def test_narrow_types_preserves_rows_and_overwrites_previous_output(
    spark, village_dir, odd_dir, tmp_path
):
    for source in (village_dir, odd_dir):
        upkeep.narrow_types(spark, source, str(tmp_path))
    narrowed = StoredTable.open(spark, f"{tmp_path}/narrow_reviews").read()
    assert dict(narrowed.dtypes)["like_dislike"] == "tinyint"
    assert collect_sorted(narrowed) == collect_sorted(
        Inputs(spark, odd_dir).table("reviews")
    )


def test_cli_passes_options_and_saves_result(spark, village_dir, tmp_path):
    options = f"--source {village_dir} --output {tmp_path} --save {tmp_path}/report"
    cli.main(f"daily_refresh_all {options} --jobs cf --radius-m 1000".split())
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/report")) == [
        ("user_predict_2", 3, 0, 1, 2, 3)
    ]


def test_cli_accepts_user_ids(spark, village_dir, tmp_path):
    cli.main(
        f"similarities_for --source {village_dir} --user-ids 9 --save {tmp_path}/rows".split()
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/rows")) == [(9, 9, 100.0)]


def test_every_command_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in cli.get_all_commands() if f"- `{name}`:" not in query_docs
    ] == []


def test_cli_runs_streaming_job(spark, village_dir, tmp_path, capsys):
    options = f"--source {village_dir} --output {tmp_path} --files-per-batch 1"
    cli.main(f"stream_menu_ratings {options}".split())
    assert "n_reviews" in capsys.readouterr().out
    assert StoredTable.open(spark, f"{tmp_path}/menu_ratings").read().count() == 18


@pytest.mark.parametrize("named", [[1, 404], None], ids=["some", "everyone"])
def test_named_users_are_merged_once_per_table(
    spark, village_dir, tmp_path, written_plans, named
):
    result = incremental.refresh_named_users(spark, village_dir, str(tmp_path), named)
    assert sum("max_by" in plan for plan in written_plans) == 2
    all_users_sql = incremental.REFRESH_MOVED_USERS_SQL.rpartition("WHERE")[0]
    assert_same_rows(
        result, run_sql(village_dir, all_users_sql + "WHERE user_id = 1" * bool(named))
    )
    stored = StoredTable.open(spark, f"{tmp_path}/user_comp").read()
    assert collect_sorted(stored.where("user_id = 9")) == [(9, 9, 100.0)]
