"""Neighbourhood queries avoid redundant table scans and shuffles."""

from datetime import datetime
from pathlib import Path

import pytest

from tastegrid.functions.geo import Radius
from tastegrid.inputs import Inputs
from tastegrid.operators import collaborative, neighborhood, skew
from tastegrid.plans import neighborhoods
from tastegrid.plans.collaborative import cf_holdout_error
from tests import tables
from tests.support import get_physical_plan, collect_sorted


def count_file_scans(name, plans):
    return sum(
        "FileScan" in line and name in line
        for plan in plans
        for line in plan.splitlines()
    )


def get_input_folder_name(df):
    return Path(df.inputFiles()[0]).parent.name


def get_last_shuffle_partitioning(df):
    """Return the last shuffle's partition keys, followed by its partition count."""
    return (
        get_physical_plan(df)
        .split("Exchange hashpartitioning(")[1]
        .split(")")[0]
        .split(", ")
    )


def test_holdout_error_scans_reviews_once_per_split_and_once_for_mean(
    spark, odd_dir, run_plans
):
    assert cf_holdout_error(spark, odd_dir).collect()
    assert count_file_scans("reviews.parquet", run_plans) == 3


def test_holdout_error_handles_incomplete_and_duplicate_reviews(spark, tmp_path):
    holdout_time = datetime(2024, 12, 1)
    # Synthetic data. Reviews without a timestamp go in the training split, whose mean is 3 / 4.
    train = [(1, 1, 10, 101, 1), (2, 1, 10, None, 0), (3, 1, 20, 201), (4, 1, 10, 101)]
    train += [(5, None, 10, 101, 1), (6, 1, None, 101, 1)]
    holdout = [
        (7, 1, 10, 101, 1),
        (7, 1, 10, 101, 1),
        (8, 1, 10, 102, 0),
        (9, 1, 10, 102, None),
    ]
    holdout += [(10, 1, 20, 201, 1), (11, 1, 30, 301, 0), (12, 1, 40, 401, None)]
    holdout += [(13, None, 10, 101, 1), (14, 1, None, 101, 1)]
    dataset = {
        **tables.village(),
        "reviews": train + [(*review, holdout_time) for review in holdout],
    }
    unseen, seen = collect_sorted(
        cf_holdout_error(spark, tables.write_tables(tmp_path, dataset))
    )
    assert unseen == (False, 1, 0, None, None)
    assert seen == pytest.approx((True, 2, 1, 2 / 3 - 1 / 2, 3 / 4 - 2 / 3))


def test_fresh_cf_scores_counts_inputs_once(spark, village_dir, run_plans):
    near, ratings = Inputs(spark, village_dir).near_and_ratings(Radius.meters())
    assert collaborative.fresh_cf_scores(near, ratings).collect()
    assert count_file_scans(get_input_folder_name(near), run_plans) == 4
    assert count_file_scans(get_input_folder_name(ratings), run_plans) == 5
    assert count_file_scans("neighbor_id", run_plans) == 0


def test_cohort_coverage_detects_same_hot_keys_as_find_salts(
    spark, odd_dir, monkeypatch
):
    def get_hot_key_hashes(salts):
        return [
            {n: set(hashes) for n, hashes in salt.hashes_by_slices.items()}
            for salt in salts
        ]

    near, ratings = Inputs(spark, odd_dir).near_and_ratings(Radius.meters())
    monkeypatch.setattr(skew, "SLICE_ROWS", 4)
    for join_sides in [
        (near, ratings),
        (near.limit(0), ratings),
        (near, ratings.limit(0)),
    ]:
        expected = get_hot_key_hashes(skew.find_salts(["restaurant_id"], *join_sides))
        assert any(expected)
        assert (
            get_hot_key_hashes(neighborhood.CohortCoverage.of(*join_sides).salts)
            == expected
        )


def test_neighbor_ratings_partitions_scale_with_shuffled_rows(
    spark, village_dir, monkeypatch
):
    monkeypatch.setattr(collaborative, "TASK_RATINGS", 1)
    inputs = Inputs(spark, village_dir)
    near, ratings = inputs.near_and_ratings(Radius.meters())
    cohort_ratings = neighborhood.cohort_coverage(near).join(ratings, "restaurant_id")
    neighbor_ratings = collaborative.NeighborRatings.of(
        near, ratings, inputs.table("user_comp")
    )
    assert (
        int(get_last_shuffle_partitioning(neighbor_ratings.rows())[-1])
        == cohort_ratings.count()
    )


def test_rater_stats_partitions_unskewed_data_by_cohort_only(spark, village_dir):
    stats = neighborhoods.rater_stats(spark, village_dir)
    (partition_key,) = get_last_shuffle_partitioning(stats)[:-1]
    assert partition_key.startswith("cohort")
    assert "menu_id" not in get_physical_plan(stats)
