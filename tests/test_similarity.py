"""Test similarity and collaborative filtering against hand-calculated values and NumPy."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.cli import build_parser
from tastegrid.functions.geo import Radius
from tastegrid.inputs import Inputs
from tastegrid.operators import collaborative, neighborhood, similarity
from tastegrid.plans import collaborative as cf_queries
from tastegrid.plans import neighborhoods, reviews, tastes
from tests.support import collect_as_dict, create_df, get_physical_plan, collect_sorted

RATINGS_SCHEMA = "user_id bigint, restaurant_id bigint, menu_id bigint, rating double"


def test_restaurant_rating_averages_over_reviews_not_menus(spark, village_dir):
    actual = collect_as_dict(
        reviews.restaurant_ratings(spark, village_dir).drop("n_reviews")
    )
    assert actual[1, 10] == pytest.approx(2 / 3)


def test_similarity_depends_on_anchor_neighborhood(spark, village_dir):
    expected = {
        1: {1: 100, 2: 81.649658, 4: -70.710678, 6: 0},
        2: {1: 26.111648, 2: 100, 4: -43.301270, 6: 0},
        4: {1: -70.710678, 2: -57.735027, 4: 100, 6: 0},
    }
    pairs = {
        (user, other): value
        for user, row in expected.items()
        for other, value in row.items()
    }
    assert collect_as_dict(tastes.user_similarity(spark, village_dir)) == pytest.approx(
        pairs
    )


def test_shared_only_excludes_pairs_without_common_menu(spark, village_dir):
    all_pairs = collect_as_dict(tastes.user_similarity(spark, village_dir))
    shared_pairs = collect_as_dict(
        tastes.user_similarity(spark, village_dir, shared_only=True)
    )
    assert shared_pairs == pytest.approx(
        {pair: value for pair, value in all_pairs.items() if value}
    )


@pytest.mark.parametrize("flags", [[], ["--shared-only"]])
def test_cli_parses_shared_only_flag(flags):
    parser = build_parser({"similarity": tastes.user_similarity})
    assert parser.parse_args(
        ["similarity", "--source", "in", *flags]
    ).shared_only is bool(flags)


def test_cf_scores_and_coverage_match_expected_values(spark, village_dir):
    expected = {
        1: {10: 0.862372, 20: 0.5},
        2: {10: 0.948237, 20: 0.5, 30: 1, 40: 0.207052},
        4: {10: 0.5, 20: 0.5},
    }
    pairs = {
        (user, place): score
        for user, row in expected.items()
        for place, score in row.items()
    }
    assert collect_as_dict(
        cf_queries.recommend_cf(spark, village_dir)
    ) == pytest.approx(pairs, abs=1e-6)
    status = collect_as_dict(
        neighborhoods.score_coverage(spark, village_dir).select("user_id", "status")
    )
    unserved = {3: "constant_rater", 5: "no_reviews", 6: "no_restaurants"}
    assert status == {**dict.fromkeys(expected, "served"), **unserved}


def stored_votes(spark, source_dir, scale=1):
    inputs = Inputs(spark, source_dir)
    edges = inputs.table("user_comp").withColumn(
        "similarity", F.col("similarity") * scale
    )
    return collaborative.NeighborRatings.of(
        inputs.near(Radius.meters()), inputs.menu_ratings, edges
    )


def test_cf_scores_are_scale_invariant_and_equal_sum_of_contributions(spark, small_dir):
    baseline, doubled = (stored_votes(spark, small_dir, scale) for scale in (1, 2))
    scores = collect_as_dict(collaborative.cf_scores(baseline))
    assert collect_as_dict(collaborative.cf_scores(doubled)) == pytest.approx(scores)
    contributors = collaborative.top_contributors(baseline, 999).groupBy(
        "user_id", "restaurant_id"
    )
    positive_scores = {pair: score for pair, score in scores.items() if score > 0}
    assert collect_as_dict(contributors.sum("contribution")) == pytest.approx(
        positive_scores
    )


def test_nearby_reviews_use_restaurant_location_not_reviewer_location(
    spark, village_dir
):
    inputs = Inputs(spark, village_dir)
    nearby = neighborhood.nearby_rows(inputs.near(Radius.meters()), inputs.reviews)
    assert collect_as_dict(nearby.groupBy("anchor_id").count()) == {
        1: 18,
        2: 21,
        3: 18,
        4: 18,
    }


def test_similarities_for_returns_stored_rows_for_given_users(spark, village_dir):
    assert collect_sorted(tastes.similarities_for(spark, village_dir, [9, 9, 404])) == [
        (9, 9, 100.0)
    ]
    assert collect_sorted(tastes.similarities_for(spark, village_dir, [])) == []


def test_filters_edges_by_sign_and_user(spark, village_dir):
    edges = Inputs(spark, village_dir).table("user_comp")
    user_edges = similarity.similarities_for(
        edges, create_df(spark, "user_id bigint", [(1,), (3,)])
    )
    assert collect_sorted(similarity.positive_neighbors(user_edges)) == [(1, 3, 50.0)]


def test_anchors_with_different_cutoffs_get_separate_cohorts(spark, monkeypatch):
    monkeypatch.setattr(neighborhood, "COHORT_SIZE", 8)
    columns = "bigint, cutoff int, lat double, lng double"
    users = create_df(
        spark, f"user_id {columns}", [(n, n % 4, 37.5, 127.0) for n in range(32)]
    )
    restaurants = create_df(
        spark, f"restaurant_id {columns}", [(n, n, 37.5, 127.0) for n in range(4)]
    )
    near = neighborhood.build_neighborhoods(users, restaurants, Radius.meters(3000))
    assert near.count() == 32
    # With mixed cutoffs, each cohort would cover all four restaurants and get all their ratings.
    assert neighborhood.cohort_coverage(near).count() == 4


def test_only_oversized_cohorts_are_split_by_rater(spark, village_dir, monkeypatch):
    def get_last_shuffle_partitioning(df):
        return (
            get_physical_plan(df).split("Exchange hashpartitioning(")[1].split(")")[0]
        )

    input_dfs = Inputs(spark, village_dir).near_and_ratings(Radius.meters(3000))
    unsplit_df = similarity.user_similarity(*input_dfs)
    assert get_last_shuffle_partitioning(unsplit_df).count("#") == 1
    monkeypatch.setattr(neighborhood, "COHORT_ROWS", 2)
    split_df = similarity.user_similarity(*input_dfs)
    assert "slice" in get_last_shuffle_partitioning(split_df)
    assert collect_as_dict(split_df) == pytest.approx(collect_as_dict(unsplit_df))


def test_anchors_are_joined_to_their_own_ratings_once(
    spark, village_dir, written_plans
):
    input_dfs = Inputs(spark, village_dir).near_and_ratings(Radius.meters(3000))
    written_plans.append(get_physical_plan(similarity.user_similarity(*input_dfs)))
    joins = re.findall(
        r"Join \[anchor_id#\w+, restaurant_id#\w+\]", "".join(written_plans)
    )
    assert len(joins) == 1
