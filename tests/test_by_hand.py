"""Tests that check queries on the synthetic village dataset against hand-calculated values.

Users 1, 3, 4 and 5 have restaurants 10, 20 and 50 nearby; user 2 also has 30 and 40, and user 6 has
none. These are the menu ratings, with the unknown menu as "?":

    restaurant   10                    20                    30    40
    menu         101  102  103  ?      201  202  203  ?      301   401
    user 1       0.5  1                0                           1
    user 2       1    1                0    1                1     0
    user 3       1                     1
    user 4            0         1      1              0
    user 6                 1                     0
"""

import math

import numpy as np
import pytest

from tastegrid.plans import (
    models,
    neighborhoods,
    places,
    quality,
    reviews,
    saved_model,
    scores,
    tastes,
)
from tests import tables
from tests.support import root_mean_square, collect_sorted

# The restaurant ratings of users 1, 2, 3, 4 and 6 at restaurants 10, 20, 30 and 40.
RESTAURANT_RATINGS = np.array(
    [
        [2 / 3, 0, np.nan, 1],
        [1, 0.5, 1, 0],
        [1, 1, np.nan, np.nan],
        [0.5, 0.5, np.nan, np.nan],
        [1, 0, np.nan, np.nan],
    ]
)
MEAN = np.nanmean(RESTAURANT_RATINGS)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write the village dataset plus menus, a model with one nonzero factor and varied scores."""

    def pad_factors(first_factor):
        return [first_factor, *[0.0] * 15]

    extra_tables = {
        "menu_info": [
            (101, 10),
            (102, 20),
            (202, 20, "c", 9.0),
            (501, 50, "d"),
            (401, 40),
        ],
        "user_factors": [(1, 0.125, pad_factors(0.5))],
        "menu_factors": [(101, -0.25, pad_factors(0.5)), (202, 0.5, pad_factors(1.0))],
        "user_comp": [
            (1, 2, 60.0),
            (1, 3, 20.0),
            (2, 3, 5.0),
            (3, 1, -9.0),
            (3, 3, 100.0),
        ],
        "user_predict": [
            (1, 10, 0.25),
            (1, 20, 0.5),
            (1, 30, 1.0),
            (1, 50, 0.75),
            (3, 50, None),
        ],
        "user_predict_1": [(1, 10, 0.5), (1, 20, 0.25), (1, 30, 0.75), (2, 10, 0.5)],
        "user_predict_2": [(1, 10, 0.75), (2, 10, tables.NAN)],
    }
    return tables.write_tables(
        tmp_path_factory.mktemp("by_hand"), tables.village() | extra_tables
    )


def assert_rows(result, expected):
    assert collect_sorted(result) == [pytest.approx(row) for row in expected]


def test_center_ratings(spark, source):
    result = (
        reviews.center_ratings(spark, source)
        .where("user_id IN (1, 3)")
        .drop("restaurant_id")
    )
    ratings = {101: 0.5, 102: 1, 201: 0, 401: 1}
    assert_rows(result, [(1, menu, r, 0.625, r - 0.625) for menu, r in ratings.items()])


def test_rater_stats(spark, source):
    assert_rows(
        neighborhoods.rater_stats(spark, source)
        .where("anchor_id = 1")
        .drop("anchor_id"),
        [
            (1, 3, 3, 0.5, False),
            (2, 4, 2, 0.75, False),
            (3, 2, 1, 1.0, True),
            (4, 4, 2, 0.5, False),
            (6, 2, 2, 0.5, False),
        ],
    )


def test_impute_user_mean(spark, source):
    result = neighborhoods.impute_user_mean(spark, source)
    result = result.where("anchor_id = 2 AND restaurant_id = 10")
    expected = [(-1, 4 / 6, True), (101, 1, False), (102, 1, False), (103, 4 / 6, True)]
    assert_rows(result.select("menu_id", "rating", "imputed"), expected)


def test_menu_candidates(spark, source):
    result = (
        neighborhoods.menu_candidates(spark, source)
        .where("anchor_id = 1")
        .drop("anchor_id")
    )
    expected = [
        (10, -1, 1, 1, None),
        (10, 101, 3, 5 / 6, 0.5),
        (10, 102, 3, 2 / 3, 1),
        (10, 103, 1, 1, None),
        (20, -1, 1, 0, None),
        (20, 201, 4, 0.5, 0),
        (20, 202, 1, 1, None),
        (20, 203, 1, 0, None),
    ]
    assert_rows(result, expected)


def test_restaurant_candidates(spark, source):
    result = neighborhoods.restaurant_candidates(spark, source).where("anchor_id = 1")
    assert_rows(
        result, [(1, 10, 5, 11 / 15, 2 / 3), (1, 20, 5, 0.5, 0), (1, 30, 1, 1, None)]
    )


def test_nearby_reviews(spark, source):
    result = neighborhoods.nearby_reviews(spark, source, 37.54, 127.0, 2000)
    assert_rows(result, [(4, 1, 40, 401, 1), (9, 2, 30, 301, 1), (10, 2, 40, 401, 0)])


def test_local_menu_ratings_keep_null_users_and_null_ratings(spark, source):
    result = neighborhoods.local_menu_ratings(spark, source).where(
        "menu_id IN (101, 203, 301)"
    )
    menu_101_rows = [(None, 101, 0), (1, 101, 0.5), (2, 101, 1)]
    assert_rows(
        result.drop("restaurant_id"),
        [*menu_101_rows, (2, 203, None), (3, 101, 1), (6, 203, 0)],
    )


def test_local_restaurant_ratings_use_only_valid_reviews(spark, tmp_path):
    input_tables = tables.village()
    input_tables["reviews"].append((99, 4, 50, 501, None))
    source = tables.write_tables(tmp_path, input_tables)
    result = neighborhoods.local_restaurant_ratings(spark, source).where(
        "NOT user_id IN (1, 3, 6)"
    )
    expected = [
        (2, 10, 1),
        (2, 20, 0.5),
        (2, 30, 1),
        (4, 10, 0),
        (4, 20, 1),
        (4, 50, None),
    ]
    assert_rows(result, expected)


def test_nearby_review_summary(spark, source):
    result = neighborhoods.nearby_review_summary(spark, source).where(
        "anchor_id IN (1, 2, 6)"
    )
    expected = [
        (1, 3, 18, 4, 5, 10 / 17),
        (2, 5, 21, 7, 5, 12 / 20),
        (6, 0, 0, 0, 0, None),
    ]
    assert_rows(result, expected)


def test_radius_sweep(spark, source):
    result = places.radius_sweep(spark, source, [500, 3000, 5000])
    assert_rows(result, [(500, 4, 4, 1, 1), (3000, 10, 4, 1, 4), (5000, 13, 4, 1, 4)])


def test_restaurant_reach(spark, source):
    expected = [
        (10, 4, 4, 1),
        (20, 4, 4, 1),
        (30, 1, 1, 0),
        (40, 1, 1, 1),
        (50, 4, 0, 0),
    ]
    assert_rows(places.restaurant_reach(spark, source), [*expected, (60, 0, 0, 0)])


def test_validate_inputs(spark, source):
    assert_rows(
        quality.validate_inputs(spark, source).where("rows_failed > 0"),
        [
            ("restaurant_info", "bad_position", 6, 1),
            ("reviews", "bad_rating", 21, 1),
            ("reviews", "menu_elsewhere", 21, 3),
            ("reviews", "no_menu", 21, 2),
            ("reviews", "null_user", 21, 1),
            ("reviews", "unknown_menu", 21, 8),
        ],
    )


def test_top_similar_users(spark, source):
    expected = [
        (1, 1, 2, 100 * 0.5 / math.sqrt(0.5 * 0.75)),
        (2, 1, 1, 25 / math.sqrt(11 / 12)),
    ]
    assert_rows(tastes.top_similar_users(spark, source), expected)


def test_similar_restaurants(spark, source):
    similarity = 100 * np.corrcoef(RESTAURANT_RATINGS[:, :2].T)[0, 1]
    expected = [(10, 1, 20, 5, similarity), (20, 1, 10, 5, similarity)]
    assert_rows(tastes.similar_restaurants(spark, source), expected)


def test_taste_influence(spark, source):
    user_2_influence = 0.15 + 0.85 * 0.75 * 0.15
    user_3_influence = 0.15 + 0.85 * (0.25 * 0.15 + user_2_influence)
    expected = [(1, 0, 0.15), (2, 1, user_2_influence), (3, 2, user_3_influence)]
    assert_rows(tastes.taste_influence(spark, source, 4), expected)


def test_fit_biases(spark, source):
    is_rated = ~np.isnan(RESTAURANT_RATINGS)
    item_biases = np.nansum(RESTAURANT_RATINGS - MEAN, axis=0) / (
        is_rated.sum(axis=0) + 10
    )
    user_biases = np.nansum(RESTAURANT_RATINGS - MEAN - item_biases, axis=1) / (
        is_rated.sum(axis=1) + 15
    )
    result = collect_sorted(models.fit_biases(spark, source))
    assert [row[3:] for row in result] == [
        pytest.approx((MEAN, b)) for b in (*item_biases, *user_biases)
    ]


def test_saved_model_rmse(spark, source):
    errors = {
        "both": [0.25],
        "menu": [-0.625, -0.625, 0],
        "none": [-0.375] * 6 + [0.625] * 5,
        "user": [-0.25, 0.75, -0.25],
    }
    errors = {"all": sum(errors.values(), []), **errors}
    expected = [
        (b, len(e), root_mean_square(e), np.abs(e).mean()) for b, e in errors.items()
    ]
    assert_rows(saved_model.saved_model_rmse(spark, source), expected)


def test_rescore_with_saved_model(spark, source):
    result = saved_model.rescore_with_saved_model(spark, source).where(
        "user_id IN (1, 3)"
    )
    expected = [
        (1, 10, 4, 0.75),
        (1, 20, 4, 3.25 / 4),
        (3, 10, 4, 2.25 / 4),
        (3, 20, 4, 2.875 / 4),
    ]
    assert_rows(result, expected)


def test_top_menus(spark, source):
    result = saved_model.top_menus(spark, source).where("user_id = 1")
    assert_rows(
        result, [(1, 1, 202, 20, "c", 9.0, 1.0), (1, 2, 501, 50, "d", None, 0.75)]
    )


def test_top_restaurants(spark, source):
    distance = math.radians(0.001) * 6_378_168
    assert_rows(
        scores.top_restaurants(spark, source), [(1, 1, 50, None, None, distance, 0.75)]
    )


def test_cold_start_fallback(spark, source):
    expected = [
        (5, 1, 10, 5, (25 / 6 + 10 * MEAN) / 15),
        (5, 2, 20, 5, (2 + 10 * MEAN) / 15),
    ]
    assert_rows(scores.cold_start_fallback(spark, source), expected)


def test_blend_scores(spark, source):
    result = scores.blend_scores(spark, source).where(
        "restaurant_id = 10 OR user_id = 3"
    )
    assert_rows(
        result,
        [(1, 10, 0.25, 0.5, 0.75, 3, 0.5, 0.5), (2, 10, None, 0.5, None, 1, 0.5, 0)],
    )


def test_compare_score_tables(spark, source):
    correlation = np.corrcoef([0.25, 0.5, 1], [0.5, 0.25, 0.75])[0, 1]
    assert_rows(
        scores.compare_score_tables(spark, source),
        [
            ("user_predict", "user_predict_1", 3, 1, 1, 0.25, correlation, 1, 1),
            ("user_predict", "user_predict_2", 1, 3, 0, 0.5, None, 0, 0),
            ("user_predict_1", "user_predict_2", 1, 3, 0, 0.25, None, 0, 0),
        ],
    )


def test_ranking_quality(spark, source):
    """Users 1, 2, 3 and 6 have relevant items. Users 1 and 2 like restaurant 10 and one other."""
    ideal_dcg = 1 + 1 / math.log2(3)
    assert_rows(
        scores.ranking_quality(spark, source),
        [
            ("user_predict", 4, 1, 1 / 20, 1 / 8, 1 / math.log2(5) / ideal_dcg / 4),
            ("user_predict_1", 4, 2, 2 / 20, 2 / 8, 1 / 4),
            ("user_predict_2", 4, 1, 1 / 20, 1 / 8, 1 / ideal_dcg / 4),
        ],
    )
