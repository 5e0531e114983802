"""Tests that trained models score within blocks, without joining factor vectors to rows."""

from pathlib import Path

import numpy as np
import pytest

from tastegrid.functions.geo import Radius
from tastegrid.operators import block_model, recommend
from tastegrid.operators.factor_model import FactorModel
from tastegrid.operators.training import Holdout, Training
from tastegrid.workspace import materialize, scratch_scope
from tests.support import assert_same_rows, create_df, get_physical_plan


def make_random_ratings(spark, n_users, n_menus):
    """Random ratings, made up for the tests. User 0 and menu 0 take part in all of theirs."""
    rng = np.random.default_rng(3)
    is_rated = rng.random((n_users, n_menus)) < 0.12
    is_rated[0], is_rated[:, 0] = True, True
    rows = [
        (user, menu // 4, menu, rng.random())
        for user, menu in np.argwhere(is_rated).tolist()
    ]
    schema = "user_id bigint, restaurant_id bigint, menu_id bigint, rating double"
    return materialize(create_df(spark, schema, rows))


@pytest.fixture(scope="module")
def holdout(spark):
    return Holdout.fit(
        make_random_ratings(spark, 30, 20), "menu_id", Training(3, max_iterations=1)
    )


def assert_scored_in_blocks(model, score_fn):
    """Assert that `score_fn` avoids a factor join and matches the join-based result."""
    join_based_model = FactorModel(
        model.global_mean, model.users, model.items, model.item, model.rank
    )
    result = score_fn(model)
    assert "user_factors" not in get_physical_plan(result)
    assert_same_rows(result, score_fn(join_based_model).toArrow())


def test_holdout_errors_are_computed_in_blocks(holdout):
    assert_scored_in_blocks(
        holdout.model, lambda model: Holdout(model, holdout.ratings).errors()
    )


def test_block_predictions_handle_unknown_ids(spark, holdout):
    ids = [
        (1, 0),
        (1, 0),
        (0, 3),
        (1, 99),
        (99, 0),
        (99, 99),
        (None, 0),
        (1, None),
        (None, None),
    ]
    pairs = create_df(spark, "user_id bigint, menu_id bigint", ids)
    assert_scored_in_blocks(holdout.model, lambda model: model.predict(pairs))


def make_scorer(spark, operator):
    """Bind `operator` to known and unknown users near two restaurants, one with many menus."""
    schema_suffix = "bigint, lat double, lng double"
    users = create_df(
        spark, f"user_id {schema_suffix}", [(n, 37.5, 127.0) for n in range(25, 35)]
    )
    restaurants = create_df(
        spark, f"restaurant_id {schema_suffix}", [(n, 37.5, 127.0) for n in (1, 2)]
    )
    menus = [(1, 0), *((2, menu) for menu in range(40))]
    reviews = create_df(spark, "restaurant_id bigint, menu_id bigint", menus)
    return lambda model: operator(
        model, users, restaurants, reviews, Radius.meters(3000)
    )


def test_nearby_menu_scoring_handles_split_blocks(spark, holdout, monkeypatch):
    monkeypatch.setattr(block_model, "BLOCK_PAIRS", 10)
    assert_scored_in_blocks(holdout.model, make_scorer(spark, recommend.menu_scores))


def test_mean_menu_scores_are_computed_in_blocks(spark, holdout):
    assert_scored_in_blocks(
        holdout.model, make_scorer(spark, recommend.menu_model_scores)
    )
