"""Tests that evaluate training on holdout ratings and check exact solvers against NumPy."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastegrid import plain_sql as sql
from tastegrid.inputs import Inputs
from tastegrid.operators import training
from tastegrid.operators.factor_model import FactorModel
from tastegrid.operators.training import Training
from tastegrid.plans import models, neighborhoods, saved_model, scores
from tastegrid.workspace import materialize
from tests import tables
from tests.support import (
    collect_as_dict,
    create_df,
    root_mean_square,
    collect_sorted,
    run_sql,
)


def load_ratings(source_dir, ratings_cte):
    return run_sql(source_dir, f"WITH {ratings_cte} FROM ratings").to_pandas()


def solve_ridge(x, y, penalties):
    return np.linalg.solve(x.T @ x + np.eye(x.shape[1]) * penalties, x.T @ y)


def test_scores_fall_back_for_unknown_ids_and_are_clipped(spark):
    schema_suffix = "bigint, bias double, factors array<float>"
    users = create_df(spark, f"user_id {schema_suffix}", [(1, 0.125, [0.25] * 20)])
    menus = create_df(
        spark,
        f"menu_id {schema_suffix}",
        [(1, -0.25, [0.0625] * 20), (2, 0.0, [-1.0] * 20)],
    )
    ids = [(1, 1), (1, 2), (1, 9), (9, 1), (None, None)]
    pairs = create_df(spark, "user_id bigint, menu_id bigint", ids)
    predictions = FactorModel.from_tables(0.5, users, menus, "menu_id").predict(pairs)
    assert collect_sorted(predictions.select("basis", "predict")) == [
        ("both", 0.0),
        ("both", 0.6875),
        ("menu", 0.25),
        ("none", 0.5),
        ("user", 0.625),
    ]


def test_train_test_split_is_uniform_and_depends_only_on_ids_and_seed(
    spark, medium_dir
):
    split_df = models.split_ratings(spark, medium_dir)
    ratings = split_df.toPandas()
    lower_halves = (
        ratings[ratings[key] <= ratings[key].median()] for key in ("user_id", "menu_id")
    )
    for subset in (ratings, ratings[ratings.rating == 1], *lower_halves):
        assert abs(subset.is_test.sum() - len(subset) / 4) <= 2 * len(subset) ** 0.5
    reshuffled = (
        split_df.drop("is_test").repartition(5).withColumn("rating", F.lit(0.0))
    )
    assignments = collect_as_dict(split_df.drop("rating"))
    assert (
        collect_as_dict(training.split_ratings(reshuffled).drop("rating"))
        == assignments
    )
    assert (
        collect_as_dict(training.split_ratings(reshuffled, seed=7).drop("rating"))
        != assignments
    )


@pytest.mark.parametrize(
    ("fit", "definition", "side"),
    [
        (models.fit_restaurant_factors, sql.RESTAURANT_RATINGS, "restaurant"),
        (models.fit_menu_factors, sql.MENU_RATINGS, "menu"),
    ],
    ids=["restaurant", "menu"],
)
def test_fitted_parameters_beat_mean_and_bias_baselines(
    spark, medium_dir, fit, definition, side
):
    ratings = load_ratings(medium_dir, definition)
    model = fit(spark, medium_dir).toPandas().set_index(["side", "id"])
    for name in ("user", side):
        assert (
            model.loc[name].n_ratings.to_dict()
            == ratings[f"{name}_id"].value_counts().to_dict()
        )
    mean = ratings.rating.mean()
    np.testing.assert_allclose(model.global_mean, mean)

    users, items = (
        model.loc[name].loc[ratings[f"{name}_id"]] for name in ("user", side)
    )
    products = np.stack(users.factors) * np.stack(items.factors)
    assert products.shape[1] == 100
    bias_baseline = mean + users.bias.to_numpy() + items.bias.to_numpy()
    rmse = root_mean_square(
        (bias_baseline + products.sum(axis=1)).clip(0, 1) - ratings.rating
    )
    assert rmse < 0.7 * root_mean_square(mean - ratings.rating)
    assert rmse < 0.8 * root_mean_square(bias_baseline.clip(0, 1) - ratings.rating)


def test_training_stops_on_convergence_and_warns_otherwise(spark, small_dir, caplog):
    ratings = Inputs(spark, small_dir).restaurant_ratings
    with caplog.at_level("INFO", "tastegrid"):
        for max_iterations in (50, 1):
            training.fit_factors(
                ratings, "restaurant_id", Training(8, 0.05, 0.5, 0.002, max_iterations)
            )
    converged_log, unconverged_log = (
        record for record in caplog.records if record.name == training.__name__
    )
    deltas = abs(np.diff(converged_log.args[1]))
    assert deltas[-1] < 0.002 <= deltas[:-1].min()
    assert unconverged_log.levelname == "WARNING"


def test_both_models_beat_mean_baseline_on_holdout_ratings(spark, medium_dir):
    errors = models.holdout_rmse(spark, medium_dir).collect()
    assert {row.grain for row in errors} == {"restaurant", "menu"}
    for row in errors:
        assert abs(row.n_test - row.n_ratings / 4) <= 2 * row.n_ratings**0.5
        assert row.train_rmse < row.test_rmse < 0.87 * row.baseline_rmse


def test_menu_model_scores_exactly_the_menu_candidates(
    spark, small_dir, capsys, caplog
):
    caplog.set_level("WARNING", "tastegrid")
    result = models.recommend_mf_menu(spark, small_dir)
    holdout_rmse = result.schema["predict"].metadata["holdout_rmse"]
    assert 0.3 < holdout_rmse < 0.5
    assert str(holdout_rmse) in capsys.readouterr().err
    predictions = result.toPandas()
    candidates = run_sql(small_dir, neighborhoods.MENU_CANDIDATES_SQL).to_pandas()
    assert sorted(
        zip(predictions.user_id, predictions.restaurant_id, predictions.menu_id)
    ) == sorted(zip(candidates.anchor_id, candidates.restaurant_id, candidates.menu_id))
    assert (predictions.groupby(["user_id", "menu_id"]).predict.nunique() == 1).all()
    rated = predictions.merge(load_ratings(small_dir, sql.MENU_RATINGS))
    assert root_mean_square(rated.predict - rated.rating) < 0.8 * rated.rating.std()
    means = predictions.groupby(["user_id", "restaurant_id"]).predict.mean().to_dict()
    assert collect_as_dict(
        models.recommend_mf_menu_mean(spark, small_dir)
    ) == pytest.approx(means)


def test_restaurant_model_scores_exactly_the_restaurant_candidates(spark, odd_dir):
    predictions = collect_as_dict(models.recommend_mf_restaurant(spark, odd_dir))
    candidates = run_sql(odd_dir, neighborhoods.RESTAURANT_CANDIDATES_SQL).to_pandas()
    assert set(predictions) == set(zip(candidates.anchor_id, candidates.restaurant_id))
    assert all(0 <= score <= 1 for score in predictions.values())


def test_learned_blend_matches_ridge_solution(spark, odd_dir):
    query = f"""WITH {sql.RESTAURANT_RATINGS}
    SELECT 1.0::DOUBLE, menu_model, restaurant_model, cf, rating
    FROM ({scores.BLEND_SCORES_SQL}) JOIN ratings USING (user_id, restaurant_id)
    WHERE n_models = 3"""
    examples = run_sql(odd_dir, query).to_pandas().to_numpy()
    expected = solve_ridge(examples[:, :4], examples[:, 4], np.array([0, 1, 1, 1]))
    result = scores.learn_score_blend(spark, odd_dir).toPandas()
    assert list(result.term) == [
        "intercept",
        "user_predict",
        "user_predict_1",
        "user_predict_2",
    ]
    assert (result.n_examples == len(examples)).all()
    np.testing.assert_allclose(result.coefficient, expected)


def test_tuning_selects_expected_hyperparameters(spark, small_dir, written_plans):
    report = models.tune_factors(
        spark, small_dir, ranks=[1, 12], regularizations=[0.05, 50.0]
    )
    iteration_plans = [
        plan for plan in written_plans if "FlatMapCoGroupsInArrow" in plan
    ]
    assert iteration_plans
    assert not any("Bucketed: false" in plan for plan in iteration_plans)
    report = report.toPandas()
    assert len(report) == 8
    assert (report.n_folds == 3).all()
    best = report[report.is_best]
    best_params = set(zip(best.grain, best.n_factors, best.regularization))
    assert best_params == {("menu", 12, 0.05), ("restaurant", 12, 0.05)}
    # Data leakage from the test fold would push the RMSE ratio well below this range.
    assert (best.cv_rmse / best.baseline_rmse).between(0.7, 0.95).all()
    over_regularized = report[report.regularization == 50.0]
    np.testing.assert_allclose(
        over_regularized.cv_rmse, over_regularized.baseline_rmse, rtol=0.01
    )


def test_backtest_breaks_ties_by_original_restaurant_id(spark, tmp_path):
    restaurant_ids = range(1, 13)
    january = datetime(2024, 1, 5)
    history = [(n, 1, n, n, int(n < 12), january) for n in restaurant_ids]
    input_tables = {
        "user_info": [(1, 37.5, 127.0)],
        "restaurant_info": [(n, None, None, 37.5, 127.0) for n in restaurant_ids],
        "reviews": [*history, (99, 1, 1, 1, 1, datetime(2024, 2, 5))],
    }
    report = models.backtest_recommenders(
        spark, tables.write_tables(tmp_path, input_tables), k=1, rank=2
    )
    assert report.where("recommender = 'cf'").first().precision_at_1 == 1


def test_backtest_restaurant_model_excludes_restaurants_without_menu_reviews(
    spark, tmp_path
):
    january = datetime(2024, 1, 5)
    february = datetime(2024, 2, 5)
    input_tables = {
        "user_info": [(1, 37.5, 127.0)],
        "restaurant_info": [(n, None, None, 37.5, 127.0) for n in (10, 20)],
        "reviews": [
            (1, 1, 10, 100, 1, january),
            (2, 1, 20, -1, 0, january),
            (3, 1, 10, 100, 1, february),
            (4, 1, 20, 200, 1, february),
        ],
    }
    report = models.backtest_recommenders(
        spark, tables.write_tables(tmp_path, input_tables), rank=2
    )
    scored_counts = dict(report.select("recommender", "n_scored").collect())
    assert scored_counts == {"cf": 2, "menu_model": 2, "restaurant_model": 1}


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (models.converged_biases, 0),
        (models.holdout_rmse, 2),
        (models.tune_factors, 0),
        (models.backtest_recommenders, 0),
        (saved_model.fold_in_users, 0),
        (scores.learn_score_blend, 4),
    ],
)
def test_model_queries_handle_empty_input(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
