"""Tests that training yields the same model with executor-cached or checkpointed vectors."""

import numpy as np
import pytest
from tastegrid.operators import training
from tastegrid.operators.training import AlsSolver, Training
from tests.test_blocks import make_random_ratings


def held(spark):
    return dict(spark.sparkContext._jsc.getPersistentRDDs())


def test_checkpointing_and_cache_eviction_do_not_change_model(spark, monkeypatch):
    ratings = make_random_ratings(spark, 30, 20)
    original_iterate = AlsSolver.iterate

    def fit_parameters():
        model = training.fit_factors(
            ratings, "menu_id", Training(3, tolerance=0, max_iterations=5)
        )
        rows = model.parameters().orderBy("side", "id").collect()
        return [[row.id, row.bias, *row.factors] for row in rows]

    def iterate_and_unpersist(solver):
        result = original_iterate(solver)
        solver._users.unpersist(blocking=True)
        return result

    expected = fit_parameters()
    monkeypatch.setattr(training, "SAVE_INTERVAL", 2)
    monkeypatch.setattr(AlsSolver, "iterate", iterate_and_unpersist)
    np.testing.assert_array_equal(fit_parameters(), expected)
