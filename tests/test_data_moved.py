"""Tests that model queries write user and item vectors once, regardless of iteration count."""

import pytest
from tastegrid.plans import models
from tastegrid.workspace import BucketedTableSet


@pytest.fixture
def vector_writes(monkeypatch):
    """Record the name of each bucketed table written with learned vectors."""
    original_add, names = BucketedTableSet.add, []

    def spy_add(table_set, name, df):
        if "vector" in df.columns and name != "start":
            names.append(name)
        original_add(table_set, name, df)

    monkeypatch.setattr(BucketedTableSet, "add", spy_add)
    return names


def test_holdout_rmse_writes_two_models_and_shuffles_links_once(
    spark, village_dir, vector_writes, written_plans
):
    assert len(models.holdout_rmse(spark, village_dir).collect()) == 2
    assert len(vector_writes) == 4
    label_plans = [plan for plan in written_plans if "min(place_label" in plan]
    assert [plan.count("Bucketed: true") for plan in label_plans] == [3, 3]


def test_recommend_mf_menu_writes_model_once(spark, village_dir, vector_writes):
    assert models.recommend_mf_menu(spark, village_dir).collect()
    assert len(vector_writes) == 2


def test_recommend_mf_menu_mean_writes_model_once(spark, village_dir, vector_writes):
    assert models.recommend_mf_menu_mean(spark, village_dir).count() == 10
    assert len(vector_writes) == 2
