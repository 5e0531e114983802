"""Storage for published factor models and their tuned hyperparameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.factor_model import FactorModel
from tastegrid.operators.reshape import stack
from tastegrid.operators.training import Training
from tastegrid.operators.upsert import MergeRule
from tastegrid.sources.store import StoredTable

_PARAMETERS_SCHEMA = (
    "grain string, side string, id bigint, n_ratings bigint, n_factors int, regularization double,"
    " global_mean double, bias double, factors array<float>"
)
_SETTINGS_SCHEMA = "grain string, n_factors int, regularization double, cv_rmse double"


class ModelStore:
    """Manages the `models` and `tuned_settings` tables by grain ("restaurant" or "menu")."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        def open_table(name: str, schema: str, *keys: str) -> StoredTable:
            return StoredTable(spark, f"{folder}/{name}", schema, MergeRule(keys))

        self.parameters = open_table(
            "models", _PARAMETERS_SCHEMA, "id", "grain", "side"
        )
        self.settings = open_table("tuned_settings", _SETTINGS_SCHEMA, "grain")

    def tuned(self, grain: str, config: Training) -> Training:
        """Return `config` with tuned hyperparameters, or unchanged if tuning had too few rows."""
        if self.settings.latest() is None:
            raise FileNotFoundError(f"No tuned settings at {self.settings.path}")
        params = self.settings.read().where(F.col("grain") == grain).first()
        if params is None:
            return config
        return replace(
            config, rank=params.n_factors, regularization=params.regularization
        )

    def publish(self, models: Mapping[str, tuple[FactorModel, Training]]) -> None:
        """Replace the models for all grains atomically, so readers never see mixed versions."""

        def build_parameters_df(model: FactorModel, config: Training) -> DataFrame:
            columns = {
                "side": F.when(F.col("side") == "user", "user").otherwise("item"),
                "n_factors": F.lit(model.rank),
                "regularization": F.lit(config.regularization),
            }
            return model.parameters().withColumns(columns)

        metadata = {
            grain: [model.global_mean, model.rank]
            for grain, (model, _) in models.items()
        }
        dfs_by_grain = {
            grain: build_parameters_df(*entry) for grain, entry in models.items()
        }
        self.parameters.replace(stack(dfs_by_grain, "grain"), **metadata)

    def model(self, grain: str) -> FactorModel:
        """Load the latest published model for `grain`."""
        commit = self.parameters.latest()
        if commit is None:
            raise FileNotFoundError(f"No published models at {self.parameters.path}")
        df = self.parameters.read(commit).where(F.col("grain") == grain)
        item_col = f"{grain}_id"
        user_factors_df, item_factors_df = (
            df.where(F.col("side") == side).select(
                F.col("id").alias(key), "bias", "factors"
            )
            for side, key in (("user", "user_id"), ("item", item_col))
        )
        global_mean, rank = commit.report[grain]
        return FactorModel(
            global_mean, user_factors_df, item_factors_df, item_col, rank
        )
