"""Factor model training with alternating least squares (ALS).

With one side fixed, each user or item is a small, independent ridge regression. Ratings stay in
their `RatingBlocks`, and vectors stay on the executors that computed them. Each iteration shuffles
only the vectors needed by other blocks. MLlib's ALS is not suitable here: it has no bias terms,
supports only 32-bit ids, and loads all ratings of a hot item into one task.
"""

from __future__ import annotations

import logging
import math
import random
import sys
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.numeric import rmse, snap_to_zero
from tastegrid.operators.block_model import BlockModel
from tastegrid.operators.block_steps import (
    BIAS_FEATURE,
    PACKED_SCHEMA,
    ROWS,
    TrainingSteps,
    Trial,
)
from tastegrid.operators.factor_model import RATING_SCALE, FactorModel
from tastegrid.operators.held_blocks import HeldBlocks, hold, totals
from tastegrid.operators.ordering import dense_index
from tastegrid.operators.rating_blocks import RatingBlocks, send
from tastegrid.operators.ridge import find_ridge_salts, ridge_by_id
from tastegrid.operators.skew import HotKeys, lookup
from tastegrid.session import map_concurrently
from tastegrid.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
TEST_SHARE = 0.25

# Number and approximate norm of the random vectors used to initialize user factors.
_START_VECTORS = 1024
_START_LENGTH = 0.7

# Iterations between checkpoints. This bounds the recomputation after an executor is lost.
SAVE_INTERVAL = 10


@dataclass(frozen=True)
class Training:
    """Hyperparameters for `fit_factors`.

    The L2 penalty for each id is `damping` plus `regularization` per rating. Training stops once an
    iteration changes the training RMSE by less than `tolerance`, or with a warning after
    `max_iterations`.
    """

    rank: int = 100
    regularization: float = 0.05
    damping: float = 0.5
    tolerance: float = 0.005
    max_iterations: int = 50
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.max_iterations < 1:
            raise ValueError("Training needs at least one factor and one iteration")


def hash_uniform(keys: Sequence[str | Column], seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on `keys` and `seed`."""
    bits = F.xxhash64(F.lit(seed).cast("bigint"), *keys)
    return F.shiftrightunsigned(bits, 11) / float(1 << 53)


def id_columns(ratings: DataFrame) -> list[str]:
    """Return the sorted names of the columns that identify a rating."""
    return sorted(name for name in ratings.columns if name.endswith("_id"))


def split_ratings(
    ratings: DataFrame, test_fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_test` by hashing ids, so the split is independent of rating values and file layout."""
    return ratings.withColumn(
        "is_test", hash_uniform(id_columns(ratings), seed) < test_fraction
    )


def rating_triples(ratings: DataFrame, item: str) -> DataFrame:
    """Add a dense `user_index` and `item_index` for tools that do not support 64-bit ids."""
    indexed = lookup(
        ratings, dense_index(ratings, "user_id", "user_index"), ["user_id"]
    )
    return HotKeys(ratings, [item]).lookup(
        indexed, dense_index(ratings, item, "item_index")
    )


def _features(factors: str) -> Column:
    return F.expr(f"concat(array({BIAS_FEATURE}F), {factors}) AS x")


def _init_factor_pool(training: Training) -> np.ndarray:
    """Generate a random array to slice initial user factors from, avoiding a lookup table."""
    rng = random.Random(training.seed)
    scale = _START_LENGTH / math.sqrt(training.rank)
    values = [
        round(rng.gauss(0, scale), 4) for _ in range(_START_VECTORS + training.rank)
    ]
    return np.array(values, np.float32)


def _to_factor_table(solutions: DataFrame, key: str, rank: int) -> DataFrame:
    return solutions.selectExpr(
        f"id AS {key}",
        "n AS n_ratings",
        f"solution[0] * {BIAS_FEATURE}D AS bias",
        f"CAST(slice(solution, 2, {rank}) AS array<float>) AS factors",
    )


class AlsSolver:
    """ALS solver for a set of `trials` on `blocks`. Vectors stay on the executors until `close`.

    `init_keys` has one expression over the user's `id` per trial, which selects the initial factors.
    """

    def __init__(
        self,
        blocks: RatingBlocks,
        training: Training,
        trials: Sequence[Trial],
        init_keys: Sequence[Column],
    ) -> None:
        self._blocks = replace(blocks, trials=trials, rank=training.rank)
        self._parts = blocks.parts
        self._steps = TrainingSteps(trials, training.damping, training.rank)
        partitions = {name: index for index, name in enumerate(blocks.names)}
        self._held = HeldBlocks(self._parts.spark, partitions)
        self._iterations = 0
        offsets = F.array(
            *(F.pmod(F.hash(key), F.lit(_START_VECTORS)) for key in init_keys)
        )
        self._parts.add(
            "start", self._blocks.start(_init_factor_pool(training), offsets)
        )
        self._saved = ["start"]
        self._kept: list[RDD] = []
        self._load()

    def _load(self) -> None:
        """Load the ratings and the latest checkpoint of user vectors onto the executors."""
        rows = self._parts.read()
        is_packed = F.isnotnull("ratings")
        packed = rows.where(is_packed).select(*PACKED_SCHEMA.names).drop("others")
        self._ratings = self._held.deal(packed, "ratings")
        self._users = self._held.deal(
            rows.where(~is_packed).select(*ROWS.names), "held"
        )

    def _refit(self, side: str, *inputs: RDD, to_test: bool = False) -> RDD:
        step = partial(self._steps.refit, side, to_test=to_test)
        self._kept.append(hold(self._held.apply(step, self._ratings, *inputs)))
        return self._kept[-1]

    def _keep_last(self, count: int) -> None:
        while len(self._kept) > count:
            self._kept.pop(0).unpersist()
        while len(self._saved) > count:
            self._parts.drop(self._saved.pop(0))

    def _save(self) -> None:
        """Checkpoint the user vectors and delete shuffle files. Later steps must reload from disk."""
        self._parts.add(
            name := f"users-{self._iterations}", self._held.table(self._users)
        )
        self._saved.append(name)
        self._users.cleanShuffleDependencies()
        self._keep_last(1)

    def iterate(self) -> tuple[float, int]:
        """Refit items, then users. Return the resulting sum of squared errors and rating count."""
        if self._iterations and not self._iterations % SAVE_INTERVAL:
            self._save()
            self._load()
        self._iterations += 1
        items = self._refit("item", self._users, self._held.send(self._users))
        self._users = self._refit("user", items, self._held.send(items))
        error_totals = totals(self._users)
        self._keep_last(1)
        return error_totals

    def held_out_errors(self) -> DataFrame:
        """Return each trial's held-out `rmse`, and the `baseline` RMSE of predicting the mean.

        This evaluates the model that `finish` would return. Ratings are scored in place, so no
        model is written. Consume the result before calling `close`.
        """
        users = [self._users, self._held.send(self._users)]
        items = self._refit("item", *users, to_test=True)
        inputs = [self._ratings, *users, items, self._held.send(items)]
        error_sums = self._held.table(
            self._held.apply(self._steps.test, *inputs)
        ).where("n > 0")
        per_side = error_sums.groupBy("trial").pivot("side", ["model", "mean"])
        return per_side.agg(F.sqrt(F.sum("error") / F.sum("n"))).toDF(
            "trial", "rmse", "baseline"
        )

    def finish(self, item: str, global_mean: float | Column) -> FactorModel:
        """Write and return a model of the latest user vectors and the items refitted to them."""
        self._save()
        # This checkpoint is part of the model, so `close` must not delete it.
        self._saved.clear()
        shuffled = send(self._parts.read())
        self._parts.add(
            "items", self._blocks.refit("item", shuffled, self._steps.damping)
        )
        rows, rank = self._parts.read(), self._steps.rank
        return BlockModel.of(global_mean, rows, item, rank, self._parts.buckets)

    def close(self) -> None:
        """Release the memory and disk space used during training."""
        for rdd in self._kept[-1:]:
            rdd.cleanShuffleDependencies()
        self._keep_last(0)


def train(
    spark: SparkSession, descents: Mapping[str, AlsSolver], training: Training
) -> None:
    """Run ALS until the combined RMSE converges. `descents` maps item columns to their solvers."""
    errors = [math.inf]
    item_names = " and ".join(descents)
    for _ in range(training.max_iterations):
        squared_errors, counts = zip(
            *map_concurrently(spark, descents.values(), AlsSolver.iterate).values()
        )
        errors.append(math.sqrt(sum(squared_errors) / max(sum(counts), 1)))
        if abs(errors[-1] - errors[-2]) < training.tolerance:
            log.info(
                "Training by %s converged, with the errors %s", item_names, errors[1:]
            )
            return
    log.warning(
        "Training by %s has not converged, with the errors %s", item_names, errors[1:]
    )


def fit_als(
    ratings: DataFrame, item: str, global_mean: float | Column, training: Training
) -> FactorModel:
    """Fit biases and factors to materialized `ratings`, relative to `global_mean`.

    Groups of ratings that share no ids are independent, so passing the mean as a column lets one
    call train any number of separate models. They all stop at the same iteration.
    """
    examples = ratings.select(
        "user_id",
        F.col(item).alias("item_id"),
        F.col("restaurant_id" if "restaurant_id" in ratings.columns else item).alias(
            "place_id"
        ),
        (F.col("rating") - global_mean).alias("y"),
    )
    trial = Trial(float(training.regularization))
    with closing(
        AlsSolver(RatingBlocks.of(examples), training, [trial], [F.col("id")])
    ) as solver:
        train(ratings.sparkSession, {item: solver}, training)
        return solver.finish(item, global_mean)


def fit_factors(
    ratings: DataFrame, item: str, training: Training = Training()
) -> FactorModel:
    """Train a factor model on all `ratings`, using `item` as the item id column."""
    ratings, metrics = materialize_with_metrics(
        ratings.select(*id_columns(ratings), "rating"), mean=F.avg("rating")
    )
    # Floating-point sums depend on order, so round the mean to keep seeded runs reproducible.
    mean = (
        sum(RATING_SCALE) / 2 if metrics["mean"] is None else round(metrics["mean"], 12)
    )
    return fit_als(ratings, item, mean, training)


@dataclass(frozen=True)
class Holdout:
    """A model fitted on the training split of `ratings`, with held-out rows flagged `is_test`."""

    model: FactorModel
    ratings: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, item: str, training: Training = Training()
    ) -> Holdout:
        """Split materialized `ratings` using the training seed, and fit on the training split."""
        ratings = split_ratings(ratings, seed=training.seed)
        return cls(
            fit_factors(ratings.where(~F.col("is_test")), item, training), ratings
        )

    def predictions(self) -> DataFrame:
        """Return all ratings with the model's prediction in `predict`."""
        return self.model.predict(self.ratings).select(*self.ratings.columns, "predict")

    def errors(self) -> DataFrame:
        """Return one row with counts, train and test RMSE, and the training mean's test RMSE."""
        is_test = F.col("is_test")
        prediction = F.col("predict")
        return self.predictions().agg(
            F.count("*").alias("n_ratings"),
            F.count_if(is_test).alias("n_test"),
            rmse(F.when(~is_test, prediction)).alias("train_rmse"),
            rmse(F.when(is_test, prediction)).alias("test_rmse"),
            rmse(F.when(is_test, self.model.global_mean)).alias("baseline_rmse"),
        )

    def report_error(self) -> float | None:
        """Log and return the held-out RMSE, or None if there are no held-out ratings.

        The message is printed to stderr if INFO logging is disabled.
        """
        test_rmse = (
            self.model.predict(self.ratings.where("is_test"))
            .agg(rmse("predict"))
            .first()[0]
        )
        message = f"Held-out RMSE of the model by {self.model.item}: {test_rmse}"
        if log.isEnabledFor(logging.INFO):
            log.info(message)
        else:
            print(message, file=sys.stderr)
        return test_rmse


def fold_in_users(
    model: FactorModel, ratings: DataFrame, regularization: float
) -> DataFrame:
    """Fit `bias` and `factors` for users missing from `model`, keeping the items fixed.

    Each solution minimizes the user's MSE plus `regularization` times its squared L2 norm.
    """
    new_user_ratings = materialize(
        lookup(ratings, model.users.select("user_id"), ["user_id"], "left_anti")
    )
    examples = lookup(new_user_ratings, model.items, [model.item]).select(
        F.col("user_id").alias("id"),
        *id_columns(new_user_ratings),
        F.concat(F.array(F.lit(1.0)), F.col("factors").cast("array<double>")).alias(
            "x"
        ),
        (F.col("rating") - model.global_mean - F.col("bias")).alias("y"),
        F.lit(float(regularization)).alias("penalty"),
    )
    solution = F.transform("solution", snap_to_zero)
    return ridge_by_id(examples, *find_ridge_salts(new_user_ratings, "user_id")).select(
        F.col("id").alias("user_id"),
        F.col("n").alias("n_ratings"),
        F.get(solution, 0).alias("bias"),
        F.slice(solution, 2, model.rank).alias("factors"),
    )


def update_factors_incrementally(
    model: FactorModel, ratings: DataFrame, damping: float
) -> FactorModel:
    """Update user factors, then item factors, from new `ratings`. Return only the updated rows.

    Each id's update minimizes its squared error on these ratings plus `damping` times the squared
    L2 norm of the update. Unlike a gradient step, this cannot overshoot, however many ratings an
    id has. Unknown ids are initialized to zero.
    """
    zeros = f"array_repeat(0F, {model.rank})"
    salts = dict(
        zip(("user", "item"), find_ridge_salts(ratings, "user_id", model.item))
    )
    keys = {"user": "user_id", "item": model.item}
    # The vector tables grow with the batch, so avoid rebroadcasting them at every step.
    hot_keys = {side: HotKeys(ratings, [key]) for side, key in keys.items()}

    def update_side(current: FactorModel, side: str, fixed_side: str) -> DataFrame:
        examples = current.with_terms(
            ratings, [hot_keys[fixed_side], hot_keys[side]]
        ).select(
            F.col(keys[side]).alias("id"),
            *id_columns(ratings),
            _features(f"coalesce({fixed_side}_factors, {zeros})"),
            (F.col("rating") - current.estimate()).alias("y"),
            F.lit(0.0).alias("penalty"),
        )
        deltas = _to_factor_table(
            ridge_by_id(examples, salts[side], damping), keys[side], model.rank
        )
        before = current.users if side == "user" else current.items
        before = before.select(keys[side], F.struct("bias", "factors").alias("before"))
        factors = F.expr(
            f"zip_with(factors, coalesce(before.factors, {zeros}), (a, b) -> a + b)"
        )
        bias = F.col("bias") + F.coalesce("before.bias", F.lit(0.0))
        joined = deltas.join(before.hint("merge"), keys[side], "left")
        return materialize(
            joined.withColumns({"bias": bias, "factors": factors}).drop("before")
        )

    with_updated_users = replace(model, users=update_side(model, "user", "item"))
    return replace(
        with_updated_users, items=update_side(with_updated_users, "item", "user")
    )
