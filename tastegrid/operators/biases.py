"""The baseline model: a global mean plus a damped bias per restaurant and per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.numeric import snap_to_zero, total
from tastegrid.operators.reshape import stack
from tastegrid.operators.skew import HotKeys, lookup
from tastegrid.workspace import materialize, materialize_with_metrics

# Pseudo-counts: each bias is estimated as if it had this many extra ratings with zero residual.
RESTAURANT_DAMPING = 10
USER_DAMPING = 15


def global_mean(ratings: DataFrame) -> Column:
    """Return the unweighted mean of all ratings as a literal column."""
    return F.lit(ratings.agg(F.avg("rating")).first()[0]).cast("double")


def damped_bias(
    ratings: DataFrame, key: str, residual: Column, damping: float
) -> DataFrame:
    """Compute `n_ratings` and `bias`, the mean `residual` shrunk towards 0, for each `key`."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        (F.sum(residual) / (F.count("*") + damping)).alias("bias"),
    )


def _with_user_biases(
    ratings: DataFrame, restaurant_biases: DataFrame, mean: Column
) -> DataFrame:
    """Fit user biases to the residuals of the restaurant biases, and return both in one table."""
    joined = lookup(
        ratings, restaurant_biases.select("restaurant_id", "bias"), ["restaurant_id"]
    )
    user_biases = damped_bias(
        joined, "user_id", F.col("rating") - mean - F.col("bias"), USER_DAMPING
    )
    biases_by_side = {
        side: biases.select(
            F.col(f"{side}_id").alias("id"),
            "n_ratings",
            mean.alias("global_mean"),
            "bias",
        )
        for side, biases in (("restaurant", restaurant_biases), ("user", user_biases))
    }
    return stack(biases_by_side, "side")


def fit_biases(ratings: DataFrame) -> DataFrame:
    """Fit restaurant biases, then user biases, in one sweep of materialized restaurant `ratings`."""
    mean = global_mean(ratings)
    restaurant_biases = damped_bias(
        ratings, "restaurant_id", F.col("rating") - mean, RESTAURANT_DAMPING
    )
    biases = _with_user_biases(ratings, materialize(restaurant_biases), mean)
    return biases.withColumn("bias", snap_to_zero(F.col("bias")))


def fit_biases_jointly(
    ratings: DataFrame, tolerance: float = 1e-10, max_iterations: int = 200
) -> DataFrame:
    """Fit the user and restaurant biases that jointly minimize the regularized squared error.

    Eliminating the user biases leaves one symmetric linear system in the restaurant biases. The
    conjugate gradient method solves it in far fewer passes than alternating updates would. This
    uses the variant of Chronopoulos and Gear (1989), which needs one Spark job per iteration. It
    stops when another alternating update would change no bias by more than `tolerance`.
    """
    mean = global_mean(ratings)
    pairs = ratings.select("user_id", "restaurant_id")
    hot_users = HotKeys(pairs, ["user_id"])
    hot_restaurants = HotKeys(pairs, ["restaurant_id"])

    def sum_user_biases(df: DataFrame, residual: Column) -> DataFrame:
        """Fit user biases to `residual` and sum them over each restaurant's ratings."""
        user_biases = damped_bias(df, "user_id", residual, USER_DAMPING).drop(
            "n_ratings"
        )
        joined = hot_users.lookup(pairs, user_biases)
        return joined.groupBy("restaurant_id").agg(F.sum("bias").alias("absorbed"))

    centered = F.col("rating") - mean
    diagonal = F.col("n_ratings") + RESTAURANT_DAMPING
    preconditioned_residual = F.col("residual") / diagonal
    state = materialize(
        ratings.groupBy("restaurant_id")
        .agg(F.count("*").alias("n_ratings"), F.sum(centered).alias("centered"))
        .join(sum_user_biases(ratings, centered), "restaurant_id")
        .select(
            "restaurant_id",
            "n_ratings",
            (F.col("centered") - F.col("absorbed")).alias("residual"),
            *(
                F.lit(0.0).alias(name)
                for name in ("bias", "direction", "direction_effect")
            ),
        )
    )
    prev_norm_sq = step_size = None
    for _ in range(max_iterations):
        pair_residuals = hot_restaurants.lookup(
            pairs, state.select("restaurant_id", preconditioned_residual.alias("sweep"))
        )
        state, metrics = materialize_with_metrics(
            state.join(sum_user_biases(pair_residuals, F.col("sweep")), "restaurant_id")
            .withColumn("sweep_effect", F.col("residual") - F.col("absorbed"))
            .drop("absorbed"),
            size=total(preconditioned_residual * F.col("residual")),
            curvature=total(preconditioned_residual * F.col("sweep_effect")),
            unsettled=F.count_if(F.abs(preconditioned_residual) > tolerance),
        )
        if not metrics["unsettled"]:
            return _with_user_biases(ratings, state, mean)
        norm_sq = metrics["size"]
        curvature = metrics["curvature"]
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        step_size = (
            norm_sq / (curvature - beta * norm_sq / step_size)
            if prev_norm_sq
            else norm_sq / curvature
        )
        prev_norm_sq = norm_sq
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = F.col("sweep_effect") + beta * F.col("direction_effect")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_effect": direction_matvec,
                "bias": F.col("bias") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_matvec,
            }
        )
    raise RuntimeError(f"The biases did not settle within {max_iterations} iterations")
