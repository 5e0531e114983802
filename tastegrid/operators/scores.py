"""Reshape, compare and blend score tables, which hold one `predict` per user and restaurant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.numeric import clip, is_finite
from tastegrid.operators.reshape import pivot, stack, unpivot, add_missing_labels
from tastegrid.sources.schemas import create_local_df

SCORE_KEY = ("user_id", "restaurant_id")

# Computed scores that agree to this many decimals are ranked as tied.
RANK_DECIMALS = 9


def cast_to_score_schema(scores: DataFrame) -> DataFrame:
    """Select, order and cast columns to match the stored score table schema."""
    key_cols = (F.col(name).cast("bigint") for name in SCORE_KEY)
    return scores.select(*key_cols, F.col("predict").cast("double"))


def restaurant_scores(
    menu_scores: DataFrame, per: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Score each restaurant as the unweighted mean of its `n_menus` menu scores."""
    return menu_scores.groupBy(*per, "restaurant_id").agg(
        F.count("*").alias("n_menus"), F.avg("predict").alias("predict")
    )


def pivot_scores(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot finite scores to one row per (user, restaurant) pair and one column per table."""
    finite = stack(tables).where(is_finite("predict"))
    return pivot(
        finite, SCORE_KEY, "table_name", "predict", {name: name for name in tables}
    )


def unpivot_score_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table for each (user, restaurant) pair found in any table.

    `is_stored` distinguishes a missing row from a null score.
    """
    wrapped = stack(tables).withColumn("cell", F.struct("predict"))
    pivoted = pivot(
        wrapped, SCORE_KEY, "table_name", "cell", {name: name for name in tables}
    )
    return unpivot(pivoted, SCORE_KEY, "table_name", "cell").select(
        *SCORE_KEY, "table_name", F.isnotnull("cell").alias("is_stored"), "cell.predict"
    )


def blend(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot finite scores and add their count (`n_models`), mean and range (`spread`)."""
    n_models = sum(F.isnotnull(name).cast("int") for name in tables)
    scores = F.array(*tables)
    return pivot_scores(tables).withColumns(
        {
            "n_models": n_models,
            "predict": sum(F.coalesce(name, F.lit(0.0)) for name in tables) / n_models,
            "spread": F.array_max(scores) - F.array_min(scores),
        }
    )


def fit_blend_weights(
    tables: Mapping[str, DataFrame], ratings: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of restaurant `ratings` on the scores, with an unpenalized intercept.

    The coefficients are solved from means and covariances computed in a single pass.
    """
    names = list(tables)
    examples = pivot_scores(tables).dropna().join(ratings, list(SCORE_KEY))
    columns = [*names, "rating"]
    moments = examples.agg(
        F.count("*").alias("n"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(*(F.covar_pop(a, b) for a in names for b in columns)).alias(
            "covariances"
        ),
    ).first()

    coefficients = [None] * len(columns)
    if moments.n:
        scatter = moments.n * np.reshape(
            moments.covariances, (len(names), len(columns))
        )
        weights = np.linalg.solve(
            scatter[:, :-1] + penalty * np.eye(len(names)), scatter[:, -1]
        )
        coefficients = [
            float(moments.means[-1] - weights @ moments.means[:-1]),
            *weights.tolist(),
        ]
    rows = [
        (term, value, moments.n)
        for term, value in zip(["intercept", *names], coefficients)
    ]
    schema = "term string, coefficient double, n_examples bigint"
    return create_local_df(ratings.sparkSession, rows, schema)


def compare_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report key overlap, score agreement and top-1 agreement for each pair of tables."""
    table_pairs = list(combinations(tables, 2))
    structs = (
        F.struct(F.col(a).alias("left"), F.col(b).alias("right"))
        for a, b in table_pairs
    )
    scores = (
        pivot_scores(tables)
        .select(*SCORE_KEY, F.posexplode(F.array(*structs)).alias("pairing", "both"))
        .select(*SCORE_KEY, "pairing", "both.*")
    )
    is_shared = F.isnotnull("left") & F.isnotnull("right")
    left, right = (F.when(is_shared, F.col(side)) for side in ("left", "right"))
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    correlation = F.try_divide(
        F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
    )
    overlap = scores.groupBy("pairing").agg(
        F.count(left).alias("n_shared"),
        (F.count("left") - F.count(left)).alias("only_left"),
        (F.count("right") - F.count(right)).alias("only_right"),
        F.avg(F.abs(left - right)).alias("mean_abs_diff"),
        F.when(has_variance, clip(correlation, -1.0, 1.0)).alias("correlation"),
    )

    left_top1, right_top1 = (
        F.min(F.struct(-F.col(side), "restaurant_id"))["restaurant_id"]
        for side in ("left", "right")
    )
    top1_agreement = (
        scores.where(is_shared)
        .groupBy("pairing", "user_id")
        .agg(F.count("*").alias("n"), (left_top1 == right_top1).alias("same"))
        .where(F.col("n") >= 2)
        .groupBy("pairing")
        .agg(F.count("*").alias("n_users"), F.count_if("same").alias("same_best"))
    )

    report = overlap.join(top1_agreement, "pairing", "left")
    report = add_missing_labels(report, "pairing", range(len(table_pairs)))
    count_cols = ["n_shared", "only_left", "only_right", "n_users", "same_best"]
    left_names, right_names = (F.lit(list(names)) for names in zip(*table_pairs))
    return report.fillna(0, count_cols).select(
        F.get(left_names, "pairing").alias("left_table"),
        F.get(right_names, "pairing").alias("right_table"),
        *report.columns[1:],
    )


def quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], accuracy: int = 5000
) -> DataFrame:
    """Approximate percentiles of a column's finite values, with rank error up to 1 / `accuracy`."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = df.where(is_finite(column)).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(column, fractions, accuracy).alias("all"),
    )
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "percentile")
    )
    return exploded.select(
        "percentile", "n_values", F.get("all", "at").alias("estimate")
    )
