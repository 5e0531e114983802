"""Reshape DataFrames between long and wide formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.ordering import top_k
from tastegrid.operators.ratings import MENU


def stack(
    tables: Mapping[object, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables with the same columns, prepending `label_col` to identify each row's source."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def add_missing_labels(
    report: DataFrame, label_col: str, labels: Sequence[object]
) -> DataFrame:
    """Add a row of nulls for each missing label. `report` must have at most one row per label."""
    expected = report.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col)
    )
    return expected.join(report, label_col, "left")


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    aliases: Mapping[object, str],
) -> DataFrame:
    """Pivot to wide format, with one row per distinct value of `keys`. Missing values are null.

    `aliases` maps the values of `pivot_col` to output column names. Listing them explicitly
    keeps the output schema independent of the data.
    """
    return df.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col(pivot_col) == pivot_value, F.col(value_col))).alias(
                alias
            )
            for pivot_value, alias in aliases.items()
        )
    )


def unpivot(
    df: DataFrame,
    keys: Sequence[str],
    variable_col: str,
    value_col: str,
    keep_nulls: bool = True,
) -> DataFrame:
    """Unpivot to long format, storing the original column names in `variable_col`."""
    unpivoted = df.unpivot(list(keys), None, variable_col, value_col)
    return unpivoted if keep_nulls else unpivoted.where(F.isnotnull(value_col))


def top_rater_matrix(ratings: DataFrame, n_raters: int) -> DataFrame:
    """Pivot menu ratings by each restaurant's most active raters. `rater_1` is the most active."""
    counts = ratings.groupBy("restaurant_id", "user_id").agg(
        F.count("*").alias("n_ratings")
    )
    top_raters = top_k(
        counts, ["restaurant_id"], [F.desc("n_ratings"), "user_id"], n_raters
    )
    ranked = ratings.join(top_raters, ["restaurant_id", "user_id"], "left")
    aliases = {rank: f"rater_{rank}" for rank in range(1, n_raters + 1)}
    return pivot(ranked, MENU, "rank", "rating", aliases)
