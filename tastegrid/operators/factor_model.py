"""Scoring with a biased matrix factorization model.

    score = clip(global mean + user bias + item bias + user factors · item factors, 0, 1)

For an id that is not in the model, its bias and the dot product are treated as zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.geo import Radius
from tastegrid.functions.numeric import clip
from tastegrid.functions.vectors import dot
from tastegrid.operators.reshape import stack
from tastegrid.operators.skew import HotKeys, lookup
from tastegrid.operators.spatial import radius_join

RATING_SCALE = (0.0, 1.0)

# Item rows include factor vectors, so less replication is worth the extra distance checks.
_CELL_SIZE_IN_RADII = 2

_TERM_COLUMNS = ("user_bias", "user_factors", "item_bias", "item_factors")


def _select_terms(df: DataFrame, key: str, prefix: str) -> DataFrame:
    return df.selectExpr(key, f"bias AS {prefix}_bias", f"factors AS {prefix}_factors")


@dataclass(frozen=True)
class FactorModel:
    """A model with a `bias` and a `factors` vector of length `rank` for each user and item.

    `users` is keyed by `user_id`, and `items` by the column named in `item`. `global_mean` is a
    column when several models with disjoint ids share the two tables.
    """

    global_mean: float | Column
    users: DataFrame
    items: DataFrame
    item: str
    rank: int

    @classmethod
    def from_tables(
        cls, global_mean: float, users: DataFrame, items: DataFrame, item_col: str
    ) -> FactorModel:
        """Build a model from stored tables. All factor vectors must have the same length."""
        sample = (
            items.select(F.size("factors")).head()
            or users.select(F.size("factors")).head()
        )
        return cls(global_mean, users, items, item_col, sample[0] if sample else 0)

    def parameters(self) -> DataFrame:
        """Return the trained parameters as one table, with a row per `side` and `id`."""
        mean = F.lit(self.global_mean).alias("global_mean")
        params_by_side = {
            key.removesuffix("_id"): df.select(
                F.col(key).alias("id"), "n_ratings", mean, "bias", "factors"
            )
            for key, df in (("user_id", self.users), (self.item, self.items))
        }
        return stack(params_by_side, "side")

    def with_terms(
        self, pairs: DataFrame, shuffle_by: Sequence[HotKeys] = ()
    ) -> DataFrame:
        """Add `user_bias`, `user_factors`, `item_bias` and `item_factors`, null for unknown ids.

        To avoid broadcasting the model, pass both ids' hot keys in `shuffle_by`, in join order.
        """
        if shuffle_by:
            sides = {"user_id": (self.users, "user"), self.item: (self.items, "item")}
            for hot_keys in shuffle_by:
                df, side = sides[hot_keys.keys[0]]
                pairs = hot_keys.shuffled(
                    pairs, _select_terms(df, hot_keys.keys[0], side), "left"
                )
            return pairs
        joined = lookup(
            pairs, _select_terms(self.users, "user_id", "user"), ["user_id"], "left"
        )
        item_terms = _select_terms(self.items, self.item, "item")
        return HotKeys(pairs, [self.item]).lookup(joined, item_terms, "left")

    def estimate(self) -> Column:
        """Return the unclipped score expression for rows from `with_terms`."""
        terms = (
            "user_bias",
            "item_bias",
            dot("user_factors", "item_factors", self.rank),
        )
        return sum(
            (F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(self.global_mean)
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        return df.withColumn("predict", clip(self.estimate(), *RATING_SCALE)).drop(
            *_TERM_COLUMNS
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the `predict` score and a `basis` column indicating which ids are in the model."""
        has_user = F.isnotnull("user_bias")
        has_item = F.isnotnull("item_bias")
        basis = (
            F.when(has_user & has_item, "both")
            .when(has_user, "user")
            .when(has_item, self.item.removesuffix("_id"))
            .otherwise("none")
        )
        return self._scored(self.with_terms(pairs).withColumn("basis", basis))

    def with_item_terms(self, items: DataFrame) -> DataFrame:
        """Add `item_bias` and `item_factors` to `items`, unless already present."""
        if "item_bias" in items.columns:
            return items
        return lookup(
            items, _select_terms(self.items, self.item, "item"), [self.item], "left"
        )

    def predict_nearby(
        self, users: DataFrame, items: DataFrame, radius: Radius
    ) -> DataFrame:
        """Score every item near each user. Both inputs need coordinates, as for `radius_join`.

        The factors are joined before the pairs are generated, so they are never shuffled per pair.
        """
        users = lookup(
            users, _select_terms(self.users, "user_id", "user"), ["user_id"], "left"
        )
        return self._scored(
            radius_join(users, self.with_item_terms(items), radius, _CELL_SIZE_IN_RADII)
        )
