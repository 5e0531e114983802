"""Scoring with a newly trained model whose vectors are still partitioned by training block.

An id pair is far smaller than its two vectors, so the pairs are shuffled to the blocks, and each
block fetches only its few missing vectors from other blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value, to_lists, to_matrix
from tastegrid.functions.geo import Radius
from tastegrid.functions.numeric import clip
from tastegrid.operators.block_steps import (
    BIAS_FEATURE,
    FactorVectors,
    compute_prediction_terms,
)
from tastegrid.operators.factor_model import RATING_SCALE, FactorModel
from tastegrid.operators.skew import HotKeys, find_salts, lookup
from tastegrid.operators.spatial import radius_join
from tastegrid.workspace import materialize, materialize_with_metrics

# The row count above which a block is salted for scoring, and the maximum number of items per row.
BLOCK_PAIRS = 750_000
_ITEMS_PER_ROW = 16

_ID = ["side", "trial", "id"]


def _lookup_vectors(stored: pa.Table, asked: pa.Table) -> pa.Table:
    return asked.join(
        stored.drop_columns("block"), _ID, join_type="inner"
    ).drop_columns("home")


def _score_pairs(stored: pa.Table, received: pa.Table) -> pa.Table:
    """Add `terms`, the offsets from the model's mean, and `known`, a bitmask of the known ids."""
    pairs = received.filter(pc.is_null(received["side"])).drop_columns(
        ["side", "id", "vector"]
    )
    items = pairs["items"].combine_chunks()
    counts = pc.list_value_length(items).to_numpy()
    parent_indices = np.repeat(np.arange(len(pairs)), counts)
    ids = {
        "user": pairs["user_id"].combine_chunks().take(parent_indices),
        "item": items.flatten(),
    }
    trials = pairs["trial"].to_numpy()[parent_indices]
    terms = np.zeros(len(parent_indices))
    known_flags = np.zeros(len(parent_indices), np.int8)
    for trial in np.unique(pairs["trial"].to_numpy()):
        pair_indices = np.flatnonzero(trials == trial)
        sides = []
        for flag, side in ((1, "user"), (2, "item")):
            vectors = FactorVectors.of(side, trial, stored, received)
            row_indices = vectors.find(ids[side].take(pair_indices))
            known_flags[pair_indices[row_indices >= 0]] += flag
            sides.append((vectors, row_indices))
        terms[pair_indices] = compute_prediction_terms(*sides)
    offsets = np.r_[0, np.cumsum(counts)]
    scored = pairs.append_column("terms", pa.ListArray.from_arrays(offsets, terms))
    return scored.append_column("known", pa.array(known_flags[offsets[:-1]]))


def _unpack_vectors(vectors: pa.Array) -> pa.Array:
    return to_lists(to_matrix(vectors, np.float32))


def _select_side_factors(
    vectors: DataFrame, side: str, key: str, rank: int
) -> DataFrame:
    weights = F.arrow_udf(_unpack_vectors, "array<float>")("vector")
    return vectors.where(F.col("side") == side).select(
        F.col("id").alias(key),
        F.col("n").alias("n_ratings"),
        (F.get(weights, 0).cast("double") * BIAS_FEATURE).alias("bias"),
        F.slice(weights, 2, rank).alias("factors"),
    )


@dataclass(frozen=True)
class BlockModel(FactorModel):
    """A factor model whose `vectors` are bucketed by `block`.

    If the vectors cover several trials, the pairs passed to `predict` must have a `trial` column.
    """

    vectors: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        global_mean: float | Column,
        training_output: DataFrame,
        item: str,
        rank: int,
        n_blocks: int,
    ) -> BlockModel:
        """Build a model from the solved vectors in `training_output`."""
        vectors = training_output.where(F.isnotnull("is_hot"))
        users = _select_side_factors(vectors, "user", "user_id", rank)
        items = _select_side_factors(vectors, "item", item, rank)
        return cls(global_mean, users, items, item, rank, vectors, n_blocks)

    def _homes(self, side: str) -> DataFrame:
        """Map each id to its home block for scoring. Hot items are excluded to avoid skew."""
        side_vectors = self.vectors.where(
            (F.col("side") == side) & F.expr("side = 'user' OR NOT is_hot")
        )
        key = "user_id" if side == "user" else self.item
        return side_vectors.select("id", "block").distinct().toDF(key, f"{side}_home")

    def _scores(self, candidates: DataFrame) -> DataFrame:
        """Explode `items` and add `predict`. Requires the `user_home` and `item_home` columns."""
        fallback_block = F.pmod(F.xxhash64("user_id", "items"), F.lit(self.n_blocks))
        assigned = candidates.withColumn(
            "block", F.coalesce("item_home", "user_home", fallback_block)
        )
        assigned, metrics = materialize_with_metrics(
            assigned.drop("item_home", "user_home"), n=F.count("*")
        )
        if metrics["n"] > BLOCK_PAIRS:
            (salt,) = find_salts(["block"], assigned, slice_rows=BLOCK_PAIRS)
            salt_value = F.pmod(F.xxhash64("user_id"), salt.slices)
            salted_block = F.when(
                salt_value > 0, F.xxhash64("block", salt_value)
            ).otherwise(F.col("block"))
            assigned = assigned.withColumn("block", salted_block)

        def select_required_ids(side: str, ids: Column) -> DataFrame:
            return assigned.select(
                "block", F.lit(side).alias("side"), "trial", ids.alias("id")
            )

        def group_vectors() -> GroupedData:
            columns = ["block", *_ID, "vector"]
            return self.vectors.select(*columns).toDF(*columns).groupBy("block")

        home_blocks = self.vectors.select(*_ID, F.col("block").alias("home"))
        requests = (
            select_required_ids("user", F.col("user_id"))
            .union(select_required_ids("item", F.explode("items")))
            .distinct()
        )
        requests = (
            requests.join(home_blocks, _ID)
            .where("home <> block")
            .select("home", "block", *_ID)
        )
        lookup_schema = "block bigint, side string, trial int, id bigint, vector binary"
        fetched = (
            group_vectors()
            .cogroup(requests.groupBy("home"))
            .applyInArrow(_lookup_vectors, lookup_schema)
        )
        received = assigned.unionByName(fetched, allowMissingColumns=True).groupBy(
            "block"
        )
        score_schema = f"{assigned.schema.toNullable().toDDL()}, terms array<double>, known tinyint"
        scored = (
            group_vectors().cogroup(received).applyInArrow(_score_pairs, score_schema)
        )
        passthrough_columns = scored.drop("block", "items", "terms").columns
        exploded = scored.select(
            *passthrough_columns, F.inline(F.arrays_zip("items", "terms"))
        )
        prediction = clip(F.lit(self.global_mean) + F.col("terms"), *RATING_SCALE)
        return exploded.withColumn("predict", prediction).withColumnRenamed(
            "items", self.item
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the `predict` score and its `basis`, which says which ids were seen in training."""
        candidates = lookup(
            pairs, materialize(self._homes("user")), ["user_id"], "left"
        )
        candidates = HotKeys(pairs, [self.item]).lookup(
            candidates, materialize(self._homes("item")), "left"
        )
        if "trial" not in pairs.columns:
            candidates = candidates.withColumn("trial", F.lit(0))
        scored = self._scores(
            candidates.withColumn("items", F.array(self.item)).drop(self.item)
        )
        basis_labels = F.lit(["none", "user", self.item.removesuffix("_id"), "both"])
        columns = dict.fromkeys([self.item, "user_id", *pairs.columns])
        return scored.select(
            *columns, F.get(basis_labels, "known").alias("basis"), "predict"
        )

    def predict_nearby(
        self, users: DataFrame, items: DataFrame, radius: Radius
    ) -> DataFrame:
        """Score every item within `radius` of each user. The result omits the distance.

        Items at the same location are batched into arrays for the join.
        """
        location_columns = items.drop(self.item).columns
        batch_starts = f"sequence(1, size(items), {_ITEMS_PER_ROW})"
        item_batches = (
            lookup(items, self._homes("item"), [self.item], "left")
            .groupBy(*location_columns)
            .agg(
                F.collect_list(F.array(self.item)).alias("items"),
                F.mode("item_home", deterministic=True).alias("item_home"),
            )
            .selectExpr("*", f"explode({batch_starts}) AS start")
            .withColumn(
                "items", F.flatten(F.slice("items", F.col("start"), _ITEMS_PER_ROW))
            )
            .drop("start")
        )
        users = materialize(lookup(users, self._homes("user"), ["user_id"], "left"))
        pairs = radius_join(users, materialize(item_batches), radius).drop("distance")
        return self._scores(pairs.withColumn("trial", F.lit(0))).drop(
            "trial", "terms", "known"
        )


register_pickle_by_value(__name__)
