"""Approximate top-k taste similarity search over all users, run until a quality target is met.

A feature is a menu together with whether the user rated it above or below their own mean. Each
sweep samples two features per user by weighted MinHash, so users with similar feature weights tend
to get the same signature. Users are sorted by signature and compared exactly within blocks of
adjacent rows.

Any two users with positive similarity share a feature, so they can become a candidate pair in any
sweep. Quality is estimated against the exact matches of a sample, and sweeps are added until it
reaches the target.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import rebatch, register_pickle_by_value
from tastegrid.functions.numeric import EPSILON, clip, to_percent
from tastegrid.operators.ordering import hash_sample
from tastegrid.operators.ratings import MENU, drop_constant_raters, normalized_rating
from tastegrid.operators.similarity import RANK_DECIMALS, top_k_similar
from tastegrid.operators.sizing import tasks_for
from tastegrid.operators.skew import salted_join, lookup, spread
from tastegrid.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_PAIR = ("user_id", "target_user_id")
_MENUS_AT_ONCE = 4096

# Up to this many raters per menu in a block, enumerating pairs is faster than a dense matmul.
_FEW_RATERS = 16


@dataclass(frozen=True)
class SearchConfig:
    """Quality target and tuning parameters for the approximate search.

    Matches must reach the fraction `quality` of the exact top-k similarity sum, estimated on
    `sample` users with a margin of two standard errors.

    The other settings affect only cost. `first_sweeps` is the number of sweeps before the first
    quality check, and `block_users` is the number of users per comparison block. Users with more
    than `heavy_above` ratings are too large for one row and are matched exactly with a join.
    """

    quality: float = 0.95
    sample: int = 128
    first_sweeps: int = 4
    block_users: int = 512
    heavy_above: int = 20_000

    def __post_init__(self) -> None:
        if not 0 < self.quality < 1:
            raise ValueError("The quality must be above 0 and below 1")


def _top_k_matches(products: DataFrame, k: int) -> DataFrame:
    similarity = to_percent(clip(F.col("product"), -1.0, 1.0))
    return top_k_similar(products.select(*_PAIR, similarity.alias("similarity")), k)


def _exact_dot_products(weights: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the dot `product` of each of `users` with every user who has a menu in common."""
    target_weights = weights.toDF("target_user_id", "menu", "target_weight")
    query_weights = materialize(lookup(weights, users, ["user_id"], "left_semi"))
    dot_product = F.sum(F.col("weight") * F.col("target_weight"))
    return (
        salted_join(query_weights, target_weights, ["menu"])
        .groupBy(*_PAIR)
        .agg(dot_product.alias("product"))
    )


def _pairwise_dot_products(
    n_users: int, rows: np.ndarray, menus: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute pairwise dot products of user vectors given in COO format, one entry per rating."""
    order = np.argsort(menus)
    rows, weights = rows[order], weights[order]
    _, offsets, rater_counts = np.unique(
        menus[order], return_index=True, return_counts=True
    )
    products = np.zeros(n_users * n_users)
    for count in range(2, _FEW_RATERS + 1):
        idx = offsets[rater_counts == count, None] + np.arange(count)
        flat_idx = rows[idx][:, :, None] * n_users + rows[idx][:, None]
        np.add.at(
            products,
            flat_idx.ravel(),
            (weights[idx][:, :, None] * weights[idx][:, None]).ravel(),
        )
    products = products.reshape(n_users, n_users)
    is_popular = rater_counts > _FEW_RATERS
    columns = np.repeat(
        np.where(is_popular, np.cumsum(is_popular) - 1, -1), rater_counts
    )
    for start in range(0, is_popular.sum(), _MENUS_AT_ONCE):
        in_chunk = (columns >= start) & (columns < start + _MENUS_AT_ONCE)
        matrix = np.zeros((n_users, columns[in_chunk].max() - start + 1))
        matrix[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
        products += matrix @ matrix.T
    return products


def _search_block(block: pa.Table, k: int) -> pa.RecordBatch:
    """Return each user's top `k` dot products within a block that exceed their `floor`."""
    users, first_idx = np.unique(block["user_id"], return_index=True)
    vectors = block["vector"].take(first_idx).combine_chunks()
    rows = pc.list_parent_indices(vectors).to_numpy()
    entries = vectors.flatten()
    menus, weights = (entries.field(name).to_numpy() for name in ("menu", "weight"))
    products = _pairwise_dot_products(len(users), rows, menus, weights)
    np.fill_diagonal(products, 0)
    is_match = products > block["floor"].to_numpy()[first_idx, None]
    if len(rows_over_k := np.flatnonzero(np.count_nonzero(is_match, axis=1) > k)):
        is_match[
            rows_over_k[:, None],
            np.argpartition(products[rows_over_k], -k, axis=1)[:, :-k],
        ] = False
    user_idx, target_idx = np.divmod(np.flatnonzero(is_match), len(users))
    columns = [users[user_idx], users[target_idx], products[user_idx, target_idx]]
    return pa.record_batch(columns, [*_PAIR, "product"])


def _sample_weighted_feature(seed: int) -> Column:
    """Sample a feature by weighted MinHash, with probability proportional to its squared weight."""
    feature_hash = f"xxhash64(menu, weight > 0, sweep, {seed})"
    sampling_key = f"-ln((shiftrightunsigned({feature_hash}, 11) + 1) / {2**53}) / (weight * weight)"
    return F.expr(f"min_by({feature_hash}, {sampling_key})")


def _run_sweeps(
    vectors: DataFrame, thresholds: DataFrame, sweeps: range, k: int, block_users: int
) -> DataFrame:
    """Return candidate dot products from `sweeps`, pruned by each user's `floor` in `thresholds`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_search_block(block, k) for block in rebatch(batches, block_users))

    sort_keys = ["sweep", "first", "second", F.xxhash64("user_id", "sweep")]
    # An aggregation uses codegen, whereas a higher-order array function would be interpreted.
    signatures = (
        vectors.withColumn("sweep", F.explode(F.lit(list(sweeps))))
        .select("user_id", "sweep", F.inline("vector"))
        .groupBy("user_id", "sweep")
        .agg(
            _sample_weighted_feature(1).alias("first"),
            _sample_weighted_feature(2).alias("second"),
        )
    )
    return (
        vectors.join(thresholds.hint("merge"), "user_id", "left")
        .fillna({"floor": 0.0})
        .join(signatures.hint("merge"), "user_id")
        .repartitionByRange(tasks_for(vectors), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            search_partition, "user_id bigint, target_user_id bigint, product double"
        )
    )


def _similarity_sums_by_user(matches: DataFrame) -> dict[int, float]:
    return dict(matches.groupBy("user_id").sum("similarity").collect())


def _quality_lower_bound(matches: DataFrame, exact_sums: dict[int, float]) -> float:
    """Return the sample's ratio of approximate to exact similarity, minus two standard errors."""
    if not exact_sums:
        return 1.0
    approx_sums = _similarity_sums_by_user(
        matches.where(F.col("user_id").isin(list(exact_sums)))
    )
    approx, exact = np.array(
        [(approx_sums.get(user, 0.0), total) for user, total in exact_sums.items()]
    ).T
    ratio = approx.sum() / exact.sum()
    return ratio - 2 * np.linalg.norm(approx - ratio * exact) / exact.sum()


def approx_best_matches(
    ratings: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to `k` matches per user with exact similarities. Better matches may be missed."""
    weights = materialize(
        drop_constant_raters(ratings)
        .select(
            "user_id",
            F.xxhash64(*MENU).alias("menu"),
            normalized_rating().alias("weight"),
        )
        .where(F.abs("weight") > EPSILON**2)
    )
    is_heavy = F.col("count") > config.heavy_above
    users, metrics = materialize_with_metrics(
        weights.groupBy("user_id").count(), n=F.count("*"), n_heavy=F.count_if(is_heavy)
    )
    sample = hash_sample(users, "user_id", config.sample, metrics["n"], "matches")
    exact_sums = _similarity_sums_by_user(
        _top_k_matches(_exact_dot_products(weights, sample), k)
    )

    light_user_weights, known_products = weights, []
    if metrics["n_heavy"]:
        light_user_weights = lookup(
            weights, users.where(is_heavy), ["user_id"], "left_anti"
        )
        exact_products = materialize(
            _exact_dot_products(weights, users.where(is_heavy))
        )
        known_products = [
            exact_products,
            exact_products.select(*reversed(_PAIR), "product"),
        ]
    entries = F.collect_list(F.struct("menu", "weight")).alias("vector")
    vectors = materialize(
        spread(light_user_weights, "user_id").groupBy("user_id").agg(entries)
    )

    sweeps = range(config.first_sweeps)
    thresholds = vectors.select("user_id", F.lit(0.0).alias("floor")).limit(0)
    while True:
        products = _run_sweeps(vectors, thresholds, sweeps, k, config.block_users)
        for previous in known_products:
            products = products.union(previous)
        deduplicated = products.groupBy(*_PAIR).agg(F.max("product").alias("product"))
        matches = materialize(_top_k_matches(deduplicated, k))
        quality = _quality_lower_bound(matches, exact_sums)
        log.info(
            "After %d sweeps the matches hold at least %.3f of the best",
            sweeps.stop,
            quality,
        )
        if quality >= config.quality:
            return matches
        known_products = [matches.select(*_PAIR, F.col("similarity") / 100)]
        # Set the threshold just below the k-th best similarity so that ties are not pruned.
        threshold = F.greatest(
            (F.col("similarity") - 2 * 10.0**-RANK_DECIMALS) / 100, F.lit(0.0)
        )
        thresholds = matches.where(F.col("rank") == k).select(
            "user_id", threshold.alias("floor")
        )
        sweeps = range(sweeps.stop, 2 * sweeps.stop)


register_pickle_by_value(__name__)
