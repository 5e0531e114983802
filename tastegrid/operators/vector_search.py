"""Approximate nearest neighbour search on dense vectors by cosine similarity, with an IVF index.

A sample of the vectors serves as the cell centroids. Each vector queries the cell of its nearest
centroid, and is indexed as a candidate in several of its nearest cells. The number of cells per
vector is calibrated against the exact neighbours of a sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value, to_lists, to_matrix
from tastegrid.operators.ordering import hash_sample, top_k
from tastegrid.operators.skew import find_salts, partition_into_blocks, spread
from tastegrid.sources.schemas import create_local_df
from tastegrid.workspace import materialize, materialize_with_metrics

# Cells with more query or target vectors than this are split into multiple blocks.
BLOCK_VECTORS = 50_000

# Maximum number of cosine similarities that a task holds in memory at once.
_MAX_COSINES = 4_000_000

_MATCHES = "query_id bigint, id bigint, cosine double"


@dataclass(frozen=True)
class IndexConfig:
    """Target recall, and limits on how much data is collected and broadcast.

    `recall` is calibrated on `calibration_sample` vectors. The index has 2 * sqrt(n) cells for n
    vectors, capped at `max_cells`; beyond the cap, recall is maintained but the search gets slower.
    """

    recall: float = 0.92
    max_cells: int = 1_000_000
    calibration_sample: int = 256


def _normalize_vectors(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = to_matrix(batch["vector"])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_neighbors(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosines of each query's `k` nearest targets, nearest first."""
    k = min(k, len(targets))
    indices, cosines = [], []
    for block in np.array_split(
        queries, math.ceil(len(queries) * len(targets) / _MAX_COSINES)
    ):
        products = block @ targets.T
        top_idx = np.argpartition(products, -k, axis=1)[:, -k:]
        top_idx = np.take_along_axis(
            top_idx, np.argsort(-np.take_along_axis(products, top_idx, 1)), 1
        )
        indices.append(top_idx)
        cosines.append(np.take_along_axis(products, top_idx, 1))
    return np.concatenate(indices), np.concatenate(cosines)


def _find_matches(queries: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    """Return at least the `k` nearest targets per query, as `query_id`, `id` and `cosine`.

    Self-matches are excluded.
    """
    indices = np.empty((len(queries), 0), int)
    cosines = np.empty((len(queries), 0))
    if len(queries) and len(targets):
        indices, cosines = _nearest_neighbors(
            _normalize_vectors(queries), _normalize_vectors(targets), k + 1
        )
    query_ids = np.broadcast_to(queries["id"].to_numpy()[:, None], indices.shape)
    target_ids = targets["id"].to_numpy()[indices]
    columns = {
        "query_id": query_ids,
        "id": target_ids,
        "cosine": np.clip(cosines, -1.0, 1.0),
    }
    return pa.table(
        {name: values[target_ids != query_ids] for name, values in columns.items()}
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["query_id"], [F.desc("cosine"), "id"], k)


def _calibrate_n_cells(
    vectors: DataFrame, n: int, centroids: np.ndarray, k: int, index: IndexConfig
) -> int:
    """Estimate the cells per vector needed for the target recall, from a sample of `n` vectors."""
    queries = hash_sample(
        vectors, "id", index.calibration_sample, n, "queries"
    ).toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_matches(
                queries, pa.Table.from_batches([batch]), k
            ).to_batches()

    candidates = vectors.where("offered")
    exact_matches = _top_k_matches(candidates.mapInArrow(search_partition, _MATCHES), k)
    # Safe to broadcast and collect: there are at most k rows per sampled query.
    exact_matches = candidates.join(F.broadcast(exact_matches), "id").toArrow()
    if not len(exact_matches):
        return 1
    query_cells = dict(
        zip(
            queries["id"].to_pylist(),
            _nearest_neighbors(_normalize_vectors(queries), centroids, 1)[0][:, 0],
        )
    )
    cells_needed = []
    for query_id, neighbor in zip(
        exact_matches["query_id"].to_pylist(), _normalize_vectors(exact_matches)
    ):
        cosines = centroids @ neighbor
        cells_needed.append((cosines >= cosines[query_cells[query_id]]).sum())
    return int(np.quantile(cells_needed, index.recall, method="higher"))


def _assign_cells(vectors: DataFrame, centroids: np.ndarray, n_cells: int) -> DataFrame:
    """Add a `cells` column with each vector's `n_cells` nearest cells, nearest first."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells, _ = _nearest_neighbors(
                _normalize_vectors(batch), broadcast_centroids.value, n_cells
            )
            yield batch.append_column("cells", to_lists(cells.astype(np.int32)))

    return vectors.mapInArrow(assign, f"{vectors.schema.toDDL()}, cells array<int>")


def _search_cells(assigned: DataFrame, k: int, n_centroids: int) -> DataFrame:
    queries = assigned.select("id", "vector", F.get("cells", 0).alias("cell"))
    targets = assigned.where("offered").select(
        "id", "vector", F.explode("cells").alias("cell")
    )
    salts = find_salts(
        ["cell"], queries, targets, slice_rows=BLOCK_VECTORS, max_hot_keys=n_centroids
    )
    queries, targets, block_keys = partition_into_blocks(
        queries, targets, ["cell"], salts
    )
    blocks = queries.groupBy("cell", *block_keys).cogroup(
        targets.groupBy("cell", *block_keys)
    )
    return blocks.applyInArrow(
        lambda query_block, target_block: _find_matches(query_block, target_block, k),
        _MATCHES,
    )


def approx_similar_vectors(
    df: DataFrame, key: str, column: str, k: int, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return up to `k` neighbours per `key` as `target_<key>`, with `rank` and exact `cosine`.

    Vectors are read from `column`, and zero vectors are excluded. Recall is about `index.recall`.
    """
    vectors = df.select(key, column).toDF("id", "vector")
    vectors = spread(
        vectors.where("array_min(vector) < 0 OR array_max(vector) > 0"), "id"
    )
    # Among duplicate vectors, only the first k + 1 can appear in any top-k result.
    candidate_ids = top_k(vectors, ["vector"], ["id"], k + 1).drop("vector")
    flagged = vectors.join(candidate_ids, "id", "left").withColumn(
        "offered", F.isnotnull("rank")
    )
    vectors, metrics = materialize_with_metrics(
        flagged.drop("rank"), n=F.count("*"), n_offered=F.count_if("offered")
    )
    matches = create_local_df(df.sparkSession, [], _MATCHES)
    if n_candidates := metrics["n_offered"]:
        n_centroids = min(math.ceil(2 * math.sqrt(n_candidates)), index.max_cells)
        sample = hash_sample(
            vectors.where("offered"), "id", n_centroids, n_candidates, "centres"
        )
        centroids = np.unique(_normalize_vectors(sample.toArrow()), axis=0)
        n_cells = _calibrate_n_cells(vectors, metrics["n"], centroids, k, index)
        matches = _search_cells(
            materialize(_assign_cells(vectors, centroids, n_cells)), k, n_centroids
        )
    ranked = _top_k_matches(matches, k).select("query_id", "rank", "id", "cosine")
    return ranked.toDF(key, "rank", f"target_{key}", "cosine")


register_pickle_by_value(__name__)
