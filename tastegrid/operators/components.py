"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration orders the nodes randomly and labels every node with the first node it is known to
be connected to. Nodes with the same label are then merged. This removes a constant fraction of the
nodes, so the number of iterations is logarithmic in the node count, regardless of graph diameter.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import rebatch, register_pickle_by_value
from tastegrid.operators.skew import lookup
from tastegrid.workspace import materialize, materialize_with_metrics

# Each task runs union-find on chunks of about this many edges, which saves most of the iterations.
EDGES_PER_CHUNK = 500_000


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of `a[i]` and `b[i]`, and return the smallest index in each element's set."""
    a, b = root[a], root[b]
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        a, b = root[a], root[b]
    return root


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-ordered node of its component within this chunk."""
    endpoints = np.concatenate([edges["a"], edges["b"]])
    nodes, first_idx, inverse_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    sort_idx = np.argsort(
        np.concatenate([edges["a_order"], edges["b_order"]])[first_idx]
    )
    nodes = nodes[sort_idx]
    a, b = np.split(np.argsort(sort_idx)[inverse_idx], 2)
    return pa.record_batch(
        {"node": nodes, "label": nodes[union_sets(np.arange(len(nodes)), a, b)]}
    )


def _compute_labels(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    hashed = edges.withColumns(
        {f"{end}_order": F.xxhash64(end, F.lit(seed)) for end in "ab"}
    )
    chunk_labels = hashed.mapInArrow(
        lambda batches: map(_label_chunk, rebatch(batches, chunk_size)),
        "node bigint, label bigint",
    )
    first_label = F.min_by("label", F.xxhash64("label", F.lit(seed)))
    return materialize(chunk_labels.groupBy("node").agg(first_label.alias("label")))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup(df, labels.toDF(column, "new_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    chunk_size: int = EDGES_PER_CHUNK,
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Return each `node` with its `component` (the smallest node id in it) and its size `n_nodes`.

    `edges` is undirected, with the bigint columns `a` and `b`. Any other column of `nodes` is
    aggregated over the component with `combine`, which defaults to a sum.
    """
    mappings = []
    while True:
        deduped = (
            edges.where("a <> b")
            .select(F.least("a", "b"), F.greatest("a", "b"))
            .distinct()
        )
        edges, metrics = materialize_with_metrics(
            deduped.toDF("a", "b"), n=F.count("*")
        )
        if not metrics["n"]:
            break
        mappings.append(_compute_labels(edges, len(mappings), chunk_size))
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])

    # Later label mappings are much smaller, so composing them in reverse keeps most joins small.
    labelled = nodes.withColumn("label", F.col("node"))
    while len(mappings) > 1:
        mappings[-2:] = [materialize(_relabel(mappings[-2], "label", mappings[-1]))]
    labelled = materialize(
        _relabel(labelled, "label", mappings[0]) if mappings else labelled
    )
    component_stats = labelled.groupBy("label").agg(
        F.min("node").alias("component"),
        F.count("*").alias("n_nodes"),
        *(combine(name).alias(name) for name in nodes.columns if name != "node"),
    )
    return lookup(labelled.select("node", "label"), component_stats, ["label"]).drop(
        "label"
    )


register_pickle_by_value(__name__)
