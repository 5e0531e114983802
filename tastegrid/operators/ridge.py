"""Batched ridge regression that fits one small model per id.

Used for training, folding in new users and streaming model updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value, to_lists, to_matrix
from tastegrid.operators.skew import Salt, find_salts, spread

# Ids with more examples than this are treated as hot keys.
SLICE_EXAMPLES = 10_000


class _ExampleBatch(NamedTuple):
    """Examples sorted by id. `data` holds `x` followed by `y`; each row represents `n` examples."""

    id: np.ndarray
    n: np.ndarray
    penalty: np.ndarray
    data: np.ndarray

    def cut(self, start: int, stop: int | None) -> _ExampleBatch:
        return _ExampleBatch(*(column[start:stop] for column in self))

    def starts(self) -> np.ndarray:
        return np.flatnonzero(np.r_[True, self.id[1:] != self.id[:-1]])


def _compress(group: _ExampleBatch) -> _ExampleBatch:
    """Reduce one id's rows to their QR factor R, which preserves the normal equations."""
    n_rows, n_cols = group.data.shape
    if n_rows <= n_cols:
        return group
    is_first = np.arange(n_cols) == 0
    r_factor = np.linalg.qr(group.data, mode="r")
    return _ExampleBatch(
        group.id[:n_cols],
        is_first * group.n.sum(),
        is_first * group.penalty.sum(),
        r_factor,
    )


def _rebatch_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[_ExampleBatch]:
    """Align sorted batches to id boundaries. Memory use is bounded regardless of group size."""
    pending = None
    for batch in filter(len, batches):
        data = np.column_stack([to_matrix(batch["x"]), batch["y"].to_numpy()])
        rows = _ExampleBatch(
            *(batch[name].to_numpy() for name in ("id", "n", "penalty")), data
        )
        if pending is not None:
            rows = _ExampleBatch(*map(np.concatenate, zip(pending, rows)))
        last_group_start = rows.starts()[-1]
        if last_group_start:
            yield rows.cut(0, last_group_start)
        pending = _compress(rows.cut(last_group_start, None))
    if pending is not None:
        yield pending


def compress_all(
    dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress each id's examples to at most `len(x) + 1` rows. Input must be sorted by id."""
    for rows in _rebatch_by_id(batches):
        starts = rows.starts()
        for start, stop in zip(starts, [*starts[1:], None]):
            ids, n, penalty, data = _compress(rows.cut(start, stop))
            x = to_lists(data[:, :-1].astype(dtype))
            y = data[:, -1]
            yield pa.record_batch(
                {"id": ids, "n": n, "penalty": penalty, "x": x, "y": y}
            )


def solve_ridge_batch(
    x: np.ndarray, y: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the coefficients and sums of squared errors for regressions of the same shape.

    Solves the primal or dual form, whichever is smaller.
    """
    xt, (n_rows, n_features) = x.transpose(0, 2, 1), x.shape[1:]
    regularizer = penalties[:, None, None] * np.eye(min(n_rows, n_features))
    if n_rows < n_features:
        coefficients = xt @ np.linalg.solve(x @ xt + regularizer, y)
    else:
        coefficients = np.linalg.solve(xt @ x + regularizer, xt @ y)
    return coefficients[..., 0], np.square(x @ coefficients - y).sum(axis=(1, 2))


def solve_all(
    base_penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit one regression per id, as defined in `ridge_by_id`. Input must be sorted by id."""
    for rows in _rebatch_by_id(batches):
        starts = rows.starts()
        group_sizes = np.diff(starts, append=len(rows.id))
        penalties = base_penalty + np.add.reduceat(rows.penalty, starts)
        n_features = rows.data.shape[1] - 1
        solutions = np.empty((len(starts), n_features))
        errors = np.empty(len(starts))
        # Solve all ids with the same row count in one vectorized call.
        for group_size in np.unique(group_sizes):
            mask = group_sizes == group_size
            data = rows.data[starts[mask, None] + np.arange(group_size)]
            result = solve_ridge_batch(data[..., :-1], data[..., -1:], penalties[mask])
            solutions[mask], errors[mask] = result
        id_counts = {"id": rows.id[starts], "n": np.add.reduceat(rows.n, starts)}
        yield pa.record_batch(
            {**id_counts, "solution": to_lists(solutions), "error": errors}
        )


def find_ridge_salts(df: DataFrame, *keys: str) -> list[Salt]:
    """Return one `ridge_by_id` salt per column in `keys`, treating that column as the id."""
    id_dfs = (df.select(F.col(key).alias("id")) for key in keys)
    return find_salts(["id"], *id_dfs, slice_rows=SLICE_EXAMPLES)


def _repartition_and_sort(examples: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` and sort deterministically so solutions are bitwise reproducible."""
    columns = ["id", "n", "penalty", "x", "y"]
    sort_cols = ["id", *(name for name in examples.columns if name not in columns), "y"]
    return spread(examples, *keys).sortWithinPartitions(*sort_cols).select(*columns)


def solve_by_id(examples: DataFrame, base_penalty: float) -> DataFrame:
    """Like `ridge_by_id`, but each row represents `n` examples. Assumes there are no hot ids."""
    return _repartition_and_sort(examples, "id").mapInArrow(
        partial(solve_all, base_penalty),
        "id bigint, n bigint, solution array<double>, error double",
    )


def ridge_by_id(
    examples: DataFrame, salt: Salt, base_penalty: float = 0.0
) -> DataFrame:
    """Fit one ridge regression per `id`.

    Returns the example count `n` and the coefficient vector `solution` that minimizes

        sum((y - x @ solution)^2)  +  (base_penalty + sum(penalty)) * ||solution||^2

    with the first term as `error`. `examples` must have the columns `id`, `x`, `y` and `penalty`,
    plus integer columns that uniquely identify rows within an id. `salt` comes from
    `find_ridge_salts`. Hot ids are first compressed per salt bucket in separate tasks, which does
    not affect the solutions.
    """
    examples = examples.withColumn("n", F.lit(1).cast("bigint"))
    if salt.columns:
        salted = _repartition_and_sort(
            salt.split(examples.where(salt.slices > 1)), "id", salt.name
        )
        dtype = "float32" if dict(salted.dtypes)["x"] == "array<float>" else "float64"
        compressed = salted.mapInArrow(partial(compress_all, dtype), salted.schema)
        unsalted = examples.where(salt.slices == 1)
        examples = unsalted.unionByName(compressed, allowMissingColumns=True)
    return solve_by_id(examples, base_penalty)


register_pickle_by_value(__name__)
