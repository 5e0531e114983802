"""Training steps that a task runs on one block of ratings.

Every step takes a `Block` and returns a table with the `ROWS` schema. Each row holds an id's
`vector`, or the partial `sums` of a hot id's ratings in this block, and its destination `blocks`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.functions.batches import (
    from_bytes,
    register_pickle_by_value,
    to_bytes,
    to_matrix,
    to_packed_binary,
)
from tastegrid.operators.factor_model import RATING_SCALE
from tastegrid.operators.ridge import solve_ridge_batch

# The bias is learned as the weight of this constant feature. A value below 1 regularizes it more
# than the factors, so it does not overfit a user's first few ratings.
BIAS_FEATURE = 0.5

OPPOSITE_SIDE = {"user": "item", "item": "user"}

ROWS = pa.schema(
    {
        "side": "string",
        "block": "int64",
        "id": "int64",
        "trial": "int32",
        "n": "int64",
        "error": "double",
        "is_hot": "bool",
        "vector": "binary",
        "sums": "binary",
        "blocks": pa.list_(pa.int64()),
    }
)

# One side's ratings in a block, with the distinct ids on the opposite side. Serialized as one binary
# value, they transfer to a task several times faster than as rows or lists.
PACKED_SCHEMA = pa.schema(
    {
        "block": "int64",
        "side": "string",
        "is_slice": "bool",
        "others": pa.list_(pa.int64()),
        "ratings": "binary",
    }
)

# Sized so that a batch of examples with 100 factors fits in the CPU cache.
_RATINGS_PER_BATCH = 1024


class Trial(NamedTuple):
    """Settings for one of the models trained on the same blocks.

    Ratings are centered on `mean`, and fold `held_out` is excluded from training.
    """

    regularization: float = 0.0
    mean: float = 0.0
    held_out: int = -1


class Block(NamedTuple):
    """A block's `PACKED_SCHEMA` ratings, state `held` from earlier steps, and `received` rows."""

    ratings: pa.Table
    held: pa.Table
    received: pa.Table


class FactorVectors(NamedTuple):
    """Sorted `ids` and a `matrix` with one row per id: the bias weight, then the factors."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, side: str, trial: int, *tables: pa.Table) -> FactorVectors:
        """Collect the vectors for one side and trial from `tables`."""
        parts = [
            _filter_non_null("vector", table, side, trial).select(["id", "vector"])
            for table in tables
        ]
        rows = pa.concat_tables(parts, promote_options="permissive").sort_by("id")
        matrix = (
            to_matrix(rows["vector"], np.float32)
            if len(rows)
            else np.zeros((0, 1), "f4")
        )
        return cls(rows["id"].to_numpy(), matrix)

    def find(self, ids: pa.Array | np.ndarray) -> np.ndarray:
        """Return the matrix row index of each id, or -1 if it is missing."""
        return pc.index_in(ids, pa.array(self.ids)).fill_null(-1).to_numpy()


def compute_prediction_terms(*sides: tuple[FactorVectors, np.ndarray]) -> np.ndarray:
    """Compute each pair's offset from the model's mean, given both sides' vectors and row indices."""
    terms = sum(
        np.r_[vectors.matrix[:, 0], 0].astype(float)[row_indices]
        for vectors, row_indices in sides
    )
    terms *= BIAS_FEATURE
    known_pairs = np.flatnonzero(
        np.minimum(*(row_indices for _, row_indices in sides)) >= 0
    )
    for start in range(0, len(known_pairs), _RATINGS_PER_BATCH):
        batch = known_pairs[start : start + _RATINGS_PER_BATCH]
        left, right = (
            vectors.matrix[row_indices[batch], 1:] for vectors, row_indices in sides
        )
        terms[batch] += np.einsum("ij,ij->i", left, right, dtype=np.float64)
    return terms


class _Ratings(NamedTuple):
    """Columnar ratings for one side (user or item), sorted by that side's id."""

    id: np.ndarray
    home: np.ndarray
    other: np.ndarray
    other_block: np.ndarray
    y: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, side: str, is_slice: bool) -> _Ratings:
        mask = pc.and_(
            pc.equal(table["side"], side), pc.equal(table["is_slice"], is_slice)
        )
        if not len(packed := table["ratings"].filter(mask)):
            return cls(*np.zeros((len(cls._fields), 0), np.int64))
        return cls(
            *(column.to_numpy() for column in from_bytes(packed[0].as_py()).columns)
        )

    def where(self, selection: np.ndarray | slice) -> _Ratings:
        return _Ratings(*(column[selection] for column in self))

    def of_id(self, target_id: int) -> _Ratings:
        return self.where(
            slice(*(np.searchsorted(self.id, target_id, s) for s in ("left", "right")))
        )

    def in_trial(self, trial: Trial) -> _Ratings:
        return self._replace(y=self.y - trial.mean).where(self.fold != trial.held_out)


def pack_ratings(ratings: pa.Table) -> pa.Table:
    """Serialize a block's ratings as `PACKED_SCHEMA` rows, sorted for deterministic solutions."""
    keys, rows = ["block", "side", "is_slice"], []
    for group in ratings.group_by(keys).aggregate([]).to_pylist():
        mask = pc.and_(*(pc.equal(ratings[key], group[key]) for key in keys[1:]))
        group_ratings = (
            ratings.select(list(_Ratings._fields)).filter(mask).combine_chunks()
        )
        group_ratings = group_ratings.sort_by(
            [(name, "ascending") for name in ("id", "other", "y", "fold")]
        )
        other_ids = pc.unique(group_ratings["other"]).to_numpy()
        rows.append(
            {**group, "others": other_ids, "ratings": to_bytes(group_ratings, "zstd")}
        )
    return pa.Table.from_pylist(rows, PACKED_SCHEMA)


def _filter_non_null(column: str, table: pa.Table, side: str, trial: int) -> pa.Table:
    mask = pc.and_(pc.equal(table["side"], side), pc.equal(table["trial"], trial))
    return table.filter(pc.and_(mask, pc.is_valid(table[column])))


def _build_rows(ids: Sequence[int], **values: Any) -> pa.Table:
    def build_column(field: pa.Field) -> pa.Array:
        value = ids if field.name == "id" else values.get(field.name)
        if value is None or np.isscalar(value):
            return pa.repeat(pa.scalar(value, field.type), len(ids))
        return value if isinstance(value, pa.Array) else pa.array(value, field.type)

    return pa.table(list(map(build_column, ROWS)), schema=ROWS)


def _build_training_examples(
    ratings: _Ratings, fixed: FactorVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rating's row index in the `fixed` vectors, and its target minus that row's bias."""
    row_indices = fixed.find(ratings.other)
    return row_indices, ratings.y - fixed.matrix[row_indices, 0] * BIAS_FEATURE


def _build_design_matrix(fixed: FactorVectors, row_indices: np.ndarray) -> np.ndarray:
    x = fixed.matrix.take(row_indices, axis=0).astype(np.float64)
    x[..., 0] = BIAS_FEATURE
    return x


def _serialize_normal_equations(ratings: _Ratings, fixed: FactorVectors) -> bytes:
    """Serialize the upper triangle of one id's normal equations, or its raw examples if smaller."""
    row_indices, y = _build_training_examples(ratings, fixed)
    examples = np.column_stack([_build_design_matrix(fixed, row_indices), y])
    n_rows, n_cols = examples.shape
    return (
        examples
        if 2 * n_rows <= n_cols
        else (examples.T @ examples)[np.triu_indices(n_cols)]
    ).tobytes()


def _sum_normal_equations(partials: Sequence[bytes], n_cols: int) -> np.ndarray:
    gram = np.zeros((n_cols, n_cols))
    upper_indices = np.triu_indices(n_cols)
    for values in map(np.frombuffer, partials):
        if len(values) != len(upper_indices[0]):
            examples = values.reshape(-1, n_cols)
            values = (examples.T @ examples)[upper_indices]
        gram[upper_indices] += values
    return gram + np.triu(gram, 1).T


class _BlockStep(NamedTuple):
    """A training step for one `block` and the trial at index `number`."""

    block: int
    number: int
    trial: Trial
    damping: float
    rank: int

    def rows(self, side: str, ids: Sequence[int], **values: Any) -> pa.Table:
        return _build_rows(
            ids, side=side, block=self.block, trial=self.number, **values
        )

    def solve(
        self,
        side: str,
        ratings: _Ratings,
        fixed: FactorVectors,
        routing_ratings: _Ratings,
    ) -> pa.Table:
        """Solve ids whose `ratings` are all local, routing them to the blocks in `routing_ratings`.

        Ids with the same number of ratings are solved together in batches.
        """
        ids, starts, counts = np.unique(
            ratings.id, return_index=True, return_counts=True
        )
        row_indices, y = _build_training_examples(ratings, fixed)
        solutions = np.empty((len(ids), self.rank + 1), "f4")
        errors = np.empty(len(ids))
        for n_ratings in np.unique(counts):
            id_indices = np.flatnonzero(counts == n_ratings)
            batch_size = _RATINGS_PER_BATCH // n_ratings + 1
            penalty = np.array([self.damping + n_ratings * self.trial.regularization])
            for batch in np.split(
                id_indices, range(batch_size, len(id_indices), batch_size)
            ):
                rating_indices = starts[batch, None] + np.arange(n_ratings)
                x = _build_design_matrix(fixed, row_indices[rating_indices])
                solutions[batch], errors[batch] = solve_ridge_batch(
                    x, y[rating_indices][..., None], penalty
                )
        remote = routing_ratings.where(routing_ratings.other_block != self.block)
        remote = remote.where(np.isin(remote.id, ids))
        source_ids, destinations = np.unique(
            np.column_stack([remote.id, remote.other_block]), axis=0
        ).T
        blocks = pa.ListArray.from_arrays(
            np.r_[np.searchsorted(source_ids, ids), len(source_ids)], destinations
        )
        vectors = to_packed_binary(solutions)
        return self.rows(
            side,
            ids,
            n=counts,
            error=errors,
            is_hot=False,
            vector=vectors,
            blocks=blocks,
        )

    def refit(
        self,
        side: str,
        ratings: _Ratings,
        fixed: FactorVectors,
        received: pa.Table,
        routing_ratings: _Ratings,
    ) -> pa.Table:
        """Run `solve`, and also solve the hot ids whose partial sums are in `received`."""
        partial_sums = _filter_non_null("sums", received, side, self.number).sort_by(
            "origin"
        )
        hot_ids = np.unique(partial_sums["id"].to_numpy())
        solved = [
            self.solve(
                side,
                ratings.where(~np.isin(ratings.id, hot_ids)),
                fixed,
                routing_ratings,
            )
        ]
        for hot_id in hot_ids:
            partials = partial_sums.filter(pc.equal(partial_sums["id"], hot_id))
            local_ratings = ratings.of_id(hot_id)
            if not (n_ratings := pc.sum(partials["n"]).as_py() + len(local_ratings.id)):
                continue
            gram = _sum_normal_equations(
                [
                    *partials["sums"].to_pylist(),
                    _serialize_normal_equations(local_ratings, fixed),
                ],
                self.rank + 2,
            )
            ridge = (self.damping + n_ratings * self.trial.regularization) * np.eye(
                self.rank + 1
            )
            weights = np.r_[np.linalg.solve(gram[:-1, :-1] + ridge, gram[:-1, -1]), -1]
            blocks = {
                *partials["origin"].to_pylist(),
                *routing_ratings.of_id(hot_id).other_block.tolist(),
            }
            fields = {
                "error": max(weights @ gram @ weights, 0.0),
                "vector": to_packed_binary(weights[None, :-1]),
                "blocks": [sorted(blocks - {self.block})],
            }
            solved.append(self.rows(side, [hot_id], n=n_ratings, is_hot=True, **fields))
        return pa.concat_tables(solved)

    def sum_slices(
        self, side: str, slices: _Ratings, fixed: FactorVectors
    ) -> Iterator[pa.Table]:
        """Yield the partial sums of each hot id's local ratings, routed to its home block.

        An id with only held-out ratings yields empty sums, which still request its vector.
        """
        for hot_id in np.unique(slices.id):
            train_ratings = (id_ratings := slices.of_id(hot_id)).in_trial(self.trial)
            sums = [
                (
                    _serialize_normal_equations(train_ratings, fixed)
                    if len(train_ratings.id)
                    else b""
                )
            ]
            home_block = [[id_ratings.home[0]]]
            yield self.rows(
                side, [hot_id], n=len(train_ratings.id), sums=sums, blocks=home_block
            )


class TrainingSteps(NamedTuple):
    """The per-block training steps for all `trials`."""

    trials: Sequence[Trial]
    damping: float
    rank: int

    def _each(self, block: Block) -> Iterator[_BlockStep]:
        for rows in [table for table in block if len(table)][:1]:
            for index, trial in enumerate(self.trials):
                yield _BlockStep(
                    rows["block"][0].as_py(), index, trial, self.damping, self.rank
                )

    def start(self, init_pool: np.ndarray, block: Block) -> pa.Table:
        """Initialize the received users' factors from `init_pool` at each trial's `starts` offset."""
        if not len(block.received):
            return _build_rows([])
        requests = block.received.sort_by("id")
        slices = _Ratings.of(block.ratings, "item", True)
        ids = requests["id"].to_numpy()
        starts = to_matrix(requests["starts"], np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(init_pool, self.rank)
        results = []
        for step in self._each(block):
            users = FactorVectors(
                ids, np.insert(windows[starts[:, step.number]], 0, 0, axis=1)
            )
            results.append(
                step.rows("user", ids, vector=to_packed_binary(users.matrix))
            )
            results.extend(step.sum_slices("item", slices, users))
        return pa.concat_tables(results)

    def refit(self, side: str, block: Block, to_test: bool = False) -> pa.Table:
        """Solve `side`. With `to_test`, also route its vectors to the blocks of held-out ratings."""
        other_side = OPPOSITE_SIDE[side]
        results = [_build_rows([])]
        local_ratings = _Ratings.of(block.ratings, side, False)
        slices = _Ratings.of(block.ratings, other_side, True)
        for step in self._each(block):
            fixed = FactorVectors.of(
                other_side, step.number, block.held, block.received
            )
            train_ratings = local_ratings.in_trial(step.trial)
            solved = step.refit(
                side,
                train_ratings,
                fixed,
                block.received,
                local_ratings if to_test else train_ratings,
            )
            results.append(solved)
            results.extend(
                step.sum_slices(
                    other_side, slices, FactorVectors.of(side, step.number, solved)
                )
            )
        return pa.concat_tables(results)

    def test(self, block: Block) -> pa.Table:
        """Compute each trial's squared `error` on `n` held-out ratings, for "model" and "mean"."""
        parts = (
            _Ratings.of(block.ratings, "user", is_slice) for is_slice in (False, True)
        )
        ratings = _Ratings(*map(np.concatenate, zip(*parts)))
        results = [_build_rows([])]
        for step in self._each(block):
            held_out = ratings.where(ratings.fold == step.trial.held_out)
            users, items = (
                FactorVectors.of(s, step.number, block.held, block.received)
                for s in OPPOSITE_SIDE
            )
            terms = compute_prediction_terms(
                (users, users.find(held_out.id)), (items, items.find(held_out.other))
            )
            mean = step.trial.mean
            for predictor, prediction in (
                ("model", np.clip(mean + terms, *RATING_SCALE)),
                ("mean", mean),
            ):
                error = np.square(prediction - held_out.y).sum()
                results.append(
                    step.rows(predictor, [0], n=len(held_out.y), error=error)
                )
        return pa.concat_tables(results)


register_pickle_by_value(__name__)
