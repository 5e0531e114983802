"""Salted joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and it detects skew by input size. It therefore misses joins to an aggregate on the same key, and
many-to-many joins with small inputs but very large outputs. The joins in this module count rows
per key first and salt only the hot keys.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastegrid.operators.sizing import tasks_for, will_broadcast

# Target row count per salt bucket (slice). Keys with more rows are treated as hot.
SLICE_ROWS = 2_000

# Only the most frequent keys are salted. Any other holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Salt buckets are hash-partitioned, so an even distribution needs several per partition.
_MAX_SLICES_PER_PARTITION = 4


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


@dataclass(frozen=True)
class Salt:
    """A salt column `name` that splits each key into `slices` buckets. A no-op without hot keys."""

    name: str = "slice"
    keys: Sequence[str] = ()
    hashes_by_slices: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The salt columns to add to the join keys. Empty if there are no hot keys."""
        return [self.name] if self.hashes_by_slices else []

    @property
    def slices(self) -> Column:
        """The number of salt buckets for each row's key."""
        return self.slices_of(*self.keys)

    def slices_of(self, *keys: str) -> Column:
        """Like `slices`, but for key columns with different names."""
        cases = [
            f"WHEN {_hash(keys)} IN ({', '.join(f'{h}L' for h in hashes)}) THEN {n_buckets}"
            for n_buckets, hashes in self.hashes_by_slices.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        Only integer columns are hashed, so the assignment is deterministic across task retries.
        Random numbers and floating-point sums can change on recomputation.
        """
        if not self.columns:
            return df
        int_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return df.withColumn(
            self.name, F.pmod(F.xxhash64(*int_cols), self.slices).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self.columns:
            return df
        return df.withColumn(
            self.name, F.explode(F.sequence(F.lit(0), self.slices - 1))
        )


def find_salts(
    keys: Sequence[str],
    *dfs: DataFrame,
    slice_rows: int | None = None,
    max_hot_keys: int = MAX_HOT_KEYS,
    weight: str = "1",
    n_tasks: int | None = None,
) -> list[Salt]:
    """Detect hot values of `keys` and return one `Salt` per DataFrame.

    Runs one job that counts rows per key, and collects at most `max_hot_keys` counts per input.
    Each row counts as `weight` rows. For pre-aggregated inputs, pass the source tables' `n_tasks`.
    """
    slice_rows = slice_rows or SLICE_ROWS
    max_buckets = _MAX_SLICES_PER_PARTITION * (n_tasks or tasks_for(*dfs))
    hot_key_counts = [
        df.selectExpr(f"{_hash(keys)} AS key", f"{weight} AS weight")
        .groupBy("key")
        .agg(F.sum("weight").alias("count"))
        .where(f"count > {slice_rows}")
        .orderBy(F.desc("count"), "key")
        .limit(max_hot_keys)
        .withColumn("position", F.lit(position))
        for position, df in enumerate(dfs)
    ]
    # Round bucket counts up to powers of two so that each salt needs only a few set lookups.
    hot_hashes = [defaultdict(list) for _ in dfs]
    for key_hash, n_rows, position in reduce(DataFrame.union, hot_key_counts).collect():
        n_buckets = min(2 ** math.ceil(math.log2(n_rows / slice_rows)), max_buckets)
        hot_hashes[position][n_buckets].append(key_hash)
    return [
        Salt(f"slice_{position}", keys, hashes)
        for position, hashes in enumerate(hot_hashes)
    ]


def spread(df: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by `keys` before a high fan-out or compute-heavy stage.

    The partition count is explicit because AQE would otherwise coalesce the small input partitions.
    """
    return df.repartition(max(tasks_for(df), min_tasks), *keys)


def partition_into_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salts: Sequence[Salt]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt and co-partition both sides so that each matching row pair shares exactly one block.

    Returns both DataFrames and the salt columns that, together with `keys`, identify a block.
    """
    left_salt, right_salt = salts
    salt_cols = left_salt.columns + right_salt.columns
    left = right_salt.replicate(left_salt.split(left))
    right = left_salt.replicate(right_salt.split(right))
    partitioning = (tasks_for(left, right), *keys, *salt_cols)
    return left.repartition(*partitioning), right.repartition(*partitioning), salt_cols


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salts: Sequence[Salt] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join that handles skew on either or both sides.

    Unless `salts` is provided, detecting hot keys requires an extra scan of both sides.
    """
    left, right, salt_cols = partition_into_blocks(
        left, right, keys, salts or find_salts(keys, left, right)
    )
    # Force a sort-merge join: size estimates ignore replication, so a broadcast would be unsafe.
    return left.join(right.hint("merge"), [*keys, *salt_cols]).drop(*salt_cols)


@dataclass
class HotKeys:
    """The hot values of `keys` in `rows`, detected lazily when a join needs them and cached."""

    rows: DataFrame
    keys: Sequence[str]

    @cached_property
    def salt(self) -> Salt:
        """The salt for these keys."""
        return find_salts(self.keys, self.rows)[0]

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like the module-level `lookup`, but reusable for any `df` with the same hot keys."""
        return self._join(
            df, lookup_df, how, Salt() if will_broadcast(lookup_df) else self.salt
        )

    def shuffled(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like `lookup`, but force a shuffle hash join so that `lookup_df` is never broadcast."""
        return self._join(df, lookup_df.hint("shuffle_hash"), how, self.salt)

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, how: str, salt: Salt
    ) -> DataFrame:
        joined = salt.split(df).join(
            salt.replicate(lookup_df), [*self.keys, *salt.columns], how
        )
        return joined.drop(*salt.columns)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must have one row per key.

    If `lookup_df` is within the session's broadcast threshold, it is broadcast and needs no
    salting. Otherwise, detecting hot keys requires an extra scan of `df`.
    """
    return HotKeys(df, keys).lookup(df, lookup_df, how)
