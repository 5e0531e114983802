"""Ranking and row numbering without shuffling a whole group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.workspace import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a one-based `rank`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def descending_score_order(
    score_col: str, decimals: int, tiebreaker_col: str
) -> list[Column]:
    """Return descending sort keys, rounding scores so that floating-point noise counts as a tie."""
    # Gives the same order as Spark's `round`, which is slow because it converts to decimal.
    return [
        F.floor(F.col(score_col) * 10.0**decimals + 0.5).desc(),
        F.col(tiebreaker_col),
    ]


def hash_sample(
    df: DataFrame, key: str, size: int, n_rows: int, seed: str
) -> DataFrame:
    """Sample `size` of the `n_rows` rows in `df`, by lowest hash of the unique `key` and `seed`.

    A threshold filter runs first, so the task that applies the limit sees about `2 * size` rows.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / float(
        1 << 53
    )
    return (
        df.where(hash_fraction * n_rows < 2 * size + 50)
        .orderBy(hash_fraction)
        .limit(size)
    )


def row_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return F.monotonically_increasing_id() % (1 << _ROW_BITS)


def row_chunk_id(chunk_size: int) -> Column:
    """Return a unique id for each chunk of up to `chunk_size` consecutive rows in a partition."""
    partition_offset = F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)
    return partition_offset + F.floor(row_in_partition() / chunk_size)


def dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Map the distinct `key` values to 0, 1, 2, ... in ascending order, as the int `index_col`.

    Each range partition numbers its own values; only the partition sizes are collected.
    """
    ordered = df.select(key).distinct().orderBy(key)
    numbered = materialize(
        ordered.withColumns(
            {"part": F.spark_partition_id(), "position": row_in_partition()}
        )
    )
    sizes = dict(numbered.groupBy("part").count().collect())
    if sum(sizes.values()) > 2**31:
        raise OverflowError(f"{key} has more distinct values than an int can number")
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    index = F.get(F.lit(list(offsets)), "part") + F.col("position")
    return numbered.select(key, index.cast("int").alias(index_col))
