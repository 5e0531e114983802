"""Upserts: new keys are inserted, existing keys are updated, and nothing is deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("inserted", "overwritten", "kept")


@dataclass(frozen=True)
class MergeRule:
    """Rules for merging a row into an existing row with the same `keys`.

    The `overwrite` columns take the latest value, even if it is null, and the `add` columns are
    summed. All other columns keep their originally inserted value. Key matching is null-safe.
    """

    keys: Sequence[str]
    overwrite: Sequence[str] = ()
    add: Sequence[str] = ()

    def aggregates(self, columns: Sequence[str], order_by: str) -> list[Column]:
        """Return one aggregate per non-key column, merging rows in ascending `order_by` order."""
        missing = {*self.keys, *self.overwrite, *self.add} - set(columns)
        if missing:
            raise ValueError(f"Not columns of the table: {', '.join(sorted(missing))}")

        def merge_column(name: str) -> Column:
            if name in self.add:
                return F.sum(name)
            return (
                F.max_by(name, order_by)
                if name in self.overwrite
                else F.min_by(name, order_by)
            )

        return [
            merge_column(name).alias(name) for name in columns if name not in self.keys
        ]


def has_non_null_keys(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(lambda a, b: a & b, map(F.isnotnull, keys))


def _union_with_precedence(tables: Sequence[DataFrame]) -> DataFrame:
    tagged = [
        table.withColumn("_layer", F.lit(index)) for index, table in enumerate(tables)
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def collapse_changes(changes: DataFrame, rule: MergeRule, order_by: str) -> DataFrame:
    """Compact a change feed to one row per key, equivalent to applying its changes in order."""
    columns = [name for name in changes.columns if name != order_by]
    return (
        changes.groupBy(*rule.keys)
        .agg(*rule.aggregates(columns, order_by))
        .select(*columns)
    )


def apply_in_order(tables: Sequence[DataFrame], rule: MergeRule) -> DataFrame:
    """Upsert the remaining tables into the first, in order, using a single shuffle."""
    return (
        tables[0]
        if len(tables) == 1
        else collapse_changes(_union_with_precedence(tables), rule, "_layer")
    )


def upsert(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge `source` into `target`, and label each key with an `outcome` from `OUTCOMES`.

    Columns missing from `source` are inserted as null. Duplicate source keys fail the job because
    their precedence is ambiguous; deduplicate them first with `collapse_changes`.
    """
    missing = {*rule.keys, *rule.overwrite, *rule.add} - set(source.columns)
    if missing:
        raise ValueError(f"Not columns of the source: {', '.join(sorted(missing))}")
    source_count = F.sum("_layer")
    duplicate_key_message = F.concat(
        F.lit("Repeated source key "), F.concat_ws(", ", *rule.keys)
    )
    outcome = (
        F.when(source_count == 0, "kept")
        .when(F.min("_layer") == 0, "overwritten")
        .otherwise("inserted")
    )
    merged = (
        _union_with_precedence([target, source])
        .groupBy(*rule.keys)
        .agg(
            *rule.aggregates(target.columns, "_layer"),
            outcome.alias("outcome"),
            source_count.alias("_offered"),
        )
        .where(F.assert_true(F.col("_offered") <= 1, duplicate_key_message).isNull())
    )
    return merged.select(*target.columns, "outcome")
