"""A keyed Parquet table that stays readable when a write is interrupted or fails.

Plain Parquet does not support in-place merges. Every write therefore goes to a new directory under
`parts/`, and becomes visible only when a versioned commit file under `commits/` references it.
Nothing is overwritten or deleted. A table supports one writer at a time.

A large table that receives batch upserts is hash-partitioned into ranges on its first key column.
Key lookups and batch compaction then read only the affected partitions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.operators.sizing import scanned_bytes
from tastegrid.operators.skew import lookup
from tastegrid.operators.upsert import OUTCOMES, MergeRule, apply_in_order, upsert
from tastegrid.sources.filesystem import Folder
from tastegrid.sources.schemas import create_local_df
from tastegrid.workspace import materialize, scratch_path

# Maximum number of pending batches before they are compacted into the partitions.
MAX_PENDING_BATCHES = 8

# Target partition size on disk. A table is repartitioned once its partitions exceed four times this.
RANGE_BYTES = 32 << 20
MAX_RANGES = 1 << 20


@dataclass(frozen=True)
class Commit:
    """A committed write: each partition's directory (None if empty) and the pending batches."""

    version: int
    tag: str | None
    report: dict[str, Any]
    ranges: list[str | None]
    batches: list[str]
    schema: str
    rule: dict[str, list[str]]


class _CommitLog:
    """A table's append-only log of versioned commit files."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self._folder = Folder(spark, f"{table_path}/commits")
        self._newest = max(
            (int(name.split(".")[0]) for name in self._folder.names()), default=0
        )

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:010d}.json"

    def newest_first(self) -> Iterator[Commit]:
        version = self._newest
        while self._folder.has_file(self._file(version + 1)):
            version += 1
        self._newest = version
        while self._folder.has_file(self._file(version)):
            yield Commit(**json.loads(self._folder.read_text(self._file(version))))
            version -= 1

    def append(self, commit: Commit) -> None:
        self._folder.publish_text(
            self._file(commit.version), json.dumps(asdict(commit), indent=2)
        )


class StoredTable:
    """A versioned table at `path`. Before the first commit, reads return `initial`, if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        rule: MergeRule,
        initial: DataFrame | None = None,
    ) -> None:
        self.path = path
        self.rule = rule
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._spark = spark
        self._initial = initial
        self._log = _CommitLog(spark, path)
        self._parts = Folder(spark, f"{path}/parts")

    @classmethod
    def copy_of(cls, initial: DataFrame, path: str, rule: MergeRule) -> StoredTable:
        """Create a writable copy of `initial`. Its rows are copied on the first write."""
        return cls(initial.sparkSession, path, initial.schema, rule, initial)

    @classmethod
    def index(cls, df: DataFrame, key: str) -> StoredTable:
        """Create a scratch copy of the materialized `df` for repeated lookups by `key`."""
        table = cls.copy_of(df, scratch_path(df.sparkSession), MergeRule([key]))
        if scanned_bytes(df) > RANGE_BYTES:
            table.replace(df)
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table with the schema and merge rule of its latest commit."""
        latest = next(_CommitLog(spark, path).newest_first(), None)
        if latest is None:
            raise FileNotFoundError(f"No stored table at {path}")
        return cls(spark, path, latest.schema, MergeRule(**latest.rule))

    def latest(self) -> Commit | None:
        """Return the latest commit, if any."""
        return next(self._log.newest_first(), None)

    def find(self, tag: str) -> Commit | None:
        """Return the commit with `tag`, if any, so a restarted job can skip a completed step."""
        return next(
            (commit for commit in self._log.newest_first() if commit.tag == tag), None
        )

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read a snapshot as of `commit` (the latest by default), unaffected by later writes."""
        return self._merged(self._layers(commit or self.latest()))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df`, which must include the first key column."""
        commit = self.latest()
        layers = self._layers(
            commit, self._touched(commit, keys_df) if commit else None
        )
        matched_layers = [
            lookup(layer, keys_df, keys_df.columns, "left_semi") for layer in layers
        ]
        return self._merged(matched_layers).select(*self.schema.names)

    def upsert(self, df: DataFrame, tag: str | None = None, **report: Any) -> Commit:
        """Upsert `df` with a full table rewrite, adding the row count per outcome to `report`."""
        base = self.latest()
        observation = Observation()
        counts = (F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES)
        merged_df = upsert(self._merged(self._layers(base)), df, self.rule)
        part = self._write(merged_df.observe(observation, *counts))
        return self._commit(base, tag, [part], [], {**observation.get, **report})

    def upsert_batch(
        self, df: DataFrame, tag: str | None = None, **report: Any
    ) -> Commit:
        """Upsert a small batch of complete rows, one per key, without rewriting the table."""
        base = self.latest()
        if base is None and self._initial is None:
            return self._commit(base, tag, [self._write(df)], [], report)
        return self._add_batch(base, self._write(df), tag, report)

    def upsert_matching(
        self,
        df: DataFrame,
        keys_df: DataFrame | None,
        tag: str | None = None,
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ) -> DataFrame:
        """Upsert complete rows that match the distinct keys in `keys_df` (None matches all rows).

        Returns all matching table rows after the upsert, each with its `outcome`. If the upsert is
        written as an incremental batch, the result is materialized with `keep`.
        """
        base = self.latest()
        if base and keys_df is not None:
            existing_df = self.matching(keys_df)
            self._add_batch(base, batch := self._write(df), tag, {})
            return keep(upsert(existing_df, self._scan([batch]), self.rule))
        # A full rewrite is needed anyway, so store the outcomes alongside the rows.
        existing_df = self.read(base)
        match_flag = F.lit(True).alias("chosen")
        if keys_df is None:
            existing_df = existing_df.select("*", match_flag)
        else:
            existing_df = lookup(
                existing_df, keys_df.select("*", match_flag), keys_df.columns, "left"
            )
        part = self._write(upsert(existing_df, df, self.rule), "outcome", "chosen")
        self._commit(base, tag, [part], [], {})
        merged_df = self._scan(
            [part], f"{self.schema.toDDL()}, outcome string, chosen boolean"
        )
        return merged_df.where("chosen OR outcome = 'inserted'").drop("chosen")

    def replace(self, df: DataFrame, tag: str | None = None, **report: Any) -> Commit:
        """Replace the table's contents with `df`."""
        base = self.latest()
        return self._commit(base, tag, self._cut(df), [], report)

    def unused_parts(self) -> list[str]:
        """List directories left by earlier commits and failed writes, for retention cleanup."""
        latest = self.latest()
        folders = filter(None, [*latest.ranges, *latest.batches] if latest else [])
        referenced = {folder.partition("/")[0] for folder in folders}
        return [
            f"{self._parts.path}/{name}"
            for name in self._parts.names()
            if name not in referenced
        ]

    def _add_batch(
        self, base: Commit | None, part: str, tag: str | None, report: dict[str, Any]
    ) -> Commit:
        batches = [*(base.batches if base else []), part]
        if base and len(batches) <= MAX_PENDING_BATCHES:
            return self._commit(base, tag, base.ranges, batches, report)
        pending_batches = [self._scan([batch]) for batch in batches]
        return self._commit(base, tag, self._fold(base, pending_batches), [], report)

    def _range(self, n_partitions: int) -> Column:
        key = self.schema[self.rule.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key.name).cast(key.dataType)), F.lit(n_partitions)
        )

    def _touched(self, commit: Commit, keys_df: DataFrame) -> list[int]:
        if len(commit.ranges) == 1:
            return [0]
        return [
            row[0]
            for row in keys_df.select(self._range(len(commit.ranges)))
            .distinct()
            .collect()
        ]

    def _scan(
        self, folders: Sequence[str | None], schema: str | None = None
    ) -> DataFrame:
        paths = [f"{self._parts.path}/{folder}" for folder in folders if folder]
        reader = self._spark.read.schema(schema or self.schema)
        return reader.parquet(*paths) if paths else self._merged([])

    def _layers(
        self, commit: Commit | None, partition_ids: list[int] | None = None
    ) -> list[DataFrame]:
        """Return a scan of `partition_ids` (all by default), then one per pending batch."""
        if commit is None:
            return [] if self._initial is None else [self._initial]
        partitions = (
            commit.ranges
            if partition_ids is None
            else [commit.ranges[i] for i in partition_ids]
        )
        return [
            self._scan(partitions),
            *(self._scan([batch]) for batch in commit.batches),
        ]

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        if not layers:
            return create_local_df(self._spark, [], self.schema)
        return apply_in_order(layers, self.rule)

    def _fold(
        self, base: Commit | None, pending_batches: list[DataFrame]
    ) -> list[str | None]:
        """Compact `pending_batches` into the partitions. Unaffected ones keep their directories."""
        if base:
            affected_ids = self._touched(base, reduce(DataFrame.union, pending_batches))
            merged_df = self._merged(
                [self._layers(base, affected_ids)[0], *pending_batches]
            )
            # One large partition among several indicates a hot key, which repartitioning cannot fix.
            is_hot_key = len(affected_ids) == 1 < len(base.ranges)
            if is_hot_key or scanned_bytes(merged_df) <= 4 * RANGE_BYTES * max(
                len(affected_ids), 1
            ):
                compacted = self._cut(merged_df, len(base.ranges))
                return [new or old for new, old in zip(compacted, base.ranges)]
        return self._cut(self._merged([self._layers(base)[0], *pending_batches]))

    def _cut(self, df: DataFrame, n_partitions: int | None = None) -> list[str | None]:
        """Write `df` in hash partitions, deriving their number from the input size by default."""
        n_partitions = n_partitions or min(
            scanned_bytes(df) // RANGE_BYTES + 1, MAX_RANGES
        )
        if n_partitions == 1:
            return [self._write(df)]
        part = uuid.uuid4().hex
        folder = Folder(self._spark, f"{self._parts.path}/{part}")
        partitioned_df = self._typed(df).withColumn(
            "key_range", self._range(n_partitions)
        )
        partitioned_df.hint("rebalance", "key_range").write.partitionBy(
            "key_range"
        ).parquet(folder.path)
        partition_paths = {name: f"{part}/{name}" for name in folder.names()}
        return [partition_paths.get(f"key_range={i}") for i in range(n_partitions)]

    def _typed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        return df.select(*columns, *extra_cols)

    def _write(self, df: DataFrame, *extra_cols: str) -> str:
        part = uuid.uuid4().hex
        self._typed(df, *extra_cols).write.parquet(
            f"{self._parts.path}/{part}", compression="zstd"
        )
        return part

    def _commit(
        self,
        base: Commit | None,
        tag: str | None,
        partitions: list[str | None],
        batches: list[str],
        report: dict[str, Any],
    ) -> Commit:
        """Commit the version after `base`. Fails if a concurrent writer has already committed it."""
        version = base.version + 1 if base else 1
        rule = {name: list(columns) for name, columns in asdict(self.rule).items()}
        commit = Commit(
            version, tag, report, partitions, batches, self.schema.toDDL(), rule
        )
        self._log.append(commit)
        return commit
