"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the planner its true size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tastegrid.sources.filesystem import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    # A driver-local directory is only safe in single-process local mode.
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastegrid-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/tastegrid-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write tables materialized inside the block to a temporary directory, deleted on exit.

    Yields a `keep` function that materializes a table in the outer scope, so it survives cleanup.
    """
    folder = Folder(spark, new_folder(spark, "scratch"))
    outer_context = copy_context()
    token = _scope.set(folder.path)
    try:
        with folder.temporary():
            yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scope.reset(token)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table, inside the active scratch scope if any."""
    scope_dir = _scope.get()
    return (
        f"{scope_dir}/{uuid.uuid4().hex}" if scope_dir else new_folder(spark, "table")
    )


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to Parquet and read the result back, using the `reader` session if given."""
    spark = reader or rows.sparkSession
    path = scratch_path(spark)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, key: str, n_buckets: int, **options: str
) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so that grouping by the key avoids a shuffle."""
    spark = rows.sparkSession
    table_name = f"tastegrid_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(n_buckets, key)
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark), **options)
    # Bucketing requires a catalog entry. The files and the plan remain valid after it is dropped.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


class BucketedTableSet:
    """Named tables bucketed identically by `key`, whose union can be grouped without a shuffle.

    They are stored in a new directory in the current scratch scope. Missing columns read as null.
    """

    def __init__(self, spark: SparkSession, key: str, n_buckets: int = 1) -> None:
        self.spark, self.buckets = spark, n_buckets
        self._key, self._path = key, scratch_path(spark)
        self._schemas: dict[str, StructType] = {}
        self._table: DataFrame | None = None

    def add(self, name: str, rows: DataFrame) -> None:
        """Add a table. Partition `rows` to match the buckets, or each task writes many files."""
        table_name = f"tastegrid_{uuid.uuid4().hex}"
        path = f"{self._path}/{name}"
        rows.write.bucketBy(self.buckets, self._key).saveAsTable(
            table_name, "parquet", path=path
        )
        self.spark.sql(f"DROP TABLE {table_name}")
        self._schemas[name], self._table = rows.schema.toNullable(), None

    def drop(self, name: str) -> None:
        """Delete a table written by `add`. This invalidates earlier results of `read`."""
        del self._schemas[name]
        self._table = None
        Folder(self.spark, self._path).remove(name)

    def read(self) -> DataFrame:
        """Read all tables as a single bucketed DataFrame."""
        if self._table is None:
            fields = {
                field.name: field
                for schema in self._schemas.values()
                for field in schema
            }
            table_name = f"tastegrid_{uuid.uuid4().hex}"
            escaped_path = self._path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table_name} ({StructType(list(fields.values())).toDDL()}) USING parquet"
                f" OPTIONS (path '{escaped_path}', recursiveFileLookup true)"
                f" CLUSTERED BY ({self._key}) INTO {self.buckets} BUCKETS"
            )
            self._table = self.spark.table(table_name)
            self.spark.sql(f"DROP TABLE {table_name}")
        return self._table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute table-level aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get
