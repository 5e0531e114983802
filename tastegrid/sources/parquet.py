"""Readers for input tables stored at `<folder>/<name>.parquet`, as a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.filesystem import Folder
from tastegrid.sources.schemas import SCHEMAS, check_schema


def _get_validated_path(spark: SparkSession, folder: str, name: str) -> str:
    """Validate the table's file schema and return its path.

    With an explicit schema, Spark would otherwise silently read a missing column as nulls.
    """
    path = f"{folder}/{name}.parquet"
    check_schema(spark.read.parquet(path).schema, SCHEMAS[name], path)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _get_validated_path(spark, folder, name)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _get_validated_path(spark, folder, name)
    if Folder(spark, folder).has_file(f"{name}.parquet"):
        # The streaming file source accepts a directory or glob, but not a single file path.
        path = f"{folder}/{{{name}.parquet}}"
    return reader.parquet(path)
