"""Helpers for building DataFrames and comparing results."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from tastegrid.sources.schemas import SCHEMAS
from tests.tables import to_arrow


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_as_dict(df: DataFrame) -> dict:
    """Collect the last column into a dict keyed by the other columns. Keys must be unique."""
    rows = collect_sorted(df)
    values_by_key = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB over the input tables in `source_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and within float tolerance."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert len(actual) == len(expected)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-7, err_msg=name
        )


def root_mean_square(values: np.ndarray) -> float:
    """Return the root mean square of an array."""
    return float(np.sqrt(np.mean(np.square(values))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scales(plan: str) -> None:
    """Assert that the plan has no cross joins, nested loop joins or row-at-a-time Python UDFs."""
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
