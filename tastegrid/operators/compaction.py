"""Profile numeric columns, fill missing values with sentinels, and downcast types.

Filling and downcasting change values or types, so no job applies them automatically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tastegrid.functions.numeric import is_finite, is_missing

# Bit widths of the signed integer types, from narrowest to widest.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT_TYPES = ("float", "double")


def numeric_columns(df: DataFrame) -> dict[str, str]:
    """Map each integer or floating-point column name to its data type."""
    return {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in (*INTEGER_BITS, *FLOAT_TYPES)
    }


def _aggregate_numeric_columns(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Compute `metrics` in a single scan, returning one row per numeric column.

    Each metric is a SQL aggregate template that can use `{column}`, `{value}` (the column cast to
    double) or `{finite}` (that double, with NaN and infinities replaced by null).
    """
    column_stats = []
    for name in numeric_columns(df):
        value = f"double(`{name}`)"
        finite = f"if(abs({value}) < double('inf'), {value}, NULL)"
        placeholders = {"column": f"`{name}`", "value": value, "finite": finite}
        fields = (
            F.expr(f"{sql.format(**placeholders)} AS {alias}")
            for alias, sql in metrics.items()
        )
        column_stats.append(F.struct(F.lit(name).alias("column_name"), *fields))
    if not column_stats:
        raise ValueError("The table has no numeric column")
    return df.agg(F.array(*column_stats).alias("rows")).select(F.inline("rows"))


def profile_numeric(df: DataFrame) -> DataFrame:
    """Profile each numeric column.

    Reports missing and infinite counts, the finite range, and whether all finite values are integral.
    """
    metrics = {
        "n_rows": "count(*)",
        "n_missing": "count_if({value} IS NULL OR isnan({value}))",
        "n_infinite": "count_if(abs({value}) = double('inf'))",
        "min_value": "min({finite})",
        "max_value": "max({finite})",
        "all_whole": "count_if({finite} <> rint({finite})) = 0",
    }
    return _aggregate_numeric_columns(df, metrics)


def describe_types(df: DataFrame) -> DataFrame:
    """Return each numeric column's `type`, and the count and range of its non-null values."""
    metrics = {
        "type": "typeof(min({column}))",
        "n_values": "count({value})",
        "min_value": "min({value})",
        "max_value": "max({value})",
    }
    return _aggregate_numeric_columns(df, metrics)


def fill_below_min(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with a sentinel: the column's smallest finite value minus 1.

    A column is left unchanged if it has no finite value or its type cannot hold the sentinel.
    """
    dtypes = numeric_columns(df)
    columns = list(dtypes if columns is None else columns)
    if not columns:
        return df
    min_values = df.agg(
        *(F.min(F.when(is_finite(name), F.col(name))) for name in columns)
    ).first()
    filled = {}
    for name, min_value in zip(columns, min_values):
        if min_value is not None:
            sentinel = F.try_subtract(F.lit(min_value).cast(dtypes[name]), F.lit(1))
            sentinel = sentinel.try_cast(dtypes[name])
            filled[name] = F.when(is_missing(name), sentinel).otherwise(F.col(name))
    return df.withColumns(filled)


def _narrowest_type(profile: Row, dtype: str) -> str:
    if profile.n_infinite or not profile.all_whole:
        return "float"
    low = profile.min_value or 0
    high = profile.max_value or 0
    for candidate, bits in INTEGER_BITS.items():
        # The range was computed in doubles, where the maximum bigint rounds up and appears to overflow.
        if candidate == dtype or (-(2 ** (bits - 1)) <= low and high < 2 ** (bits - 1)):
            return candidate
    return "float"


def narrow_types(df: DataFrame) -> DataFrame:
    """Downcast integral columns to the narrowest integer type, and other numbers to 32-bit floats.

    NaN becomes null. Integer values are preserved exactly; fractional values lose precision.
    """
    dtypes = numeric_columns(df)
    downcast_columns = {}
    for profile in profile_numeric(df).collect() if dtypes else []:
        name = profile.column_name
        non_missing = F.when(~is_missing(name), F.col(name))
        downcast_columns[name] = non_missing.cast(
            _narrowest_type(profile, dtypes[name])
        )
    return df.withColumns(downcast_columns)
