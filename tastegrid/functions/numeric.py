"""Numeric expressions with explicit handling of null, NaN and floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point error in sums that are mathematically zero.
EPSILON = 1e-9


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sql_double(value: float) -> str:
    """Format a number as an exact SQL double literal."""
    return f"double('{float(value)!r}')"


def is_finite(value: Column | str) -> Column:
    """Check that `value` is not null, NaN or infinite."""
    value = _column(value)
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def is_missing(value: Column | str) -> Column:
    """Check whether `value` is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def squared(value: Column) -> Column:
    """Square `value` by multiplication, which is much cheaper than Spark's `pow`."""
    return value * value


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to [low, high]. It must not be null or NaN, or Spark returns a bound."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def snap_to_zero(value: Column) -> Column:
    """Set values within `EPSILON` of zero to 0, so rounding error cannot affect sign checks."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def to_percent(correlation: Column) -> Column:
    """Scale a correlation to the stored range of -100 to 100."""
    return snap_to_zero(correlation * 100)


def rmse(predicted: Column | str, actual: Column | str = "rating") -> Column:
    """Aggregate: root mean squared error over rows where both values are non-null."""
    return F.sqrt(F.avg(squared(_column(predicted) - _column(actual))))


def total(value: Column | str) -> Column:
    """Aggregate: sum of `value`, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
