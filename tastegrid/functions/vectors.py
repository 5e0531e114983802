"""Arithmetic on array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.functions.batches import register_pickle_by_value, to_matrix

# Maximum number of unrolled terms before the generated method is too large for the JVM to compile.
_MAX_UNROLLED_LENGTH = 16


def _rowwise_dot(left: pa.Array, right: pa.Array) -> pa.Array:
    valid_mask = np.asarray(left.is_valid()) & np.asarray(right.is_valid())
    dot_products = np.zeros(len(left))
    if valid_mask.any():
        a, b = (
            to_matrix(vectors.filter(valid_mask), dtype=None)
            for vectors in (left, right)
        )
        dot_products[valid_mask] = np.einsum("ij,ij->i", a, b, dtype=np.float64)
    return pa.array(dot_products, mask=~valid_mask)


def dot(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two array columns of the given length.

    Short vectors are unrolled into a SQL expression that supports codegen. Long vectors use a NumPy
    Arrow UDF, which is about twice as fast as Spark's interpreted `aggregate` over an array.
    """
    if length > _MAX_UNROLLED_LENGTH:
        return F.arrow_udf(_rowwise_dot, "double")(left, right)
    terms = (f"double(get({left}, {i})) * get({right}, {i})" for i in range(length))
    return F.expr(" + ".join(terms) or "0D")


register_pickle_by_value(__name__)
