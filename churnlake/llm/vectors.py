"""Embedding columns as arrays of integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_vector(vector: Column, dimensions: int, scale: int, add: int = 0, limit: int = 1 << 26) -> Column:
    """``floor(scale * x) + add`` of every component; null unless the vector has
    ``dimensions`` components, all finite. Values beyond ``limit`` count as the
    limit, so that squared distances fit in 64 bits."""
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(limit))), F.lit(float(-limit)))) + F.lit(add))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) == dimensions) & finite, whole)


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A column of vectors without nulls as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dimensions)
