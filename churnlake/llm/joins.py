"""Joins whose smaller side is broadcast only after it was measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20


def join_small(left: DataFrame, right: DataFrame, key: str, how: str = "inner", size: Column | None = None) -> DataFrame:
    """Join on ``key``, null matching null. ``right`` should be a stored table
    of a few numbers per row; ``size`` tells the bytes of a row beyond those.
    It is measured first and broadcast up to ``BROADCAST_BYTES``; beyond that
    both sides are shuffled and adaptive execution splits skewed keys. The key
    appears once in the result."""
    row = F.lit(32) if size is None else F.lit(32) + size
    if (right.agg(F.sum(row)).first()[0] or 0) <= BROADCAST_BYTES:
        right = F.broadcast(right)
    other = right.withColumnRenamed(key, "__key")
    joined = left.join(other, left[key].eqNullSafe(other["__key"]), how)
    return joined if how in ("left_semi", "left_anti") else joined.drop("__key")
