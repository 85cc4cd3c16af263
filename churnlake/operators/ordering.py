"""Exact positions of rows within groups, without a window over a whole group.

``row_number()`` over ``Window.partitionBy(label)`` sends every row of a class
to one task; with a binary label that is two tasks on any cluster. The plan
here numbers rows exactly and keeps every task bounded, whatever the skew:

1. Range-partition the rows on ``(group, order, tiebreak)``. The tiebreak is a
   per-row id taken at the scan, so even a single group key or a single
   order value holding a third of all rows is cut across many partitions.
2. Sort within partitions and take ``spark_partition_id()`` and
   ``monotonically_increasing_id()``; inside one partition the latter counts
   up by one per row in sorted order.
3. Write that table as Parquet to the shared work folder. This cuts the
   lineage (a lost executor re-reads files), guarantees that both readers
   below see the same partitions (range bounds come from a sample and must
   not be drawn twice), and lets each reader load only the columns it needs.
4. Count rows per ``(partition, group)``. A group is contiguous in the range
   order, so this table has at most ``partitions + groups`` rows; its size is
   checked before it is broadcast, with a shuffled join beyond the limit.
5. ``row_num = offset of the slice in its group + seq - first seq + 1``.

Rows that are exact copies take consecutive positions; which copy takes which
does not change the multiset of output rows.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.session import workspace

# Slices tables up to this many rows are broadcast; larger ones are joined by
# a shuffle.
BROADCAST_ROW_LIMIT = 200_000

_PART = "__pos_part"
_SEQ = "__pos_seq"
_TIE = "__pos_tie"
_FIRST = "__pos_first"
_COUNT = "__pos_count"
_OFFSET = "__pos_offset"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = left[_PART] == right[_PART]
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def scratch_table(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it
    back: a lineage cut that keeps Parquet's column and partition pruning."""
    spark = df.sparkSession
    path = workspace(spark, "scratch", f"{label}-{uuid.uuid4().hex}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


@contextlib.contextmanager
def passing_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """As :func:`scratch_table`, for a block; the table is gone after it."""
    spark = df.sparkSession
    path = workspace(spark, "scratch", f"{label}-{uuid.uuid4().hex}")
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    row_num: str = "row_num",
    group_total: str = "group_total",
    num_partitions: int | None = None,
    unique_order: bool = False,
) -> DataFrame:
    """Add ``row_num`` (1..n within each group, in ``order_cols`` order) and
    ``group_total`` (n). Nulls in group columns form their own group; nulls in
    order columns sort first. ``unique_order=True`` skips the tiebreak column
    when the order columns already identify a row within its group.

    ``num_partitions`` fixes the number of range partitions; by default it is
    ``spark.sql.shuffle.partitions`` and adaptive execution may merge
    neighbouring ranges of small data.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    keys = group_cols + order_cols
    if not unique_order:
        df = df.withColumn(_TIE, F.monotonically_increasing_id())
        keys = keys + [_TIE]
    sort_keys = [F.col(k).asc_nulls_first() for k in keys]
    if num_partitions is None:
        ranged = df.repartitionByRange(*sort_keys)
    else:
        ranged = df.repartitionByRange(num_partitions, *sort_keys)
    ranged = (
        ranged.sortWithinPartitions(*sort_keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    if not unique_order:
        ranged = ranged.drop(_TIE)
    ranged = scratch_table(ranged, "positions")

    slices = ranged.groupBy(_PART, *group_cols).agg(
        F.min(_SEQ).alias(_FIRST), F.count(F.lit(1)).alias(_COUNT)
    )
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    before = by_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        _PART,
        *group_cols,
        _FIRST,
        F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET),
        F.sum(_COUNT).over(by_group).alias(group_total),
    )
    small = slices.limit(BROADCAST_ROW_LIMIT + 1).collect()
    if len(small) <= BROADCAST_ROW_LIMIT:
        slices = F.broadcast(spark.createDataFrame(small, schema=slices.schema))
    else:
        slices = scratch_table(slices, "slices")

    r = ranged.alias("r")
    s = slices.alias("s")
    joined = r.join(s, _null_safe_on(r, s, group_cols), "inner")
    out_cols = [F.col(f"r.{c}") for c in df.columns if c != _TIE]
    return joined.select(
        *out_cols,
        (F.col(f"s.{_OFFSET}") + F.col(f"r.{_SEQ}") - F.col(f"s.{_FIRST}") + 1).alias(row_num),
        F.col(f"s.{group_total}").alias(group_total),
    )
