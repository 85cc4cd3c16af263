"""ROC AUC of a score against a 0/1 label, exact or binned.

Exact AUC is the share of (label-1, label-0) pairs in which the 1 scores
higher, a tie counting one half. Rows are first counted per distinct score s;
with ``pos(s)`` and ``neg(s)`` its class counts, ``below(s)`` the negatives
with a lower score, and P, N the class totals:

    2U = sum_s pos(s) (2 below(s) + neg(s))
    AUC = U / (P N)

All sums are exact DECIMAL(38,0) integers, so the result does not drift with
the row count.

Only distinct scores are shuffled. They are range-partitioned by group and
score, so a large group is cut across tasks: each task takes running sums over
its own range, and a table of one row per range and group adds the negatives
of the ranges before it. :func:`binned_auc` trades exactness for one
aggregation into equal-frequency bins; its error is at most half the largest
share of negatives that falls into one bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _is_usable(score: str, label: str) -> Column:
    return F.col(score).isNotNull() & ~F.isnan(F.col(score)) & F.col(label).isin(0, 1)


def exact_auc(
    df: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``group..., positives, negatives, auc`` per group (one row when no
    group). Rows with a null or NaN score or a label other than 0/1 are left
    out; ``auc`` is null when a class is empty."""
    group_cols = list(group_cols)
    usable = _is_usable(score, label)
    # Unusable rows stay as rows without counts, so every group is reported.
    per_score = (
        df.select(*group_cols, F.when(usable, F.col(score)).alias("__score"), F.when(usable, F.col(label)).alias("__label"))
        .groupBy(*group_cols, "__score")
        .agg(F.count_if(F.col("__label") == 1).cast(_DEC).alias("pos"), F.count_if(F.col("__label") == 0).cast(_DEC).alias("neg"))
    )
    ranged = per_score.repartitionByRange(*group_cols, "__score").withColumn("__part", F.spark_partition_id())
    within = Window.partitionBy("__part", *group_cols).orderBy("__score").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        ranged.withColumn("below", F.coalesce(F.sum("neg").over(within), F.lit(0)).cast(_DEC))
        .groupBy("__part", *group_cols)
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(F.col("pos") * (F.col("below") * 2 + F.col("neg"))).alias("two_u"))
    )
    earlier = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("neg").over(earlier), F.lit(0)).cast(_DEC)
    sums = (
        slices.withColumn("before", before)
        .groupBy(*group_cols)
        .agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("two_u") + F.col("pos") * F.col("before") * 2).alias("two_u"))
    )
    return _finish(sums, group_cols, F.col("two_u").cast("double") / 2)


def _no_rows(df: DataFrame, group_cols: list[str], *others: str) -> DataFrame:
    """A row of zeros per group, so groups without usable rows are reported."""
    zero = F.lit(0).cast(_DEC)
    return df.select(*group_cols).distinct().select(*group_cols, *[zero.alias(c) for c in (*others, "pos", "neg")])


def _finish(sums: DataFrame, group_cols: list[str], u: Column) -> DataFrame:
    p = F.col("P").cast("double")
    n = F.col("N").cast("double")
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), u / (p * n))
    return sums.select(
        *group_cols,
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"),
        auc.alias("auc"),
    )


def _quantile_cuts(df: DataFrame, score: str, bins: int) -> list[float]:
    probs = [i / bins for i in range(1, bins)]
    cuts = df.approxQuantile(score, probs, 1.0 / (4 * bins))
    out: list[float] = []
    for c in cuts:
        if not out or c > out[-1]:
            out.append(c)
    return out


def binned_auc(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: Sequence[str] = (),
    bins: int = 1000,
) -> DataFrame:
    """AUC with scores grouped into ``bins`` equal-frequency bins.

    Pairs in different bins are ordered exactly; pairs in one bin count one
    half, as ties do. The bin cuts come from one distributed quantile sketch
    (``bins - 1`` numbers reach the driver); the per-bin table has at most
    ``groups x bins`` rows. positives and negatives are exact.
    """
    group_cols = list(group_cols)
    rows = df.where(_is_usable(score, label)).select(*group_cols, score, label)
    cuts = [c for c in _quantile_cuts(rows, score, bins) if c not in (float("-inf"), float("inf"))]
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    binned = Bucketizer(splits=splits, inputCol=score, outputCol="bin").transform(
        rows.withColumn(score, F.col(score).cast("double"))
    )
    per_bin = binned.groupBy(*group_cols, "bin").agg(
        F.count_if(F.col(label) == 1).cast(_DEC).alias("pos"),
        F.count_if(F.col(label) == 0).cast(_DEC).alias("neg"),
    )
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy("bin")
    below = F.coalesce(F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per_bin = per_bin.withColumn("neg_below", below.cast(_DEC))
    per_bin = per_bin.select(*group_cols, "pos", "neg", "neg_below").unionByName(_no_rows(df, group_cols, "neg_below"))
    sums = per_bin.groupBy(*group_cols).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * F.col("neg_below") * 2 + F.col("pos") * F.col("neg")).alias("two_u"),
    )
    return _finish(sums, group_cols, F.col("two_u").cast("double") / 2)
