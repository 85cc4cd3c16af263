"""Stratified ordered split: 70/15/15 within each label class, in key order.

The split is not random. Within each class (and each extra group, such as a
snapshot date) rows are numbered 1..n by the order columns; with position r a
row is train when ``100 r <= 70 n``, validation when ``100 r <= 85 n`` and test
otherwise. Integer arithmetic keeps the cut exact for every n (``floor(0.7 n)``
on doubles is wrong at n = 90, 170, 180, ...). The last row of a class is
always test, and classes under four rows get no validation row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.numbers import parse_label
from churnlake.operators.ordering import ordered_positions, scratch_table


def with_label(df: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Replace the label text with its integer reading (null when unusable)."""
    return df.withColumn(label, parse_label(label))


def split_of(
    row_num: Column,
    group_total: Column,
    train_pct: int = config.TRAIN_PCT,
    train_plus_validation_pct: int = config.TRAIN_PLUS_VALIDATION_PCT,
) -> Column:
    """Split name of position ``row_num`` in a class of ``group_total`` rows."""
    return (
        F.when(row_num * 100 <= group_total * train_pct, F.lit("train"))
        .when(row_num * 100 <= group_total * train_plus_validation_pct, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def stratified_split(
    df: DataFrame,
    label: str = config.LABEL,
    order_cols: Sequence[str] = (config.KEY,),
    group_cols: Sequence[str] = (),
    train_pct: int = config.TRAIN_PCT,
    train_plus_validation_pct: int = config.TRAIN_PLUS_VALIDATION_PCT,
    split_col: str = "split",
) -> DataFrame:
    """Add ``row_num``, ``group_total`` and ``split`` to rows whose label is
    already an integer (see :func:`with_label`). Null labels are one class."""
    ranked = ordered_positions(df, [*group_cols, label], order_cols)
    return ranked.withColumn(
        split_col,
        split_of(F.col("row_num"), F.col("group_total"), train_pct, train_plus_validation_pct),
    )


def tag_splits(
    df: DataFrame,
    label: str = config.LABEL,
    order_cols: Sequence[str] = (config.KEY,),
    group_cols: Sequence[str] = (),
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` alone, with the counts of :func:`stratified_split`.

    Only the group and order columns are ranked. That gives the order values at
    which each class is cut, and whole rows get their split where they are
    scanned. Rows are moved only if their order value lies on both sides of a
    cut; those are numbered exactly. Columns named ``__cut_*`` are reserved.
    """
    groups, key = [*group_cols, label], F.struct(*order_cols)
    ranked = stratified_split(df.select(*groups, *order_cols), label, order_cols, group_cols)
    split = F.col("split")
    cuts = scratch_table(
        ranked.groupBy(*groups).agg(
            F.max(F.when(split == "train", key)).alias("__cut_train_to"),
            F.min(F.when(split != "train", key)).alias("__cut_rest_from"),
            F.max(F.when(split != "test", key)).alias("__cut_validation_to"),
            F.min(F.when(split == "test", key)).alias("__cut_test_from"),
        ),
        "split-cuts",
    )

    def tagged(rows: DataFrame) -> DataFrame:
        """``rows`` with their split, null where a cut runs through equal order values."""
        by_cut = (
            F.when(key <= F.col("__cut_train_to"), F.when(key == F.col("__cut_rest_from"), None).otherwise("train"))
            .when(key <= F.col("__cut_validation_to"), F.when(key == F.col("__cut_test_from"), None).otherwise("validation"))
            .otherwise("test")
        )
        return _join_null_safe(rows, cuts, groups).select(*[F.col(f"`{c}`") for c in rows.columns if c != split_col], by_cut.alias(split_col))

    whole = tagged(df)
    if cuts.where("__cut_train_to = __cut_rest_from OR __cut_validation_to = __cut_test_from").isEmpty():
        return whole
    same = [*groups, *order_cols]
    edges = scratch_table(
        tagged(ranked).where(F.col(split_col).isNull()).groupBy(*same)
        .agg((F.min("row_num") - 1).alias("__cut_before"), F.first("group_total").alias("__cut_total")),
        "split-edges",
    )
    equal = ordered_positions(whole.where(F.col(split_col).isNull()), same, [], row_num="__cut_row", group_total="__cut_rows")
    position = F.col("__cut_before") + F.col("__cut_row")
    numbered = _join_null_safe(equal, edges, same).withColumn(split_col, split_of(position, F.col("__cut_total")))
    return whole.where(F.col(split_col).isNotNull()).unionByName(numbered.select(*whole.columns))


def _join_null_safe(rows: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, null matching null; the keys of ``rows`` stay."""
    other = small.select(*[F.col(c).alias(f"__cut_key{keys.index(c)}") if c in keys else F.col(c) for c in small.columns])
    on = [rows[c].eqNullSafe(other[f"__cut_key{i}"]) for i, c in enumerate(keys)]
    return rows.join(other, on)
