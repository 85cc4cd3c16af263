"""Data-quality profiles of the base table: labels, class sizes, missing cells.

All of them are single-pass aggregations with map-side partial aggregation, so
a hot snapshot date or a hot label only grows the partial counts, never one
task's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.numbers import is_infinity_text, is_junk, parse_label, parse_number


def label_mapping(df: DataFrame, label: str = config.LABEL) -> DataFrame:
    """One row per distinct label text (null included): the text, the integer
    label it reads as, and how many rows carry it."""
    counts = df.groupBy(F.col(label).alias("churn_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "churn_text", parse_label("churn_text").alias("label"), "rows"
    )


def class_sizes(
    df: DataFrame, label: str = config.LABEL, date_col: str = "snapshot_date"
) -> DataFrame:
    """Rows per (date, label class) and the class's share of its date."""
    counts = df.groupBy(date_col, parse_label(label).alias(label)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_date = Window.partitionBy(date_col)
    return counts.select(
        date_col,
        label,
        "rows",
        (F.col("rows") / F.sum("rows").over(per_date)).alias("share"),
    )


def label_quality(
    df: DataFrame,
    label: str = config.LABEL,
    date_col: str = "snapshot_date",
    key: str = config.KEY,
) -> DataFrame:
    """Per date: rows, zeros, ones, unusable labels, other numbers (however
    large), customers."""
    lab, number = parse_label(label), parse_number(label, allow_infinity=False)
    return df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab == 0).alias("zeros"),
        F.count_if(lab == 1).alias("ones"),
        F.count_if(number.isNull()).alias("null_labels"),
        F.count_if(number.isNotNull() & ~F.coalesce(lab.isin(0, 1), F.lit(False))).alias("other_labels"),
        F.count_distinct(key).alias("distinct_customers"),
    )


def missing_profile(
    df: DataFrame, columns: Sequence[str], group_col: str = "split"
) -> DataFrame:
    """Per group and column: rows, missing cells (null or not a number),
    infinite cells and junk cells (non-empty text that is not a number).

    One aggregation computes every column's counters; the wide result row is
    then unpivoted, so the data is read once however many columns there are.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        num = parse_number(c)
        aggs += [
            F.count_if(num.isNull()).alias(f"{c}__missing"),
            F.count_if(num.isNotNull() & is_infinity_text(c)).alias(f"{c}__infinite"),
            F.count_if(is_junk(c)).alias(f"{c}__junk"),
        ]
    wide = df.groupBy(group_col).agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__missing").alias("missing"),
                    F.col(f"{c}__infinite").alias("infinite"),
                    F.col(f"{c}__junk").alias("junk"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(group_col, "rows", per_column.alias("m")).select(
        group_col, "m.column", "rows", "m.missing", "m.infinite", "m.junk"
    )


def label_drift(
    df: DataFrame, label: str = config.LABEL, date_col: str = "snapshot_date"
) -> DataFrame:
    """Per date: rows, rows with a usable 0/1 label, the churn rate among
    them, and its change against the previous date.

    The per-date counts are one aggregation; the comparison with the previous
    date is a window over that small table (one row per date).
    """
    lab = parse_label(label)
    per_date = df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab.isin(0, 1)).alias("labelled"),
        F.count_if(lab == 1).alias("ones"),
    )
    rate = F.when(F.col("labelled") > 0, F.col("ones") / F.col("labelled"))
    by_date = Window.orderBy(date_col)
    with_rate = per_date.select(date_col, "rows", "labelled", rate.alias("churn_rate"))
    previous = F.lag("churn_rate").over(by_date)
    return with_rate.select(
        date_col,
        "rows",
        "labelled",
        "churn_rate",
        previous.alias("previous_rate"),
        (F.col("churn_rate") - previous).alias("change"),
    )


def late_landing(
    df: DataFrame, late_after_days: int = 4, date_col: str = "snapshot_date", loaded_col: str = "loaded_at"
) -> DataFrame:
    """Per date: rows, rows that landed more than ``late_after_days`` days
    after the snapshot date, and the largest delay in days."""
    delay = F.datediff(F.to_date(F.col(loaded_col)), F.col(date_col))
    return df.groupBy(date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


def segment_errors(
    scored: DataFrame, segments: dict[str, str], label: str, probability: str = "probability", threshold: float = 0.5
) -> DataFrame:
    """Error rates of a 0/1 prediction (``probability > threshold``) for every
    value of some columns, given as {reported name: column of doubles}. A rate
    is null where no row has the label that it is a share of."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("attribute"), F.col(c).alias("segment")) for n, c in segments.items()]))
    called = (F.col(probability) > threshold).cast("double")
    return (
        scored.select(pairs.alias("s"), F.col(label).alias("label"), F.col(probability).alias("p"), called.alias("called"))
        .groupBy("s.attribute", "s.segment")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("label") == 1).alias("churners"),
            F.avg("p").alias("mean_probability"),
            F.avg(F.when(F.col("label") == 0, F.col("called"))).alias("false_positive_rate"),
            F.avg(F.when(F.col("label") == 1, 1 - F.col("called"))).alias("false_negative_rate"),
        )
    )
