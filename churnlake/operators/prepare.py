"""Feature preparation: text cells to numbers, empty columns out, columns aligned.

The steps mirror what a learner needs from a split of text columns:

* :func:`coerce_numeric` reads every non-label column as a DOUBLE (see
  :mod:`churnlake.functions.numbers`); the label stays an integer, last.
* :func:`present_counts` / :func:`kept_columns` decide on train alone which
  columns have at least one value (one aggregation over all columns).
* :func:`align_to_columns` gives another split exactly train's columns in
  train's order; a column the split lacks is 0.0, missing cells stay null.
* :func:`narrow_to_float32` rounds features to single precision.
* :func:`assemble_array` puts features into one ordered array beside the label.
* :func:`spread_rows` deals rows out evenly before work that is heavy per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake import config
from churnlake.functions.numbers import parse_number

# Columns that describe where a row came from rather than the customer.
NON_FEATURE_COLUMNS = ("snapshot_date", "loaded_at", "split", "row_num", "group_total", "source_file")

# Fewest rows that are worth a task of their own, and the most rows of one task.
LEAST_TASK_ROWS = 20_000
MOST_TASK_ROWS = 1_000_000


def even_tasks(rows: int, cores: int) -> int:
    """Tasks for ``rows`` rows: as many as keep all cores busy for the same
    time, fewer if there are few rows."""
    if rows < cores * LEAST_TASK_ROWS:
        return max(1, rows // LEAST_TASK_ROWS)
    return cores * math.ceil(rows / (cores * MOST_TASK_ROWS))


def spread_rows(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, with equally many in each task. A
    scan doesn't see to that: all rows of a date may lie in one row group, which
    one task reads. Few rows stay where they are."""
    tasks = even_tasks(rows, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks) if tasks > 1 else df


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def coerce_numeric(
    df: DataFrame,
    label: str = config.LABEL,
    drop: Sequence[str] = NON_FEATURE_COLUMNS,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """``passthrough`` columns unchanged, then every column except ``label``
    and ``drop`` as DOUBLE in input order, then the label. Numeric columns
    convert by value; text is parsed."""
    cols = [F.col(c) for c in passthrough]
    for field in df.schema.fields:
        name = field.name
        if name == label or name in drop or name in passthrough:
            continue
        if _is_numeric(field.dataType):
            cols.append(F.col(name).cast("double").alias(name))
        else:
            cols.append(parse_number(name).alias(name))
    if label in df.columns:
        cols.append(F.col(label))
    return df.select(*cols)


def feature_columns(df: DataFrame, label: str = config.LABEL) -> list[str]:
    return [c for c in df.columns if c != label]


def present_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, in the given order: whether it is kept and how many rows
    hold a value (not null, not NaN). One aggregation reads all columns."""
    wide = df.agg(
        *[
            F.count_if(F.col(c).isNotNull() & ~F.isnan(F.col(c))).alias(f"p{i}")
            for i, c in enumerate(columns)
        ]
    )
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    (F.col(f"p{i}") > 0).alias("kept"),
                    F.col(f"p{i}").alias("present"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(per_column.alias("c")).select("c.column", "c.kept", "c.present")


def kept_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns with at least one value, in the given order (one small row
    per column reaches the driver)."""
    flags = {r["column"]: r["kept"] for r in present_counts(df, columns).collect()}
    return [c for c in columns if flags[c]]


def align_to_columns(
    df: DataFrame,
    columns: Sequence[str],
    label: str | None = config.LABEL,
    fill: float = 0.0,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """``passthrough`` columns, then exactly ``columns`` in that order, then
    the label.

    A column ``df`` lacks becomes ``fill`` in every row; columns only ``df``
    has are dropped. The label is never filled: a frame without it raises.
    """
    present = set(df.columns)
    if label is not None and label not in present:
        raise ValueError(f"the label column {label!r} is missing; it is never filled")
    cols = [F.col(c) for c in passthrough]
    cols += [
        F.col(c) if c in present else F.lit(fill).cast("double").alias(c) for c in columns
    ]
    if label is not None:
        cols.append(F.col(label))
    return df.select(*cols)


def narrow_to_float32(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round ``columns`` to the nearest single-precision value (ties to even);
    nulls and infinities stay as they are. Other columns pass through."""
    wanted = set(columns)
    return df.select(
        *[F.col(c).cast("float").alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def assemble_array(
    df: DataFrame,
    columns: Sequence[str],
    label: str = config.LABEL,
    key: str | None = None,
    key_values: str | None = None,
    out: str = "features",
) -> DataFrame:
    """``[key,] features, label``: features is an ARRAY<DOUBLE> of ``columns``
    in order, missing values as null. ``key_values`` names the column to show
    as the key when the feature copy of the key was narrowed."""
    arr = F.array(*[F.col(c).cast("double") for c in columns]).alias(out)
    sel = []
    if key is not None:
        sel.append(F.col(key_values or key).alias(key))
    return df.select(*sel, arr, F.col(label).alias("label"))
