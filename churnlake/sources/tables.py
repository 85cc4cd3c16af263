"""Reading the source tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers
return lazy DataFrames, so filters and column selections made by the jobs
reach the Parquet scan (row-group pruning, column pruning).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.session import join_path


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def date_literal(day: _dt.date | str) -> Column:
    """A DATE literal from a date or an ISO text."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day)


def snapshots(spark: SparkSession, folder: str, day: _dt.date | str | None = None) -> DataFrame:
    """Rows of ``churn_snapshots``; only those of ``day`` when given.

    The date filter is a plain comparison on the column, so Parquet row-group
    statistics (and partition folders, for a partitioned copy) skip other dates.
    """
    df = read_table(spark, folder, "churn_snapshots")
    if day is not None:
        df = df.where(F.col("snapshot_date") == date_literal(day))
    return df
