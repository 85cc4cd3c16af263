"""Split folders: ``<base>/<split>/snapshot_date=<date>/*.parquet``.

Each split of each snapshot is one Parquet folder. ``snapshot_date`` lives only
in the folder name, so the files stay the same whatever root they are read
from, and a reader of ``<base>/<split>`` prunes dates by folder.

Replacing a snapshot overwrites its three leaf folders, including a split that
became empty: an empty DataFrame still writes a schema-only Parquet file, so the
old rows are gone and the folder reads back as empty. A single write
partitioned by split would leave such a folder untouched.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.session import join_path
from churnlake.sources.tables import date_literal


def split_folder(base: str, split: str, day: _dt.date | str | None = None) -> str:
    path = join_path(base, split)
    if day is not None:
        path = join_path(path, f"snapshot_date={_dt.date.fromisoformat(str(day)).isoformat()}")
    return path


def write_snapshot_splits(
    labelled: DataFrame,
    base: str,
    day: _dt.date | str,
    columns: Sequence[str],
    split_col: str = "split",
    splits: Iterable[str] = config.SPLITS,
) -> None:
    """Overwrite the three folders of one snapshot with ``labelled``'s rows.

    ``columns`` are the file columns (no ``snapshot_date``, no split column).
    Other dates' folders are not touched.
    """
    for name in splits:
        part = labelled.where(F.col(split_col) == F.lit(name)).select(*columns)
        part.write.mode("overwrite").parquet(split_folder(base, name, day))


def write_all_snapshot_splits(
    labelled: DataFrame,
    base: str,
    columns: Sequence[str],
    empty: Iterable[tuple[str, _dt.date]] = (),
    split_col: str = "split",
    date_col: str = "snapshot_date",
    splits: Iterable[str] = config.SPLITS,
) -> None:
    """Overwrite the folders of every date present in ``labelled``.

    One write per split, partitioned by date with dynamic overwrite, replaces
    exactly the dates that have rows; ``empty`` lists (split, date) pairs whose
    folder must be replaced by an empty one.
    """
    for name in splits:
        part = labelled.where(F.col(split_col) == F.lit(name)).select(*columns, date_col)
        (
            part.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(date_col)
            .parquet(join_path(base, name))
        )
    schema_only = labelled.select(*columns).limit(0)
    for name, day in empty:
        schema_only.write.mode("overwrite").parquet(split_folder(base, name, day))


def read_split(
    spark: SparkSession, base: str, split: str, day: _dt.date | str | None = None
) -> DataFrame:
    """Rows of one split, all dates or one date, with ``snapshot_date`` from
    the folder names. A date filter prunes the other folders before any file
    is opened."""
    root = split_folder(base, split)
    df = spark.read.option("basePath", root).parquet(root)
    if day is not None:
        df = df.where(F.col("snapshot_date") == date_literal(day))
    return df


def read_snapshot_split(
    spark: SparkSession, base: str, split: str, day: _dt.date | str
) -> DataFrame:
    """One split of one date, reading only that date's folder."""
    root = split_folder(base, split)
    leaf = split_folder(base, split, day)
    return spark.read.option("basePath", root).parquet(leaf)


def load_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.parquet`` files directly inside ``folder`` as one table.

    Other files and subfolders are ignored. A missing folder, or one without a
    Parquet file, raises instead of returning an empty table.
    """
    return spark.read.parquet(join_path(folder, "*.parquet"))


def union_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """All Parquet files of ``folder``, columns matched by name.

    Files may differ in columns; a column a file lacks is null in its rows.
    Duplicates are kept.
    """
    return spark.read.option("mergeSchema", "true").parquet(join_path(folder, "*.parquet"))
