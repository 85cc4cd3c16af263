"""Split folders as a catalogued dataset: registration and reads.

``register_split_tables`` writes every snapshot's splits and declares them
in the catalog; ``load_split_files`` and ``select_split_snapshot`` read one
split back by folder or by date with partition pruning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.plans import split_jobs
from churnlake.plans.sql_parts import split_rows_cte
from churnlake.session import workspace
from churnlake.sources import catalog, split_store
from churnlake.sources.tables import read_table

# Columns of a split file, as read back from its folder.
FILE_COLUMNS = split_jobs.SPLIT_FILE_COLUMNS
# Columns of one split read by date.
DATED_COLUMNS = [*config.ATTRIBUTES, config.NOTE, config.LABEL, "snapshot_date", "loaded_at", config.KEY]


def catalog_base(spark: SparkSession) -> str:
    """The split folders the catalog tables point to (one per work folder)."""
    return workspace(spark, "catalog", "splits")


def register_split_tables(
    spark: SparkSession,
    sf_dir: str,
    base: str | None = None,
    database: str = config.DATABASE,
) -> DataFrame:
    """Split every snapshot, declare database and split tables over the
    folders, and report rows per table and date as read through the catalog."""
    base = base or catalog_base(spark)
    split_jobs.backfill_snapshot_splits(spark, sf_dir, base=base).count()
    dates = read_table(spark, sf_dir, "churn_snapshots").select("snapshot_date").distinct()
    return declare_split_tables(spark, base, database).join(dates, "snapshot_date", "left_semi").select(
        "table_name", "snapshot_date", "row_count"
    )


def declare_split_tables(spark: SparkSession, base: str, database: str) -> DataFrame:
    """Declare database and split tables over written folders; rows per table
    and date as read through the catalog."""
    catalog.create_database(spark, database, config.DATABASE_COMMENT)
    parts = []
    for name in config.SPLITS:
        schema = split_store.read_split(spark, base, name).schema
        catalog.register_partitioned_table(spark, database, name, split_store.split_folder(base, name), schema)
        parts.append(
            spark.table(f"{database}.{name}")
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "snapshot_date", "row_count")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


REGISTER_SPLIT_TABLES_SQL = f"""
WITH s AS (
  SELECT snapshot_date, customer_id, {split_jobs.LABEL_SQL} AS churn FROM churn_snapshots),
r AS (
  SELECT snapshot_date,
    CASE WHEN 100 * row_number() OVER w <= 70 * count(*) OVER v THEN 'train'
         WHEN 100 * row_number() OVER w <= 85 * count(*) OVER v THEN 'validation'
         ELSE 'test' END AS table_name
  FROM s
  WINDOW w AS (PARTITION BY snapshot_date, churn ORDER BY customer_id),
         v AS (PARTITION BY snapshot_date, churn))
SELECT table_name, snapshot_date, CAST(count(*) AS BIGINT) AS row_count FROM r GROUP BY ALL
"""


def load_split_files(
    spark: SparkSession,
    sf_dir: str,
    split: str = "train",
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    base: str | None = None,
) -> DataFrame:
    """Write one snapshot's splits, then load every Parquet file directly in
    one split's folder; a folder without Parquet files raises."""
    base = base or split_jobs.default_split_base(spark, sf_dir)
    split_jobs.split_snapshot(spark, sf_dir, snapshot_date, base=base).count()
    folder = split_store.split_folder(base, split, snapshot_date)
    return split_store.load_split_files(spark, folder).select(*FILE_COLUMNS)


LOAD_SPLIT_FILES_SQL = f"""
WITH {split_rows_cte()}
SELECT {", ".join(FILE_COLUMNS)} FROM split_rows WHERE split = 'train'
"""


def select_split_snapshot(
    spark: SparkSession,
    sf_dir: str,
    split: str = "train",
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    base: str | None = None,
) -> DataFrame:
    """Write every snapshot's splits, then read one split of one date from the
    split's root folder; the date filter prunes all other date folders."""
    base = base or split_jobs.default_split_base(spark, sf_dir)
    split_jobs.backfill_snapshot_splits(spark, sf_dir, base=base).count()
    return split_store.read_split(spark, base, split, snapshot_date).select(*DATED_COLUMNS)


SELECT_SPLIT_SNAPSHOT_SQL = f"""
WITH {split_rows_cte()}
SELECT {", ".join(DATED_COLUMNS)} FROM split_rows WHERE split = 'train'
"""
