"""Jobs over the base table: label checks, class sizes and the stratified split.

Each job takes a Spark session and the folder holding the source tables, and
returns a DataFrame; jobs that write folders put them under the session's
shared work folder (see :mod:`churnlake.session`) unless given a base path.

The SQL constants state each job's result in plain SQL over the source
tables; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.operators import profiles
from churnlake.operators.split import stratified_split, tag_splits, with_label
from churnlake.plans.sql_parts import number_sql
from churnlake.session import source_key, workspace
from churnlake.sources import split_store
from churnlake.sources.tables import snapshots

# Columns of a split row, in output order, and the subset stored in the files.
SPLIT_ROW_COLUMNS = [
    *config.ATTRIBUTES, config.NOTE, config.LABEL, "snapshot_date", "loaded_at", config.KEY, "split",
]
SPLIT_FILE_COLUMNS = [*config.ATTRIBUTES, config.NOTE, config.LABEL, "loaded_at", config.KEY]

# DuckDB text of the label rule: a trimmed numeral, truncated toward zero.
LABEL_SQL = (
    "CASE WHEN regexp_full_match(trim(churn), "
    r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trunc(TRY_CAST(trim(churn) AS DOUBLE)) AS INTEGER) END"
)


def default_split_base(spark: SparkSession, sf_dir: str) -> str:
    """Split folders of a source folder, under the shared work folder."""
    return workspace(spark, "splits", source_key(sf_dir))


def labelled_snapshot(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of one snapshot with the integer label, the class position and the
    split. ``columns`` narrows the rows before the ranking shuffle, so a
    report that needs two columns does not move the other thirty."""
    rows = snapshots(spark, sf_dir, snapshot_date)
    if columns is not None:
        rows = rows.select(*columns)
    return stratified_split(with_label(rows))


def split_snapshot_frame(
    spark: SparkSession,
    rows: DataFrame,
    base: str,
    snapshot_date: _dt.date | str,
) -> DataFrame:
    """Split ``rows`` (raw base-table rows of one date), overwrite the date's
    three folders under ``base`` and return the rows read back from them."""
    labelled = tag_splits(with_label(rows))
    split_store.write_snapshot_splits(labelled, base, snapshot_date, SPLIT_FILE_COLUMNS)
    return read_back_snapshot(spark, base, snapshot_date)


def read_back_snapshot(spark: SparkSession, base: str, snapshot_date: _dt.date | str) -> DataFrame:
    parts = [
        split_store.read_snapshot_split(spark, base, name, snapshot_date).withColumn(
            "split", F.lit(name)
        )
        for name in config.SPLITS
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*SPLIT_ROW_COLUMNS)


def split_snapshot(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    base: str | None = None,
) -> DataFrame:
    """Split one snapshot 70/15/15 within each label class in customer_id
    order and write ``<base>/<split>/snapshot_date=<date>``.

    Only the three folders of that date are replaced; other dates stay. The
    result is the rows read back from the folders, with their split.
    """
    base = base or default_split_base(spark, sf_dir)
    return split_snapshot_frame(spark, snapshots(spark, sf_dir, snapshot_date), base, snapshot_date)


SPLIT_SNAPSHOT_SQL = f"""
WITH s AS (
  SELECT * REPLACE ({LABEL_SQL} AS churn) FROM churn_snapshots
  WHERE snapshot_date = DATE '2026-01-29'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY churn ORDER BY customer_id) AS rn,
         count(*) OVER (PARTITION BY churn) AS n
  FROM s)
SELECT tenure, age, address, income, ed, employ, equip, callcard, wireless,
  longmon, tollmon, equipmon, cardmon, wiremon, longten, tollten, cardten,
  voice, pager, internet, callwait, confer, ebill, loglong, logtoll, lninc, custcat,
  note, CAST(churn AS INTEGER) AS churn, snapshot_date, loaded_at, customer_id,
  CASE WHEN 100 * rn <= 70 * n THEN 'train'
       WHEN 100 * rn <= 85 * n THEN 'validation' ELSE 'test' END AS split
FROM r
"""


def split_class_counts(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """Rows of each label class in train, validation and test for one snapshot:
    the smallest end-to-end check of the split."""
    labelled = labelled_snapshot(spark, sf_dir, snapshot_date, [config.KEY, config.LABEL])
    return labelled.groupBy(config.LABEL, "split").agg(F.count(F.lit(1)).alias("rows"))


SPLIT_CLASS_COUNTS_SQL = f"""
WITH s AS (
  SELECT customer_id, {LABEL_SQL} AS churn FROM churn_snapshots
  WHERE snapshot_date = DATE '2026-01-29'),
r AS (
  SELECT churn, row_number() OVER (PARTITION BY churn ORDER BY customer_id) AS rn,
         count(*) OVER (PARTITION BY churn) AS n
  FROM s)
SELECT CAST(churn AS INTEGER) AS churn,
  CASE WHEN 100 * rn <= 70 * n THEN 'train'
       WHEN 100 * rn <= 85 * n THEN 'validation' ELSE 'test' END AS split,
  CAST(count(*) AS BIGINT) AS rows
FROM r GROUP BY ALL
"""


def rank_within_class(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """Position of every row of one snapshot within its label class, in
    customer_id order, with the class size and the relative position."""
    labelled = labelled_snapshot(spark, sf_dir, snapshot_date, [config.KEY, config.LABEL])
    return labelled.select(
        config.KEY,
        config.LABEL,
        "row_num",
        "group_total",
        (F.col("row_num") / F.col("group_total")).alias("position"),
    )


RANK_WITHIN_CLASS_SQL = f"""
WITH s AS (
  SELECT customer_id, {LABEL_SQL} AS churn FROM churn_snapshots
  WHERE snapshot_date = DATE '2026-01-29'),
r AS (
  SELECT customer_id, churn,
         row_number() OVER (PARTITION BY churn ORDER BY customer_id) AS row_num,
         count(*) OVER (PARTITION BY churn) AS group_total
  FROM s)
SELECT customer_id, CAST(churn AS INTEGER) AS churn, CAST(row_num AS BIGINT) AS row_num,
  CAST(group_total AS BIGINT) AS group_total,
  CAST(row_num AS DOUBLE) / group_total AS position
FROM r
"""


def class_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per label class for every snapshot date, with the share of the date."""
    return profiles.class_sizes(snapshots(spark, sf_dir))


CLASS_SIZES_SQL = f"""
WITH c AS (
  SELECT snapshot_date, {LABEL_SQL} AS churn, count(*) AS rows
  FROM churn_snapshots GROUP BY ALL)
SELECT snapshot_date, CAST(churn AS INTEGER) AS churn, CAST(rows AS BIGINT) AS rows,
  CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY snapshot_date) AS share
FROM c
"""


def cast_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct raw label text, the integer label it reads as, and its rows."""
    return profiles.label_mapping(snapshots(spark, sf_dir))


CAST_LABEL_SQL = f"""
SELECT churn AS churn_text, CAST({LABEL_SQL} AS INTEGER) AS label,
  CAST(count(*) AS BIGINT) AS rows
FROM churn_snapshots GROUP BY churn
"""


def label_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per snapshot date: usable 0/1 labels, unusable ones, other numbers and
    distinct customers - the check to run before splitting and training."""
    return profiles.label_quality(snapshots(spark, sf_dir))


LABEL_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT snapshot_date, customer_id, {LABEL_SQL} AS lab, {number_sql("churn", False)} AS number FROM churn_snapshots)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE lab = 0) AS BIGINT) AS zeros,
  CAST(count(*) FILTER (WHERE lab = 1) AS BIGINT) AS ones,
  CAST(count(*) FILTER (WHERE number IS NULL) AS BIGINT) AS null_labels,
  CAST(count(*) FILTER (WHERE number IS NOT NULL AND coalesce(lab NOT IN (0, 1), true)) AS BIGINT) AS other_labels,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers
FROM s GROUP BY snapshot_date
"""


def backfill_snapshot_splits(
    spark: SparkSession, sf_dir: str, base: str | None = None
) -> DataFrame:
    """Split every snapshot date at once, each date on its own, write all split
    folders, and report rows and the first and last customer_id per date,
    label and split.

    One range-partitioned pass ranks the ``(snapshot_date, label, customer_id)``
    of all dates, so the hot date is spread over many tasks like every other;
    whole rows are only scanned and written.
    """
    base = base or default_split_base(spark, sf_dir)
    rows = with_label(snapshots(spark, sf_dir))
    labelled = tag_splits(rows, group_cols=["snapshot_date"])
    empty = _empty_splits(labelled)
    split_store.write_all_snapshot_splits(labelled, base, SPLIT_FILE_COLUMNS, empty=empty)
    return labelled.groupBy("snapshot_date", config.LABEL, "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(config.KEY).alias("first_id"),
        F.max(config.KEY).alias("last_id"),
    )


def _empty_splits(labelled: DataFrame) -> list[tuple[str, _dt.date]]:
    """(split, date) pairs with no rows, from the class sizes alone.

    A class of n rows has floor(70n/100) train rows and floor(85n/100) train
    plus validation rows, so the per-date counts follow from the small table
    of class sizes; only dates x splits rows reach the driver.
    """
    sizes = labelled.groupBy("snapshot_date", config.LABEL).agg(
        F.count(F.lit(1)).alias("n")
    )
    n = F.col("n")
    train = F.floor(n * config.TRAIN_PCT / 100)
    upto_val = F.floor(n * config.TRAIN_PLUS_VALIDATION_PCT / 100)
    per_date = sizes.groupBy("snapshot_date").agg(
        F.sum(train).alias("train"),
        F.sum(upto_val - train).alias("validation"),
        F.sum(n - upto_val).alias("test"),
    )
    out = []
    for r in per_date.collect():
        for name in config.SPLITS:
            if r[name] == 0:
                out.append((name, r["snapshot_date"]))
    return out


BACKFILL_SNAPSHOT_SPLITS_SQL = f"""
WITH s AS (
  SELECT snapshot_date, customer_id, {LABEL_SQL} AS churn FROM churn_snapshots),
r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, churn ORDER BY customer_id) AS rn,
         count(*) OVER (PARTITION BY snapshot_date, churn) AS n
  FROM s)
SELECT snapshot_date, CAST(churn AS INTEGER) AS churn,
  CASE WHEN 100 * rn <= 70 * n THEN 'train'
       WHEN 100 * rn <= 85 * n THEN 'validation' ELSE 'test' END AS split,
  CAST(count(*) AS BIGINT) AS rows, min(customer_id) AS first_id, max(customer_id) AS last_id
FROM r GROUP BY ALL
"""


__all__ = [
    "split_snapshot",
    "split_class_counts",
    "rank_within_class",
    "class_sizes",
    "cast_label",
    "label_quality_report",
    "backfill_snapshot_splits",
    "label_drift_by_snapshot",
    "late_landing_report",
]


def label_drift_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Churn rate per snapshot date among usable labels, with the change
    against the previous date, to see label drift before retraining."""
    return profiles.label_drift(snapshots(spark, sf_dir))


LABEL_DRIFT_BY_SNAPSHOT_SQL = f"""
WITH d AS (
  SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE {LABEL_SQL} IN (0, 1)) AS BIGINT) AS labelled,
    count(*) FILTER (WHERE {LABEL_SQL} = 1) AS ones
  FROM churn_snapshots GROUP BY snapshot_date),
r AS (
  SELECT snapshot_date, rows, labelled,
    CASE WHEN labelled > 0 THEN CAST(ones AS DOUBLE) / labelled END AS churn_rate
  FROM d)
SELECT snapshot_date, rows, labelled, churn_rate,
  lag(churn_rate) OVER (ORDER BY snapshot_date) AS previous_rate,
  churn_rate - lag(churn_rate) OVER (ORDER BY snapshot_date) AS change
FROM r
"""


def late_landing_report(spark: SparkSession, sf_dir: str, late_after_days: int = 4) -> DataFrame:
    """Rows per snapshot date that landed more than a few days after the
    date, and the largest delay: late rows change a re-run split."""
    return profiles.late_landing(snapshots(spark, sf_dir), late_after_days)


LATE_LANDING_REPORT_SQL = """
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - snapshot_date > 4) AS BIGINT) AS late_rows,
  CAST(max(CAST(loaded_at AS DATE) - snapshot_date) AS INTEGER) AS max_delay_days
FROM churn_snapshots GROUP BY snapshot_date
"""
