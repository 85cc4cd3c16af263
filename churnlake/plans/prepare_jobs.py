"""Feature-preparation jobs over one snapshot's splits.

Each job takes a Spark session and the source folder; the snapshot is split
in memory by the exact rule of :mod:`churnlake.plans.split_jobs` (the ranked
rows are written once to the shared work folder and read back per split).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.operators import prepare, profiles
from churnlake.operators.ordering import scratch_table
from churnlake.operators.split import tag_splits, with_label
from churnlake.plans.sql_parts import (
    COERCED_COLUMNS,
    FEATURES,
    coerced_select,
    number_sql,
    split_rows_cte,
)
from churnlake.plans.split_jobs import SPLIT_ROW_COLUMNS
from churnlake.sources.model_store import fingerprint
from churnlake.sources.tables import snapshots

# Name under which prepared frames carry the original BIGINT customer id.
KEY_COPY = "__customer_id"


@dataclass
class PreparedSnapshot:
    """A snapshot's splits, coerced to numbers and aligned to train's kept
    columns. Each frame is ``__customer_id, <features...>, churn``."""

    snapshot_date: _dt.date | str
    features: list[str]
    coerced: dict[str, DataFrame]
    prepared: dict[str, DataFrame]


def split_frames(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> dict[str, DataFrame]:
    """Raw rows of each split of one snapshot (text attributes, int label)."""
    labelled = split_rows(spark, sf_dir, snapshot_date)
    return {
        name: labelled.where(F.col("split") == name).drop("split") for name in config.SPLITS
    }


# The last few prepared snapshots of each session, by content fingerprint of the
# snapshot's rows: identical rows give identical splits and features.
_PREPARED: WeakKeyDictionary[SparkSession, dict[tuple[str, str], PreparedSnapshot]] = WeakKeyDictionary()
_PREPARED_KEPT = 8


def prepare_snapshot(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> PreparedSnapshot:
    """Coerce each split, keep train's non-empty columns, align the others.

    The coerced rows of all three splits are written once, partitioned by
    split, to the shared work folder: text is parsed a single time, and
    every later reader (fitting, scoring, evaluation) loads numbers for one
    split only. Within a process, a snapshot whose rows are unchanged is
    prepared once per session.
    """
    known = _PREPARED.setdefault(spark, {})
    key = (fingerprint(snapshots(spark, sf_dir, snapshot_date)), str(snapshot_date))
    if key not in known:
        known[key] = prepare_splits(split_rows(spark, sf_dir, snapshot_date), snapshot_date)
        if len(known) > _PREPARED_KEPT:
            del known[next(iter(known))]
    return known[key]


def split_rows(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str, columns: list[str] = SPLIT_ROW_COLUMNS
) -> DataFrame:
    """Rows of one snapshot with the integer label and their split. Only keys
    and labels are ranked; whole rows stay where they are scanned."""
    return tag_splits(with_label(snapshots(spark, sf_dir, snapshot_date))).select(*columns)


def prepare_splits(labelled: DataFrame, snapshot_date: _dt.date | str) -> PreparedSnapshot:
    """Prepare any rows that name their ``split`` and have an integer label."""
    labelled = prepare.spread_rows(labelled, labelled.count())
    numeric = prepare.coerce_numeric(
        labelled.withColumn(KEY_COPY, F.col(config.KEY)), passthrough=[KEY_COPY, "split"]
    )
    table = scratch_table(numeric, "prepared", partition_by=["split"])
    order = [c for c in numeric.columns if c != "split"]
    coerced = {
        name: table.where(F.col("split") == name).select(*order) for name in config.SPLITS
    }
    candidates = [c for c in coerced["train"].columns if c not in (KEY_COPY, config.LABEL)]
    features = prepare.kept_columns(coerced["train"], candidates)
    prepared = {
        name: prepare.align_to_columns(df, features, passthrough=[KEY_COPY])
        for name, df in coerced.items()
    }
    return PreparedSnapshot(snapshot_date, features, coerced, prepared)


def coerce_numeric_columns(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """The train split with every non-label column read as a number."""
    return prepare.coerce_numeric(split_frames(spark, sf_dir, snapshot_date)["train"])


COERCE_NUMERIC_COLUMNS_SQL = f"""
WITH {split_rows_cte()}
SELECT {coerced_select()}, CAST(churn AS INTEGER) AS churn
FROM split_rows WHERE split = 'train'
"""


def drop_empty_columns(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """Which coerced train columns hold at least one number, and how many."""
    coerced = coerce_numeric_columns(spark, sf_dir, snapshot_date)
    return prepare.present_counts(coerced, prepare.feature_columns(coerced))


DROP_EMPTY_COLUMNS_SQL = f"""
WITH {split_rows_cte()},
c AS (SELECT {coerced_select()} FROM split_rows WHERE split = 'train')
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) > 0 AS kept, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS BIGINT) AS present FROM c"
    for c in COERCED_COLUMNS
)


def align_validation_frame(validation: DataFrame, train_columns: list[str]) -> DataFrame:
    """Give a coerced validation frame exactly ``train_columns`` in order,
    absent ones as 0.0, then the label (which must be present)."""
    return prepare.align_to_columns(validation, train_columns)


def align_validation_columns(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """The coerced validation split aligned to train's kept columns."""
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    return align_validation_frame(prep.coerced["validation"].drop(KEY_COPY), prep.features)


def narrow_to_float32(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """The prepared train split with every feature rounded to single precision."""
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    train = prep.prepared["train"].drop(KEY_COPY)
    return prepare.narrow_to_float32(train, prep.features)


NARROW_TO_FLOAT32_SQL = f"""
WITH {split_rows_cte()},
c AS (SELECT {coerced_select(FEATURES)}, churn FROM split_rows WHERE split = 'train')
SELECT {", ".join(f"CAST({c} AS FLOAT) AS {c}" for c in FEATURES)}, CAST(churn AS INTEGER) AS churn
FROM c
"""


def assemble_feature_vectors(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """Per train row: the original key, the ordered float32-rounded features
    as an array of doubles (missing as null), and the label."""
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    narrowed = prepare.narrow_to_float32(prep.prepared["train"], prep.features)
    return prepare.assemble_array(
        narrowed, prep.features, key=config.KEY, key_values=KEY_COPY
    )


ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH {split_rows_cte()},
c AS (SELECT customer_id AS id, {coerced_select(FEATURES)}, churn FROM split_rows WHERE split = 'train')
SELECT id AS customer_id,
  [{", ".join(f"CAST(CAST({c} AS FLOAT) AS DOUBLE)" for c in FEATURES)}] AS features,
  CAST(churn AS INTEGER) AS label
FROM c
"""


def feature_missing_profile(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT
) -> DataFrame:
    """Per split and attribute: rows, missing, infinite and junk cells."""
    labelled = split_rows(spark, sf_dir, snapshot_date, [*config.ATTRIBUTES, config.NOTE, "split"])
    return profiles.missing_profile(labelled, [*config.ATTRIBUTES, config.NOTE])


FEATURE_MISSING_PROFILE_SQL = f"""
WITH {split_rows_cte()}
""" + "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {number_sql(c)} IS NULL) AS BIGINT) AS missing, "
    f"CAST(count(*) FILTER (WHERE isinf({number_sql(c)})) AS BIGINT) AS infinite, "
    f"CAST(count(*) FILTER (WHERE trim({c}) <> '' AND {number_sql(c)} IS NULL) AS BIGINT) AS junk "
    f"FROM split_rows GROUP BY split"
    for c in [*config.ATTRIBUTES, config.NOTE]
)
