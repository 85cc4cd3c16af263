"""Model-version registry operators over an append-only version history.

A version table holds one row per (model_group, version, revision). A
version's current state is its row with the highest revision; a group's
newest version is the current row with the latest ``created_at``, ties to the
higher version. Status values compare exactly, case and spaces included.

Picks use ``max_by`` over a struct key, which Spark evaluates as a partial
aggregate before the shuffle, so even a group with most of the rows sends one
candidate per task. Version numbering within a group uses a window: a
group's versions are a registry's worth of rows, not data-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake import config


VERSION_SCHEMA = T.StructType(
    [
        T.StructField("model_group", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("artifact_path", T.StringType()),
        T.StructField("metrics_path", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)


def as_version_rows(df: DataFrame) -> DataFrame:
    """Any version-like frame in the registry's column layout."""
    cols = []
    for f in VERSION_SCHEMA.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def current_versions(history: DataFrame) -> DataFrame:
    """One row per (model_group, version): its highest revision's columns and
    ``revisions``, the number of rows it has."""
    keep = [c for c in history.columns if c not in ("model_group", "version")]
    picked = history.groupBy("model_group", "version").agg(
        F.max_by(F.struct(*keep), F.col("revision")).alias("cur"),
        F.count(F.lit(1)).alias("revisions"),
    )
    return picked.select("model_group", "version", *[F.col(f"cur.{c}").alias(c) for c in keep], "revisions")


def _newest(current: DataFrame) -> DataFrame:
    cols = [c for c in current.columns if c != "model_group"]
    picked = current.groupBy("model_group").agg(
        F.max_by(F.struct(*cols), F.struct("created_at", "version")).alias("top")
    )
    return picked.select("model_group", *[F.col(f"top.{c}").alias(c) for c in cols])


def latest_versions(history: DataFrame) -> DataFrame:
    """Each group's newest version by creation time, whatever its status."""
    return _newest(current_versions(history))


def latest_approved(history: DataFrame) -> DataFrame:
    """Each group's newest version whose current status is 'Approved'.
    Filtering comes first: a newer unapproved version never hides it."""
    current = current_versions(history)
    return _newest(current.where(F.col("status") == F.lit(config.STATUS_APPROVED)))


def approvals_due(
    history: DataFrame, description: str = config.APPROVAL_DESCRIPTION
) -> DataFrame:
    """The rows that approve each group's newest version when it is not
    already approved: a copy of its current row with revision + 1, status
    'Approved' and the approval description. Rejected versions are approved
    too; older approved versions are left as they are."""
    newest = latest_versions(history)
    return _approvals(
        newest.where(F.col("status").isNull() | (F.col("status") != F.lit(config.STATUS_APPROVED))), description
    )


def approval_of(history: DataFrame, group: str, version: int, description: str = config.APPROVAL_DESCRIPTION) -> DataFrame:
    """The row that approves one version: its current row with the next revision."""
    chosen = (F.col("model_group") == group) & (F.col("version") == version)
    return _approvals(current_versions(history.where(chosen)), description)


def _approvals(current: DataFrame, description: str) -> DataFrame:
    return current.select(
        "model_group",
        "version",
        (F.col("revision") + 1).cast("int").alias("revision"),
        "created_at",
        F.lit(config.STATUS_APPROVED).alias("status"),
        F.lit(description).alias("description"),
        "artifact_path",
        "metrics_path",
        *([F.col("run_id")] if "run_id" in current.columns else []),
    )


def next_version(history: DataFrame, group: str, run_id: int | None = None) -> DataFrame:
    """One pending row for ``group``, without an artifact yet: its highest
    version plus one, or 1, created after every version of the history."""
    after_all = F.max("created_at") + F.make_dt_interval(secs=F.lit(1))
    return history.agg(
        F.lit(group).alias("model_group"),
        (F.coalesce(F.max(F.when(F.col("model_group") == group, F.col("version"))), F.lit(0)) + 1).alias("version"),
        F.lit(1).alias("revision"),
        F.greatest(after_all, F.localtimestamp()).alias("created_at"),
        F.lit(config.STATUS_PENDING).alias("status"),
        F.lit(run_id).cast("bigint").alias("run_id"),
    )


def new_versions(archives: DataFrame, history: DataFrame) -> DataFrame:
    """Version rows for archives not yet registered.

    An archive whose path is already an artifact_path is skipped. New
    archives are numbered within their group by (modified_at, run_id), after
    the group's highest existing version; each becomes revision 1, pending
    approval, created at the archive's modification time.
    """
    known = history.select(F.col("artifact_path").alias("archive_path")).distinct()
    fresh = archives.join(known, "archive_path", "left_anti")
    top = history.groupBy("model_group").agg(F.max("version").alias("top"))
    order = Window.partitionBy("model_group").orderBy("modified_at", "run_id")
    numbered = fresh.withColumn("n", F.row_number().over(order)).join(top, "model_group", "left")
    return numbered.select(
        "model_group",
        (F.coalesce(F.col("top"), F.lit(0)) + F.col("n")).cast("int").alias("version"),
        F.lit(1).alias("revision"),
        F.col("modified_at").alias("created_at"),
        F.lit(config.STATUS_PENDING).alias("status"),
        F.lit(None).cast("string").alias("description"),
        F.col("archive_path").alias("artifact_path"),
        F.lit(None).cast("string").alias("metrics_path"),
        F.col("run_id").cast("bigint").alias("run_id"),
    )


def groups_without_approved(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Groups of either table with no current 'Approved' version, with their
    number of versions and of request rows."""
    current = current_versions(history)
    per_group = current.groupBy("model_group").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("status") == F.lit(config.STATUS_APPROVED)).alias("approved"),
    )
    traffic = requests.groupBy("model_group").agg(F.count(F.lit(1)).alias("requests"))
    groups = per_group.join(traffic, "model_group", "full_outer")
    return groups.where(F.coalesce(F.col("approved"), F.lit(0)) == 0).select(
        "model_group",
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
    )
