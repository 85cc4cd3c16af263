"""Registry jobs: version state, approval, registration and archive metrics.

Jobs that change a version table work on a registry folder under the shared
work folder. By default each run starts a new registry seeded from the source
``model_versions`` table (or empty, for registration), so a job's output is
the rows that run appended; pass ``registry`` to keep appending to one table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake import config
from churnlake.operators import registry as reg
from churnlake.session import source_key, workspace
from churnlake.sources import archives as arch
from churnlake.sources.tables import read_table
from churnlake.sources.version_table import VersionTable


def new_registry_path(spark: SparkSession, sf_dir: str) -> str:
    return workspace(spark, "registries", source_key(sf_dir), uuid.uuid4().hex)


def current_version_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each version's current row (highest revision) and its number of revisions."""
    return reg.current_versions(read_table(spark, sf_dir, "model_versions"))


CURRENT_STATE_CTE = """current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY model_group, version ORDER BY revision DESC) AS rn,
           count(*) OVER (PARTITION BY model_group, version) AS revisions
    FROM model_versions) WHERE rn = 1)"""

CURRENT_VERSION_STATE_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT model_group, version, revision, created_at, status, description, artifact_path,
  metrics_path, CAST(revisions AS BIGINT) AS revisions
FROM current
"""


def latest_version_per_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each group's newest version by creation time, whatever its status."""
    latest = reg.latest_versions(read_table(spark, sf_dir, "model_versions"))
    return latest.select("model_group", "version", "created_at", "status")


LATEST_VERSION_PER_GROUP_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT model_group, version, created_at, status FROM current
QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY created_at DESC, version DESC) = 1
"""


def latest_approved_per_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each group's serving version: newest among currently approved ones."""
    latest = reg.latest_approved(read_table(spark, sf_dir, "model_versions"))
    return latest.select("model_group", "version", "created_at", "artifact_path")


LATEST_APPROVED_PER_GROUP_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT model_group, version, created_at, artifact_path FROM current
WHERE status = 'Approved'
QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY created_at DESC, version DESC) = 1
"""


def groups_without_approved(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups that cannot serve (no current approved version), with their
    number of versions and of request rows."""
    return reg.groups_without_approved(
        read_table(spark, sf_dir, "model_versions"), read_table(spark, sf_dir, "score_requests")
    )


GROUPS_WITHOUT_APPROVED_SQL = f"""
WITH {CURRENT_STATE_CTE},
g AS (SELECT model_group FROM model_versions UNION SELECT model_group FROM score_requests),
v AS (SELECT model_group, count(*) AS versions,
             count(*) FILTER (WHERE status = 'Approved') AS approved
      FROM current GROUP BY model_group),
r AS (SELECT model_group, count(*) AS requests FROM score_requests GROUP BY model_group)
SELECT g.model_group, CAST(coalesce(v.versions, 0) AS BIGINT) AS versions,
  CAST(coalesce(r.requests, 0) AS BIGINT) AS requests
FROM g LEFT JOIN v USING (model_group) LEFT JOIN r USING (model_group)
WHERE coalesce(v.approved, 0) = 0
"""


def approve_latest(table: VersionTable) -> DataFrame:
    """Append approval revisions for every group whose newest version is not
    approved; returns the appended rows (none on a second run)."""
    due = reg.approvals_due(table.read())
    return table.append(due)


def approve_latest_versions(
    spark: SparkSession, sf_dir: str, registry: str | None = None
) -> DataFrame:
    """Approve each group's newest version in a registry seeded from the
    source version history; the result is the appended revisions."""
    path = registry or new_registry_path(spark, sf_dir)
    table = VersionTable.seeded(spark, path, read_table(spark, sf_dir, "model_versions"))
    appended = approve_latest(table)
    return appended.select(
        "model_group", "version", "revision", "status", "description", "artifact_path", "metrics_path"
    )


APPROVE_LATEST_VERSIONS_SQL = f"""
WITH {CURRENT_STATE_CTE}
SELECT model_group, version, CAST(revision + 1 AS INTEGER) AS revision, 'Approved' AS status,
  '{config.APPROVAL_DESCRIPTION}' AS description, artifact_path, metrics_path
FROM current
QUALIFY row_number() OVER (PARTITION BY model_group ORDER BY created_at DESC, version DESC) = 1
  AND status IS DISTINCT FROM 'Approved'
"""


def register_archives(table: VersionTable, archives: DataFrame) -> DataFrame:
    """Append a pending version for every archive not yet registered."""
    return table.append(reg.new_versions(archives, table.read()))


def register_model_versions(
    spark: SparkSession, sf_dir: str, registry: str | None = None
) -> DataFrame:
    """Register every model archive as a pending version of its group,
    numbered per group by modification time, into a new (or given) registry."""
    path = registry or new_registry_path(spark, sf_dir)
    table = VersionTable(spark, path)
    archives = read_table(spark, sf_dir, "model_archives").select(
        "run_id", "model_group", "archive_path", "modified_at"
    )
    appended = register_archives(table, archives)
    return appended.select(
        "model_group", "version", "revision", "created_at", "status", "artifact_path", "run_id"
    )


REGISTER_MODEL_VERSIONS_SQL = """
SELECT model_group,
  CAST(row_number() OVER (PARTITION BY model_group ORDER BY modified_at, run_id) AS INTEGER) AS version,
  1 AS revision, modified_at AS created_at, 'PendingManualApproval' AS status,
  archive_path AS artifact_path, run_id
FROM model_archives
"""


def extract_archive_metrics(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Status and validation AUC of every model archive, written as a
    metrics table keyed by run_id and read back."""
    out = out or workspace(spark, "archive_metrics", source_key(sf_dir))
    metrics = arch.archive_metrics(read_table(spark, sf_dir, "model_archives"))
    metrics.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def publish_run_metrics(metrics: DataFrame, root: str) -> DataFrame:
    """Write each ok archive's metrics as one JSON object per run, partitioned
    by run_id; a run written again replaces its earlier object, by an empty
    one if its archive is no longer ok. Returns the table read back as
    ``run_id, metric, value`` rows."""
    ok = metrics.select(
        "run_id", F.when(F.col("status") == "ok", F.col("validation_auc")).alias(arch.METRIC_KEY)
    )
    (
        ok.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .json(root, ignoreNullFields=True)
    )
    back = F.col(arch.METRIC_KEY)
    table = ok.sparkSession.read.schema(f"{arch.METRIC_KEY} double, run_id bigint").json(root)
    return table.where(back.isNotNull()).select("run_id", F.lit(arch.METRIC_KEY).alias("metric"), back.alias("value"))


def write_run_metrics(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Publish the AUC of every readable archive as a metrics table
    partitioned by run, one metric per row."""
    out = out or workspace(spark, "published_metrics", source_key(sf_dir))
    metrics = arch.archive_metrics(read_table(spark, sf_dir, "model_archives"))
    return publish_run_metrics(metrics, out)


def with_archive_metrics(versions: DataFrame, archives: DataFrame) -> DataFrame:
    """``versions`` with the ``metrics_status`` and ``validation_auc`` of the
    archive at their ``artifact_path`` (the newest one there).

    Only the archives that they name are opened: the archive table is
    semi-joined to them before any bytes are decompressed.
    """
    wanted = archives.join(
        versions.select(F.col("artifact_path").alias("archive_path")).distinct(), "archive_path", "left_semi"
    )
    newest = wanted.groupBy("archive_path").agg(
        F.max_by(F.struct("run_id", "content"), F.struct("modified_at", "run_id")).alias("a")
    ).select("archive_path", "a.run_id", F.col("a.content").alias("content"), F.lit(None).alias("model_group"))
    metrics = arch.archive_metrics(newest).select(
        F.col("archive_path").alias("artifact_path"), F.col("status").alias("found"), F.col("validation_auc").alias("auc")
    )
    return versions.join(metrics, "artifact_path", "left").select(
        *[versions[c] for c in versions.columns],
        F.coalesce("found", F.lit("no_archive")).alias("metrics_status"),
        F.when(F.col("found") == "ok", F.col("auc")).alias("validation_auc"),
    )


def approved_version_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each group's serving version with the AUC read from its archive."""
    serving = reg.latest_approved(read_table(spark, sf_dir, "model_versions")).select("model_group", "version", "artifact_path")
    return with_archive_metrics(serving, read_table(spark, sf_dir, "model_archives")).drop("artifact_path")


def version_auc_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The AUC of each group's versions in creation order, with the change
    against the last approved version before, to see whether models improve."""
    current = reg.current_versions(read_table(spark, sf_dir, "model_versions")).select(
        "model_group", "version", "created_at", "status", "artifact_path"
    )
    known = with_archive_metrics(current, read_table(spark, sf_dir, "model_archives"))
    in_order = Window.partitionBy("model_group").orderBy("created_at", "version")
    approved = F.when((F.col("status") == config.STATUS_APPROVED) & (F.col("metrics_status") == "ok"), F.col("validation_auc"))
    previous = F.last(approved, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return known.select(
        "model_group",
        "version",
        F.row_number().over(in_order).alias("position"),
        "created_at",
        "status",
        "metrics_status",
        "validation_auc",
        previous.alias("previous_approved_auc"),
        (F.col("validation_auc") - previous).alias("auc_change"),
    )


__all__ = [
    "current_version_state",
    "latest_version_per_group",
    "latest_approved_per_group",
    "groups_without_approved",
    "approve_latest_versions",
    "register_model_versions",
    "extract_archive_metrics",
    "write_run_metrics",
    "approved_version_metrics",
    "version_auc_trend",
]
