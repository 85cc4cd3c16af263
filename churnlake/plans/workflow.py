"""The end-to-end churn workflow for one snapshot date.

Every step works on what an earlier one left: the date's landing files are
ingested, keyed and split; the split folders are declared in the catalog; a model
is trained on them; it is registered as the next version of every model group and
approved; and the request log is scored with the approved versions. Metrics of
the archives that the registry already names are published on the way. The result
reports each step's output rows and wall time (for training, the fitted rows).
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.operators.model import TreeSettings
from churnlake.plans import ingest_jobs, io_jobs, landed_jobs, registry_jobs, scoring_jobs
from churnlake.session import join_path, path_key, source_key, workspace
from churnlake.sources import archives as arch
from churnlake.sources import split_store
from churnlake.sources.tables import read_table
from churnlake.sources.version_table import VersionTable


def run_churn_workflow(
    spark: SparkSession,
    sf_dir: str,
    landing_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    relative_to: str | None = None,
    out: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run every step for one date; returns ``step, rows, seconds``. The catalog
    database is named after ``out``, which holds all results."""
    out = out or workspace(spark, "workflow", source_key(sf_dir))
    base, keyed, splits = (join_path(out, name) for name in ("base", "keyed", "splits"))
    report: list[tuple[str, int, float]] = []

    def step(name: str, action):
        started = time.time()
        rows, result = action()
        report.append((name, int(rows), round(time.time() - started, 3)))
        return result

    def counted(df: DataFrame) -> tuple[int, DataFrame]:
        return df.count(), df

    step("ingest", lambda: counted(ingest_jobs.ingest_snapshot_csv(spark, landing_dir, base, snapshot_date, relative_to)))
    step("key", lambda: counted(landed_jobs.key_landed_rows(spark, base, keyed, snapshot_date)))
    step("split", lambda: (landed_jobs.split_landed_rows(spark, keyed, splits, snapshot_date).agg(F.sum("rows")).first()[0], None))
    step("catalog", lambda: counted(io_jobs.declare_split_tables(spark, splits, f"{config.DATABASE}_{path_key(out)}")))

    def train() -> tuple[int, str]:
        folders = [split_store.split_folder(splits, name, snapshot_date) for name in ("train", "validation")]
        artifact, _, summary = landed_jobs.train_from_folders(spark, *folders, join_path(out, "models"), snapshot_date, settings)
        return summary["train_rows"], artifact

    artifact = step("train", train)
    metrics = arch.archive_metrics(read_table(spark, sf_dir, "model_archives"))
    step("metrics", lambda: counted(registry_jobs.publish_run_metrics(metrics, join_path(out, "run_metrics"))))

    table = VersionTable.seeded(spark, join_path(out, "registry"), read_table(spark, sf_dir, "model_versions"))
    requests = read_table(spark, sf_dir, "score_requests")
    groups = table.read().select("model_group").union(requests.select("model_group")).distinct()
    latest = table.read().agg(F.greatest(F.max("created_at") + F.make_dt_interval(secs=F.lit(1)), F.localtimestamp())).first()[0]
    releases = groups.select(
        "model_group", F.lit(artifact).alias("archive_path"), F.lit(latest).alias("modified_at"), F.lit(None).cast("bigint").alias("run_id")
    )
    step("register", lambda: counted(registry_jobs.register_archives(table, releases)))
    step("approve", lambda: counted(registry_jobs.approve_latest(table)))

    def score() -> tuple[int, None]:
        responses = scoring_jobs.score_requests(requests, scoring_jobs.serving_versions(table.read()), scoring_jobs.ModelCache())
        responses.write.mode("overwrite").parquet(join_path(out, "responses"))
        return spark.read.parquet(join_path(out, "responses")).count(), None

    step("score", score)
    return spark.createDataFrame(report, "step string, rows bigint, seconds double")
