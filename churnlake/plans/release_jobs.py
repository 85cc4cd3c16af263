"""Putting a trained model into service: register, approve, and answer with it.

The registry names a folder for every version (``artifact_path``), which holds
the saved model with its feature list and a summary with its metrics. Requests
are scored by whatever lies in the folder of their group's serving version.

The source history names archives of another library's models. In the registry
that the jobs here start from, the model of an earlier snapshot stands in for
all of them: their versions point to that model's folder.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.operators import registry as reg
from churnlake.operators.auc import exact_auc
from churnlake.operators.model import ChurnModel, TreeSettings
from churnlake.operators.model_bank import read_trees, score_with
from churnlake.plans.prepare_jobs import prepare_snapshot
from churnlake.plans.registry_jobs import new_registry_path
from churnlake.plans.scoring_jobs import RESPONSE_COLUMNS, ModelCache, busiest_group, score_requests, serving_versions
from churnlake.plans.training_jobs import snapshot_artifact, train_snapshot, usable_label
from churnlake.session import join_path
from churnlake.sources import model_store
from churnlake.sources.tables import read_table
from churnlake.sources.version_table import VersionTable

# Snapshot whose model stands in for the versions of the source history.
STAND_IN_SNAPSHOT = _dt.date(2025, 12, 31)


def stand_in_registry(spark: SparkSession, sf_dir: str, root: str, settings: TreeSettings = TreeSettings()) -> VersionTable:
    """A new registry under ``root`` with the source history, served by the
    stand-in model."""
    history = read_table(spark, sf_dir, "model_versions")
    model = snapshot_artifact(spark, sf_dir, STAND_IN_SNAPSHOT, settings)
    return VersionTable.seeded(spark, join_path(root, "versions"), history.withColumn("artifact_path", F.lit(model)))


def train_beside_stand_in(
    spark: SparkSession, sf_dir: str, root: str, snapshot_date: _dt.date | str, settings: TreeSettings
) -> tuple[VersionTable, ChurnModel, dict]:
    """The registry of :func:`stand_in_registry`, and a model newly trained on
    ``snapshot_date`` with its summary. Boosting is a long row of short jobs with
    pauses between them; both models are trained at once, so each uses the
    other's pauses."""
    with ThreadPoolExecutor(1) as pool:
        table = pool.submit(inheritable_thread_target(spark)(stand_in_registry), spark, sf_dir, root, settings)
        if str(snapshot_date) == str(STAND_IN_SNAPSHOT):
            table.result()  # both are stored in the same folder
        model, summary = train_snapshot(spark, sf_dir, snapshot_date, settings)
        return table.result(), model, summary


def register_model(table: VersionTable, root: str, group: str, model: ChurnModel, summary: dict) -> Row:
    """Save a model with its summary under ``root`` and append it to the registry
    as the group's next version, pending approval; returns its row. The folder is
    complete before the row names it."""
    row = reg.next_version(table.read(), group).first()
    folder = model_store.save_run(table.spark, root, join_path(group, f"version={row['version']}"), model, summary)
    places = {"description": None, "artifact_path": folder, "metrics_path": join_path(folder, "summary")}
    return table.append(table.spark.createDataFrame([row.asDict() | places], reg.VERSION_SCHEMA)).first()


def release_trained_model(
    spark: SparkSession,
    sf_dir: str,
    group: str | None = None,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a model, release it as the new version of one group (by default the
    busiest), and score all requests, each with its own group's serving model.
    Returns the response table, written and read back."""
    root = new_registry_path(spark, sf_dir)
    group = group or busiest_group(spark, sf_dir)
    table, model, summary = train_beside_stand_in(spark, sf_dir, root, snapshot_date, settings)
    new = register_model(table, join_path(root, "models"), group, model, summary)
    table.append(reg.approval_of(table.read(), group, new["version"]))
    responses = score_requests(read_table(spark, sf_dir, "score_requests"), serving_versions(table.read()), ModelCache())
    out = join_path(root, "responses")
    responses.write.parquet(out)
    return spark.read.parquet(out).select(*RESPONSE_COLUMNS)


def promote_better_model(
    spark: SparkSession,
    sf_dir: str,
    group: str | None = None,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a candidate for one group (by default the busiest) and approve it
    only if it ranks the snapshot's test customers better than the version that
    serves now, or if none does. Returns the comparison, one row."""
    root = new_registry_path(spark, sf_dir)
    group = group or busiest_group(spark, sf_dir)
    table, model, summary = train_beside_stand_in(spark, sf_dir, root, snapshot_date, settings)
    serving = serving_versions(table.read()).where(F.col("model_group") == group).first()
    new = register_model(table, join_path(root, "models"), group, model, summary)

    rivals = {"candidate": new["artifact_path"]} | ({"serving": serving["artifact_path"]} if serving else {})
    test = prepare_snapshot(spark, sf_dir, snapshot_date).prepared["test"].where(usable_label())
    both = test.withColumn("model", F.explode(F.array(*[F.lit(a) for a in rivals.values()])))
    trees = read_trees(spark, [model_store.model_folder(a) for a in rivals.values()])
    scored = score_with(both, "model", dict(zip(rivals.values(), trees)))
    found = {r["model"]: r for r in exact_auc(scored, "probability", config.LABEL, ["model"]).collect()}
    auc = {who: found[a]["auc"] if a in found else None for who, a in rivals.items()}
    measured = found.get(new["artifact_path"])

    better = serving is None or (None not in auc.values() and auc["candidate"] > auc["serving"])
    if better:
        table.append(reg.approval_of(table.read(), group, new["version"]))
    return spark.createDataFrame(
        [(
            group, new["version"], serving["version"] if serving else None,
            measured["positives"] + measured["negatives"] if measured else 0, auc["candidate"], auc.get("serving"), better,
        )],
        "model_group string, version int, serving_version int, test_rows bigint, candidate_auc double, serving_auc double, approved boolean",
    )
