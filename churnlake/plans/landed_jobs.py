"""From one date's landing files to a trained model, step by step.

Each step reads only what the one before wrote, so any of them can be repeated
or looked into alone:

    base/snapshot_date=D                 the landed rows as text (ingest)
    keyed/snapshot_date=D                the same with a customer_id (key)
    splits/<split>/snapshot_date=D       the stratified split (split)
    models/snapshot_date=D               model, feature list and metrics (train)

A re-run of a step replaces its own result for that date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.operators.model import ChurnModel, TreeSettings
from churnlake.operators.ordering import ordered_positions
from churnlake.operators.split import tag_splits, with_label
from churnlake.plans import ingest_jobs
from churnlake.plans.prepare_jobs import prepare_splits
from churnlake.plans.training_jobs import fit_snapshot
from churnlake.session import join_path, workspace
from churnlake.sources import landing, model_store, split_store

FILE_COLUMNS = [*landing.LANDING_COLUMNS, config.KEY]


def _partition(day: _dt.date | str) -> str:
    return f"snapshot_date={_dt.date.fromisoformat(str(day)).isoformat()}"


def key_landed_rows(spark: SparkSession, base: str, out: str, day: _dt.date | str) -> DataFrame:
    """Give the ingested rows of one date a customer_id that is unique and
    follows file and line order."""
    rows = spark.read.parquet(join_path(base, _partition(day)))
    keyed = ordered_positions(rows, [], ["source_file", "source_line"], row_num=config.KEY, unique_order=True)
    return landing.write_snapshot_partition(keyed.drop("group_total"), out, day)


def split_landed_rows(spark: SparkSession, keyed: str, out: str, day: _dt.date | str) -> DataFrame:
    """Split the keyed rows of one date into three folders; returns their sizes."""
    labelled = tag_splits(with_label(spark.read.parquet(join_path(keyed, _partition(day)))))
    split_store.write_snapshot_splits(labelled, out, day, FILE_COLUMNS)
    sizes = [
        split_store.read_snapshot_split(spark, out, name, day).agg(F.lit(name).alias("split"), F.count(F.lit(1)).alias("rows"))
        for name in config.SPLITS
    ]
    return sizes[0].unionByName(sizes[1]).unionByName(sizes[2])


def train_from_folders(
    spark: SparkSession, train: str, validation: str, out: str, day: _dt.date | str, settings: TreeSettings = TreeSettings()
) -> tuple[str, ChurnModel, dict]:
    """Train on any two folders of split files and save the model with its
    feature list and metrics; returns its folder, the model and the summary.
    Raises when a folder holds no Parquet file."""
    parts = {"train": train, "validation": validation}
    rows = [split_store.union_split_files(spark, folder).withColumn("split", F.lit(name)) for name, folder in parts.items()]
    prepared = prepare_splits(rows[0].unionByName(rows[1], allowMissingColumns=True), day)
    model, summary = fit_snapshot(spark, prepared, settings)
    return model_store.save_run(spark, out, _partition(day), model, summary), model, summary


def train_landed_snapshot(
    spark: SparkSession,
    landing_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    out: str | None = None,
    relative_to: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Run all steps for one date; one row with the rows that each left and the
    model's features and validation AUC."""
    out = out or workspace(spark, "landed")
    base, keyed, splits = (join_path(out, name) for name in ("base", "keyed", "splits"))
    landed = ingest_jobs.ingest_snapshot_csv(spark, landing_dir, base, snapshot_date, relative_to).count()
    key_landed_rows(spark, base, keyed, snapshot_date)
    sizes = {r["split"]: r["rows"] for r in split_landed_rows(spark, keyed, splits, snapshot_date).collect()}
    folders = [split_store.split_folder(splits, name, snapshot_date) for name in ("train", "validation")]
    _, _, summary = train_from_folders(spark, *folders, join_path(out, "models"), snapshot_date, settings)
    row = (
        _dt.date.fromisoformat(str(snapshot_date)), landed, *[sizes[name] for name in config.SPLITS],
        summary["train_rows"], summary["features"], summary["validation_auc"],
    )
    return spark.createDataFrame(
        [row],
        "snapshot_date date, landed_rows bigint, train_rows bigint, validation_rows bigint, test_rows bigint, "
        "fitted_rows bigint, features array<string>, validation_auc double",
    )
