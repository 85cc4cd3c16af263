"""Training, evaluation and scoring jobs of the churn model.

``train_churn_model`` fits boosted trees on the train split of one snapshot,
scores validation, and saves the model (with its feature list) and a metrics
record under the shared work folder. Jobs that need "the model of a
snapshot" call :func:`snapshot_model`, which reuses a stored model trained on
identical rows with identical settings and trains only when there is none.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake import config
from churnlake.functions.numbers import finite_or_null, parse_number
from churnlake.operators import prepare
from churnlake.operators.auc import exact_auc
from churnlake.operators.model import MODEL_FORMAT, ChurnModel, TreeSettings, fit_churn_model
from churnlake.plans.prepare_jobs import KEY_COPY, PreparedSnapshot, prepare_snapshot, split_frames
from churnlake.plans.sql_parts import number_sql, split_rows_cte
from churnlake.session import join_path, stable_root, workspace
from churnlake.sources import model_store
from churnlake.sources.tables import date_literal, snapshots

TRAIN_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("validation_rows", T.LongType()),
        T.StructField("null_label_rows", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("validation_auc", T.DoubleType()),
    ]
)

# Settings of the single-feature check: depth-one trees, no sampling.
SINGLE_FEATURE_SETTINGS = TreeSettings(
    trees=5, depth=1, step=0.05, subsample=1.0, feature_subset="all", seed=config.GBT_SEED
)


def _as_date(day: _dt.date | str) -> _dt.date:
    return day if isinstance(day, _dt.date) else _dt.date.fromisoformat(day)


def usable_label() -> F.Column:
    return F.col(config.LABEL).isin(0, 1)


def model_store_root(spark: SparkSession) -> str:
    """The model store. Keys are content fingerprints, so on a local master
    without a shared folder the store may live in one fixed folder that other
    processes on the machine reuse."""
    return join_path(stable_root(spark), "churnlake", "models")


def run_metrics_root(spark: SparkSession) -> str:
    return workspace(spark, "run_metrics")


def _snapshot_key(spark: SparkSession, sf_dir: str, day: _dt.date, settings: TreeSettings) -> str:
    rows = snapshots(spark, sf_dir, day)
    return model_store.model_key(model_store.fingerprint(rows), settings, day.isoformat(), MODEL_FORMAT)


def fit_snapshot(
    spark: SparkSession,
    prep: PreparedSnapshot,
    settings: TreeSettings = TreeSettings(),
) -> tuple[ChurnModel, dict]:
    """Fit on train rows with a 0/1 label, score validation; returns the model
    and the run summary. The AUC is null unless validation has both labels."""
    train = prep.prepared["train"]
    validation = prep.prepared["validation"]
    counts = (
        train.select(F.lit("train").alias("s"), usable_label().alias("u"))
        .unionByName(validation.select(F.lit("validation").alias("s"), usable_label().alias("u")))
        .groupBy("s", "u")
        .count()
        .collect()
    )
    by = {(r["s"], bool(r["u"])): r["count"] for r in counts}
    train_rows = by.get(("train", True), 0)
    model = fit_churn_model(train.where(usable_label()), prep.features, settings=settings)
    scored = model.score(validation.where(usable_label()))
    auc = exact_auc(scored, "probability", config.LABEL).first()["auc"]
    summary = {
        "snapshot_date": _as_date(prep.snapshot_date).isoformat(),
        "train_rows": int(train_rows),
        "validation_rows": int(by.get(("validation", True), 0)),
        "null_label_rows": int(by.get(("train", False), 0) + by.get(("validation", False), 0)),
        "features": list(prep.features),
        "validation_auc": auc,
    }
    return model, summary


def write_run_metrics(spark: SparkSession, root: str, run_id: str, metrics: dict) -> None:
    """Write ``metrics`` as one JSON object for a run, replacing earlier ones."""
    spark.createDataFrame([Row(**metrics)]).coalesce(1).write.mode("overwrite").json(
        join_path(root, f"run_id={run_id}")
    )


def _summary_frame(spark: SparkSession, summary: dict) -> DataFrame:
    row = (
        _as_date(summary["snapshot_date"]),
        int(summary["train_rows"]),
        int(summary["validation_rows"]),
        int(summary["null_label_rows"]),
        list(summary["features"]),
        None if summary["validation_auc"] is None else float(summary["validation_auc"]),
    )
    return spark.createDataFrame([row], TRAIN_SUMMARY_SCHEMA)


def train_snapshot(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str, settings: TreeSettings = TreeSettings()
) -> tuple[ChurnModel, dict]:
    """Fit a model on one snapshot's train split, save it with its feature list
    in the model store and write the run's metrics ``{validation_auc}``."""
    day = _as_date(snapshot_date)
    key = _snapshot_key(spark, sf_dir, day, settings)
    model, summary = fit_snapshot(spark, prepare_snapshot(spark, sf_dir, day), settings)
    model_store.save_run(spark, model_store_root(spark), key, model, summary)
    write_run_metrics(spark, run_metrics_root(spark), key, {"validation_auc": summary["validation_auc"]})
    return model, summary


def train_churn_model(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit boosted trees on one snapshot's train split, save the model and
    report validation AUC. Raises when train has no usable label or only one
    class."""
    return _summary_frame(spark, train_snapshot(spark, sf_dir, snapshot_date, settings)[1])


def snapshot_model(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    settings: TreeSettings = TreeSettings(),
) -> tuple[ChurnModel, dict]:
    """The model trained on this snapshot with these settings: loaded from
    the model store when an identical run exists, else trained now."""
    day = _as_date(snapshot_date)
    key = _snapshot_key(spark, sf_dir, day, settings)
    found = model_store.load_run(spark, model_store_root(spark), key)
    return found or train_snapshot(spark, sf_dir, day, settings)


def snapshot_artifact(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str, settings: TreeSettings = TreeSettings()
) -> str:
    """The folder of the run that :func:`snapshot_model` returns, which is made
    when there is none."""
    snapshot_model(spark, sf_dir, snapshot_date, settings)
    return join_path(model_store_root(spark), _snapshot_key(spark, sf_dir, _as_date(snapshot_date), settings))


def fit_boosted_trees(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit boosted trees and report their settings, train rows and AUC on them."""
    model, _ = train_snapshot(spark, sf_dir, snapshot_date, settings)
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    train = prep.prepared["train"].where(usable_label())
    fit = exact_auc(model.score(train), "probability", config.LABEL)
    return fit.select(
        F.lit(settings.trees).alias("trees"),
        F.lit(settings.depth).alias("max_depth"),
        F.lit(model.num_features).alias("num_features"),
        (F.col("positives") + F.col("negatives")).alias("train_rows"),
        F.col("auc").alias("train_auc"),
    )


def missing_cells(features: list[str]) -> F.Column:
    """Number of a row's features that are null, NaN or infinite."""
    return sum(
        (finite_or_null(F.col(c)).isNull().cast("int") for c in features), F.lit(0)
    ).cast("int")


def fit_with_missing_values(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Fit a model that routes missing cells either way and score validation
    with it, with the number of missing cells per row."""
    model, _ = train_snapshot(spark, sf_dir, snapshot_date)
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    validation = prep.prepared["validation"].where(F.col(config.LABEL).isNotNull())
    validation = validation.withColumn("__missing", missing_cells(prep.features))
    scored = model.score(validation)
    return scored.select(
        F.col(KEY_COPY).alias(config.KEY),
        F.col(config.LABEL).alias("label"),
        F.col("__missing").alias("missing_cells"),
        "probability",
    )


def score_probability(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Every test row of the snapshot with P(churn = 1) from its model."""
    model, _ = snapshot_model(spark, sf_dir, snapshot_date)
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    scored = model.score(prep.prepared["test"])
    return scored.select(
        F.col(KEY_COPY).alias(config.KEY), F.col(config.LABEL).alias("label"), "probability"
    )


def predict_class(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    threshold: float = config.PREDICTION_THRESHOLD,
) -> DataFrame:
    """Scored test rows with prediction = 1 when probability > threshold."""
    scored = score_probability(spark, sf_dir, snapshot_date)
    return scored.select(config.KEY, "probability", prediction_of("probability", threshold))


def prediction_of(probability: str, threshold: float = config.PREDICTION_THRESHOLD) -> F.Column:
    """1 when the probability exceeds the threshold, 0 otherwise, null when null."""
    return (F.col(probability) > F.lit(threshold)).cast("int").alias("prediction")


def save_load_model(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Save the snapshot's model to a new folder, load it in a fresh session
    and score validation with both; ``before`` and ``after`` must be equal."""
    model, _ = snapshot_model(spark, sf_dir, snapshot_date)
    path = workspace(spark, "saved_models", uuid.uuid4().hex)
    model.save(path)
    fresh = spark.newSession()
    loaded = ChurnModel.load(path, fresh)
    prep = prepare_snapshot(fresh, sf_dir, snapshot_date)
    both = loaded.score(model.score(prep.prepared["validation"], "before"), "after")
    return both.select(
        F.col(KEY_COPY).alias(config.KEY),
        "before",
        "after",
        F.lit(loaded.num_features).alias("num_features"),
    )


def model_feature_list(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """The saved model's ordered feature list: position (from 1) and name."""
    model, _ = snapshot_model(spark, sf_dir, snapshot_date)
    rows = [(i + 1, name) for i, name in enumerate(model.features)]
    return spark.createDataFrame(rows, "position int, feature string")


def boost_single_feature(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Fit depth-one boosted trees on equip alone (five rounds, step 0.05, no
    sampling) and report each equip value's rows and fitted probability.

    With one binary feature every tree splits on it, so the fit reduces to a
    closed-form recurrence per value - an exact check of the learner.
    """
    frames = split_frames(spark, sf_dir, snapshot_date)
    rows = frames["train"].unionByName(frames["validation"]).unionByName(frames["test"])
    data = rows.select(
        parse_number("equip").alias("equip"), F.col(config.LABEL)
    ).where(F.col(config.LABEL).isin(0, 1) & F.col("equip").isin(0.0, 1.0))
    model = fit_churn_model(data, ["equip"], settings=SINGLE_FEATURE_SETTINGS)
    per_value = data.groupBy("equip").agg(F.count(F.lit(1)).alias("rows"))
    return model.score(per_value).select("equip", "rows", "probability")


BOOST_SINGLE_FEATURE_SQL = f"""
WITH RECURSIVE {split_rows_cte()},
d AS (
  SELECT {number_sql("equip")} AS equip, churn FROM split_rows
  WHERE churn IN (0, 1) AND {number_sql("equip")} IN (0, 1)),
boost(equip, rows, rate, i, f) AS (
  SELECT equip, count(*), avg(churn), 1, 2 * avg(churn) - 1 FROM d GROUP BY equip
  UNION ALL
  SELECT equip, rows, rate, i + 1,
    f + 0.05 * 4 * (rate / (1 + exp(2 * f)) - (1 - rate) / (1 + exp(-2 * f)))
  FROM boost WHERE i < 5)
SELECT equip, CAST(rows AS BIGINT) AS rows, 1 / (1 + exp(-2 * f)) AS probability
FROM boost WHERE i = 5
"""


def score_snapshot_customers(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
    out: str | None = None,
) -> DataFrame:
    """Score each customer of the snapshot once with the snapshot's model and
    write the predictions partitioned by date (a re-run replaces the date).

    Copies of a row are identical in every column, so ``distinct()`` leaves
    one row per customer_id; it runs as a hash aggregate with map-side
    combining, so a customer with many copies costs one row per task. Cells
    that are not numbers are scored as missing, never dropped.
    """
    day = _as_date(snapshot_date)
    model, _ = snapshot_model(spark, sf_dir, day)
    out = out or workspace(spark, "predictions")
    rows = snapshots(spark, sf_dir, day).drop(config.NOTE).distinct()
    features = prepare.coerce_numeric(
        rows.withColumn(KEY_COPY, F.col(config.KEY)), passthrough=[KEY_COPY, "snapshot_date"],
        drop=("loaded_at",),
    )
    aligned = prepare.align_to_columns(
        features, model.features, label=None, passthrough=[KEY_COPY, "snapshot_date"]
    )
    scored = model.score(aligned).select(
        F.col(KEY_COPY).alias(config.KEY),
        "probability",
        prediction_of("probability"),
        "snapshot_date",
    )
    (
        scored.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(out)
    )
    written = spark.read.parquet(out).where(F.col("snapshot_date") == date_literal(day))
    return written.select(config.KEY, "snapshot_date", "probability", "prediction")


__all__ = [
    "train_churn_model",
    "train_snapshot",
    "snapshot_model",
    "fit_boosted_trees",
    "fit_with_missing_values",
    "score_probability",
    "predict_class",
    "save_load_model",
    "model_feature_list",
    "boost_single_feature",
    "score_snapshot_customers",
]
