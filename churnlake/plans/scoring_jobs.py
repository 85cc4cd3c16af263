"""Scoring requests and customers with registered model versions.

A request is scored by its model group's serving version: the newest
version whose current status is 'Approved'. Each version's model is read from
its own ``artifact_path``, and all requests are scored in one pass whatever the
number of models (:mod:`churnlake.operators.model_bank`). Where the artifacts
hold no model that can be read here, one model can stand in for all versions.
The serving table has one row per model group, so it is small by construction.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.requests import encode_response
from churnlake.operators import registry as reg
from churnlake.operators import requests as rq
from churnlake.operators.model import ChurnModel
from churnlake.operators.model_bank import TreeTable, read_trees, score_with
from churnlake.plans.prepare_jobs import KEY_COPY, prepare_snapshot
from churnlake.plans.training_jobs import prediction_of, snapshot_model
from churnlake.session import source_key, workspace
from churnlake.sources import model_store
from churnlake.sources.tables import read_table

RESPONSE_COLUMNS = ["request_id", "model_group", "version", "probability", "prediction", "response", "error"]


def serving_versions(history: DataFrame) -> DataFrame:
    """``model_group, version, artifact_path`` of each group's serving version."""
    return reg.latest_approved(history).select("model_group", "version", "artifact_path")


class ModelCache:
    """The models of serving versions, each read once from its artifact folder,
    or one model for every version (``shared`` makes it on first use)."""

    def __init__(self, shared: Callable[[], ChurnModel] | None = None):
        self.shared = shared
        self.trees: dict[str, TreeTable] = {}

    def score(self, rows: DataFrame, artifacts: list[str]) -> DataFrame:
        """``rows`` with the probability by the model in their ``artifact_path``,
        which is one of ``artifacts``."""
        if self.shared:
            return self.shared().score(rows)
        new = sorted({a for a in artifacts if a} - self.trees.keys())
        if new:
            found = read_trees(rows.sparkSession, [model_store.model_folder(a) for a in new])
            self.trees.update(zip(new, found))
        return score_with(rows, "artifact_path", {a: self.trees[a] for a in artifacts if a})


def _with_version(decoded: DataFrame, serving: DataFrame) -> DataFrame:
    no_version = F.when(F.col("version").isNull(), F.lit(config.ERR_NO_VERSION))
    return decoded.join(serving, "model_group", "left").withColumn("error", F.coalesce(F.col("error"), no_version))


def score_decoded(decoded: DataFrame, serving: DataFrame, models: ModelCache) -> DataFrame:
    """Score decoded requests (``request_id, model_group, error, features``).

    ``version`` is the group's serving version (also on rows with another
    error); a group without one gets the error ``no_version``. Rows with an
    error get no probability.
    """
    tagged = _with_version(decoded, serving.select("model_group", "version", "artifact_path"))
    artifacts = [] if models.shared else [r[0] for r in serving.select("artifact_path").distinct().collect()]
    prob = F.when(F.col("error").isNull(), F.col("probability"))
    return models.score(tagged, artifacts).withColumn("probability", prob).drop("artifact_path")


def respond(scored: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The response table from scored requests."""
    return scored.select(
        "request_id",
        "model_group",
        "version",
        "probability",
        prediction_of("probability"),
        encode_response(F.col("probability")).alias("response"),
        "error",
        *extra,
    )


def score_requests(
    requests: DataFrame, serving: DataFrame, models: ModelCache, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One response per distinct request_id (retries collapsed first)."""
    distinct = rq.dedupe_requests(requests)
    decoded = rq.decode(distinct, keep=("request_id", "model_group", *extra))
    return respond(score_decoded(decoded, serving, models), extra)


def snapshot_models(spark: SparkSession, sf_dir: str, snapshot_date=config.DEFAULT_SNAPSHOT) -> ModelCache:
    """Serves every version with the model trained on one snapshot of the base
    table (the archives hold no MLlib model)."""
    return ModelCache(shared=cache(lambda: snapshot_model(spark, sf_dir, snapshot_date)[0]))


def batch_score_requests(
    spark: SparkSession, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Score every request with its group's serving version and write the
    response table (one row per distinct request_id); returns it read back."""
    out = out or workspace(spark, "responses", source_key(sf_dir))
    serving = serving_versions(read_table(spark, sf_dir, "model_versions"))
    models = snapshot_models(spark, sf_dir)
    responses = score_requests(read_table(spark, sf_dir, "score_requests"), serving, models)
    responses.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*RESPONSE_COLUMNS)


def busiest_group(spark: SparkSession, sf_dir: str) -> str:
    """The model group with the most request rows (ties to the smallest name)."""
    top = (
        read_table(spark, sf_dir, "score_requests")
        .groupBy("model_group")
        .count()
        .orderBy(F.desc("count"), F.asc("model_group"))
        .first()
    )
    if top is None:
        raise ValueError("there are no scoring requests")
    return top["model_group"]


def score_with_approved_model(
    spark: SparkSession,
    sf_dir: str,
    group: str | None = None,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Score the snapshot's test split with the serving version of one group
    (by default the busiest) and tag each row with that version."""
    group = group or busiest_group(spark, sf_dir)
    serving = serving_versions(read_table(spark, sf_dir, "model_versions")).where(
        F.col("model_group") == F.lit(group)
    ).collect()
    if not serving:
        raise ValueError(f"model group {group!r} has no approved version to serve")
    version = serving[0]
    model = snapshot_models(spark, sf_dir, snapshot_date).shared()
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    scored = model.score(prep.prepared["test"])
    return scored.select(
        F.col(KEY_COPY).alias(config.KEY),
        F.lit(group).alias("model_group"),
        F.lit(version["version"]).cast("int").alias("version"),
        "probability",
        prediction_of("probability"),
    )
