"""A folder of trained churn models, keyed by what they were trained on.

A model's key combines a fingerprint of its input rows (row count plus two
order-insensitive hash aggregates over every column, computed by one
distributed aggregation) with the training settings. Jobs that need "the
model trained on this snapshot" look the key up and only fit when it is
absent, so a scoring job does not refit a model that an identical training
run already produced.

Layout: ``<root>/<key>/model`` (the MLlib pipeline) and
``<root>/<key>/summary`` (one JSON row describing the run). The summary is
written last, so a folder without it is an unfinished run and is ignored.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlake.operators.model import ChurnModel
from churnlake.session import join_path

# Models already loaded by this process, by (store root, key). A key names
# identical training input and settings, so a stored model never changes
# under its key; reusing the loaded object skips re-reading the trees.
_LOADED: dict[tuple[str, str], tuple[ChurnModel, dict]] = {}
_LOCK = threading.Lock()


def fingerprint(df: DataFrame) -> str:
    """Order-insensitive fingerprint of a DataFrame's rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.cast("decimal(38,0)")).alias("s"),
        F.bit_xor(h).alias("x"),
    ).first()
    return f"{r['n']}-{r['s']}-{r['x']}"


def model_key(data_fingerprint: str, settings: object, *extra: object) -> str:
    text = "|".join([data_fingerprint, repr(settings), *map(str, extra)])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def model_folder(run: str) -> str:
    """Where a run's folder holds the model."""
    return join_path(run, "model")


def save_run(spark: SparkSession, root: str, key: str, model: ChurnModel, summary: dict) -> str:
    """Save the model, then its summary row; returns the run's folder."""
    run = join_path(root, key)
    model.save(model_folder(run))
    spark.createDataFrame([Row(**summary)]).coalesce(1).write.mode("overwrite").json(
        join_path(root, key, "summary")
    )
    with _LOCK:
        _LOADED[(root, key)] = (model, dict(summary))
    return run


def load_run(spark: SparkSession, root: str, key: str) -> tuple[ChurnModel, dict] | None:
    """The model and summary stored under ``key``, or None when absent."""
    with _LOCK:
        if (root, key) in _LOADED:
            return _LOADED[(root, key)]
    try:
        rows = spark.read.json(join_path(root, key, "summary")).collect()
    except Exception:
        return None
    if not rows:
        return None
    found = ChurnModel.load(model_folder(join_path(root, key))), rows[0].asDict()
    with _LOCK:
        _LOADED[(root, key)] = found
    return found
