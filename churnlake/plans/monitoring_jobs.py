"""Monitoring of a model in use: what it is asked, and how well it still does."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.numbers import parse_label
from churnlake.operators import prepare
from churnlake.operators import requests as rq
from churnlake.operators.auc import exact_auc
from churnlake.operators.drift import feature_drift
from churnlake.operators.model import TreeSettings
from churnlake.operators.ordering import scratch_table
from churnlake.plans.prepare_jobs import split_rows
from churnlake.plans.request_jobs import DECODE_REQUESTS_SQL
from churnlake.plans.sql_parts import number_sql, split_rows_cte
from churnlake.plans.training_jobs import train_snapshot
from churnlake.session import source_key, workspace
from churnlake.sources.tables import date_literal, read_table, snapshots


def request_feature_drift(
    spark: SparkSession, sf_dir: str, snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT, out: str | None = None
) -> DataFrame:
    """Compare the attributes that each model group is asked about with those of
    the snapshot's train split. Writes the comparison as a monitoring table; a
    re-run replaces it."""
    out = out or workspace(spark, "monitoring", source_key(sf_dir), "request_drift")
    train = prepare.coerce_numeric(split_rows(spark, sf_dir, snapshot_date, [*config.ATTRIBUTES, "split"]).where("split = 'train'"))
    requests = rq.dedupe_requests(read_table(spark, sf_dir, "score_requests"))
    live = rq.decode(requests, keep=("request_id", "model_group")).withColumn("decoded", F.col("error").isNull())
    found = feature_drift(train, live, config.ATTRIBUTES, "model_group", usable="decoded").withColumnsRenamed({"rows": "requests", "baseline_missing": "train_missing"})
    found.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


REQUEST_FEATURE_DRIFT_SQL = f"""
WITH {split_rows_cte()},
train AS (
  UNPIVOT (SELECT {", ".join(f"coalesce({number_sql(c)}, 'nan') AS {c}" for c in config.ATTRIBUTES)} FROM split_rows WHERE split = 'train')
  ON COLUMNS(*) INTO NAME feature VALUE v),
decoded AS ({DECODE_REQUESTS_SQL}),
live AS (
  UNPIVOT (
    SELECT model_group, {", ".join(f"coalesce({c}, 'nan') AS {c}" for c in config.ATTRIBUTES)}
    FROM decoded JOIN (SELECT DISTINCT request_id, model_group FROM score_requests) USING (request_id) WHERE error IS NULL)
  ON COLUMNS(* EXCLUDE model_group) INTO NAME feature VALUE v),
sizes AS (
  SELECT model_group, feature, count(*) AS requests, count(*) FILTER (WHERE isnan(v)) AS missing FROM live GROUP BY ALL),
train_sizes AS (
  SELECT feature, count(*) AS rows, count(*) FILTER (WHERE isnan(v)) AS missing FROM train GROUP BY ALL),
steps AS (
  SELECT model_group, feature, v, 1.0 / (requests - missing) AS up FROM live JOIN sizes USING (model_group, feature) WHERE NOT isnan(v)
  UNION ALL
  SELECT model_group, feature, v, -1.0 / (t.rows - t.missing) FROM train JOIN train_sizes t USING (feature) JOIN sizes USING (feature) WHERE NOT isnan(v)),
apart AS (
  SELECT model_group, feature, max(abs(d)) AS drift
  FROM (SELECT model_group, feature, sum(CAST(up AS DOUBLE)) OVER (PARTITION BY model_group, feature ORDER BY v) AS d FROM steps) GROUP BY ALL)
SELECT s.model_group, s.feature, CAST(s.requests AS BIGINT) AS requests,
  CAST(t.missing AS DOUBLE) / t.rows AS train_missing, CAST(s.missing AS DOUBLE) / s.requests AS live_missing,
  CASE WHEN s.missing < s.requests AND t.missing < t.rows THEN a.drift END AS drift
FROM sizes s JOIN train_sizes t USING (feature) LEFT JOIN apart a USING (model_group, feature)
"""


def model_quality_over_time(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = _dt.date(2025, 6, 30),
    settings: TreeSettings = TreeSettings(),
    out: str | None = None,
) -> DataFrame:
    """Score every later snapshot with the model of one date and compare with
    what the customers did. All dates are scored in one pass; the measures are
    written as a monitoring table, which a re-run replaces.

    A customer counts once per date. Only labels 0 and 1 are measured; a date
    without any still has a row."""
    out = out or workspace(spark, "monitoring", source_key(sf_dir), "model_quality", str(snapshot_date))
    model, summary = train_snapshot(spark, sf_dir, snapshot_date, settings)
    later = snapshots(spark, sf_dir).where(F.col("snapshot_date") > date_literal(snapshot_date)).drop(config.NOTE)
    # Copies are equal in every column, so they fall together before the shuffle.
    rows = later.distinct().withColumn(config.LABEL, parse_label(config.LABEL))
    numeric = prepare.coerce_numeric(rows, passthrough=["snapshot_date"], drop=("loaded_at",))
    aligned = prepare.align_to_columns(numeric, model.features, passthrough=["snapshot_date"])
    measured = F.col(config.LABEL).isin(0, 1)
    scored = scratch_table(
        model.score(aligned).select("snapshot_date", F.when(measured, F.col(config.LABEL)).alias("label"), F.when(measured, F.col("probability")).alias("probability")),
        "later-scores",
    )
    means = scored.groupBy("snapshot_date").agg(F.avg("probability").alias("mean_probability"))
    customers = F.col("positives") + F.col("negatives")
    quality = exact_auc(scored, "probability", "label", ["snapshot_date"]).join(means, "snapshot_date").select(
        "snapshot_date",
        customers.alias("customers"),
        F.col("positives").alias("churners"),
        F.when(customers > 0, F.col("positives") / customers).alias("churn_rate"),
        "mean_probability",
        "auc",
        F.lit(summary["validation_auc"]).cast("double").alias("training_auc"),
    )
    quality.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
