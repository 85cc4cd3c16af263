"""Evaluation jobs: AUC of a score per snapshot, binned AUC, test-split AUC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.numbers import finite_or_null, parse_number
from churnlake.operators import prepare
from churnlake.operators.auc import binned_auc, exact_auc
from churnlake.operators.auc_summary import auc_of_ranges, summarise
from churnlake.operators.profiles import segment_errors
from churnlake.operators.split import stratified_split, with_label
from churnlake.plans.prepare_jobs import KEY_COPY, prepare_snapshot
from churnlake.plans.sql_parts import label_sql, number_sql
from churnlake.plans.training_jobs import snapshot_model, usable_label
from churnlake.session import source_key, workspace
from churnlake.sources.tables import snapshots


def all_snapshot_splits(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    """Every snapshot split on its own (one ranking pass for all dates)."""
    rows = with_label(snapshots(spark, sf_dir).select("snapshot_date", config.KEY, config.LABEL, *columns))
    return stratified_split(rows, group_cols=["snapshot_date"])


def feature_auc(
    spark: SparkSession,
    sf_dir: str,
    feature: str = "tenure",
    negate: bool = True,
    split: str = "validation",
) -> DataFrame:
    """Exact AUC per snapshot date of one attribute used as a churn score.

    The attribute is read as a number (non-numbers are left out); with
    ``negate`` a lower value means more likely to leave, as for tenure.
    """
    rows = all_snapshot_splits(spark, sf_dir, [feature]).where(F.col("split") == split)
    value = parse_number(feature, allow_infinity=False)
    scored = rows.select(
        "snapshot_date", (-value if negate else value).alias("score"), config.LABEL
    )
    return exact_auc(scored, "score", config.LABEL, ["snapshot_date"])


def feature_screening_auc(spark: SparkSession, sf_dir: str, split: str = "train") -> DataFrame:
    """Exact AUC of every attribute used alone as a churn score, per snapshot
    date, on one split - a ranking of single features before training.

    Values above 0.5 mean a higher value goes with leaving. The attributes
    are unpivoted into (feature, score) rows, which are counted per distinct
    score before anything is shuffled.
    """
    rows = all_snapshot_splits(spark, sf_dir, list(config.ATTRIBUTES)).where(F.col("split") == split)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), parse_number(c, allow_infinity=False).alias("score"))
                for c in config.ATTRIBUTES
            ]
        )
    )
    long = rows.select("snapshot_date", config.LABEL, pairs.alias("p")).select(
        "snapshot_date", "p.feature", "p.score", config.LABEL
    )
    return exact_auc(long, "score", config.LABEL, ["snapshot_date", "feature"])


def validation_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact AUC of minus tenure against churn on each date's validation split."""
    return feature_auc(spark, sf_dir, "tenure", negate=True)


def validation_pairs_sql(score_col: str, by_date: bool) -> str:
    """Brute-force AUC over all (label-1, label-0) pairs of validation rows."""
    key = "snapshot_date" if by_date else "CAST(NULL AS DATE)"
    return f"""
WITH s AS (
  SELECT snapshot_date, customer_id, {label_sql()} AS churn,
    -{number_sql(score_col, allow_infinity=False)} AS score
  FROM churn_snapshots),
r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, churn ORDER BY customer_id) AS rn,
         count(*) OVER (PARTITION BY snapshot_date, churn) AS n
  FROM s),
v AS (
  SELECT {key} AS g, churn, score FROM r
  WHERE 100 * rn > 70 * n AND 100 * rn <= 85 * n AND churn IN (0, 1) AND score IS NOT NULL),
score_counts AS (
  SELECT g, score, count(*) FILTER (WHERE churn = 1) AS p, count(*) FILTER (WHERE churn = 0) AS q
  FROM v GROUP BY ALL),
wins AS (
  SELECT a.g, sum(a.p * b.q * CASE WHEN a.score > b.score THEN 1.0
                                   WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
  FROM score_counts a JOIN score_counts b ON a.g IS NOT DISTINCT FROM b.g GROUP BY a.g),
cnt AS (
  SELECT g, count(*) FILTER (WHERE churn = 1) AS p, count(*) FILTER (WHERE churn = 0) AS q
  FROM v GROUP BY g)
SELECT cnt.g AS snapshot_date, CAST(cnt.p AS BIGINT) AS positives, CAST(cnt.q AS BIGINT) AS negatives,
  CASE WHEN cnt.p > 0 AND cnt.q > 0 THEN CAST(wins.w / (cnt.p * cnt.q) AS DOUBLE) END AS auc
FROM cnt JOIN wins ON cnt.g IS NOT DISTINCT FROM wins.g
"""


VALIDATION_AUC_SQL = validation_pairs_sql("tenure", by_date=True)


def approx_validation_auc(spark: SparkSession, sf_dir: str, bins: int = 1000) -> DataFrame:
    """AUC of minus longten on the validation splits of all dates together,
    from equal-frequency score bins (within 0.01 of exact on these data)."""
    rows = all_snapshot_splits(spark, sf_dir, ["longten"]).where(F.col("split") == "validation")
    scored = rows.select((-parse_number("longten", allow_infinity=False)).alias("score"), config.LABEL)
    out = binned_auc(scored, "score", config.LABEL, bins=bins)
    return out.select(F.lit(None).cast("date").alias("snapshot_date"), "positives", "negatives", "auc")


def evaluate_test_split(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """AUC of the snapshot model on the held-out test split, beside its
    validation AUC from the same run."""
    model, summary = snapshot_model(spark, sf_dir, snapshot_date)
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    test = prep.prepared["test"].where(usable_label())
    res = exact_auc(model.score(test), "probability", config.LABEL)
    day = snapshot_date if isinstance(snapshot_date, _dt.date) else _dt.date.fromisoformat(snapshot_date)
    return res.select(
        F.lit(day).alias("snapshot_date"),
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        "positives",
        F.col("auc").alias("test_auc"),
        F.lit(summary["validation_auc"]).cast("double").alias("validation_auc"),
    )


def prediction_bias_by_segment(
    spark: SparkSession,
    sf_dir: str,
    snapshot_date: _dt.date | str = config.DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Errors of the snapshot's model on its test split, per decade of age,
    education level and customer category, to see whom it treats differently."""
    model, _ = snapshot_model(spark, sf_dir, snapshot_date)
    prep = prepare_snapshot(spark, sf_dir, snapshot_date)
    segments = {
        "age": F.floor(finite_or_null(F.col("age")) / 10).cast("double") * 10,
        "ed": finite_or_null(F.col("ed")),
        "custcat": finite_or_null(F.col("custcat")),
    }
    rows = prep.coerced["test"].where(usable_label()).withColumns({f"__{c}": v for c, v in segments.items()})
    passed = [KEY_COPY, *(f"__{c}" for c in segments)]
    scored = model.score(prepare.align_to_columns(rows, prep.features, passthrough=passed))
    return segment_errors(scored, {c: f"__{c}" for c in segments}, config.LABEL, threshold=config.PREDICTION_THRESHOLD)


def _screening_sql() -> str:
    values = ",\n      ".join(
        f"('{c}', {number_sql(c, allow_infinity=False)})" for c in config.ATTRIBUTES
    )
    return f"""
WITH s AS (SELECT *, {label_sql()} AS lab FROM churn_snapshots),
r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, lab ORDER BY customer_id) AS rn,
         count(*) OVER (PARTITION BY snapshot_date, lab) AS n
  FROM s),
t AS (SELECT * FROM r WHERE 100 * rn <= 70 * n AND lab IN (0, 1)),
v AS (
  SELECT t.snapshot_date, x.feature, x.score, t.lab
  FROM t, LATERAL (VALUES
      {values}) AS x(feature, score)
  WHERE x.score IS NOT NULL),
sc AS (
  SELECT snapshot_date, feature, score, count(*) FILTER (WHERE lab = 1) AS p,
         count(*) FILTER (WHERE lab = 0) AS q
  FROM v GROUP BY ALL),
wins AS (
  SELECT a.snapshot_date, a.feature,
    sum(a.p * b.q * CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
  FROM sc a JOIN sc b ON a.snapshot_date = b.snapshot_date AND a.feature = b.feature
  GROUP BY ALL),
cnt AS (
  SELECT snapshot_date, feature, sum(p) AS p, sum(q) AS q FROM sc GROUP BY ALL)
SELECT cnt.snapshot_date, cnt.feature, CAST(cnt.p AS BIGINT) AS positives, CAST(cnt.q AS BIGINT) AS negatives,
  CASE WHEN cnt.p > 0 AND cnt.q > 0 THEN CAST(wins.w / (cnt.p * cnt.q) AS DOUBLE) END AS auc
FROM cnt JOIN wins USING (snapshot_date, feature)
"""


FEATURE_SCREENING_AUC_SQL = _screening_sql()


def store_auc_summaries(rows: DataFrame, out: str) -> None:
    """Store one summary for each ``snapshot_date`` of ``rows`` (``score`` and
    ``label``); summaries of other dates stay."""
    (
        summarise(rows, "score", "label", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(out)
    )


def auc_by_date_range(
    spark: SparkSession, sf_dir: str, feature: str = "longten", negate: bool = True, out: str | None = None
) -> DataFrame:
    """Estimate the AUC of one attribute as a churn score over every range of
    snapshot dates, from stored summaries of the dates alone. With ``negate`` a
    lower value means more likely to leave."""
    out = out or workspace(spark, "monitoring", source_key(sf_dir), "auc_summaries", f"{feature}-{negate}")
    value = parse_number(feature)
    rows = with_label(snapshots(spark, sf_dir).select("snapshot_date", config.LABEL, feature))
    store_auc_summaries(rows.select("snapshot_date", (-value if negate else value).alias("score"), F.col(config.LABEL).alias("label")), out)
    return auc_of_ranges(spark.read.parquet(out), "snapshot_date")
