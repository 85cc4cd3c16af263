"""Feature drift and model quality against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from churnlake.operators.drift import feature_drift
from churnlake.operators.model import TreeSettings
from churnlake.plans import monitoring_jobs, training_jobs
from tests.oracle import assert_matches_sql, duck_connect

INF = float("inf")


def distance(a: list, b: list) -> float | None:
    a, b = ([x for x in side if x is not None and not math.isnan(x)] for side in (a, b))
    if not a or not b:
        return None
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


@pytest.mark.parametrize("partitions", ["1", "8", "50"])
def test_drift_equals_comparing_all_values(spark, partitions):
    rng = random.Random(int(partitions))
    kinds = {
        "ties": lambda: float(rng.randint(0, 3)), "spread": lambda: rng.gauss(0, 1), "odd": lambda: rng.choice([INF, -INF, 0.0, -0.0, None, float("nan"), 5.0]),
        "missing": lambda: None,
    }
    base = [tuple(k() for k in kinds.values()) for _ in range(300)]
    live = [(g, *(k() if g != "shifted" or name != "spread" else 9.0 for name, k in kinds.items())) for g in ["big"] * 400 + ["small"] * 3 + ["shifted"] * 20 + [None] * 10]
    live += [("same", *row) for row in base * 2]
    names = list(kinds)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = feature_drift(
            spark.createDataFrame(base, ", ".join(f"{n} double" for n in names)),
            spark.createDataFrame(live, "g string, " + ", ".join(f"{n} double" for n in names)), names, "g",
        ).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == 5 * len(names)
    for r in got:
        i = names.index(r["feature"])
        mine = [row[i + 1] for row in live if row[0] == r["g"]]
        want = distance([row[i] for row in base], mine)
        assert r["rows"] == len(mine)
        assert r["drift"] == (None if want is None else pytest.approx(want, abs=1e-12)), r
        if r["g"] == "same" and want is not None:
            assert r["drift"] == 0


def test_drift_matches_sql(spark, sf_mid, scratch_dir):
    got = monitoring_jobs.request_feature_drift(spark, sf_mid, out=scratch_dir + "/drift")
    assert_matches_sql(got, sf_mid, monitoring_jobs.REQUEST_FEATURE_DRIFT_SQL)


def test_quality_of_later_dates(spark, sf_mid, scratch_dir):
    day, settings = dt.date(2025, 10, 31), TreeSettings(trees=5)
    got = {r["snapshot_date"]: r for r in monitoring_jobs.model_quality_over_time(spark, sf_mid, day, settings, scratch_dir + "/q").collect()}
    dates = duck_connect(sf_mid).sql(f"SELECT DISTINCT snapshot_date FROM churn_snapshots WHERE snapshot_date > DATE '{day}'").fetchall()
    assert set(got) == {d for d, in dates}
    model, summary = training_jobs.snapshot_model(spark, sf_mid, day, settings)
    for d, r in got.items():
        rows = monitoring_jobs.snapshots(spark, sf_mid, d).dropDuplicates(["customer_id"]).withColumn("churn", monitoring_jobs.parse_label("churn"))
        scored = model.score(monitoring_jobs.prepare.coerce_numeric(rows.where(F.col("churn").isin(0, 1)))).collect()
        ones, zeros = ([s["probability"] for s in scored if s["churn"] == k] for k in (1, 0))
        auc = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))
        assert (r["customers"], r["churners"]) == (len(scored), len(ones))
        assert r["churn_rate"] == pytest.approx(len(ones) / len(scored)) and r["auc"] == pytest.approx(auc)
        assert r["mean_probability"] == pytest.approx(sum(ones + zeros) / len(scored))
        assert r["training_auc"] == summary["validation_auc"]


def test_a_date_without_labels_has_a_row(spark, sf_small, tmp_path):
    rows = monitoring_jobs.snapshots(spark, sf_small)
    last = F.col("snapshot_date") == F.lit(dt.date(2026, 1, 29))
    rows.withColumn("churn", F.when(~last, F.col("churn")).otherwise("unknown")).write.parquet(str(tmp_path / "churn_snapshots.parquet"))
    # The earliest date with both labels in its train split is enough here.
    got = monitoring_jobs.model_quality_over_time(spark, str(tmp_path), dt.date(2025, 11, 30), TreeSettings(trees=2), str(tmp_path / "q"))
    r = got.where(last).first()
    assert (r["customers"], r["churners"], r["churn_rate"], r["mean_probability"], r["auc"]) == (0, 0, None, None, None)
