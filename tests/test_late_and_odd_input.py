"""Late requests, odd request bodies, split files and empty groups."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.numbers import parse_number
from churnlake.operators import requests as rq
from churnlake.operators.auc import binned_auc, exact_auc
from churnlake.operators.profiles import label_quality
from churnlake.sources.archives import read_metrics
from churnlake.streaming import monitors
from churnlake.streaming.scoring import ScoringSink

REQUESTS = "request_id bigint, received_at timestamp_ntz, model_group string, content_type string, body string"
GOOD = '{"features": [' + ", ".join(["1"] * len(config.REQUEST_FEATURES)) + "]}"


@pytest.mark.parametrize(
    ("body", "error"),
    [
        (GOOD, None),
        (f"  {GOOD}\n", None),
        ('{"features": "x"}', "shape"),
        ('{"features": 5}', "shape"),
        ('{"features": null}', "shape"),
        (GOOD + " garbage", "malformed"),
        (GOOD + "," + GOOD, "malformed"),
        (GOOD + "]", "malformed"),
        ("", "malformed"),
    ],
)
def test_body_must_be_one_value_of_the_right_shape(spark, body, error):
    rows = spark.createDataFrame([(1, None, "g", "application/json", body)], REQUESTS)
    assert rq.decode(rows, keep=("request_id",)).first()["error"] == error


def test_late_request_counts_in_its_own_hour(spark, scratch_dir):
    """Invented requests: the fourth comes ten hours late, the first is retried."""
    at = dt.datetime(2026, 3, 8, 2, 30)
    days = [[(1, at), (2, at + dt.timedelta(hours=10))], [(4, at), (1, at)]]
    source = os.path.join(scratch_dir, "in")
    monitor = monitors.outcomes_per_hour(os.path.join(scratch_dir, "counts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for rows in days:
            frame = spark.createDataFrame([(i, t, "g", "application/json", GOOD) for i, t in rows], REQUESTS)
            frame.coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(frame.schema).parquet(source)
            monitor.start(monitors.request_outcomes(stream), os.path.join(scratch_dir, "ckpt")).awaitTermination()
        counts = {r["hour"]: r["requests"] for r in monitor.read(spark).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts == {dt.datetime(2026, 3, 8, 2): 2, dt.datetime(2026, 3, 8, 12): 1}


def test_groups_without_usable_rows_are_reported(spark):
    rows = spark.createDataFrame([("a", 0.1, 0), ("a", 0.9, 1), ("b", None, 1)], "g string, score double, label int")
    for auc in (exact_auc, binned_auc):
        assert {tuple(r) for r in auc(rows, "score", "label", ["g"]).collect()} == {("a", 1, 1, 1.0), ("b", 0, 0, None)}
        assert tuple(auc(rows.where("g = 'b'"), "score", "label").first()) == (0, 0, None)


def test_metric_too_large_for_a_float(tmp_path):
    import io
    import tarfile

    data, out = b'{"validation_auc": 1' + b"0" * 400 + b"}", io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as archive:
        member = tarfile.TarInfo("metrics.json")
        member.size = len(data)
        archive.addfile(member, io.BytesIO(data))
    assert read_metrics(out.getvalue()) == ("invalid", None)


def test_repeated_keys_do_not_spoil_a_request(spark):
    """Invented bodies: an extra key twice, and a feature twice."""
    named = '{"trace": 1, "tenure": 3, "trace": 2, "tenure": 4}'
    rows = spark.createDataFrame([(1, None, "g", "application/json", named), (2, None, "g", "application/json", GOOD[:-1] + ', "t": 1, "t": 1}')], REQUESTS)
    got = {r["request_id"]: r for r in rq.decode(rows).collect()}
    assert (got[1]["error"], got[1]["tenure"], got[1]["age"]) == (None, 4.0, None)
    assert (got[2]["error"], got[2]["tenure"]) == (None, 1.0)


def test_numbers_and_labels_end_with_the_text(spark):
    cells = ["12\n", "12", "inf\n", " inf ", "1e20", "0.4", "-0.9", "2", "x", None]
    rows = spark.createDataFrame([(c, i, dt.date(2026, 1, 1)) for i, c in enumerate(cells)], "churn string, customer_id bigint, snapshot_date date")
    assert [r[0] for r in rows.select(parse_number("churn")).collect()] == [None, 12.0, None, float("inf"), 1e20, 0.4, -0.9, 2.0, None, None]
    report = label_quality(rows).first()
    assert (report["zeros"], report["ones"], report["null_labels"], report["other_labels"]) == (2, 0, 5, 3)


def test_stream_goes_on_after_a_record_of_versions_broke_off(spark, scratch_dir):
    """Version rows made up for the test."""
    versions = spark.createDataFrame([("g", 1, 1, dt.datetime(2026, 1, 1), "Approved", "a")], "model_group string, version int, revision int, created_at timestamp_ntz, status string, artifact_path string")
    os.makedirs(os.path.join(scratch_dir, "_choices", "batch_id=0", "_temporary", "0"))
    sink = ScoringSink(scratch_dir, lambda: versions, None)
    assert [r["version"] for r in sink.choices(spark, 0).collect()] == [1]
    later = versions.withColumn("version", F.lit(2))
    assert [r["version"] for r in ScoringSink(scratch_dir, lambda: later, None).choices(spark, 0).collect()] == [1]
