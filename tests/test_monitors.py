"""Running counts of a request stream over restarts, late retries and replays."""

from __future__ import annotations

import datetime as dt
import os

from churnlake.session import session_conf
from churnlake.streaming import monitors

SCHEMA = "request_id bigint, hour timestamp_ntz, outcome string"


def test_counts_go_on_after_restarts_and_replays(spark, scratch_dir):
    """Invented outcomes: every start of the stream finds one new file, in which
    the requests of all earlier ones are retried."""
    source, ckpt = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "ckpt")
    monitor = monitors.outcomes_per_hour(os.path.join(scratch_dir, "counts"), totals_every=2)
    at = dt.datetime(2026, 1, 1)
    for day in range(5):
        rows = [(i, at + dt.timedelta(hours=i % 2), "ok" if i % 3 else "shape") for i in range(4 * (day + 1))]
        spark.createDataFrame(rows * 2, SCHEMA).write.mode("append").parquet(source)
        monitor.start(spark.readStream.schema(SCHEMA).parquet(source), ckpt).awaitTermination()
        expected = {}
        for _, hour, outcome in rows:
            expected[hour, outcome] = expected.get((hour, outcome), 0) + 1
        counts = lambda: {(r["hour"], r["outcome"]): r["requests"] for r in monitor.read(spark).collect()}
        assert counts() == expected
    # The last batch is run again, as after a crash before its commit.
    new = spark.createDataFrame(rows[16:], SCHEMA)
    monitor(new, 4)
    assert counts() == expected
    # What a reader loads are sums: the latest totals, none of the requests.
    assert "request_id" not in spark.read.parquet(os.path.join(scratch_dir, "counts", "batches")).columns


def test_scores_per_version_add_up_over_batches(spark, scratch_dir):
    """Responses made up for the test; one has an error."""
    schema = "request_id bigint, model_group string, version int, prediction int, probability double, error string"
    monitor = monitors.scores_per_version(scratch_dir)
    batches = [[(1, "a", 1, 1, 0.75, None), (2, "a", 1, 0, 0.25, None), (3, "a", None, None, None, "shape")], [(4, "a", 1, 1, 0.5, None), (5, "b", 2, 0, 0.125, None)]]
    for i, rows in enumerate(batches):
        monitor(monitors.response_scores(spark.createDataFrame(rows, schema)), i)
    assert {tuple(r) for r in monitor.read(spark).collect()} == {("a", 1, 3, 2, 1.5), ("b", 2, 1, 0, 0.125)}


def test_a_batch_is_added_up_by_many_tasks(spark, scratch_dir):
    """Each partition's sums take memory of their own, too much for one task."""
    batch = spark.range(0, 100, 1, 3).selectExpr("id AS request_id", "timestamp_ntz'2026-01-01' AS hour", "CAST(id AS string) AS outcome")
    context = spark.sparkContext
    context.setJobGroup(scratch_dir, "sums of a batch")
    try:
        with session_conf(spark, "spark.sql.adaptive.enabled", "false"):  # as in a stream
            monitors.outcomes_per_hour(scratch_dir)(batch, 1)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(scratch_dir) for s in tracker.getJobInfo(job).stageIds}
    assert sorted(tracker.getStageInfo(s).numTasks for s in stages) == [1, 3, 8]
