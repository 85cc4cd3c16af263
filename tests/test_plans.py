"""Plan shapes that matter at scale: no window over a whole class, filters and
column pruning at the scan, no Python outside the archive reader."""

from __future__ import annotations

from churnlake.plans import request_jobs, split_jobs
from churnlake.sources import archives
from churnlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_has_no_class_window(spark, sf_small):
    plan = _plan(split_jobs.split_class_counts(spark, sf_small))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_snapshot_scan_is_pruned(spark, sf_small):
    df = split_jobs.snapshots(spark, sf_small, "2026-01-29").select("customer_id", "churn")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2026-01-29)]" in plan
    assert "ReadSchema: struct<customer_id:bigint,snapshot_date:date,churn:string>" in plan


def test_no_python_in_decoding(spark, sf_small):
    plan = _plan(request_jobs.request_error_summary(spark, sf_small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow"):
        assert marker not in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_archives_use_python_once(spark, sf_small):
    plan = _plan(archives.archive_metrics(read_table(spark, sf_small, "model_archives")))
    assert plan.count("MapInPandas") + plan.count("PythonMapInArrow") == 1
