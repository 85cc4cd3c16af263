"""Registry operators: SQL statements, the hand-worked status cases, archives."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import tarfile

import pytest

from churnlake.operators import registry as reg
from churnlake.plans import registry_jobs
from churnlake.sources.archives import read_metrics
from churnlake.sources.version_table import VersionTable
from tests.oracle import assert_matches_sql

CASES = [
    (registry_jobs.current_version_state, registry_jobs.CURRENT_VERSION_STATE_SQL),
    (registry_jobs.latest_version_per_group, registry_jobs.LATEST_VERSION_PER_GROUP_SQL),
    (registry_jobs.latest_approved_per_group, registry_jobs.LATEST_APPROVED_PER_GROUP_SQL),
    (registry_jobs.groups_without_approved, registry_jobs.GROUPS_WITHOUT_APPROVED_SQL),
    (registry_jobs.approve_latest_versions, registry_jobs.APPROVE_LATEST_VERSIONS_SQL),
    (registry_jobs.register_model_versions, registry_jobs.REGISTER_MODEL_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


def _history(spark, statuses_by_group):
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    for group, statuses in statuses_by_group.items():
        for v, status in enumerate(statuses, start=1):
            created = t0 + dt.timedelta(days=v)
            rows.append((group, v, 1, created, "PendingManualApproval", None, f"a/{group}/{v}", None))
            if status != "PendingManualApproval":
                rows.append((group, v, 2, created, status, "x", f"a/{group}/{v}", None))
    return spark.createDataFrame(rows, reg.VERSION_SCHEMA.fieldNames()[:-1] and ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in reg.VERSION_SCHEMA.fields[:-1]))


def test_status_cases(spark, scratch_dir):
    hist = _history(spark, {
        "g1": ["Approved", "PendingManualApproval"],
        "g2": ["Approved", "Approved"],
        "g3": ["PendingManualApproval"],
        "g4": ["Approved", "Rejected"],
    })
    latest = {r["model_group"]: r["version"] for r in reg.latest_versions(hist).collect()}
    assert latest == {"g1": 2, "g2": 2, "g3": 1, "g4": 2}
    approved = {r["model_group"]: r["version"] for r in reg.latest_approved(hist).collect()}
    assert approved == {"g1": 1, "g2": 2, "g4": 1}
    table = VersionTable.seeded(spark, scratch_dir + "/reg", hist)
    first = {r["model_group"]: (r["version"], r["revision"]) for r in registry_jobs.approve_latest(table).collect()}
    assert first == {"g1": (2, 2), "g3": (1, 2), "g4": (2, 3)}
    assert registry_jobs.approve_latest(table).count() == 0
    after = {r["model_group"]: r["version"] for r in reg.latest_approved(table.read()).collect()}
    assert after == {"g1": 2, "g2": 2, "g3": 1, "g4": 2}


def test_register_twice_appends_nothing(spark, sf_mid, scratch_dir):
    path = scratch_dir + "/reg"
    first = registry_jobs.register_model_versions(spark, sf_mid, registry=path).count()
    assert first > 0
    assert registry_jobs.register_model_versions(spark, sf_mid, registry=path).count() == 0


def _archive(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w") as tf:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    return gzip.compress(buf.getvalue())


def test_archive_statuses():
    # archives made up for the test
    good = _archive({"model.json": b"{}", "metrics.json": json.dumps({"validation_auc": 0.75, "x": 1}).encode()})
    assert read_metrics(good) == ("ok", 0.75)
    assert read_metrics(_archive({"output/metrics.json": b'{"validation_auc": 0.7}'})) == ("missing", None)
    assert read_metrics(_archive({"metrics.json": b'{"validation_auc": "0.7"}'})) == ("invalid", None)
    assert read_metrics(_archive({"metrics.json": b'{"validation_auc": true}'})) == ("invalid", None)
    assert read_metrics(_archive({"metrics.json": b'{"validation_auc": 0.7'})) == ("invalid", None)
    assert read_metrics(_archive({"metrics.json": b'[0.7]'})) == ("invalid", None)
    assert read_metrics(good[: len(good) // 2]) == ("corrupt", None)
    assert read_metrics(b"not an archive") == ("corrupt", None)


def test_extract_and_publish(spark, sf_mid, scratch_dir):
    m = registry_jobs.extract_archive_metrics(spark, sf_mid, out=scratch_dir + "/m")
    statuses = {r["run_id"]: r["status"] for r in m.collect()}
    assert set(statuses.values()) <= {"ok", "missing", "invalid", "corrupt"}
    published = registry_jobs.write_run_metrics(spark, sf_mid, out=scratch_dir + "/p").collect()
    again = registry_jobs.write_run_metrics(spark, sf_mid, out=scratch_dir + "/p").collect()
    ok_runs = {k for k, v in statuses.items() if v == "ok"}
    assert {r["run_id"] for r in published} == ok_runs
    assert sorted(again) == sorted(published)
    shown = registry_jobs.approved_version_metrics(spark, sf_mid).collect()
    assert all(r["metrics_status"] in {"ok", "missing", "invalid", "corrupt", "no_archive"} for r in shown)


def test_auc_trend_compares_with_the_last_approved_version(spark, sf_small):
    rows = registry_jobs.version_auc_trend(spark, sf_small).collect()
    assert len(rows) == registry_jobs.current_version_state(spark, sf_small).count()
    last: dict[str, float] = {}
    place: dict[str, int] = {}
    for r in sorted(rows, key=lambda r: (r["model_group"], r["created_at"], r["version"])):
        group = r["model_group"]
        place[group] = place.get(group, 0) + 1
        assert r["position"] == place[group]
        assert r["previous_approved_auc"] == last.get(group)
        known = r["validation_auc"] is not None and group in last
        assert r["auc_change"] == (r["validation_auc"] - last[group] if known else None)
        if r["status"] == "Approved" and r["metrics_status"] == "ok":
            last[group] = r["validation_auc"]
    assert last
