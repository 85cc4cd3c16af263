"""Releasing trained models: which version answers, and with which model."""

from __future__ import annotations

import datetime as dt
from threading import Barrier

import pytest

from churnlake.operators import requests as rq
from churnlake.operators.model import TreeSettings
from churnlake.plans import release_jobs, scoring_jobs, training_jobs
from churnlake.sources.tables import read_table
from tests.oracle import duck_connect

FEW_TREES = TreeSettings(trees=5)
DAY = dt.date(2026, 1, 29)


@pytest.fixture(scope="module")
def history(sf_mid):
    rows = duck_connect(sf_mid).sql("SELECT model_group, max(version) FROM model_versions GROUP BY 1").fetchall()
    return dict(rows)


def test_each_group_answers_with_its_own_model(spark, sf_mid, history):
    got = release_jobs.release_trained_model(spark, sf_mid, settings=FEW_TREES).collect()
    group = scoring_jobs.busiest_group(spark, sf_mid)
    requests = read_table(spark, sf_mid, "score_requests")
    decoded = rq.decode(rq.dedupe_requests(requests), keep=("request_id", "model_group"))
    expected = {}
    for day in (DAY, release_jobs.STAND_IN_SNAPSHOT):
        model, _ = training_jobs.snapshot_model(spark, sf_mid, day, FEW_TREES)
        expected[day] = {r["request_id"]: r["probability"] for r in model.score(decoded).collect()}
    serving = {r["model_group"]: r["version"] for r in scoring_jobs.serving_versions(read_table(spark, sf_mid, "model_versions")).collect()}
    assert len(got) == decoded.count() == len({r["request_id"] for r in got})
    answered = {True: 0, False: 0}
    for r in got:
        new = r["model_group"] == group
        assert r["version"] == (history.get(group, 0) + 1 if new else serving.get(r["model_group"]))
        assert not (new and r["error"] == "no_version")
        if r["error"] is None:
            want = expected[DAY if new else release_jobs.STAND_IN_SNAPSHOT][r["request_id"]]
            assert r["probability"] == pytest.approx(want, abs=1e-12)
            answered[new] += 1
    assert all(answered.values())
    assert expected[DAY] != expected[release_jobs.STAND_IN_SNAPSHOT]


def test_requests_are_scanned_once_whatever_the_number_of_models(spark, sf_mid, tmp_path):
    model, summary = training_jobs.snapshot_model(spark, sf_mid, DAY, FEW_TREES)
    table = release_jobs.stand_in_registry(spark, sf_mid, str(tmp_path), FEW_TREES)
    for group in ("one", "two", "three"):
        new = release_jobs.register_model(table, str(tmp_path / "models"), group, model, summary)
        assert (new["version"], new["status"]) == (1, "PendingManualApproval")
        table.append(release_jobs.reg.approval_of(table.read(), group, 1))
    serving = scoring_jobs.serving_versions(table.read())
    assert serving.select("artifact_path").distinct().count() == 4
    scored = scoring_jobs.score_requests(read_table(spark, sf_mid, "score_requests"), serving, scoring_jobs.ModelCache())
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("body#") > 0
    assert scored._jdf.queryExecution().executedPlan().toString().count("score_requests.parquet") == 1


def test_only_a_better_model_is_approved(spark, sf_mid, history):
    r = release_jobs.promote_better_model(spark, sf_mid, settings=FEW_TREES).first()
    group = scoring_jobs.busiest_group(spark, sf_mid)
    assert (r["model_group"], r["version"]) == (group, history[group] + 1)
    assert r["test_rows"] > 0 and 0 <= r["candidate_auc"] <= 1
    assert r["approved"] == (r["serving_auc"] is None or r["candidate_auc"] > r["serving_auc"])
    same = release_jobs.promote_better_model(spark, sf_mid, snapshot_date=release_jobs.STAND_IN_SNAPSHOT, settings=FEW_TREES).first()
    assert same["candidate_auc"] == same["serving_auc"] and not same["approved"]
    alone = release_jobs.promote_better_model(spark, sf_mid, group="new-group", settings=FEW_TREES).first()
    assert (alone["version"], alone["serving_version"], alone["serving_auc"], alone["approved"]) == (1, None, None, True)


@pytest.mark.parametrize("job", [release_jobs.release_trained_model, release_jobs.promote_better_model])
def test_both_models_are_trained_at_once(spark, sf_mid, monkeypatch, job):
    met = Barrier(2, timeout=60)

    def meeting(work):
        def run(*args):
            met.wait()
            return work(*args)

        return run

    for name in ("stand_in_registry", "train_snapshot"):
        monkeypatch.setattr(release_jobs, name, meeting(getattr(release_jobs, name)))
    assert job(spark, sf_mid, settings=TreeSettings(trees=2)).count() > 0
