"""Request decoding, retries and outcome counts."""

from __future__ import annotations

import json

import pytest

from churnlake import config
from churnlake.operators import requests as rq
from churnlake.plans import request_jobs
from tests.oracle import assert_matches_sql

CASES = [
    (request_jobs.dedupe_requests, request_jobs.DEDUPE_REQUESTS_SQL),
    (request_jobs.decode_requests, request_jobs.DECODE_REQUESTS_SQL),
    (request_jobs.request_error_summary, request_jobs.REQUEST_ERROR_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


def test_request_shapes(spark):
    names = list(config.REQUEST_FEATURES)
    full = list(range(28))
    named = {n: i for i, n in enumerate(names) if n != "age"}
    named["extra"] = "ignored"
    # request bodies made up for the test
    cases = [
        (1, "application/json", json.dumps({"features": full}), None),
        (2, "application/json", json.dumps({"features": named}), None),
        (3, "application/json", json.dumps(named), None),
        (4, "application/json", json.dumps({"features": full[:27]}), "shape"),
        (5, "application/json", json.dumps(full), "shape"),
        (6, "application/json", '{"features": [1, 2', "malformed"),
        (7, "application/json", "", "malformed"),
        (8, "application/json", None, "malformed"),
        (9, "text/csv", json.dumps({"features": full}), "content_type"),
        (10, None, json.dumps({"features": full}), "content_type"),
        (11, "application/json", json.dumps({"features": full[:5] + ["5"] + full[6:]}), "non_numeric"),
        (12, "application/json", json.dumps({"features": full[:5] + [None] + full[6:]}), None),
        (13, "application/json", "   " + json.dumps({"features": full, "trace": "x" * 5000}) + "  ", None),
        (14, "Application/JSON", json.dumps({"features": full}), "content_type"),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "request_id bigint, content_type string, body string")
    got = {r["request_id"]: r for r in rq.decode(df).collect()}
    for rid, _, _, err in cases:
        assert got[rid]["error"] == err, rid
    assert [got[1][n] for n in names] == [float(i) for i in full]
    assert got[2]["age"] is None and got[2]["tenure"] == 0.0 and got[2]["customer_id"] == 27.0
    assert got[12]["employ"] is None
    assert all(got[4][n] is None for n in names)


def test_dedupe_counts_copies(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "request_id bigint, body string")
    got = {r["request_id"]: r["copies"] for r in rq.dedupe_requests(df).collect()}
    assert got == {1: 3, 2: 1}
