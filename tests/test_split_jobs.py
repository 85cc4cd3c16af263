"""The stratified split and the label reports against their SQL statements."""

from __future__ import annotations

import pytest

from churnlake.plans import split_jobs
from tests.oracle import assert_matches_sql

CASES = [
    (split_jobs.split_class_counts, split_jobs.SPLIT_CLASS_COUNTS_SQL),
    (split_jobs.rank_within_class, split_jobs.RANK_WITHIN_CLASS_SQL),
    (split_jobs.class_sizes, split_jobs.CLASS_SIZES_SQL),
    (split_jobs.cast_label, split_jobs.CAST_LABEL_SQL),
    (split_jobs.label_quality_report, split_jobs.LABEL_QUALITY_REPORT_SQL),
    (split_jobs.backfill_snapshot_splits, split_jobs.BACKFILL_SNAPSHOT_SPLITS_SQL),
    (split_jobs.split_snapshot, split_jobs.SPLIT_SNAPSHOT_SQL),
    (split_jobs.label_drift_by_snapshot, split_jobs.LABEL_DRIFT_BY_SNAPSHOT_SQL),
    (split_jobs.late_landing_report, split_jobs.LATE_LANDING_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)
