"""Split folders: catalog tables, folder loads, dated reads, re-runs."""

from __future__ import annotations

import pytest

from churnlake.plans import io_jobs, split_jobs
from churnlake.sources import split_store
from tests.oracle import assert_matches_sql


def test_catalog_tables(spark, sf_mid, scratch_dir):
    base = scratch_dir + "/cat"
    first = io_jobs.register_split_tables(spark, sf_mid, base=base, database="churn_test_db")
    assert_matches_sql(first, sf_mid, io_jobs.REGISTER_SPLIT_TABLES_SQL)
    again = io_jobs.register_split_tables(spark, sf_mid, base=base, database="churn_test_db")
    assert_matches_sql(again, sf_mid, io_jobs.REGISTER_SPLIT_TABLES_SQL)


def test_load_and_select(spark, sf_mid, scratch_dir):
    loaded = io_jobs.load_split_files(spark, sf_mid, base=scratch_dir + "/a")
    assert_matches_sql(loaded, sf_mid, io_jobs.LOAD_SPLIT_FILES_SQL)
    picked = io_jobs.select_split_snapshot(spark, sf_mid, base=scratch_dir + "/b")
    assert_matches_sql(picked, sf_mid, io_jobs.SELECT_SPLIT_SNAPSHOT_SQL)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "snapshot_date" in plan


def test_missing_folder_raises(spark, scratch_dir):
    with pytest.raises(Exception):
        split_store.load_split_files(spark, scratch_dir + "/nothing").count()


def test_empty_split_replaces_folder(spark, sf_mid, scratch_dir):
    base = scratch_dir + "/r"
    split_jobs.split_snapshot(spark, sf_mid, base=base).count()
    before = split_store.read_snapshot_split(spark, base, "validation", "2026-01-29").count()
    assert before > 0
    few = split_jobs.snapshots(spark, sf_mid, "2026-01-29").orderBy("customer_id").limit(3)
    back = split_jobs.split_snapshot_frame(spark, few, base, "2026-01-29").collect()
    assert len(back) == 3 and {r["split"] for r in back} <= {"train", "test"}
    assert split_store.read_snapshot_split(spark, base, "validation", "2026-01-29").count() == 0
