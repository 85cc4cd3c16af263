"""Feature preparation against SQL, plus the hand-worked alignment cases."""

from __future__ import annotations

import math

import pytest

from churnlake.operators import prepare
from churnlake.plans import prepare_jobs
from tests.oracle import assert_matches_sql

CASES = [
    (prepare_jobs.coerce_numeric_columns, prepare_jobs.COERCE_NUMERIC_COLUMNS_SQL),
    (prepare_jobs.drop_empty_columns, prepare_jobs.DROP_EMPTY_COLUMNS_SQL),
    (prepare_jobs.narrow_to_float32, prepare_jobs.NARROW_TO_FLOAT32_SQL),
    (prepare_jobs.assemble_feature_vectors, prepare_jobs.ASSEMBLE_FEATURE_VECTORS_SQL),
    (prepare_jobs.feature_missing_profile, prepare_jobs.FEATURE_MISSING_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sf_mid, sql)


def test_number_rules(spark):
    texts = ["1.5", " 2 ", "1e3", "inf", "-Infinity", "", "abc", "1,000", "0x10", "true",
             "2026-01-29", "NaN", "nan", "1d", "1f", ".5", "-3.", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in prepare.coerce_numeric(df, label="none").collect()]
    want = [1.5, 2.0, 1000.0, math.inf, -math.inf, None, None, None, None, None,
            None, None, None, None, None, 0.5, -3.0, None]
    assert got == want


def test_prune_and_align_by_hand(spark):
    train = spark.createDataFrame(
        [("1", "2", "x", 0), ("bad", "3", "y", 1)], "a string, b string, note string, churn int"
    )
    validation = spark.createDataFrame(
        [("9", "5", "bad", 1)], "extra string, note string, a string, churn int"
    )
    ct = prepare.coerce_numeric(train)
    kept = prepare.kept_columns(ct, prepare.feature_columns(ct))
    assert kept == ["a", "b"]
    assert [tuple(r) for r in ct.select(*kept, "churn").collect()] == [(1.0, 2.0, 0), (None, 3.0, 1)]
    aligned = prepare.align_to_columns(prepare.coerce_numeric(validation), kept)
    assert aligned.columns == ["a", "b", "churn"]
    assert [tuple(r) for r in aligned.collect()] == [(None, 0.0, 1)]


def test_align_refuses_missing_label(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    with pytest.raises(ValueError):
        prepare.align_to_columns(df, ["a"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules_do_not_depend_on_ansi(spark, ansi):
    from churnlake.functions.numbers import parse_label
    from churnlake.session import session_conf

    texts = ["1", " 1 ", "1.0", "1.9", "1e0", "yes", "", "NaN", "-0.5", "1e20", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    with session_conf(spark, "spark.sql.ansi.enabled", ansi):
        labels = [r[0] for r in df.select(parse_label("x")).collect()]
        numbers = [r[0] for r in prepare.coerce_numeric(df, label="none").collect()]
    assert labels == [1, 1, 1, 1, 1, None, None, None, 0, None, None, None]
    assert numbers[:5] == [1.0, 1.0, 1.0, 1.9, 1.0] and numbers[5:8] == [None, None, None]
    assert numbers[8:] == [-0.5, 1e20, math.inf, None]


def test_rows_of_one_file_are_spread_over_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(prepare, "LEAST_TASK_ROWS", 100)
    rows = spark.range(0, 4000, numPartitions=1)
    spread = prepare.spread_rows(rows, 4000)
    sizes = spread.rdd.glom().map(len).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= 1
    assert prepare.spread_rows(rows, 150) is rows


def test_even_tasks_bound_their_rows():
    assert prepare.even_tasks(0, 12) == prepare.even_tasks(20_000, 12) == 1
    assert prepare.even_tasks(12_000_000, 12) == 12 and prepare.even_tasks(12_000_001, 12) == 24
